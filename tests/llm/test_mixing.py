"""Tests for source mixing: hand-computed targets, pivotal sampling expected values and end-to-end invariants."""

import random
from collections import Counter

import numpy as np
import pytest

from rxlake.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support import to_row_multiset, rows


def test_pivotal_sampling_preserves_total_size_and_inclusion_probabilities():
    sizes = np.array([5, 1, 40, 7, 7, 2])
    probabilities = np.array([0.3, 0.9, 0.5, 0.5, 0.5, 0.1])
    draws = np.random.default_rng(0).random((10_000, 6)).tolist()
    samples = np.array(
        [
            mixing.pivotal_sample(sizes.tolist(), probabilities.tolist(), draw)
            for draw in draws
        ]
    )
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() == 1
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.02)


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (1.0, [30, 300, 670, 0, 0]),
        (0.06, [30, 20, 10, 0, 0]),
        (9.0, [30, 300, 2_400, 0, 0]),
    ],
    ids=[
        "excess shared twice",
        "only the empty source is full",
        "all sources are full",
    ],
)
def test_targets_are_capped_at_three_times_source_size(spark, share, expected):
    source_rows = [
        (0, 10, 3.0),
        (1, 100, 2.0),
        (2, 800, 1.0),
        (3, 0, 2.0),
        (4, 90, None),
    ]
    sources = spark.createDataFrame(
        source_rows, "source int, source_size long, weight double"
    ).coalesce(1)
    targets = sorted(
        rows(mixing.compute_source_targets(sources, share, 3), "source", "target")
    )
    assert [target for _, target in targets] == pytest.approx(expected)


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    sources = spark.sql(
        "VALUES ('b'), (NULL), ('😀'), ('B'), ('\uff5e'), ('') AS t(source)"
    )
    weights = dict(rows(mixing.cyclic_weights([1, 2, 3])(sources)))
    assert weights == {"": 1, "B": 2, "b": 3, "\uff5e": 1, "😀": 2, None: 3}


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 8)
    rng = random.Random(1)
    sources = rng.choices(["big", "mid", "tiny", None], [60, 20, 2, 18], k=600)
    docs = documents(
        spark, ["word " * rng.randrange(40) for _ in sources], sources=sources
    )
    weight_fn = mixing.cyclic_weights([1, 2, 3])
    plan, repartitioned_plan = (
        rows(mixing.plan_mix(df, weight_fn)) for df in (docs, docs.repartition(5))
    )
    assert sorted(plan) == sorted(repartitioned_plan)
    assert sorted(row[0] for row in plan) == list(range(600))

    targets, sampled_words = {}, Counter()
    for _, size, source_size, target, word_count, source, copies in plan:
        targets[source] = target
        sampled_words[source] += word_count
        assert word_count == size * copies
        assert abs(copies - target / source_size) < 1 if size else copies == 0
    assert sum(targets.values()) == pytest.approx(sum(row[1] for row in plan))
    assert all(
        abs(sampled_words[source] - target) <= 39 / 2
        for source, target in targets.items()
    )
    assert {
        copies for _, size, *_, source, copies in plan if source == "tiny" and size
    } == {3}


def test_edge_case_rows_have_expected_word_and_copy_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 200_000]
    ids = [0, 1, 2, 3, 3, None, *range(6, len(texts))]
    docs = with_colliding_columns(
        documents(spark, texts, ids, sources=[None] * (len(texts) - 1) + ["unlisted"])
    )
    weights = spark.sql("VALUES (string(NULL), 1) AS t(source, weight)")
    plan = mixing.plan_mix(docs, mixing.listed_weights(weights), max_copies=2)
    assert dict(rows(plan, "doc_id", "size")) == {
        doc_id: len(split_on_whitespace(text)) for doc_id, text in zip(ids, texts)
    } | {3: 2}
    assert to_row_multiset(mixing.apply_mix(docs, plan)) == Counter(
        rows(docs)[3:-1] * 2
    )


def test_empty_input_returns_empty_plan(spark):
    assert rows(mixing.plan_mix(documents(spark, []), mixing.cyclic_weights([1]))) == []


def test_source_mix_query_meets_targets_within_half_the_max_document_size(
    spark, small_dir
):
    plan = queries.source_mix(spark, small_dir).toPandas()
    source_stats = plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert len(plan) == 1_000
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()
    assert (source_stats["target"] / source_stats["target"].min()).tolist()[
        :6
    ] == pytest.approx([1, 2, 3, 1, 2, 3])
