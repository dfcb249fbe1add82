"""Test the CRF against brute force, repetition counts against SQL, and verdicts against labels."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from rxlake.definitions import definition
from rxlake.llm import chain_crf, quality_rules, queries
from rxlake.llm.lines import extract_line_features
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    make_label_table,
    prose,
    with_colliding_columns,
)
from tests.support import assert_matches, rows, run_duckdb_sql


def enumerate_labellings(emission_scores, transition_weight):
    labellings = np.array(list(itertools.product([1, 0], repeat=len(emission_scores))))
    self_transitions = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
    return (
        labellings,
        self_transitions,
        labellings @ emission_scores + transition_weight * self_transitions,
    )


@pytest.mark.parametrize("cohesion", [-1.0, 0.0, 0.7, 3.0])
def test_viterbi_finds_best_labelling_per_sequence(cohesion):
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=size) for size in (1, 2, 7, 1, 9, 5)]
    best_labellings = [
        labellings[scores.argmax()]
        for labellings, _, scores in (
            enumerate_labellings(s, cohesion) for s in sequences
        )
    ]
    is_sequence_start = np.concatenate(
        [np.arange(len(sequence)) == 0 for sequence in sequences]
    )
    decoded = chain_crf.ChainCrf((1.0,), cohesion).viterbi(
        np.concatenate(sequences)[:, None], is_sequence_start
    )
    assert decoded.tolist() == np.concatenate(best_labellings).tolist()


def test_forward_backward_matches_brute_force():
    emission_scores = np.random.default_rng(1).normal(size=6)
    labellings, self_transitions, scores = enumerate_labellings(emission_scores, 0.8)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    marginals, mean_self_transitions = chain_crf.compute_expectations(
        emission_scores, 0.8, [np.array([i]) for i in range(1, 6)]
    )
    assert (marginals, mean_self_transitions) == (
        pytest.approx(probabilities @ labellings),
        pytest.approx(probabilities @ self_transitions),
    )


def test_crf_outperforms_independent_classification():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.integers(2, size=400), 10)
    features = np.column_stack([np.ones(4_000), labels + rng.normal(size=4_000)])
    is_sequence_start = np.arange(4_000) % 100 == 0
    model = chain_crf.fit_chain_crf(
        features[:2_000], is_sequence_start[:2_000], labels[:2_000]
    )
    held_out_accuracy = np.mean(
        model.viterbi(features[2_000:], is_sequence_start[2_000:]) == labels[2_000:]
    )
    assert (
        held_out_accuracy > np.mean((features[2_000:, 1] > 0.5) == labels[2_000:]) + 0.1
    )


@pytest.mark.parametrize("corpus", ["given", "odd", "blank", "empty"])
def test_repetition_counts_match_reference_sql(spark, tiny_dir, tmp_path, corpus):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "c\n"], k=size)) for size in range(60)
    ]
    boundary_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(filler_count)))
        for filler_count in (39, 40)
    ]
    texts_by_corpus = {
        "odd": [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *boundary_texts,
            prose(rng, 30_000) * 2,
        ],
        "blank": [None, " "],
    }
    data_dir = write_data_folder(
        tmp_path,
        documents=make_document_table(texts_by_corpus.get(corpus, [])),
        labels=make_label_table([]),
    )
    data_dir = tiny_dir if corpus == "given" else data_dir
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches(
        verdicts_df.drop("kept", "content_share"),
        run_duckdb_sql(data_dir, definition("repetition_counts")),
    )
    assert (
        verdicts_df.filter(
            "base_failed AND kept" if corpus == "given" else "base_failed = kept"
        ).count()
        == 0
    )


def test_model_keeps_clean_and_drops_low_quality_unseen_documents(spark, small_dir):
    docs_df, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = quality_rules.fit_weakly_supervised_line_model(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    verdicts_df = quality_rules.with_quality_verdict(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    base_passed_df = verdicts_df.filter("NOT verdict.base_failed").selectExpr(
        "quality", "int(verdict.kept) AS kept"
    )
    keep_rate_by_label = dict(rows(base_passed_df.groupBy("quality").avg("kept")))
    assert keep_rate_by_label[1] >= 0.98
    assert keep_rate_by_label[0] <= 0.15


def test_content_line_ratio_determines_verdict(spark):
    texts, quality_labels = zip(
        *support.make_labelled_corpus(4, 200), (None, 0), ("unlabelled", None)
    )
    labels_df = with_colliding_columns(
        spark.createDataFrame(make_label_table(quality_labels))
    )
    model = quality_rules.fit_weakly_supervised_line_model(
        with_colliding_columns(documents(spark, texts)), labels_df, max_lines=1_000
    )

    rng = random.Random(5)
    paragraphs = [prose(rng, 60).replace("\n", " ") for _ in range(3)]
    menus = [" | ".join(prose(rng, 60).split()) for _ in range(3)]
    pages = ["\n".join([menus[0], "", *paragraphs]), "\n".join([*menus, paragraphs[0]])]
    docs_df = with_colliding_columns(
        documents(spark, [*pages, pages[0], None], ids=[1, None, 1, 2])
    )
    verdicts_df = quality_rules.with_quality_verdict(docs_df, model)
    mostly_content = ([False, True, True, True], True)
    mostly_menu = ([False, False, False, True], False)
    expected = [mostly_content, mostly_menu, mostly_content, ([], False)]
    assert rows(verdicts_df, "verdict.line_is_content", "verdict.kept") == expected
    support.assert_colliding_columns_preserved(verdicts_df, "verdict")
    assert rows(quality_rules.filter_by_quality(docs_df, model)) == rows(
        docs_df.filter("doc_id = 1")
    )


def test_line_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS[1:], "we go", "go on\non we go", "go"]
    unbatched_features = np.vstack(
        [extract_line_features(pa.array([text])).features for text in texts]
    )
    assert (
        extract_line_features(pa.array(texts)).features.tolist()
        == unbatched_features.tolist()
    )


def test_line_sample_covers_all_documents_despite_length_skew(spark):
    texts = [
        "home | about\n" * 2_000 if doc_id % 4 == 0 else "One line.\nAnd another."
        for doc_id in range(20)
    ]
    lines_df = quality_rules.sample_training_lines(
        documents(spark, texts), max_lines=300
    )
    line_counts = dict(rows(lines_df.groupBy("doc_id").count()))
    assert sum(line_counts.values()) == 300
    assert all(
        16 <= line_counts[doc_id] <= 96 if doc_id % 4 == 0 else line_counts[doc_id] == 2
        for doc_id in range(20)
    )


def test_model_trained_on_only_negative_labels_adds_no_rejections(spark):
    texts, quality_labels = zip(*support.make_labelled_corpus(6, 20))
    docs_df = documents(spark, texts)
    labels_df = spark.createDataFrame(make_label_table(quality_labels))
    model = quality_rules.fit_weakly_supervised_line_model(
        docs_df, labels_df.filter("quality = 0")
    )
    assert (
        quality_rules.with_quality_verdict(docs_df, model)
        .filter("verdict.kept = verdict.base_failed")
        .count()
        == 0
    )
