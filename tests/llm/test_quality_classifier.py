"""Test the rule ensemble's held-out accuracy and compare boosted tree scores with MLlib."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from rxlake.llm import boosting, queries, sampling
from rxlake.llm import quality_classifier as classifier
from rxlake.llm.boosting import Split
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    make_label_table,
    make_labelled_corpus,
    with_colliding_columns,
)
from tests.support import to_row_multiset, rows


def test_extracts_rule_for_every_tree_path():
    tree = Split("a", 5.0, Split("a", 2.0, 0.0, 0.0), Split("b", 1.0, 0.0, 0.0))
    assert [rule.sql() for rule in classifier.extract_tree_rules(tree)] == [
        "a <= 5.0D",
        "a <= 2.0D",
        "a <= 5.0D AND a > 2.0D",
        "a > 5.0D",
        "a > 5.0D AND b <= 1.0D",
        "a > 5.0D AND b > 1.0D",
    ]


def test_compiled_tree_scores_match_mllib(spark, monkeypatch):
    models, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    sample_df = spark.range(200).selectExpr(
        "id % 17 / 1e6 AS x", "id % 11 - 5 AS y", "int(x * y > 1e-5) AS label"
    )
    trees = boosting.fit_trees(sample_df, ["x", "y"], trees=3, depth=2)
    expected_df = (
        models[0]
        .transform(boosting.to_feature_vectors(sample_df, ["x", "y"]))
        .select(vector_to_array("probability")[1])
    )
    scores = sorted(
        score for (score,) in rows(sample_df, boosting.logistic(trees.log_odds()))
    )
    assert scores == pytest.approx(sorted(score for (score,) in rows(expected_df)))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_row_multiset(
            sampling.take_bounded_sample(spark.range(0, 5_000, 1, num_partitions), 40)
        )
        for num_partitions in (1, 7)
    )
    assert (first, len(first)) == (second, 40)


def test_held_out_recall_meets_per_class_thresholds(spark, small_dir):
    labels_df = queries.read_table(spark, small_dir, "labels")
    scored_df = queries.quality_scores(spark, small_dir).join(
        labels_df, "doc_id", "left"
    )
    results = rows(scored_df, "held_out", "quality", "predicted", "score")
    assert len(results) == 1_000
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, predicted, score in results
    )
    for label, min_recall in ((1, 0.95), (0, 0.8)):
        is_correct = [
            predicted == label
            for held_out, quality, predicted, _ in results
            if held_out and quality == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_lasso_model_is_sparse_and_scores_unseen_and_edge_case_texts(spark):
    texts, quality_labels = zip(*make_labelled_corpus(0, 120), (None, 0), ("", None))
    labels_df = spark.createDataFrame(make_label_table([*quality_labels, 1]))
    docs_df = with_colliding_columns(documents(spark, texts))
    model = classifier.fit_rule_ensemble(
        docs_df, with_colliding_columns(labels_df), trees=3, penalty=0.02
    )
    assert 0 < len(model.weights) < 12

    unseen_texts, expected_labels = zip(*make_labelled_corpus(1, 40))
    docs_df = with_colliding_columns(
        documents(spark, [*unseen_texts, *EDGE_CASE_TEXTS, "word " * 300_000])
    )
    scored_df = classifier.with_quality_score(docs_df, model)
    scores = [score for (score,) in rows(scored_df, "score")]
    assert (
        sum(
            (score >= 0.5) == quality for score, quality in zip(scores, expected_labels)
        )
        >= 38
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[40] == scores[41]
    assert_colliding_columns_preserved(scored_df, "score")


@pytest.mark.parametrize(("qualities", "score"), [([], 0.5), ([1, 1, None], 0.75)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, qualities, score
):
    docs_df = documents(spark, ["some text"] * len(qualities))
    model = classifier.fit_rule_ensemble(
        docs_df, spark.createDataFrame(make_label_table(qualities))
    )
    assert rows(
        classifier.with_quality_score(documents(spark, [None]), model), "score"
    ) == [(pytest.approx(score),)]
    assert classifier.with_quality_score(docs_df, model).count() == len(qualities)
