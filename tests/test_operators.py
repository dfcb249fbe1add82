"""Tests comparing generic operators with brute-force results, with and without data skew."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxlake.operators import clustering, joins, skew
from rxlake.operators.clustering import with_clusters
from rxlake.operators.components import connected_components
from tests.support import to_row_multiset, rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: a large null-key group, a large single-value group and many small groups."""
    rng = random.Random(1)
    pairs = [(None, rng.choice([None, *range(50)])) for _ in range(120)] + [
        ("same", 7)
    ] * 120
    pairs += [(f"key{rng.randrange(40)}", rng.randrange(50)) for _ in range(120)]
    return spark.createDataFrame(
        [(*pair, n) for n, pair in enumerate(pairs)], "key string, value int, id int"
    )


def test_hot_groups_are_split_into_bounded_ordered_slices(lopsided, configure):
    configure({skew.SLICE_ROWS_SETTING: 25})
    groups = skew.split_hot_groups(lopsided.drop("id"), ["key"])
    assert groups.ordinary.count() == 120
    sliced_rows = rows(
        groups.hot_slices(["value"]), "key", skew.SLICE_COLUMN, "coalesce(value, -1)"
    )
    assert len(sliced_rows) == 240
    assert max(Counter(slice_id for _, slice_id, _ in sliced_rows).values()) <= 50
    values = [
        value
        for _, value in sorted(
            (slice_id, value) for key, slice_id, value in sliced_rows if key is None
        )
    ]
    assert values == sorted(values)


def test_split_handles_many_hot_groups(spark, configure):
    configure({skew.SLICE_ROWS_SETTING: 2})
    groups = skew.split_hot_groups(
        spark.range(60_002).selectExpr("id div 3 AS key"), ["key"]
    )
    assert (groups.hot.count(), groups.ordinary.count(), groups.slice_count) == (
        60_000,
        2,
        30_000,
    )


def test_sparse_sampling_detects_hot_key_with_one_third_of_rows(spark):
    skewed_df = spark.range(900_000).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    assert skew.split_hot_groups(skewed_df, ["key"]).hot.count() == 300_000


@pytest.mark.usefixtures("any_group_size")
def test_row_number_matches_native_window(lopsided):
    df = lopsided.drop("id")
    order_by = [F.desc_nulls_last("value")]
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert to_row_multiset(
        skew.with_row_number(df, ["key"], order_by, "n")
    ) == to_row_multiset(expected)


@pytest.mark.usefixtures("any_group_size")
def test_next_value_matches_native_window(lopsided):
    expected = lopsided.withColumn(
        "next", F.lead("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_row_multiset(
        skew.with_next_value(lopsided, ["key"], ["id"], "value", "next")
    ) == to_row_multiset(expected)


@pytest.mark.usefixtures("any_group_size")
def test_running_total_matches_native_window(lopsided):
    expected = lopsided.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_row_multiset(
        skew.with_running_total(lopsided, ["key"], ["id"], "id", "total")
    ) == to_row_multiset(expected)


@pytest.mark.usefixtures("any_group_size")
def test_group_aggregates_match_native_windows(lopsided):
    min_expr = F.min("value")
    second_min_expr = F.expr("min(IF(value > least, value, NULL))")
    window = Window.partitionBy("key")
    expected = lopsided.withColumn("least", min_expr.over(window)).withColumn(
        "second", second_min_expr.over(window)
    )
    assert to_row_multiset(
        skew.with_group_aggregates(
            lopsided, ["key"], {"least": min_expr}, {"second": second_min_expr}
        )
    ) == to_row_multiset(expected)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    left = spark.sql("VALUES ('a'), (''), (NULL) AS t(key)")
    right = spark.sql("VALUES ('a', 1), (NULL, 2) AS t(key, found)")
    assert dict(rows(joins.lookup(left, right, ["key"]))) == {
        "a": 1,
        "": None,
        None: None,
    }
    assert dict(rows(joins.lookup(left, right, ["key"], match_nulls=True))) == {
        "a": 1,
        "": None,
        None: 2,
    }


def test_connected_components_handles_long_chain_star_and_pairs(spark):
    expected = [[f"chain{n:03d}" for n in range(300)], [f"star{n}" for n in range(100)]]
    expected += [[f"left{n}", f"right{n}"] for n in range(20)]
    edges = list(zip(expected[0], expected[0][1:])) + [
        (node, "star50") for node in expected[1]
    ]
    edges += [tuple(pair) for pair in expected[2:]] * 2
    nodes_by_component = {}
    for node, component_id in rows(
        connected_components(
            spark.createDataFrame(edges, "source string, target string")
        )
    ):
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_finds_well_separated_clusters_regardless_of_partitioning(spark):
    rng = random.Random(2)
    points = [
        (label, 1.0, rng.gauss(10 * label, 1)) for label in range(3) for _ in range(60)
    ]
    points_df = spark.createDataFrame(points, "cloud int, constant double, x double")
    for df in (points_df, points_df.repartition(3)):
        clustered_df = with_clusters(df, ["constant", "x"], 3, "cluster")
        assert set(rows(clustered_df, "cloud", "cluster")) == {(0, 0), (1, 1), (2, 2)}


def test_fewer_distinct_points_than_clusters(spark):
    df = spark.sql("VALUES (1D), (1D), (5D) AS t(x)")
    assert to_row_multiset(with_clusters(df, ["x"], 5, "cluster")) == {
        (1.0, 0): 2,
        (5.0, 1): 1,
    }


def test_missing_and_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(clustering, "_fit", lambda *_: [[0.0], [100.0]])
    clustered_df = with_clusters(spark.range(9), ["id"], 3, "cluster")
    assert to_row_multiset(clustered_df, "cluster").keys() == {(0,), (1,), (2,)}
