"""Test top-k search against brute force, exercising every pruning strategy."""

import numpy as np
import pyarrow as pa
import pytest

from rxlake.definitions import definition
from rxlake.llm import queries, top_k
from tests.llm.support import write_data_folder, with_colliding_columns
from tests.support import assert_matches, rows, run_duckdb_sql


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def make_mixed_vectors(count):
    """Generate tight clusters with widely varying norms, including one-third duplicates, zero vectors and a negative vector."""
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 100, (8, 6)) * rng.integers(0, 2, (8, 6))
    samples = (
        centres[np.arange(count) % 8] + rng.integers(0, 9, (count, 6))
    ) * rng.lognormal(0, 0.4, (count, 1))
    vectors = dict(enumerate(samples.astype(int).tolist()))
    return (
        vectors
        | dict.fromkeys(range(0, count, 3), [90, 0, 90, 0, 90, 0])
        | {1: [0] * 6, 2: [0] * 6, 4: [-5] * 6}
    )


def make_vector_table(vectors):
    norms = [
        float(np.linalg.norm(np.array(vector, float))) for vector in vectors.values()
    ]
    null_thresholds = pa.nulls(len(vectors), pa.int64())
    columns = [list(vectors), list(vectors.values()), norms, null_thresholds]
    return pa.table(columns, ["vec_id", "vector", "length", "threshold"])


def test_both_pruning_strategies_skip_dot_products_without_changing_results(
    monkeypatch,
):
    shapes = []
    original_products = top_k.Vectors.products
    monkeypatch.setattr(top_k, "BUCKET_ROWS", 32)

    def spy_on_products(query_vectors, candidates):
        shapes.append((len(query_vectors.ids), len(candidates.ids)))
        return original_products(query_vectors, candidates)

    monkeypatch.setattr(top_k.Vectors, "products", spy_on_products)
    vectors = make_mixed_vectors(600)
    results = top_k.search_shard(
        make_vector_table(vectors), make_vector_table(vectors), 5
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, vectors, 5)
    ]
    assert list(zip(*results.to_pydict().values())) == expected
    assert (
        sum(num_queries * num_candidates for num_queries, num_candidates in shapes)
        < 0.3 * 600 * 600
    )
    assert any(
        num_queries == 1 and num_candidates < 32
        for num_queries, num_candidates in shapes
    )
    assert any(num_queries > 1 for num_queries, _ in shapes)


def test_dot_products_are_exact_beyond_float_precision():
    vectors = {0: [2**30 + 1, 1], 1: [2**30 + 1, 2], 2: [2**30 + 1, 3]}
    results = top_k.search_shard(
        make_vector_table(vectors), make_vector_table({0: vectors[0]}), 1
    )
    assert results.to_pylist() == [
        {"query_id": 0, "vec_id": 2, "score": (2**30 + 1) ** 2 + 3}
    ]


def test_handles_edge_case_rows_across_shards_and_query_blocks(spark):
    vectors = make_mixed_vectors(400) | {5: [7, 7], 8: []}
    edge_case_rows = [
        (7, vectors[7]),
        (None, [999] * 6),
        (900, None),
        (901, [999, None]),
    ]
    vectors_df = with_colliding_columns(
        spark.createDataFrame(
            [*vectors.items(), *edge_case_rows], "vec_id long, vector array<int>"
        )
    )
    results_df = top_k.top_k(
        vectors_df,
        vectors_df.filter("vec_id IS NULL OR vec_id % 900 < 40"),
        5,
        shard_rows=60,
        block_queries=15,
    )
    assert sorted(rows(results_df)) == brute_force_top_k(vectors, range(40), 5)


@pytest.mark.parametrize("count", [0, 1, 7])
def test_handles_small_inputs_and_invalid_embeddings(spark, tmp_path, count):
    embeddings = [
        [0.5, -0.3],
        [0.1, 0.1],
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [0.1, 0.1],
    ][:count]
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.table([list(range(count)), embeddings], schema)
    results = rows(
        queries.nearest_vectors(spark, write_data_folder(tmp_path, embeddings=table))
    )
    assert sorted(results) == ([(0, 1, 1, 1275), (0, 2, 6, 1275)] if count == 7 else [])


def test_nearest_vectors_query_matches_reference_sql(spark, small_dir):
    assert_matches(
        queries.nearest_vectors(spark, small_dir),
        run_duckdb_sql(small_dir, definition("nearest_vectors")),
    )
