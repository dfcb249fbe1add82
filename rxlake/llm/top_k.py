"""Exact top-k inner product search over vectors bucketed by norm (LEMP, Teflioudi and Gemulla, 2015).

An inner product is bounded by the product of the two norms, so the largest-norm vectors are searched first.
A query's k-th best score then either prunes whole groups of smaller-norm vectors or sets a minimum
cosine similarity for them. Spark prunes at the shard level, and each task prunes the buckets in its shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.operators.frames import observe_counts, summarize
from rxlake.storage.scratch import materialize

BUCKET_ROWS = 1024
FOCUS_COORDINATES = 4

# Below this local cosine threshold, the coordinate ranges are too wide to prune effectively.
COORDINATE_PRUNING_THRESHOLD = 0.85

_NO_SCORE = np.iinfo(np.int64).min
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 256

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return vec_id and ``vector``, quantizing ``embedding`` as floor(scale * x). Drop rows with null or non-finite values."""
    finite = embeddings.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top k matches by inner product as query_id, rank (1-based), vec_id and score.

    Both inputs need vec_id and an integer ``vector``. Ties go to the smaller id, and a query never matches
    its own id. Fewer than k rows are returned if there are too few candidates. Rows with a null id, vector or
    component are dropped, as are duplicates. Shorter vectors are zero-padded, and scores saturate at the
    64-bit limits. Each task holds about ``shard_rows`` candidates and ``block_queries`` queries.
    """
    candidates, candidate_count = _materialize_with_norms(candidates)
    queries, query_count = _materialize_with_norms(queries)
    num_blocks = max(1, math.ceil(query_count / block_queries))
    by_norm = candidates.repartitionByRange(
        math.ceil(candidate_count / shard_rows) or 1, F.desc("length"), "vec_id"
    )
    shards = materialize(by_norm.withColumn("shard", F.spark_partition_id()))
    max_norms = materialize(summarize(shards, ["shard"], longest="max(length)"))
    last_shard = max_norms.agg(F.max("shard")).first()[0] or 0
    queries = queries.withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks)))

    def search(members: DataFrame, shard_queries: DataFrame) -> DataFrame:
        replicated = members.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        cogrouped = replicated.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: search_shard(shard, block, k),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_queries = queries.selectExpr(
        "*", "0 AS shard", "CAST(NULL AS bigint) AS threshold"
    )
    initial_matches = materialize(search(shards.filter("shard = 0"), initial_queries))
    kth_score = f"IF(count(*) >= {k}, min(score), NULL)"
    thresholds = summarize(
        initial_matches, [F.col("query_id").alias("vec_id")], threshold=kth_score
    )
    query_shard_pairs = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
        .join(max_norms.filter("shard > 0"), "shard")
        .filter(
            f"threshold IS NULL OR threshold <= length * longest * {1 + _TOLERANCE}D"
        )
    )
    matches = initial_matches.unionByName(
        search(shards.filter("shard > 0"), query_shard_pairs)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _materialize_with_norms(rows: DataFrame) -> tuple[DataFrame, int]:
    valid = rows.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    deduplicated = valid.selectExpr(
        "bigint(vec_id)", "CAST(vector AS array<bigint>)"
    ).distinct()
    norm = F.expr("sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))")
    observed, observation = observe_counts(
        deduplicated.withColumn("length", norm), rows="count(*)"
    )
    return materialize(observed), observation.get["rows"]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: ids, components and L2 norms (``lengths``)."""

    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "Vectors":
        """Build a batch from an Arrow table, zero-padding each vector to ``width`` dimensions."""
        lists = table["vector"].combine_chunks()
        components = np.zeros((len(table), width), np.int64)
        components[
            np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
        ] = lists.flatten().to_numpy()
        return cls(table["vec_id"].to_numpy(), components, table["length"].to_numpy())

    def __getitem__(self, rows: slice | np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.components[rows], self.lengths[rows])

    def products(self, other: "Vectors") -> np.ndarray:
        """Compute exact pairwise inner products, using floats when lossless and arbitrary-precision integers otherwise."""
        if self.lengths.max(initial=0) * other.lengths.max(initial=0) < 2**52:
            return (
                self.components.astype(float) @ other.components.astype(float).T
            ).astype(np.int64)
        exact = self.components.astype(object) @ other.components.astype(object).T
        return np.clip(exact, _NO_SCORE + 1, -(_NO_SCORE + 1)).astype(np.int64)


def search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return the shard's top k matches for each query in the block, excluding scores below its ``threshold``."""
    query_indices, vec_ids, scores = (np.empty(0, np.int64),) * 3
    if not len(shard) or not len(block):
        return pa.table({"query_id": query_indices, "vec_id": vec_ids, "score": scores})
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    members = Vectors.of(shard.sort_by([("length", "descending")]), width)
    queries = Vectors.of(block, width)
    thresholds = block["threshold"].fill_null(_NO_SCORE).to_numpy().copy()
    for start in range(0, len(shard), BUCKET_ROWS):
        matches = search_bucket(
            members[start : start + BUCKET_ROWS], queries, thresholds, k
        )
        query_indices, vec_ids, scores = map(
            np.concatenate, zip((query_indices, vec_ids, scores), *matches)
        )
        order = np.lexsort((vec_ids, -scores, query_indices))
        rank = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        thresholds[query_indices[order[rank == k - 1]]] = scores[order[rank == k - 1]]
        query_indices, vec_ids, scores = (
            column[order[rank < k]] for column in (query_indices, vec_ids, scores)
        )
    return pa.table(
        {"query_id": queries.ids[query_indices], "vec_id": vec_ids, "score": scores}
    )


def search_bucket(
    bucket: Vectors, queries: Vectors, thresholds: np.ndarray, k: int
) -> Iterator[Matches]:
    """Search a bucket, using each query's local cosine threshold to skip it, prune by coordinate or prune by norm."""
    min_cosines = (
        thresholds / np.maximum(queries.lengths * bucket.lengths[0], _TOLERANCE)
        - _TOLERANCE
    )
    by_norm = np.flatnonzero(min_cosines < COORDINATE_PRUNING_THRESHOLD)
    by_coordinate = np.flatnonzero(
        (min_cosines >= COORDINATE_PRUNING_THRESHOLD) & (min_cosines <= 1)
    )
    for query_indices, member_indices in (
        *_prune_by_length(bucket, by_norm, min_cosines),
        *_prune_by_coordinate(bucket, queries, by_coordinate, min_cosines),
    ):
        yield _score_candidates(
            bucket[member_indices], queries, query_indices, thresholds, k
        )


def _prune_by_length(
    bucket: Vectors, query_indices: np.ndarray, min_cosines: np.ndarray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield query batches, each with the bucket prefix whose norms can reach the batch's lowest threshold."""
    query_indices = query_indices[np.argsort(min_cosines[query_indices])]
    for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
        prefix_size = np.count_nonzero(
            bucket.lengths >= min_cosines[query_indices[start]] * bucket.lengths[0]
        )
        yield query_indices[start : start + _QUERY_BATCH_SIZE], slice(prefix_size)


def _prune_by_coordinate(
    bucket: Vectors,
    queries: Vectors,
    query_indices: np.ndarray,
    min_cosines: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query with the bucket members that satisfy the angle bounds on its largest-magnitude coordinates.

    The angles that two vectors make with any axis differ by at most the angle between the vectors.
    """
    if not len(query_indices):
        return
    angles = np.arccos(
        np.clip(bucket.components.T / np.maximum(bucket.lengths, _TOLERANCE), -1, 1)
    )
    order = np.argsort(angles, axis=1)
    sorted_angles = np.take_along_axis(angles, order, axis=1)
    for query_index in query_indices:
        direction = np.clip(
            queries.components[query_index] / queries.lengths[query_index], -1, 1
        )
        focus_axes = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        query_angles = np.arccos(direction[focus_axes])
        max_angle = math.acos(min_cosines[query_index])
        low, high = np.searchsorted(
            sorted_angles[focus_axes[0]],
            [query_angles[0] - max_angle, query_angles[0] + max_angle],
        )
        member_indices = order[focus_axes[0], low:high]
        member_indices = member_indices[
            (
                np.abs(
                    angles[np.ix_(focus_axes, member_indices)] - query_angles[:, None]
                )
                <= max_angle
            ).all(axis=0)
        ]
        if len(member_indices):
            yield np.array([query_index]), member_indices


def _score_candidates(
    members: Vectors,
    queries: Vectors,
    query_indices: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> Matches:
    """Return query indices, candidate ids and scores for each query's top k matches that meet its threshold."""
    members = members[np.argsort(members.ids)]
    scores = queries[query_indices].products(members)
    is_match = (scores >= thresholds[query_indices, None]) & (
        queries.ids[query_indices, None] != members.ids
    )
    rows_over_k = np.flatnonzero(is_match.sum(axis=1) > k)
    descending_order = np.argsort(
        ~np.where(is_match[rows_over_k], scores[rows_over_k], _NO_SCORE),
        axis=1,
        kind="stable",
    )
    is_match[rows_over_k[:, None], descending_order[:, k:]] = False
    rows, columns = np.nonzero(is_match)
    return query_indices[rows], members.ids[columns], scores[rows, columns]
