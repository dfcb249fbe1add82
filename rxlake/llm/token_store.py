"""Huffman-encoded storage for a corpus of token ids, sorted by document.

A store is a directory with two Parquet tables, so Spark can commit it safely to any file system:

``documents``  doc_id, start (global token offset), n_tokens, checkpoints, payload.
               Files are range-partitioned by doc_id, in file name order.
``code``       token_id, bits: the code lengths that define the canonical Huffman code.
               It is written last, so its presence marks the store as complete.

Between stages, each document's ids are packed into one binary value of little-endian unsigned
integers, which avoids per-element processing in Spark.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    slice_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from rxlake.llm.huffman import CanonicalCode, compute_code_lengths
from rxlake.llm.sharing import BATCH_BYTES, broadcast, limit_arrow_batch_size
from rxlake.llm.vocabulary import Vocabulary
from rxlake.storage.scratch import materialize

IDS_PER_SHARD = 64_000_000

_ENCODED_SCHEMA = "shard int, doc_id bigint, n_tokens bigint, checkpoints array<bigint>, payload binary"
_SAMPLES_PER_SHARD = 50
_PACK_BATCH_IDS = 1 << 17
_UNPACK_BATCH_BLOCKS = 1 << 12


@dataclass(frozen=True)
class PackedIds:
    """Rows of doc_id and binary ``ids``, all below ``id_limit``: packed as uint16 if they fit, otherwise uint32."""

    rows: DataFrame
    id_limit: int


def _id_type(id_limit: int) -> str:
    return "<u2" if id_limit <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, vocabulary: Vocabulary, eos_id: int) -> PackedIds:
    """Encode each full text with the tokenizers library and append ``eos_id``; null and empty texts yield only EOS."""
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary_bc = broadcast(docs.sparkSession, vocabulary)
    id_limit = max(vocabulary.size, eos_id + 1)

    def encode_words(words: pa.Array) -> pa.ListArray:
        encode_word = vocabulary_bc.value.library.model.tokenize
        offsets = [0]
        ids = []
        for word in words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in encode_word(word)]
            offsets.append(len(ids))
        return to_list_array(np.array(offsets), np.array(ids, _id_type(id_limit)))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, BATCH_BYTES):
            ids = vocabulary_bc.value.encode(texts, encode_words)
            offsets = ids.offsets.to_numpy()
            yield to_binary_array(
                offsets + np.arange(len(offsets)),
                np.insert(ids.values.to_numpy(), offsets[1:], eos_id),
            )

    return PackedIds(docs.select("doc_id", encode("text").alias("ids")), id_limit)


def write_store(
    tokens: PackedIds, path: str, max_bits: int = 18, shard_ids: int = IDS_PER_SHARD
) -> None:
    """Write a new store, Huffman-encoded by global token frequency, with up to about ``shard_ids`` ids per file.

    All rows are stored, including duplicates. Null ``ids`` are treated as empty. Rows with a null
    doc_id sort first, and ties on doc_id are broken by content.
    """
    spark = tokens.rows.sparkSession
    id_dtype = _id_type(tokens.id_limit)
    n_tokens_expr = (
        f"coalesce(length(ids), 0) div {np.dtype(id_dtype).itemsize} AS n_tokens"
    )
    docs = materialize(
        tokens.rows.selectExpr("bigint(doc_id)", n_tokens_expr, "ids"),
        compression="zstd",
    )
    counts = _count_ids(docs, tokens.id_limit)
    code_lengths = compute_code_lengths(counts, max_bits)
    num_shards = max(
        math.ceil(counts.sum() / shard_ids), spark.sparkContext.defaultParallelism, 2
    )
    docs = _with_shard(docs, num_shards, int(counts.sum()))

    # Only encoded bytes are shuffled; shard offsets are computed from the shard and n_tokens columns alone.
    # No broadcast hint: the offsets table grows with the corpus, and Spark auto-broadcasts it while it is small.
    shard_sizes = dict(docs.groupBy("shard").agg(F.sum("n_tokens")).collect())
    offsets = sizes_to_offsets(
        np.array([shard_sizes.get(shard, 0) for shard in range(num_shards)])
    )
    shard_offsets = spark.createDataFrame(
        pa.table(
            {"shard": np.arange(num_shards + 1, dtype=np.int32), "before": offsets}
        )
    )
    sort_columns = ["shard", "doc_id", "n_tokens", "payload"]
    cumulative_window = (
        Window.partitionBy("shard")
        .orderBy(*sort_columns[1:])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start_offset = (
        F.col("before") + F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    )
    (
        _pack(docs, CanonicalCode(code_lengths), id_dtype)
        .join(shard_offsets, "shard", "left")
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(*sort_columns)
        .select(
            "doc_id", start_offset.alias("start"), "n_tokens", "checkpoints", "payload"
        )
        .write.parquet(f"{path}/documents")
    )
    used_ids = np.flatnonzero(code_lengths).astype(np.int32)
    code_df = spark.createDataFrame(
        pa.table({"token_id": used_ids, "bits": code_lengths[used_ids].astype(np.int8)})
    )
    code_df.coalesce(1).write.parquet(f"{path}/code")


def read_store(spark: SparkSession, path: str, condition: str = "true") -> DataFrame:
    """Read and decode stored documents into doc_id, start and binary ``ids`` packed as uint32.

    A ``condition`` on doc_id, start or n_tokens is pushed down to the Parquet scan. Files are sorted by
    doc_id and start, so a range of the corpus can be read without decoding the rest.
    """
    code_table = spark.read.parquet(f"{path}/code").toArrow()
    token_ids = code_table["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    code_lengths[token_ids] = code_table["bits"].to_numpy()
    code_bc = broadcast(spark, CanonicalCode(code_lengths))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded in slice_batches(
            batches,
            lambda batch: pc.list_value_length(batch["checkpoints"]),
            _UNPACK_BATCH_BLOCKS,
        ):
            sizes = encoded["n_tokens"].to_numpy()
            ids = code_bc.value.unpack(
                sizes, encoded["checkpoints"], encoded["payload"]
            ).astype("<u4", copy=False)
            yield encoded.select(["doc_id", "start"]).append_column(
                "ids", to_binary_array(sizes_to_offsets(sizes), ids)
            )

    documents = spark.read.parquet(f"{path}/documents").filter(condition)
    return documents.mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")


def _count_ids(docs: DataFrame, id_limit: int) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in slice_batches(
            batches, itemgetter("n_tokens"), 8 * _PACK_BATCH_IDS
        ):
            counts += np.bincount(
                from_binary_array(batch["ids"], _id_type(id_limit))[1],
                minlength=id_limit,
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = docs.select("n_tokens", "ids").mapInArrow(
        count_partition, "token_id bigint, uses bigint"
    )
    table = (
        partial_counts.groupBy("token_id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    totals = np.zeros(id_limit, np.int64)
    totals[table["token_id"].to_numpy()] = table["uses"].to_numpy()
    return totals


def _with_shard(docs: DataFrame, num_shards: int, total_ids: int) -> DataFrame:
    """Add a ``shard`` column that range-partitions by ascending doc_id, with roughly equal token counts per shard.

    Boundaries are estimated from a small sample of documents, weighted by document length.
    """
    sample_interval = max(total_ids // (_SAMPLES_PER_SHARD * num_shards), 1)
    is_sampled = F.col("doc_id").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(sample_interval)) < F.col("n_tokens")
    )
    sampled_ids = (
        docs.filter(is_sampled)
        .select("doc_id")
        .distinct()
        .toArrow()["doc_id"]
        .to_numpy()
        .astype(float)
    )
    quantiles = (
        np.quantile(sampled_ids, np.arange(1, num_shards) / num_shards)
        if len(sampled_ids)
        else [0.0]
    )
    boundaries = [-math.inf, *np.unique(quantiles).tolist(), math.inf]
    with_range_key = docs.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
    )
    bucketed = Bucketizer(
        splits=boundaries, inputCol="place", outputCol="shard"
    ).transform(with_range_key)
    return bucketed.select(F.col("shard").cast("int"), *docs.columns)


def _pack(docs: DataFrame, code: CanonicalCode, id_dtype: str) -> DataFrame:
    code_bc = broadcast(docs.sparkSession, code)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, itemgetter("n_tokens"), _PACK_BATCH_IDS):
            checkpoints, payload = code_bc.value.pack(
                *from_binary_array(batch["ids"], id_dtype)
            )
            yield batch.drop_columns("ids").append_column(
                "checkpoints", checkpoints
            ).append_column("payload", payload)

    return docs.mapInArrow(pack, _ENCODED_SCHEMA)
