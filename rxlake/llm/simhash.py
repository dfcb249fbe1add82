"""Near-duplicate detection with SimHash (Charikar, 2002), using Golay-code blocking keys to find similar fingerprints.

Documents with the same fingerprint are first collapsed into one node, so a group of duplicates costs no
more than a single document. Only fingerprints are shuffled, never the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.text import ascii_lower
from rxlake.llm import golay
from rxlake.llm.batches import slice_batches, prefetch_batches
from rxlake.llm.expressions import let, words
from rxlake.llm.sharing import limit_arrow_batch_size
from rxlake.operators.components import connected_components
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.storage.scratch import materialize

MAX_BUCKET_SIZE = 32

# Hashes processed per batch. Each document counts as 256 extra hashes to account for its byte histogram.
_HASHES_PER_BATCH = 1 << 17


def majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return the bitwise majority of each list of 64-bit hashes: the bits set in more than half of them."""
    sizes = pc.list_value_length(hashes).to_numpy()
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    row_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    histograms = (
        np.bincount(row_offsets + byte, minlength=256 * len(sizes)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_counts = [histogram @ byte_to_bits for histogram in histograms]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > sizes[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return doc_id and the 64-bit SimHash ``fingerprint`` of each full text, after ASCII lowercasing.

    Each shingle of ``shingle_words`` words is hashed with XXH64 (seed 42) and weighted by its frequency.
    A text with fewer words forms a single shingle. A text with no words, including null, has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(
            batches,
            lambda batch: pc.add(pc.list_value_length(batch["hashes"]), 256),
            _HASHES_PER_BATCH,
        ):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": majority_bits(chunk["hashes"]),
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    shingle = f"concat_ws(' ', {', '.join(f'get(words, at + {offset})' for offset in range(shingle_words))})"
    shingle_hashes = (
        f"IF(size(words) = 0, array(), transform({starts}, at -> xxhash64({shingle})))"
    )
    hashes = let({"words": words("text")}, shingle_hashes)
    lowercased = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    hashed = lowercased.selectExpr("bigint(doc_id)", f"{hashes} AS hashes")
    return hashed.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (source, target) edges with the same connectivity as all fingerprint pairs within ``max_distance`` bits.

    The input fingerprints must be distinct. They are self-joined on their Golay blocking keys and verified by
    Hamming distance. In buckets larger than ``max_bucket_size``, such as large near-duplicate groups, a
    self-join would be quadratic. Those fingerprints are matched exactly on their one-bit neighbours
    instead, which costs 65 rows per fingerprint regardless of bucket size.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find fingerprints that differ in up to {golay.MAX_DISTANCE} bits."
        )
    correction_table = golay.build_correction_table()

    def generate_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            sources, keys = golay.compute_blocking_keys(
                batch["fingerprint"].to_numpy(), correction_table
            )
            yield pa.record_batch({"source": sources, "key": keys})

    keyed = fingerprints.select("fingerprint").mapInArrow(
        generate_blocking_keys, "source bigint, key bigint"
    )
    buckets = materialize(
        summarize(keyed, ["key"], members="count(*)").filter("members > 1")
    )
    bucket_members = materialize(lookup(keyed, buckets, ["key"], "inner"))
    small_buckets = bucket_members.filter(f"members <= {max_bucket_size}")
    pairs = small_buckets.join(
        small_buckets.selectExpr("key", "source AS target"), "key"
    ).filter("source < target")
    large_bucket_members = (
        bucket_members.filter(f"members > {max_bucket_size}")
        .select("source")
        .distinct()
    )
    candidates = pairs.select("source", "target").unionByName(
        _link_by_shared_neighbours(large_bucket_members)
    )
    return candidates.filter(f"bit_count(source ^ target) <= {max_distance}")


def _link_by_shared_neighbours(fingerprints: DataFrame) -> DataFrame:
    """Return star edges for each bucket of at most 65 fingerprints within one bit of a common key.

    All fingerprints in a bucket are within two bits of each other. The key itself is the hub if it is
    in the bucket, so that edges at Hamming distance 1 are also included.
    """
    neighbours = "transform(sequence(0, 64), bit -> IF(bit = 64, source, source ^ shiftleft(1L, bit)))"
    keyed = fingerprints.selectExpr("source", f"explode({neighbours}) AS place")
    buckets = summarize(keyed, ["place"], visitors="collect_list(source)").filter(
        "size(visitors) > 1"
    )
    hub = "IF(array_contains(visitors, place), place, array_min(visitors))"
    return buckets.selectExpr(
        f"{hub} AS source", f"explode(array_remove(visitors, {hub})) AS target"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each input row's doc_id, fingerprint and ``component_id``, the minimum doc_id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts with no words
    are treated like any other. Rows with a null doc_id are connected too but never supply the component ID,
    so a group containing only such rows has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words)).withColumn(
        "salt", F.pmod(F.hash("doc_id"), F.lit(64))
    )
    aggregations = {
        "first_id": "min(doc_id)",
        "copies": "count(*)",
        "salts": "bit_or(shiftleft(1L, salt))",
    }
    nodes = materialize(summarize(fingerprints, ["fingerprint"], **aggregations))
    labels = materialize(
        connected_components(build_near_duplicate_edges(nodes, max_distance))
    )
    labelled = nodes.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter("label IS NOT NULL OR copies > 1").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    duplicates = materialize(duplicates)
    component_ids = lookup(
        duplicates,
        summarize(duplicates, ["label"], least_id="min(first_id)"),
        ["label"],
    )

    # Salt the join to avoid skew from large duplicate groups, replicating each component ID for every salt in use.
    salts = "explode(filter(sequence(0, 63), n -> bit_get(salts, n) = 1)) AS salt"
    grouped = lookup(
        fingerprints,
        component_ids.selectExpr("fingerprint", salts, "least_id"),
        ["fingerprint", "salt"],
    )
    return grouped.selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the document with the minimum doc_id in each near-duplicate group, unchanged.

    A doc_id with multiple rows is kept if it is the minimum of any group, and its rows are deduplicated
    by text; no other rows are compared by text. Rows with a null doc_id cannot be distinguished from
    other members of their group and are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    id_stats = summarize(
        groups, ["doc_id"], leads="bool_or(doc_id = component_id)", copies="count(*)"
    )
    affected_ids = materialize(id_stats.filter("NOT leads OR copies > 1"))
    repeated_ids = materialize(affected_ids.filter("leads"))
    unaffected = docs.join(
        affected_ids, docs["doc_id"] == affected_ids["doc_id"], "anti"
    )
    deduplicated = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "semi"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected.union(deduplicated)
