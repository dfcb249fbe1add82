"""Deterministic, size-bounded sampling of labelled rows for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.frames import first_per_key

_HASH_RANGE = 1 << 40


def take_bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes, pre-filtering by hash to reduce the sort input."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    prefilter_fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(row_hash <= prefilter_fraction * _HASH_RANGE)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return doc_id, text and label for up to ``max_documents`` documents with ``quality`` 0 or 1, one row per ID."""
    texts = docs.select("doc_id", "text")
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "quality AS label")
        .join(texts, "doc_id", "semi")
    )
    sample = texts.join(
        F.broadcast(take_bounded_sample(valid_labels, max_documents)), "doc_id"
    )
    return first_per_key(sample, ["doc_id"], [F.asc("label"), F.asc("text")])
