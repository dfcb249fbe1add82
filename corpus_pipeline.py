"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact secrets, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import mixing, quality_rules, queries, secrets, simhash
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or mostly boilerplate."""
    model = quality_rules.fit_weakly_supervised_line_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return quality_rules.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest doc_id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust n_chars. Documents with no secrets or null text are unchanged."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    ledger = secrets.BlobLedger(Lake.scratch(spark))
    redacted = secrets.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), ledger
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights. Each document appears up to three times and keeps its doc_id."""
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, n_tokens, digests of the token IDs and decoded text, and the IDs."""
    return queries.build_round_trip_report(docs, None, "ids")


STAGES = [
    ("quality_rules", keep_content),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
