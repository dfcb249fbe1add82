"""Queries that apply the corpus operators to the tables in a data directory. Each takes (spark, data_dir)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxlake.llm import (
    bpe,
    mixing,
    quality_classifier,
    quality_rules,
    secrets,
    simhash,
    token_store,
    top_k,
    urls,
)
from rxlake.llm.spans import Pattern, format_spans
from rxlake.llm.vocabulary import Vocabulary, get_tokenizer_path
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import new_scratch_folder

EOS_TOKEN_ID = 1
QUALITY_SCORE_THRESHOLD = 0.3
IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_span_report(docs: DataFrame, base_patterns: Sequence[Pattern]) -> DataFrame:
    """Report each document's span count per base pattern, a digest of those spans, and all spans as a string."""
    counts = (
        f"bigint(size(filter(spans, s -> s.rank = {i}))) AS n_{pattern.kind}"
        for i, pattern in enumerate(base_patterns)
    )
    digest = f"sha2({format_spans(f'filter(spans, s -> s.rank < {len(base_patterns)})')}, 256) AS base_sha256"
    return docs.selectExpr(
        "doc_id", *counts, digest, f"{format_spans('spans')} AS spans"
    )


def build_round_trip_report(
    docs: DataFrame, tokenizer: str | None = None, *extra_columns: str
) -> DataFrame:
    """Encode and decode each text; report the token count, digests of the IDs and decoded text, and extra columns."""
    codec = bpe.TrieCodec(tokenizer or get_tokenizer_path())
    return bpe.with_round_trip(docs.select("doc_id", "text"), codec).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_columns,
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return token counts and digests from a BPE encode/decode round trip of each document."""
    return build_round_trip_report(read_table(spark, data_dir, "documents"), tokenizer)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    )
    return quality_classifier.with_quality_score(docs, model).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read back each document's offset, token count and checksum."""
    vocabulary = Vocabulary(tokenizer or get_tokenizer_path())
    path = new_scratch_folder(spark)
    token_store.write_store(
        token_store.tokenize(
            read_table(spark, data_dir, "documents"), vocabulary, EOS_TOKEN_ID
        ),
        path,
    )
    stored = token_store.read_store(spark, path)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product after quantisation."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, content share and quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_rules.fit_weakly_supervised_line_model(
        docs, read_table(spark, data_dir, "labels")
    )
    return (
        quality_rules.with_quality_verdict(docs, model)
        .select("doc_id", "verdict.*")
        .drop("line_is_content")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document, with source weights cycling through 1, 2, 3."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to trees trained on the rule-labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = urls.index_rules(urls.build_rule_table(spark, URL_RULES))
    model = urls.fit_url_model(urls.label_by_rules(pages, rules))
    return urls.with_url_verdict(pages, rules, model).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Pass a ``lake`` path to persist the ledger for incremental scans."""
    ledger = secrets.BlobLedger(Lake(spark, lake) if lake else Lake.scratch(spark))
    return build_span_report(
        secrets.with_secret_spans(read_table(spark, data_dir, "documents"), ledger),
        secrets.BASIC_RULES,
    )
