"""Validate and deduplicate bronze records into silver events, and assign quarantine reasons to the rest.

Records with the same topic and event_id are duplicates. Only the latest can reach silver, and
only if it is valid: an invalid correction removes the event rather than falling back to an older record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, Domain
from rxlake.events.parsing import filter_by_topic, parse_events, with_parsed_json
from rxlake.events.rules import violation_codes
from rxlake.operators.frames import first_per_key, summarize, union_all
from rxlake.operators.skew import with_row_number

DUPLICATE_REASON = "duplicate_event_id"
IS_VALID = "violations = ''"
ARRIVAL_ORDER_COLUMNS = ("source_kafka_timestamp", "source_offset", "source_partition")


def latest_first_order() -> list[Column]:
    """Return the deduplication sort order: Kafka timestamp, offset, then partition, descending with nulls last."""
    return [F.desc_nulls_last(column) for column in ARRIVAL_ORDER_COLUMNS]


def validate(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Parse a domain's records and add ``violations``, the codes of the rules each record fails."""
    return parse_events(bronze, domain).withColumn(
        "violations", violation_codes(domain.silver_rules)
    )


def build_silver_events(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Lazily select the latest record per event_id, if valid, in one shuffle of only the columns used downstream."""
    latest = first_per_key(validate(bronze, domain), ["event_id"], latest_first_order())
    return latest.filter(IS_VALID).drop("violations")


def classify(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Return all of a domain's records with dedupe_rank and quarantine_reasons (empty for silver events)."""
    ranked = rank_duplicates(
        with_dedupe_key(validate(bronze, domain)), filter_by_topic(bronze, domain)
    )
    return with_quarantine_reasons(ranked).drop("copy_key")


def classify_all(bronze: DataFrame, *event_columns: str) -> DataFrame:
    """Classify all domains in one shuffle, keeping ``domain``, the Kafka position and ``event_columns``."""
    validated = union_all(
        validate(bronze, domain).withColumn("domain", F.lit(domain.name))
        for domain in DOMAINS
    )
    columns = (
        "domain",
        "source_topic",
        "copy_key",
        "violations",
        *ARRIVAL_ORDER_COLUMNS,
        *event_columns,
    )
    return with_quarantine_reasons(
        rank_duplicates(with_dedupe_key(validated).selectExpr(*columns), bronze)
    )


def with_dedupe_key(events: DataFrame) -> DataFrame:
    """Add ``copy_key``, the per-topic deduplication key, from event_id or, if that is null, a hash of raw_event."""
    return events.selectExpr(
        "*", "coalesce(event_id || ':id', sha2(raw_event, 256), '') AS copy_key"
    )


def with_quarantine_reasons(ranked: DataFrame) -> DataFrame:
    """Derive the ``quarantine_reasons`` array from ``violations`` and ``dedupe_rank``."""
    codes = f"concat_ws(',', nullif(violations, ''), CASE WHEN dedupe_rank > 1 THEN '{DUPLICATE_REASON}' END)"
    reasons = F.expr(
        f"IF({IS_VALID} AND dedupe_rank = 1, array(), split({codes}, ','))"
    )
    return ranked.withColumn("quarantine_reasons", reasons).drop("violations")


def rank_duplicates(events: DataFrame, bronze: DataFrame | None = None) -> DataFrame:
    """Add ``dedupe_rank``, the row number within each copy_key and topic, latest first.

    If the source ``bronze`` records of ``events`` are given, hot key detection parses only a sample of them.
    """

    def sample_keys(fraction: float) -> DataFrame:
        sampled = with_parsed_json(bronze.sample(fraction, seed=0), "event_id string")
        return with_dedupe_key(sampled.selectExpr("*", "document.event_id"))

    sampler = None if bronze is None else sample_keys
    return with_row_number(
        events,
        ["copy_key", "source_topic"],
        latest_first_order(),
        "dedupe_rank",
        sampler,
    )


def summarize_quarantine(bronze: DataFrame) -> DataFrame:
    """Count quarantined records by domain, event type and individual reason, to help prioritize repairs."""
    reasons = classify_all(bronze, "event_type").selectExpr(
        "domain",
        "event_type",
        "source_kafka_timestamp",
        "size(quarantine_reasons) = 1 AS sole",
        "explode(quarantine_reasons) AS reason",
    )
    return summarize(
        reasons,
        ["domain", "event_type", "reason"],
        records="count(*)",
        sole_reason_records="count_if(sole)",
        first_seen="min(source_kafka_timestamp)",
        last_seen="max(source_kafka_timestamp)",
    )
