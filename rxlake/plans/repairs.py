"""Reprocess staff corrections of quarantined records through silver and into the fact tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, Domain
from rxlake.events.layers import (
    KAFKA_POSITION_COLUMNS,
    read_quarantine,
    read_silver,
    repaired_events_spec,
)
from rxlake.events.parsing import with_parsed_json
from rxlake.events.silver import IS_VALID, validate
from rxlake.functions.text import sql_list
from rxlake.operators.frames import first_per_key, summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize
from rxlake.storage.versioned import TableSpec
from rxlake.warehouse.facts import load_facts, read_facts

REPAIR_OUTCOMES = TableSpec(
    "repairs/outcomes",
    ("repair_id",),
    """repair_id bigint, event_id string, outcome string, changed_fields string, stock_change int,
       revenue_change decimal(20,2), submitted_at timestamp, repaired_by string, source_topic string,
       source_partition int, source_offset bigint, old_text string, new_text string""",
)

_REPAIR_SORT_KEY = "struct(submitted_at, repair_id)"


def apply_repairs(lake: Lake, repairs: DataFrame, run_time: datetime) -> None:
    """Evaluate all repairs, add the accepted events to silver, load their facts and record every outcome.

    Repairs are evaluated against silver without earlier repairs, and loaded facts are immutable, so a
    rerun or restart reports the same outcomes and loads no duplicates. Bronze is not modified.
    """
    submitted = repairs.selectExpr(
        "repair_id",
        "submitted_at",
        "repaired_by",
        "topic AS source_topic",
        "partition_no AS source_partition",
        "record_offset AS source_offset",
        "repaired_value AS raw_event",
    )
    outcomes = run_concurrently(
        lake.spark,
        *(
            partial(_apply_domain_repairs, lake, submitted, domain, run_time)
            for domain in DOMAINS
        ),
    )
    unmatched = submitted.filter(
        f"(source_topic IN {sql_list(domain.topic for domain in DOMAINS)}) IS NOT TRUE"
    )
    unmatched_with_id = with_parsed_json(unmatched, "event_id string").select(
        "*", "document.event_id"
    )
    unmatched_outcomes = unmatched_with_id.withColumn(
        "outcome", F.lit("unknown_record")
    )
    lake.table(REPAIR_OUTCOMES).replace(
        union_all([*outcomes, unmatched_outcomes]).withColumnRenamed(
            "raw_event", "new_text"
        )
    )


def _apply_domain_repairs(
    lake: Lake, submitted: DataFrame, domain: Domain, run_time: datetime
) -> DataFrame:
    evaluated = materialize(
        _evaluate_repairs(lake, validate(submitted, domain), domain)
    )
    repaired_table = lake.table(repaired_events_spec(domain))
    repaired_table.replace(
        evaluated.filter("refusal IS NULL").select(
            "*", "record.kafka_key", "record.source_kafka_timestamp"
        )
    )
    load_facts(lake, domain, run_time, repaired_table.read())

    measure_aliases = {
        "quantity_delta": "stock_change",
        "line_revenue": "revenue_change",
    }
    facts = read_facts(lake, domain).withColumnsRenamed(measure_aliases)
    measures = [name for name in measure_aliases.values() if name in facts.columns]
    loaded_facts = facts.selectExpr("event_id", "true AS loaded", *measures)
    enriched = lookup(
        evaluated, loaded_facts, ["event_id"], condition="refusal IS NULL"
    )
    return enriched.withColumn("repair", F.struct(*domain.event_columns)).selectExpr(
        *submitted.columns,
        "event_id",
        "coalesce(refusal, IF(loaded, 'loaded', 'silver_only')) AS outcome",
        f"IF(refusal IS NULL, {domain.changed_fields('record', 'repair')}, NULL) AS changed_fields",
        "record.raw_event AS old_text",
        *measures,
    )


def _evaluate_repairs(lake: Lake, repairs: DataFrame, domain: Domain) -> DataFrame:
    """Add each validated repair's target ``record`` and its first rejection reason (``refusal``), if any."""
    silver = read_silver(lake, domain, with_repairs=False)
    quarantined = read_quarantine(lake, domain).select(*silver.columns)
    existing = union_all([silver.withColumn("is_silver", F.lit(True)), quarantined])
    latest_repairs = summarize(
        repairs, KAFKA_POSITION_COLUMNS, latest=f"max({_REPAIR_SORT_KEY})"
    )
    targets = first_per_key(
        existing.join(latest_repairs, list(KAFKA_POSITION_COLUMNS)),
        KAFKA_POSITION_COLUMNS,
        [F.desc("is_silver")],
    )
    with_targets = lookup(
        repairs,
        targets.select(*KAFKA_POSITION_COLUMNS, F.struct("*").alias("record")),
        KAFKA_POSITION_COLUMNS,
    )
    rejection_sql = f"""CASE WHEN record IS NULL THEN 'unknown_record'
                       WHEN record.is_silver THEN 'not_quarantined'
                       WHEN {_REPAIR_SORT_KEY} < record.latest THEN 'superseded'
                       WHEN NOT {IS_VALID} THEN 'still_invalid'
                       WHEN record.event_id <> event_id THEN 'id_changed' END"""
    evaluated = materialize(with_targets.withColumn("refusal", F.expr(rejection_sql)))

    latest_per_event = summarize(
        evaluated.filter("refusal IS NULL"),
        ["event_id"],
        winner=f"max({_REPAIR_SORT_KEY}).repair_id",
    )
    accepted = latest_per_event.join(silver.select("event_id"), "event_id", "left_anti")
    rejection_reason = F.expr(
        "coalesce(refusal, IF(winner <=> repair_id, NULL, 'duplicate'))"
    )
    return (
        lookup(evaluated, accepted, ["event_id"])
        .withColumn("refusal", rejection_reason)
        .drop("winner")
    )
