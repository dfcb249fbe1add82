"""Entry points that run the event jobs against a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxlake.events import layers, silver
from rxlake.events.domains import DOMAINS, INVENTORY, PROCUREMENT, SALES, Domain
from rxlake.events.producer_contract import find_contract_violations
from rxlake.events.references import unknown_references
from rxlake.inputs import InputTables
from rxlake.operators.frames import union_all
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake


def _load_silver(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    lake = Lake.scratch(spark)
    layers.import_bronze(lake, domain, InputTables(spark, data_dir).records)
    layers.build_silver(lake, domain)
    return layers.read_silver(lake, domain)


def _load_quarantine(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    lake = Lake.scratch(spark)
    layers.build_silver(lake, domain, InputTables(spark, data_dir).records)
    return layers.read_quarantine(lake, domain).selectExpr(
        "source_partition",
        "source_offset",
        "int(dedupe_rank) AS dedupe_rank",
        "event_id",
        "event_type",
        "array_join(quarantine_reasons, ',') AS quarantine_reasons",
        "raw_event",
    )


def inventory_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, validated and deduplicated stock movements written by the silver job."""
    return _load_silver(spark, data_dir, INVENTORY)


def procurement_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, validated and deduplicated purchase order events written by the silver job."""
    return _load_silver(spark, data_dir, PROCUREMENT)


def sales_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, validated and deduplicated sales and cancellations written by the silver job."""
    return _load_silver(spark, data_dir, SALES)


def inventory_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory records rejected by the silver job, with all their quarantine reasons."""
    return _load_quarantine(spark, data_dir, INVENTORY)


def procurement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the procurement records rejected by the silver job, with all their quarantine reasons."""
    return _load_quarantine(spark, data_dir, PROCUREMENT)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales records rejected by the silver job, with all their quarantine reasons."""
    return _load_quarantine(spark, data_dir, SALES)


def orphan_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return otherwise valid events that are quarantined when the silver job enforces referential integrity."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    validator = partial(unknown_references, inputs=inputs)
    run_concurrently(
        spark,
        *(
            partial(layers.build_silver, lake, domain, inputs.records, validator)
            for domain in DOMAINS
        ),
    )
    return union_all(
        layers.read_quarantine(lake, domain)
        .filter("startswith(quarantine_reasons[0], 'unknown_')")
        .selectExpr(
            f"'{domain.name}' AS domain",
            "event_id",
            "event_type",
            "array_join(quarantine_reasons, ',') AS quarantine_reasons",
            "source_partition",
            "source_offset",
            "raw_event",
        )
        for domain in DOMAINS
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by domain, event type and reason."""
    return silver.summarize_quarantine(InputTables(spark, data_dir).records)


def inventory_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw inventory records that violate the producer contract."""
    return find_contract_violations(InputTables(spark, data_dir).records, INVENTORY)


def procurement_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw procurement records that violate the producer contract."""
    return find_contract_violations(InputTables(spark, data_dir).records, PROCUREMENT)


def sales_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales records that violate the producer contract."""
    return find_contract_violations(InputTables(spark, data_dir).records, SALES)
