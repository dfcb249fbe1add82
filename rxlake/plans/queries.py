"""Entry points that run multi-layer jobs against a data directory."""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxlake import period
from rxlake.events.domains import (
    DOMAINS,
    INVENTORY,
    LOT_KEY,
    PROCUREMENT,
    SALES,
    Domain,
)
from rxlake.events.layers import build_silver, read_silver
from rxlake.inputs import InputTables
from rxlake.plans import operator_stock, publish, repairs
from rxlake.plans.gold import build_gold
from rxlake.plans.inventory_flow import run_inventory_flow
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.warehouse import drift
from rxlake.warehouse.dimensions import PRODUCT, refresh_dimensions
from rxlake.warehouse.facts import FACT_LAYOUTS, load_facts, read_facts
from rxlake.warehouse.staging import stage


def _build_and_read_facts(
    spark: SparkSession, data_dir: str, domain: Domain, *fields: str
) -> DataFrame:
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    build_silver(lake, domain, inputs.records)
    build_gold(lake, domain, inputs.extracts, period.PERIOD_END)
    layout = FACT_LAYOUTS[domain.name]
    return read_facts(lake, domain).selectExpr(
        "event_id",
        "event_type",
        "event_time",
        "event_date",
        "event_month",
        "producer",
        *fields,
        *(
            f"{dimension.key_column} IS NOT NULL AS {dimension.entity}_known"
            for dimension in layout.optional
        ),
        *(dimension.key_column for dimension in layout.dimensions),
    )


def inventory_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return the inventory facts, excluding movements with an unknown product or warehouse."""
    return _build_and_read_facts(spark, data_dir, INVENTORY, *INVENTORY.payload)


def procurement_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return the procurement facts."""
    return _build_and_read_facts(spark, data_dir, PROCUREMENT, *PROCUREMENT.payload)


def sales_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and return the sales facts, including line revenue."""
    fields = list(SALES.payload)
    fields.insert(fields.index("unit_price") + 1, "line_revenue")
    return _build_and_read_facts(spark, data_dir, SALES, *fields)


def inventory_incremental_load(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = period.MID_PERIOD,
    last_run: datetime = period.PERIOD_END,
) -> DataFrame:
    """Return the inventory facts after an initial load as of ``first_run`` and a second load over all data.

    Each fact includes the run that inserted it and the product version it references.
    """
    lake = Lake.scratch(spark)
    for run_time, known_at in ((first_run, first_run), (last_run, None)):
        inputs = InputTables(spark, data_dir, known_at=known_at)
        run_concurrently(
            spark,
            partial(refresh_dimensions, lake, inputs.extracts),
            partial(stage, lake, INVENTORY, inputs.silver(INVENTORY)),
        )
        load_facts(lake, INVENTORY, run_time)
    product_versions = (
        lake.table(PRODUCT.table)
        .read()
        .selectExpr("product_sk", "valid_from AS product_valid_from")
    )
    facts = read_facts(lake, INVENTORY).join(product_versions, "product_sk")
    return facts.select(
        "event_id",
        "event_type",
        "event_time",
        "producer",
        *LOT_KEY,
        "quantity_delta",
        "inserted_at",
        "product_valid_from",
    )


def inventory_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LAST_REORDER_RUN
) -> DataFrame:
    """Run the inventory pipeline on an empty lake and return the row count of each step."""
    inputs = InputTables(spark, data_dir)
    return run_inventory_flow(
        Lake.scratch(spark), inputs.stream_records(), inputs, run_time
    )


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    run_time: datetime = period.PERIOD_END,
) -> DataFrame:
    """Build and publish the warehouse, then return each report view's row count as read from a new session."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    database = database or f"rxlake_{uuid.uuid4().hex}"
    publish.build_warehouse(lake, inputs, run_time)
    publish.publish_warehouse(lake, inputs, database, run_time)
    new_session = spark.newSession()
    row_counts = run_concurrently(
        new_session,
        *(new_session.table(f"{database}.{name}").count for name in publish.REPORTS),
    )
    values_sql = ", ".join(
        f"('{name}', {count}L)" for name, count in zip(publish.REPORTS, row_counts)
    )
    return spark.sql(f"VALUES {values_sql} AS views(view_name, row_count)")


def quarantine_repair(
    spark: SparkSession, data_dir: str, run_time: datetime = period.PERIOD_END
) -> DataFrame:
    """Apply staff repairs of quarantined records to a fully loaded warehouse and return each outcome and its impact."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    refresh_task = partial(refresh_dimensions, lake, inputs.extracts)
    run_concurrently(
        spark,
        refresh_task,
        *(partial(build_silver, lake, domain, inputs.records) for domain in DOMAINS),
    )
    run_concurrently(
        spark,
        *(
            partial(load_facts, lake, domain, run_time, read_silver(lake, domain))
            for domain in DOMAINS
        ),
    )
    repairs.apply_repairs(lake, inputs["record_repairs"], run_time)
    outcomes = lake.table(repairs.REPAIR_OUTCOMES).read()
    return outcomes.select(
        "repair_id",
        "event_id",
        "outcome",
        "changed_fields",
        "stock_change",
        "revenue_change",
    )


def fact_drift(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = period.MID_PERIOD,
    last_run: datetime = period.PERIOD_END,
) -> DataFrame:
    """Load data as of ``first_run``, then all data, and return the facts that conflict with later event versions."""
    lake = Lake.scratch(spark)
    for run_time, known_at in ((first_run, first_run), (last_run, None)):
        inputs = InputTables(spark, data_dir, known_at=known_at)
        refresh_dimensions(lake, inputs.extracts)
        run_concurrently(
            spark,
            *(
                partial(load_facts, lake, domain, run_time, inputs.silver(domain))
                for domain in DOMAINS
            ),
        )
    return drift.detect_fact_drift(lake, InputTables(spark, data_dir).records)


def operator_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load operator events and reconcile each lot's warehouse balance against its stock on hand."""
    lake = Lake.scratch(spark)
    operator_stock.load_operator_events(
        lake, InputTables(spark, data_dir), period.PERIOD_END
    )
    return operator_stock.reconcile_operator_stock(lake)
