"""Entry points that run the dimension, staging, balance and reorder jobs on a data directory."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake import period
from rxlake.events.domains import DOMAINS, LOT_KEY, PRODUCT_WAREHOUSE_KEY, SALES, Domain
from rxlake.events.layers import build_silver
from rxlake.functions.times import utc_midnight, utc_month
from rxlake.inputs import InputTables
from rxlake.operators.frames import union_all
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.warehouse import balance, dimensions, facts, quality, reorder, staging
from rxlake.warehouse.dimensions import PRODUCT, SUPPLIER, WAREHOUSE, Dimension


def _build_dimension_history(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    lake = Lake.scratch(spark)
    dimensions.refresh_dimension(lake, dimension, InputTables(spark, data_dir).extracts)
    return lake.table(dimension.table).read()


def product_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full product dimension history after merging all extracts."""
    return _build_dimension_history(spark, data_dir, PRODUCT)


def supplier_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full supplier dimension history after merging all extracts."""
    return _build_dimension_history(spark, data_dir, SUPPLIER)


def warehouse_dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full warehouse dimension history after merging all extracts."""
    return _build_dimension_history(spark, data_dir, WAREHOUSE)


def dimension_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dimensions and return the number of ids added, changed and removed per extract."""
    lake = Lake.scratch(spark)
    extracts = InputTables(spark, data_dir).extracts
    dimensions.refresh_dimensions(lake, extracts)
    return dimensions.build_refresh_report(lake, extracts)


def current_dimensions(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Return the union of current products, suppliers and warehouses, sorted by entity and name if ``ordered``.

    Each dimension's current rows are also published as a view.
    """
    lake = Lake.scratch(spark)
    dimensions.refresh_dimensions(lake, InputTables(spark, data_dir).extracts)
    display_columns = {
        PRODUCT: ("brand_name", "generic_name"),
        SUPPLIER: ("supplier_name", "gstin"),
        WAREHOUSE: ("warehouse_name", "temperature_range"),
    }
    entities = union_all(
        dimensions.publish_current_view(lake, dimension).selectExpr(
            f"'{dimension.entity}' AS entity",
            f"{dimension.id_column} AS entity_id",
            f"{name_column} AS display_name",
            f"{detail_column} AS detail",
            "valid_from",
        )
        for dimension, (name_column, detail_column) in display_columns.items()
    )
    return (
        entities.orderBy("entity", F.asc_nulls_last("display_name"))
        if ordered
        else entities
    )


def customer_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer type dimension as built by monthly runs that each stage the previous month."""
    lake = Lake.scratch(spark)
    month_end = utc_midnight(F.add_months(utc_month("event_time"), 1))
    dimensions.upsert_customer_types(
        lake, InputTables(spark, data_dir).silver(SALES), month_end
    )
    return lake.table(dimensions.CUSTOMER_TYPES).read()


def staging_reload(
    spark: SparkSession, data_dir: str, first_load: datetime = period.MID_PERIOD
) -> DataFrame:
    """Return the staged events after a full reload overwrites an initial load as of ``first_load``."""
    lake = Lake.scratch(spark)

    def load_and_reload(domain: Domain) -> DataFrame:
        for as_of in (first_load, None):
            build_silver(
                lake, domain, InputTables(spark, data_dir, known_at=as_of).records
            )
            staging.stage(lake, domain)
        envelope_columns = [
            name for name in domain.event_columns if name not in domain.payload
        ]
        staged_events = staging.read_staging(lake, domain)
        return staged_events.selectExpr(
            f"'{domain.name}' AS domain",
            *envelope_columns,
            "source_partition",
            "source_offset",
        )

    return union_all(
        run_concurrently(
            spark, *(partial(load_and_reload, domain) for domain in DOMAINS)
        )
    )


def _build_lake_with_all_facts(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    run_concurrently(
        spark,
        partial(dimensions.refresh_dimensions, lake, inputs.extracts),
        *(
            partial(staging.stage, lake, domain, inputs.silver(domain))
            for domain in DOMAINS
        ),
    )
    run_concurrently(
        spark,
        *(
            partial(facts.load_facts, lake, domain, period.PERIOD_END)
            for domain in DOMAINS
        ),
    )
    return lake


def fact_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly partitions of the three fact tables after a full load, including empty months."""
    return facts.summarize_month_partitions(_build_lake_with_all_facts(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each domain's quality gate result after a full load. If ``strict``, any failure raises QualityError."""
    return quality.evaluate_quality_gate(
        _build_lake_with_all_facts(spark, data_dir), strict=strict
    )


def inventory_balance_refresh(
    spark: SparkSession, data_dir: str, first_refresh: datetime = period.MID_PERIOD
) -> DataFrame:
    """Return the lot balances after a refresh as of ``first_refresh`` followed by a full refresh."""
    lake = Lake.scratch(spark)
    table = lake.table(balance.LOT_BALANCES)
    balance.refresh_balances(
        lake, InputTables(spark, data_dir, known_at=first_refresh).lots
    )
    initial_lots = table.read().selectExpr(*LOT_KEY, "true AS was_stored")
    balance.refresh_balances(lake, InputTables(spark, data_dir).lots)
    return (
        table.read()
        .join(initial_lots, list(LOT_KEY), "left")
        .fillna({"was_stored": False})
    )


def reorder_check(
    spark: SparkSession, data_dir: str, run_time: datetime = period.LAST_REORDER_RUN
) -> DataFrame:
    """Run a reorder check at ``run_time`` and return the draft purchase orders it creates."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    earlier_orders = inputs["pending_orders"]
    run_concurrently(
        spark,
        partial(balance.refresh_balances, lake, inputs.lots),
        partial(reorder.drafted_orders, lake, earlier_orders),
    )
    reorder.run_reorder_check(
        lake, inputs["reorder_policies"], inputs.products, earlier_orders, run_time
    )
    return reorder.read_drafts_for_day(lake, earlier_orders, run_time).select(
        "po_id",
        *PRODUCT_WAREHOUSE_KEY,
        "supplier_id",
        "ordered_quantity",
        "trigger_reason",
        "status",
        "created_at",
    )
