"""Per-layer activity metrics, the input to all monitoring.

Activity is a DataFrame of domain, layer, stamped_at and row_count, where each row gives a count of
layer rows and their latest timestamp. Bronze, silver and quarantine use arrival time, and
downstream layers use event time. Activity is either read from the lake's stored tables or
derived from the Kafka log, matching the result of a full load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.events import layers
from rxlake.events.domains import (
    DOMAINS,
    INVENTORY,
    LOT_KEY,
    PRODUCT_WAREHOUSE_KEY,
    PROCUREMENT,
    SALES,
    Domain,
)
from rxlake.events.silver import (
    ARRIVAL_ORDER_COLUMNS,
    IS_VALID,
    latest_first_order,
    build_silver_events,
    validate,
)
from rxlake.operators.frames import summarize, union_all
from rxlake.reports.common import with_lookup_columns
from rxlake.storage.lake import Lake
from rxlake.warehouse.balance import compute_detailed_balances, filter_known_stock
from rxlake.warehouse.dimensions import PRODUCT, WAREHOUSE, read_current_versions
from rxlake.warehouse.facts import read_facts
from rxlake.warehouse.staging import read_staging

_ARRIVAL_TIME_COLUMN = "source_kafka_timestamp"


def read_layer_activity(lake: Lake) -> DataFrame:
    """Read row-level activity for every layer of the lake."""
    products = read_current_versions(lake, PRODUCT)
    warehouses = read_current_versions(lake, WAREHOUSE)
    stock = filter_known_stock(
        compute_detailed_balances(read_facts(lake, INVENTORY)), products, warehouses
    )
    tables = [
        (
            INVENTORY,
            "snapshot",
            stock.filter("current_quantity <> 0"),
            "last_event_time",
        )
    ]
    for domain in DOMAINS:
        tables += [
            (domain, "bronze", layers.read_bronze(lake, domain), _ARRIVAL_TIME_COLUMN),
            (domain, "silver", layers.read_silver(lake, domain), _ARRIVAL_TIME_COLUMN),
            (
                domain,
                "quarantine",
                layers.read_quarantine(lake, domain),
                _ARRIVAL_TIME_COLUMN,
            ),
            (domain, "staging", read_staging(lake, domain), "event_time"),
            (domain, "fact", read_facts(lake, domain), "event_time"),
        ]
    return union_all(
        df.selectExpr(
            f"'{domain.name}' AS domain",
            f"'{layer}' AS layer",
            f"{time_column} AS stamped_at",
            "1L AS row_count",
        )
        for domain, layer, df, time_column in tables
    )


def compute_ingestion_activity(records: DataFrame) -> DataFrame:
    """Derive row-level bronze and silver activity from Kafka records."""
    events = union_all(_get_silver_timestamps(records, domain) for domain in DOMAINS)
    silver = events.selectExpr(
        "domain",
        "'silver' AS layer",
        f"{_ARRIVAL_TIME_COLUMN} AS stamped_at",
        "1L AS row_count",
    )
    return compute_bronze_activity(records).unionByName(silver)


def compute_pipeline_activity(
    records: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Derive row-level bronze, silver, staging and fact activity from Kafka records."""
    movements = _with_loadable_flag(
        _get_silver_timestamps(records, INVENTORY), products, warehouses
    )
    other_events = (
        _get_silver_timestamps(records, domain).withColumn("loadable", F.lit(True))
        for domain in (PROCUREMENT, SALES)
    )
    events = union_all([movements, *other_events])
    downstream_activity = _spread(
        events,
        silver=("1L", _ARRIVAL_TIME_COLUMN),
        staging=("1L", "event_time"),
        fact=("IF(loadable, 1L, NULL)", "event_time"),
    )
    return compute_bronze_activity(records).unionByName(downstream_activity)


def compute_activity_totals(
    records: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Derive pre-aggregated activity for all layers, parsing the Kafka records once. Suitable for totals only.

    Rows are grouped at the stock snapshot's grain, so the snapshot can be counted in the same pass.
    The quarantine count is bronze minus silver. The latest quarantined row is always one of the two latest
    records of some event, so each task emits at most two per event, regardless of the number of duplicates.
    """
    snapshot_keys = (*LOT_KEY, "supplier_id", "expiry_date")
    validated = union_all(
        validate(records, domain).withColumn("domain", F.lit(domain.name))
        for domain in DOMAINS
    )
    row_number = (
        F.row_number()
        .over(Window.partitionBy("domain", "event_id").orderBy(*latest_first_order()))
        .alias("place")
    )
    ranked = validated.select(
        "domain",
        "violations",
        "event_time",
        "quantity_delta",
        *ARRIVAL_ORDER_COLUMNS,
        *snapshot_keys,
        row_number,
    )
    aggregated = summarize(
        ranked.filter("place <= 2"),
        ["domain", F.expr(f"place = 1 AND {IS_VALID} AS passed"), *snapshot_keys],
        records="count(*)",
        arrived=f"max({_ARRIVAL_TIME_COLUMN})",
        happened="max(event_time)",
        balance="sum(quantity_delta)",
    )
    downstream_activity = _spread(
        _with_loadable_flag(aggregated, products, warehouses),
        silver=("IF(passed, records, NULL)", "arrived"),
        quarantine=("IF(passed, -records, 0)", "IF(passed, NULL, arrived)"),
        staging=("IF(passed, records, NULL)", "happened"),
        fact=("IF(passed AND loadable, records, NULL)", "happened"),
        snapshot=("IF(passed AND loadable AND balance <> 0, 1L, NULL)", "happened"),
    )
    raw_activity = _spread(
        compute_bronze_activity(records),
        bronze=("1L", "stamped_at"),
        quarantine=("1L", "timestamp(NULL)"),
    )
    return downstream_activity.unionByName(raw_activity.filter("domain IS NOT NULL"))


def compute_bronze_activity(records: DataFrame) -> DataFrame:
    topic_cases = " ".join(
        f"WHEN '{domain.topic}' THEN '{domain.name}'" for domain in DOMAINS
    )
    return records.selectExpr(
        f"CASE source_topic {topic_cases} END AS domain",
        "'bronze' AS layer",
        f"{_ARRIVAL_TIME_COLUMN} AS stamped_at",
        "1L AS row_count",
    )


def _get_silver_timestamps(records: DataFrame, domain: Domain) -> DataFrame:
    return build_silver_events(records, domain).selectExpr(
        f"'{domain.name}' AS domain",
        _ARRIVAL_TIME_COLUMN,
        "event_time",
        *PRODUCT_WAREHOUSE_KEY,
    )


def _with_loadable_flag(
    events: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    enriched = with_lookup_columns(
        events, products, "product_id", "true AS known_product"
    )
    enriched = with_lookup_columns(
        enriched, warehouses, "warehouse_id", "true AS known_warehouse"
    )
    return enriched.selectExpr(
        "*",
        f"domain <> '{INVENTORY.name}' OR (known_product AND known_warehouse) AS loadable",
    )


def _spread(df: DataFrame, **layer_exprs: tuple[str, str]) -> DataFrame:
    """Unpivot each row into one activity row per layer from (count, timestamp) SQL expressions, dropping null counts."""
    stack_args = ", ".join(
        f"'{layer}', {time_expr}, {count_expr}"
        for layer, (count_expr, time_expr) in layer_exprs.items()
    )
    unpivoted = df.selectExpr(
        "domain",
        f"stack({len(layer_exprs)}, {stack_args}) AS (layer, stamped_at, row_count)",
    )
    return unpivoted.filter("row_count IS NOT NULL")
