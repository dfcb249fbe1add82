"""SCD Type 2 product, supplier and warehouse dimensions, plus the customer type dimension."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.times import utc_day
from rxlake.operators.frames import observe_counts, summarize, union_all
from rxlake.operators.history import merge_snapshots, with_surrogate_keys
from rxlake.session import run_concurrently
from rxlake.sources.master import get_entity_extracts
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimension:
    """A master data entity and the tracked attributes whose changes create a new version."""

    entity: str
    tracked: tuple[str, ...]

    @property
    def id_column(self) -> str:
        """The business key column, shared by all versions of a record."""
        return f"{self.entity}_id"

    @property
    def key_column(self) -> str:
        """The surrogate key column, unique to each version."""
        return f"{self.entity}_sk"

    @property
    def table(self) -> TableSpec:
        """The table spec for this dimension."""
        string_fields = ", ".join(
            f"{name} string" for name in (self.id_column, *self.tracked)
        )
        schema = f"{self.key_column} bigint, {string_fields}, valid_from timestamp, valid_to timestamp, is_current boolean"
        return TableSpec(f"dimensions/{self.entity}", (self.key_column,), schema)


PRODUCT = Dimension(
    "product", ("supplier_id", "brand_name", "generic_name", "form_factor", "hsn_code")
)
SUPPLIER = Dimension("supplier", ("supplier_name", "gstin"))
WAREHOUSE = Dimension("warehouse", ("warehouse_name", "temperature_range"))
DIMENSIONS = (PRODUCT, SUPPLIER, WAREHOUSE)

CUSTOMER_TYPES = TableSpec(
    "dimensions/customer_type",
    ("customer_id",),
    """customer_sk bigint, customer_id string, full_name string, customer_type string,
       created_at timestamp, updated_at timestamp""",
)


def read_current_versions(lake: Lake, dimension: Dimension) -> DataFrame:
    """Return the current version for each business key in a dimension."""
    return (
        lake.table(dimension.table)
        .read()
        .filter("is_current")
        .drop("valid_to", "is_current")
    )


def publish_current_view(lake: Lake, dimension: Dimension) -> DataFrame:
    """Register a dimension's current versions as the temp view ``current_<entity>s`` and return them."""
    current = read_current_versions(lake, dimension)
    current.createOrReplaceTempView(f"current_{dimension.entity}s")
    return current


def find_conflicting_extract_dates(
    versions: DataFrame, dimension: Dimension, snapshots: DataFrame
) -> list[date]:
    """Return the snapshot dates whose IDs or tracked values differ from the versions valid on that date.

    Both sides are reduced to a checksum per date, so each is scanned once and no join is needed.
    """
    row_hash = F.xxhash64(
        dimension.id_column,
        *(F.coalesce(name, F.lit("")) for name in dimension.tracked),
    )
    boundary_dates = F.explode(
        F.array(utc_day("valid_from"), utc_day("valid_to"))
    ).alias("snapshot_date")
    hash_dfs = [
        versions.select(boundary_dates, row_hash.alias("change")),
        snapshots.select("snapshot_date", row_hash.alias("given")),
    ]
    checksums = summarize(
        union_all(hash_dfs),
        ["snapshot_date"],
        change="bit_xor(change)",
        given="bit_xor(given)",
    )
    stored_checksum = F.bit_xor("change").over(
        Window.orderBy(F.asc_nulls_last("snapshot_date"))
    )
    mismatches = checksums.withColumn("stored", stored_checksum).filter(
        "given <> coalesce(stored, 0)"
    )
    return sorted(row.snapshot_date for row in mismatches.collect())


def refresh_dimension(lake: Lake, dimension: Dimension, extracts: DataFrame) -> int:
    """Merge every extract newer than the stored dimension's last change, oldest first.

    A backlog is processed in one pass and one write, with the same result as merging the extracts
    one at a time. Versions are never deleted. Returns the affected row count: versions opened
    plus versions closed, so a changed ID counts twice and a repeated refresh returns 0.
    Logs a warning for older extracts that conflict with the stored history.
    """
    table = lake.table(dimension.table)
    stored = table.read()
    max_key, last_change = None, None
    if table.exists():
        change_date = utc_day(F.greatest("valid_from", "valid_to"))
        max_key, last_change = stored.agg(
            F.max(dimension.key_column), F.max(change_date)
        ).first()

    pending = get_entity_extracts(extracts, dimension.entity).withColumnRenamed(
        "extract_date", "snapshot_date"
    )
    if last_change:
        if conflicts := find_conflicting_extract_dates(
            stored, dimension, pending.filter(F.col("snapshot_date") <= last_change)
        ):
            formatted_dates = ", ".join(map(str, conflicts))
            log.warning(
                "%s extracts of %s came late or were corrected, and are not merged",
                dimension.entity,
                formatted_dates,
            )
        pending = pending.filter(F.col("snapshot_date") > last_change)
    dates = [
        row.snapshot_date
        for row in pending.select("snapshot_date").distinct().collect()
    ]
    if not dates:
        return 0

    merged = merge_snapshots(
        stored.filter("is_current"),
        pending,
        dimension.id_column,
        dimension.tracked,
        dates,
    )
    keyed = with_surrogate_keys(
        merged, dimension.key_column, [dimension.id_column, "valid_from"], max_key or 0
    )
    keyed, counts = observe_counts(
        keyed,
        affected=f"count_if({dimension.key_column} > {max_key or 0}) + count(valid_to)",
    )
    table.replace(keyed.unionByName(stored.filter("NOT is_current")))
    affected_count = counts.get["affected"]
    log.info(
        "%s dimension: %d rows affected by %d extracts",
        dimension.entity,
        affected_count,
        len(dates),
    )
    return affected_count


def refresh_dimensions(lake: Lake, extracts: DataFrame) -> int:
    """Refresh the three SCD Type 2 dimensions concurrently and return the total affected row count."""
    jobs = (
        partial(refresh_dimension, lake, dimension, extracts)
        for dimension in DIMENSIONS
    )
    return sum(run_concurrently(lake.spark, *jobs))


def build_refresh_report(lake: Lake, extracts: DataFrame) -> DataFrame:
    """Count the new, changed, removed and unchanged IDs per merged extract, derived from the stored versions."""
    boundaries = union_all(
        lake.table(dimension.table)
        .read()
        .selectExpr(
            f"'{dimension.entity}' AS entity",
            f"{dimension.id_column} AS entity_id",
            "stack(2, valid_from, 1, valid_to, -1) AS (moment, effect)",
        )
        for dimension in DIMENSIONS
    ).filter("moment IS NOT NULL")
    per_id = summarize(
        boundaries,
        ["entity", "entity_id", utc_day("moment").alias("extract_date")],
        effect="sum(effect)",
    )
    refreshes = extracts.filter(
        F.col("entity").isin([d.entity for d in DIMENSIONS])
    ).select("entity", "extract_date")
    per_refresh = summarize(
        union_all([per_id, refreshes]),
        ["entity", "extract_date"],
        new_ids="count_if(effect = 1)",
        changed_ids="count_if(effect = 0)",
        removed_ids="count_if(effect = -1)",
    )
    active_count_expr = (
        "sum(new_ids - removed_ids) OVER (PARTITION BY entity ORDER BY extract_date)"
    )
    return per_refresh.selectExpr(
        "*",
        f"{active_count_expr} - new_ids - changed_ids AS unchanged_ids",
        "new_ids + removed_ids + 2 * changed_ids AS affected_rows",
    )


def upsert_customer_types(lake: Lake, sales: DataFrame, run_time: Column) -> None:
    """Insert new customer types found in ``sales`` and refresh ``updated_at`` for those seen again.

    ``run_time`` is the timestamp of the run that stages each sale: a literal for a single run, or
    an expression to apply multiple runs at once.
    """
    table = lake.table(CUSTOMER_TYPES)
    stored = table.read()
    max_key = stored.agg(F.max("customer_sk")).first()[0] if table.exists() else None
    updates = sales.filter("customer_type IS NOT NULL").select(
        "customer_type", run_time.alias("updated_at")
    )
    merged = summarize(
        union_all([stored, updates]),
        ["customer_type"],
        customer_sk="max(customer_sk)",
        created_at="coalesce(max(created_at), min(updated_at))",
        updated_at="max(updated_at)",
    )
    keyed = with_surrogate_keys(merged, "customer_sk", ["customer_type"], max_key or 0)
    table.upsert(
        keyed.selectExpr(
            "*", "customer_type AS customer_id", "customer_type AS full_name"
        )
    )
