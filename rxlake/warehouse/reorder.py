"""Create draft purchase orders for stock that has fallen below its reorder point."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PRODUCT_WAREHOUSE_KEY
from rxlake.functions.times import utc_day
from rxlake.operators.frames import observe_counts, first_per_key, summarize
from rxlake.operators.joins import lookup
from rxlake.sources.schemas import SCHEMAS
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec, VersionedTable
from rxlake.warehouse.balance import LOT_BALANCES

log = logging.getLogger(__name__)

DRAFTED_ORDERS = TableSpec("orders/drafted", ("po_id",), SCHEMAS["pending_orders"])

IS_OPEN_ORDER = "status NOT IN ('CANCELLED', 'RECEIVED')"


def active_policies(policies: DataFrame) -> DataFrame:
    """Return the active policy with the highest policy_id for each product and warehouse."""
    return first_per_key(
        policies.filter("active"), PRODUCT_WAREHOUSE_KEY, [F.desc("policy_id")]
    )


def build_reorder_drafts(
    lots: DataFrame,
    policies: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Build a draft order for each product and warehouse with a lot below the reorder point and no open order.

    The po_id is a hash of the product, warehouse and UTC date, so each pair gets at most one draft
    per day, even if that draft is cancelled.
    """
    min_balances = summarize(
        lots, PRODUCT_WAREHOUSE_KEY, lowest_balance="min(current_quantity)"
    )
    open_order_keys = (
        orders.filter(IS_OPEN_ORDER).select(*PRODUCT_WAREHOUSE_KEY).distinct()
    )
    low_stock = (
        active_policies(policies)
        .join(min_balances, list(PRODUCT_WAREHOUSE_KEY))
        .filter("lowest_balance < reorder_point")
    )
    low_stock = low_stock.join(
        open_order_keys, list(PRODUCT_WAREHOUSE_KEY), "left_anti"
    )
    drafts = lookup(
        low_stock, products.select("product_id", "supplier_id"), ["product_id"]
    ).selectExpr(
        f"sha2(concat_ws('|', product_id, warehouse_id, '{run_time.astimezone(UTC).date()}'), 256) AS po_id",
        *PRODUCT_WAREHOUSE_KEY,
        "coalesce(preferred_supplier_id, supplier_id, 'UNKNOWN') AS supplier_id",
        "reorder_quantity AS ordered_quantity",
        "'AUTO_REORDER' AS trigger_reason",
        "'DRAFT' AS status",
    )
    return drafts.withColumn("created_at", F.lit(run_time)).join(
        orders.select("po_id"), "po_id", "left_anti"
    )


def drafted_orders(lake: Lake, earlier_orders: DataFrame) -> VersionedTable:
    """Return the drafted orders table, initializing it from ``earlier_orders`` if it does not exist."""
    table = lake.table(DRAFTED_ORDERS)
    if not table.exists():
        table.replace(earlier_orders)
    return table


def run_reorder_check(
    lake: Lake,
    policies: DataFrame,
    products: DataFrame,
    earlier_orders: DataFrame,
    run_time: datetime,
) -> int:
    """Build drafts from the stored lot balances, add them to the drafted orders table and return their count."""
    orders_table = drafted_orders(lake, earlier_orders)
    drafts = build_reorder_drafts(
        lake.table(LOT_BALANCES).read(),
        policies,
        products,
        orders_table.read(),
        run_time,
    )
    drafts, observation = observe_counts(drafts, drafted="count(*)")
    orders_table.upsert(drafts)
    draft_count = observation.get["drafted"]
    log.info("reorder check at %s: %d drafts", run_time, draft_count)
    return draft_count


def read_drafts_for_day(
    lake: Lake, earlier_orders: DataFrame, run_time: datetime
) -> DataFrame:
    """Read the orders created by reorder checks on the UTC date of ``run_time``."""
    is_run_date = utc_day("created_at") == run_time.astimezone(UTC).date()
    earlier_order_ids = earlier_orders.filter(is_run_date).select("po_id")
    return (
        lake.table(DRAFTED_ORDERS)
        .read()
        .filter(is_run_date)
        .join(earlier_order_ids, "po_id", "left_anti")
    )
