"""Procurement reports: purchase order lifecycle and supplier delivery performance."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PO_APPROVED, PO_CANCELLED, PO_CREATED, PO_RECEIVED
from rxlake.functions.numbers import rounded_ratio
from rxlake.functions.times import days_between
from rxlake.operators.frames import summarize
from rxlake.reports.common import with_lookup_columns


def _latest_event_sql(event_type: str, *fields: str) -> str:
    return f"max(struct(event_time, event_id, {', '.join(fields)})) FILTER (WHERE event_type = '{event_type}')"


def compute_order_milestones(events: DataFrame) -> DataFrame:
    """Build one row per created order from its procurement events in a single aggregation.

    The latest event of each type is used, except that received quantities are summed across all receipts.
    Status precedence is cancelled, then received, then approved, regardless of event time.
    """
    orders = summarize(
        events,
        ["po_id"],
        created=_latest_event_sql(
            PO_CREATED,
            "product_id",
            "supplier_id",
            "ordered_quantity",
            "trigger_reason",
        ),
        approved=_latest_event_sql(PO_APPROVED, "approved_by"),
        received=_latest_event_sql(PO_RECEIVED, "warehouse_id"),
        cancelled=_latest_event_sql(PO_CANCELLED, "reason"),
        received_quantity=f"sum(received_quantity) FILTER (WHERE event_type = '{PO_RECEIVED}')",
    )
    milestones = orders.filter("created IS NOT NULL").selectExpr(
        "po_id",
        "created.product_id",
        "created.supplier_id",
        "created.ordered_quantity",
        "received_quantity",
        "received.warehouse_id",
        "created.trigger_reason",
        "approved.approved_by",
        "created.event_time AS created_at",
        "approved.event_time AS approved_at",
        "received.event_time AS received_at",
        "cancelled.event_time AS cancelled_at",
        "cancelled.reason AS cancellation_reason",
        """CASE WHEN cancelled IS NOT NULL THEN 'CANCELLED'
                WHEN received IS NOT NULL THEN 'RECEIVED'
                WHEN approved IS NOT NULL THEN 'APPROVED'
                ELSE 'PENDING' END AS po_status""",
    )
    return milestones.withColumn(
        "actual_lead_time_days", days_between("created_at", "received_at")
    )


def po_lifecycle(
    orders: DataFrame, products: DataFrame, suppliers: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Enrich order milestones with product, supplier and receiving warehouse names."""
    enriched = with_lookup_columns(
        orders, products, "product_id", "brand_name", "generic_name"
    )
    enriched = with_lookup_columns(enriched, suppliers, "supplier_id", "supplier_name")
    enriched = with_lookup_columns(
        enriched, warehouses, "warehouse_id", "warehouse_name"
    )
    leading_columns = [
        "po_id",
        "product_id",
        "brand_name",
        "generic_name",
        "supplier_id",
        "supplier_name",
    ]
    leading_columns += [
        "ordered_quantity",
        "received_quantity",
        "warehouse_id",
        "warehouse_name",
    ]
    return enriched.select(
        *leading_columns,
        *(column for column in orders.columns if column not in leading_columns),
    )


def summarize_supplier_deliveries(orders: DataFrame) -> DataFrame:
    """Compute order counts by status, fulfillment rate, average lead time and fill rate per supplier."""
    totals = summarize(
        orders,
        ["supplier_id"],
        total_pos="count(*)",
        fulfilled_pos="count_if(po_status = 'RECEIVED')",
        cancelled_pos="count_if(po_status = 'CANCELLED')",
        open_pos="count_if(po_status = 'PENDING')",
        lead_time_total="sum(actual_lead_time_days) FILTER (WHERE po_status = 'RECEIVED')",
        total_units_ordered="sum(ordered_quantity)",
        total_units_received="sum(received_quantity)",
    )
    return totals.select(
        "supplier_id",
        "total_pos",
        "fulfilled_pos",
        "cancelled_pos",
        "open_pos",
        rounded_ratio("100 * fulfilled_pos", "total_pos", 4, 1).alias(
            "fulfillment_rate_pct"
        ),
        rounded_ratio("lead_time_total", "fulfilled_pos", 12, 1).alias(
            "avg_lead_time_days"
        ),
        "total_units_ordered",
        "total_units_received",
        rounded_ratio("100 * total_units_received", "total_units_ordered", 20, 1).alias(
            "fill_rate_pct"
        ),
    )


def supplier_performance(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the name and delivery metrics of each supplier with at least one order."""
    delivery_metrics = summarize_supplier_deliveries(orders)
    enriched = with_lookup_columns(
        delivery_metrics, suppliers, "supplier_id", "supplier_name"
    )
    return enriched.select(
        "supplier_id", "supplier_name", *delivery_metrics.columns[1:]
    )


def po_aging(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    as_of: datetime,
    ordered: bool = False,
) -> DataFrame:
    """Return open (pending or approved) orders with their age in days, oldest first if ``ordered``."""
    open_orders = orders.filter("po_status IN ('PENDING', 'APPROVED')").withColumn(
        "as_of", F.lit(as_of)
    )
    open_orders = with_lookup_columns(open_orders, products, "product_id", "brand_name")
    aging = with_lookup_columns(
        open_orders, suppliers, "supplier_id", "supplier_name"
    ).select(
        "po_id",
        "product_id",
        "brand_name",
        "supplier_id",
        "supplier_name",
        "ordered_quantity",
        "created_at",
        "approved_at",
        days_between("created_at", "as_of").alias("age_days"),
        "po_status",
    )
    return aging.orderBy("created_at") if ordered else aging


def purchase_order_status(
    drafted: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    status: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return draft orders with dimension names, optionally filtered by ``status``, latest first if ``ordered``."""
    orders = drafted if status is None else drafted.filter(F.col("status") == status)
    orders = with_lookup_columns(
        orders, products, "product_id", "brand_name", "generic_name"
    )
    orders = with_lookup_columns(orders, warehouses, "warehouse_id", "warehouse_name")
    orders = with_lookup_columns(orders, suppliers, "supplier_id", "supplier_name")
    return orders.orderBy(F.desc("created_at")) if ordered else orders
