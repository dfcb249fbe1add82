"""What is in stock, what is running out, and whether stock and sales agree."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.events.domains import LOT_KEY, PRODUCT_WAREHOUSE_KEY, STOCK_SOLD
from rxlake.functions.numbers import rounded_ratio
from rxlake.operators.frames import summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.reports.common import with_lookup_columns
from rxlake.reports.sales import filter_created_sales
from rxlake.warehouse.reorder import active_policies

MAX_RECENT_MOVEMENTS = 500
DEMAND_WINDOW_DAYS = 30

# From worst to best; a lot gets the first grade whose condition it meets.
RISK_GRADES = {
    "OUT_OF_STOCK": "current_quantity <= 0",
    "BELOW_THRESHOLD": "current_quantity < reorder_point",
    "APPROACHING_THRESHOLD": "current_quantity < 1.25 * reorder_point",
    "HEALTHY": "true",
}


def inventory_snapshot(
    balances: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    suppliers: DataFrame,
    ordered: bool = False,
) -> DataFrame:
    """The non-zero detailed balances of known products and warehouses, with their master data.

    Supplier details are those of the supplier that the movements name; supplier_id falls back on
    the product's usual supplier. ``ordered`` sorts by brand, warehouse name and batch.
    """
    product_details = ("brand_name", "generic_name", "form_factor", "hsn_code")
    stock = balances.filter("current_quantity <> 0")
    stock = with_lookup_columns(
        stock,
        products,
        "product_id",
        *product_details,
        "supplier_id AS usual_supplier",
        how="inner",
    )
    stock = with_lookup_columns(
        stock,
        warehouses,
        "warehouse_id",
        "warehouse_name",
        "temperature_range",
        how="inner",
    )
    stock = with_lookup_columns(
        stock, suppliers, "supplier_id", "supplier_name", "gstin"
    )
    snapshot = stock.selectExpr(
        "product_id",
        *product_details,
        "supplier_id AS event_supplier_id",
        "coalesce(supplier_id, usual_supplier) AS supplier_id",
        "supplier_name",
        "gstin",
        "warehouse_id",
        "warehouse_name",
        "temperature_range",
        "batch_number",
        "expiry_date",
        "current_quantity",
        "last_event_time",
    )
    if ordered:
        return snapshot.orderBy(
            F.asc_nulls_last("brand_name"),
            F.asc_nulls_last("warehouse_name"),
            "batch_number",
        )
    return snapshot


def reorder_risk(
    lots: DataFrame,
    policies: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    ordered: bool = False,
) -> DataFrame:
    """Grade each lot of a known product and warehouse against its policy; ``ordered`` puts the worst first."""
    graded = lookup(lots, active_policies(policies), PRODUCT_WAREHOUSE_KEY, "inner")
    graded = with_lookup_columns(
        graded, products, "product_id", "brand_name", "generic_name", how="inner"
    )
    graded = with_lookup_columns(
        graded, warehouses, "warehouse_id", "warehouse_name", how="inner"
    )
    statuses = " ".join(
        f"WHEN {condition} THEN '{status}'" for status, condition in RISK_GRADES.items()
    )
    ranks = " ".join(
        f"WHEN {condition} THEN {rank}"
        for rank, condition in enumerate(RISK_GRADES.values(), start=1)
    )
    risk = graded.selectExpr(
        *LOT_KEY,
        "expiry_date",
        "current_quantity",
        "reorder_point",
        "reorder_quantity",
        "lead_time_days",
        "preferred_supplier_id",
        "current_quantity - reorder_point AS quantity_gap",
        f"CASE {statuses} END AS risk_status",
        f"CASE {ranks} END AS risk_rank",
        "brand_name",
        "generic_name",
        "warehouse_name",
    )
    return (
        risk.orderBy("risk_rank", F.asc_nulls_last("brand_name")) if ordered else risk
    )


def recent_stock_movements(movements: DataFrame, limit: int = 50) -> DataFrame:
    """The newest movements by event time, numbered from 1; MAX_RECENT_MOVEMENTS at most.

    Each task keeps only its own newest, so the numbering window sees no more than the limit.
    """
    newest_first = [F.desc("event_time"), F.asc("event_id")]
    shown = movements.select(
        "event_id",
        "event_type",
        "event_time",
        *LOT_KEY,
        "quantity_delta",
        "supplier_id",
        "sale_id",
        "adjustment_reason",
    )
    newest = shown.orderBy(*newest_first).limit(min(limit, MAX_RECENT_MOVEMENTS))
    return newest.select(
        F.row_number().over(Window.orderBy(*newest_first)).alias("position"), "*"
    )


def compute_recent_demand(sales: DataFrame, last_day: date) -> DataFrame:
    """The units sold per product and warehouse in the DEMAND_DAYS up to ``last_day``, whatever came back."""
    recent = F.col("event_date").between(
        last_day - timedelta(days=DEMAND_WINDOW_DAYS - 1), last_day
    )
    return summarize(
        filter_created_sales(sales).filter(recent),
        PRODUCT_WAREHOUSE_KEY,
        units_30d="sum(quantity)",
    )


def stock_days_of_cover(
    lots: DataFrame, sales: DataFrame, policies: DataFrame, last_day: date
) -> DataFrame:
    """How long each policy's stock lasts at the demand of the DEMAND_DAYS up to ``last_day``."""
    on_hand = summarize(
        lots.filter("current_quantity > 0"),
        PRODUCT_WAREHOUSE_KEY,
        on_hand="sum(current_quantity)",
    )
    demand = compute_recent_demand(sales, last_day)
    pairs = (
        active_policies(policies)
        .join(on_hand, list(PRODUCT_WAREHOUSE_KEY), "left")
        .join(demand, list(PRODUCT_WAREHOUSE_KEY), "left")
    )
    return pairs.fillna(0, ["on_hand", "units_30d"]).select(
        *PRODUCT_WAREHOUSE_KEY,
        "on_hand",
        "units_30d",
        rounded_ratio(f"{DEMAND_WINDOW_DAYS} * on_hand", "units_30d", 20, 1).alias(
            "days_of_cover"
        ),
        "lead_time_days",
        F.expr(
            f"{DEMAND_WINDOW_DAYS} * on_hand < lead_time_days * units_30d AS runs_out_first"
        ),
    )


def sales_stock_reconciliation(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """The sales whose units differ from the units that left the stock for them."""
    line = ["sale_id", *PRODUCT_WAREHOUSE_KEY]
    sold = filter_created_sales(sales).selectExpr(*line, "quantity AS sold")
    issued = movements.filter(f"event_type = '{STOCK_SOLD}'").selectExpr(
        *line, "quantity_delta AS issued"
    )
    totals = summarize(
        union_all([sold, issued]),
        line,
        units_sold="coalesce(sum(sold), 0)",
        units_issued="-coalesce(sum(issued), 0)",
    )
    return totals.filter("units_sold <> units_issued").selectExpr(
        "*",
        "units_sold - units_issued AS difference",
        """CASE WHEN units_issued = 0 THEN 'no_stock_movement'
                WHEN units_sold = 0 THEN 'no_sale'
                ELSE 'quantity_mismatch' END AS finding""",
    )
