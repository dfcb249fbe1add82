"""Per-lot stock reports: point-in-time balances, monthly roll-forward and expiry risk."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import (
    LOT_KEY,
    PRODUCT_WAREHOUSE_KEY,
    STOCK_ADJUSTED,
    STOCK_EXPIRED,
    STOCK_RECEIVED,
    STOCK_SOLD,
)
from rxlake.functions.times import utc_month
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.operators.skew import with_running_total
from rxlake.reports.common import with_lookup_columns
from rxlake.reports.inventory import DEMAND_WINDOW_DAYS, compute_recent_demand
from rxlake.storage.scratch import materialize
from rxlake.warehouse.balance import compute_lot_balances

_MOVEMENT_EVENT_TYPES = {
    "received": STOCK_RECEIVED,
    "sold": STOCK_SOLD,
    "adjusted": STOCK_ADJUSTED,
    "expired": STOCK_EXPIRED,
}


def compute_balances_as_of(movements: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each lot's balance at ``as_of`` by event time, regardless of arrival time."""
    return compute_lot_balances(movements.filter(F.col("event_time") <= as_of))


def stock_rollforward(movements: DataFrame, last_month: date) -> DataFrame:
    """Return opening stock, totals by movement type and closing stock per lot and event-time month.

    Months without movements are forward-filled through ``last_month`` while the lot has a nonzero balance.
    The windows run over monthly aggregates, so their size is bounded by the number of months.
    """
    agg_exprs = {
        name: f"sum(IF(event_type = '{event_type}', quantity_delta, 0))"
        for name, event_type in _MOVEMENT_EVENT_TYPES.items()
    }
    monthly_totals = summarize(
        movements,
        [*LOT_KEY, utc_month("event_time").alias("month")],
        change="sum(quantity_delta)",
        **agg_exprs,
    )
    month_window = f"OVER (PARTITION BY {', '.join(LOT_KEY)} ORDER BY month)"
    closing_balances = monthly_totals.selectExpr(
        "*",
        f"sum(change) {month_window} AS closing_quantity",
        f"least(add_months(lead(month) {month_window}, -1), DATE '{last_month.replace(day=1)}') AS last_quiet",
    )
    fill_end_expr = "IF(closing_quantity = 0, month, greatest(month, last_quiet))"
    forward_filled = closing_balances.selectExpr(
        "*",
        f"explode(sequence(month, {fill_end_expr}, INTERVAL 1 MONTH)) AS stock_month",
    )
    return forward_filled.selectExpr(
        *LOT_KEY,
        "stock_month",
        "closing_quantity - IF(stock_month = month, change, 0) AS opening_quantity",
        *(
            f"IF(stock_month = month, {name}, 0) AS {name}"
            for name in _MOVEMENT_EVENT_TYPES
        ),
        "closing_quantity",
    )


def stock_expiry_risk(
    lots: DataFrame, sales: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Estimate how much of each in-stock lot sells before expiry, given recent demand and first-expired, first-out.

    Cumulative sales through an expiry date equal cumulative stock minus the running maximum of excess
    stock over demand. Sales are computed per expiry date, then allocated to the lots expiring on that date.
    """
    expiry_key = [*PRODUCT_WAREHOUSE_KEY, "expiry_date"]
    stocked_lots = materialize(
        lots.filter("current_quantity > 0 AND expiry_date IS NOT NULL")
    )
    demand = compute_recent_demand(sales, as_of - timedelta(days=1))
    stock_by_expiry = (
        summarize(stocked_lots, expiry_key, stock="sum(current_quantity)")
        .join(demand, list(PRODUCT_WAREHOUSE_KEY), "left")
        .fillna(0)
    )
    expiry_window = (
        f"OVER (PARTITION BY {', '.join(PRODUCT_WAREHOUSE_KEY)} ORDER BY expiry_date)"
    )
    selling_days_expr = f"greatest(datediff(expiry_date, DATE '{as_of}') + 1, 0)"
    excess_expr = f"sum(stock) {expiry_window} - units_30d * {selling_days_expr} div {DEMAND_WINDOW_DAYS}"
    forecast = (
        stock_by_expiry.selectExpr("*", f"{excess_expr} AS excess")
        .selectExpr("*", f"greatest(max(excess) {expiry_window}, 0) AS unsold")
        .selectExpr(
            *expiry_key,
            "units_30d",
            f"stock - unsold + lag(unsold, 1, 0) {expiry_window} AS sold_of_date",
        )
    )
    lots_with_forecast = lookup(
        with_running_total(
            stocked_lots, expiry_key, ["batch_number"], "current_quantity", "so_far"
        ),
        forecast,
        expiry_key,
    )
    return with_lookup_columns(
        lots_with_forecast, products, "product_id", "mrp_per_unit"
    ).selectExpr(
        *LOT_KEY,
        "expiry_date",
        "current_quantity",
        f"{selling_days_expr} AS selling_days",
        "units_30d",
        "least(greatest(sold_of_date - so_far + current_quantity, 0), current_quantity) AS expected_sold",
        "current_quantity - expected_sold AS units_at_risk",
        "CAST(units_at_risk * mrp_per_unit AS decimal(30,2)) AS value_at_risk",
    )
