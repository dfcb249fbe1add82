"""Demand forecasting and reorder point tuning per product and warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PRODUCT_WAREHOUSE_KEY
from rxlake.operators.frames import summarize
from rxlake.reports.sales import filter_created_sales
from rxlake.storage.scratch import materialize
from rxlake.warehouse.reorder import active_policies

HORIZON_DAYS = 28
HALF_LIVES = (112, 56, 28, 14)
# Number of sales at which a product-warehouse pair's mean sale size gets the same weight as the global mean.
SALE_SIZE_CREDIBILITY = 20
SERVICE_LEVEL_PERCENT = 95

# Scale weights to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def forecast_demand(sales: DataFrame, start: date) -> DataFrame:
    """Forecast units per product-warehouse pair for HORIZON_DAYS from ``start``, using only earlier sales.

    Unit totals are too noisy to extrapolate because a few bulk sales dominate them. Instead, the
    forecast is the recent overall sale count times the pair's share times its smoothed mean sale size.
    Shares use exponential decay, with the half-life that best predicts the previous horizon's shares
    in a backtest. The result also includes the previous horizon's units as a naive baseline, and the
    actual units where available.
    """
    daily_sales = summarize(
        filter_created_sales(sales),
        [
            *PRODUCT_WAREHOUSE_KEY,
            F.expr(f"datediff(DATE '{start}', event_date) AS age"),
        ],
        sales="count(*)",
        units="sum(quantity)",
    )

    def build_sum_sql(value_sql: str, min_age: int, max_age: int | None = None) -> str:
        age_filter = f"age >= {min_age}" + (
            f" AND age <= {max_age}" if max_age is not None else ""
        )
        return f"coalesce(sum(IF({age_filter}, {value_sql}, 0)), 0)"

    def build_decayed_sum_sql(half_life: int, offset_days: int) -> str:
        return build_sum_sql(
            f"sales * bigint({_WEIGHT_SCALE} * pow(0.5, (age - {offset_days}) / {half_life}))",
            offset_days + 1,
        )

    sales_history = summarize(
        daily_sales,
        PRODUCT_WAREHOUSE_KEY,
        actual_units=build_sum_sql("units", 1 - HORIZON_DAYS, 0),
        naive_units=build_sum_sql("units", 1, HORIZON_DAYS),
        past_units=build_sum_sql("units", 1),
        past_sales=build_sum_sql("sales", 1),
        last_sales=build_sum_sql("sales", 1, HORIZON_DAYS),
        recent_sales=build_sum_sql("sales", 1, 2 * HORIZON_DAYS),
        **{f"weight{days}": build_decayed_sum_sql(days, 0) for days in HALF_LIVES},
        **{
            f"trial{days}": build_decayed_sum_sql(days, HORIZON_DAYS)
            for days in HALF_LIVES
        },
    )
    pair_stats = materialize(sales_history.filter("past_sales > 0"))
    return pair_stats.selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        f"{_fit_forecast(pair_stats)} AS forecast_units",
        "naive_units",
        "actual_units",
    )


def _fit_forecast(pair_stats: DataFrame) -> str:
    """Select the half-life from a single row of exact aggregates and return the forecast as a SQL expression."""
    aggregations = {
        name: f"sum({name})"
        for name in pair_stats.columns
        if name not in (*PRODUCT_WAREHOUSE_KEY, "actual_units")
    }
    for days in HALF_LIVES:
        weight_sql = f"CAST(trial{days} AS decimal(18,0))"
        aggregations |= {
            f"square{days}": f"sum({weight_sql} * {weight_sql})",
            f"product{days}": f"sum({weight_sql} * last_sales)",
        }
    totals = {
        name: float(value or 0)
        for name, value in summarize(pair_stats, [], **aggregations)
        .first()
        .asDict()
        .items()
    }

    def compute_backtest_error(days: int) -> float:
        """Return the squared backtest error for a half-life, omitting the term common to all candidates."""
        scale = totals["last_sales"] / max(totals[f"trial{days}"], 1)
        return (
            scale * scale * totals[f"square{days}"]
            - 2 * scale * totals[f"product{days}"]
        )

    half_life = min(HALF_LIVES, key=compute_backtest_error)
    sales_per_weight = totals["recent_sales"] / 2 / max(totals[f"weight{half_life}"], 1)
    global_mean_size = totals["past_units"] / max(totals["past_sales"], 1)
    smoothed_size_sql = f"(past_units + {SALE_SIZE_CREDIBILITY * global_mean_size!r}D) / (past_sales + {SALE_SIZE_CREDIBILITY})"
    return f"{sales_per_weight!r}D * weight{half_life} * {smoothed_size_sql}"


def tune_reorder_points(
    sales: DataFrame, policies: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find each policy's lowest reorder point covering demand in SERVICE_LEVEL_PERCENT of past lead-time windows.

    A window can start on any day as long as it fits within the period. Its demand changes only when
    a day with sales enters or leaves it, so only those change points are computed, each weighted by
    the number of windows it represents. Each product-warehouse partition has at most two rows per day.
    """
    period_days = (last_day - first_day).days + 1
    eligible_policies = active_policies(policies).filter(
        f"lead_time_days BETWEEN 1 AND {period_days}"
    )
    eligible_policies = eligible_policies.selectExpr(
        *PRODUCT_WAREHOUSE_KEY,
        "lead_time_days",
        "reorder_point",
        f"{period_days + 1} - lead_time_days AS window_count",
    )
    daily_sales = summarize(
        filter_created_sales(sales).filter(
            F.col("event_date").between(first_day, last_day)
        ),
        [
            *PRODUCT_WAREHOUSE_KEY,
            F.expr(f"datediff(event_date, DATE '{first_day}') AS day"),
        ],
        units="sum(quantity)",
    )
    demand_deltas = eligible_policies.join(
        daily_sales, list(PRODUCT_WAREHOUSE_KEY), "left"
    ).selectExpr(
        *eligible_policies.columns,
        """stack(2,
            greatest(day - lead_time_days + 1, 0), coalesce(units, 0),
            least(day + 1, window_count), -coalesce(units, 0)
        ) AS (start, change)""",
    )
    partition_by = "PARTITION BY product_id, warehouse_id"
    demand_intervals = demand_deltas.selectExpr(
        *eligible_policies.columns,
        f"sum(change) OVER ({partition_by} ORDER BY start) AS demand",
        f"coalesce(lead(start) OVER ({partition_by} ORDER BY start), window_count) - start AS windows",
    )
    exceedance_count_sql = f"sum(windows) OVER ({partition_by} ORDER BY demand DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    meets_service_level = (
        f"100 * coalesce(higher, 0) <= {100 - SERVICE_LEVEL_PERCENT} * window_count"
    )
    return summarize(
        demand_intervals.selectExpr("*", f"{exceedance_count_sql} AS higher"),
        eligible_policies.columns,
        short_windows="""int(IF(reorder_point < 0, window_count, sum(IF(demand > reorder_point, windows, 0))))""",
        suggested_reorder_point=f"min(demand) FILTER (WHERE {meets_service_level})",
    )
