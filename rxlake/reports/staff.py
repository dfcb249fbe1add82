"""Staff reports: performance, outlier detection and inactive accounts."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.times import utc_day
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.reports.common import active

INACTIVE_AFTER = timedelta(days=90)
OUTLIER_Z_SCORE = 2

_USER_COLUMNS = ("user_id", "username", "full_name", "user_role")


def _compute_workload(
    users: DataFrame, invoices: DataFrame, audit_logs: DataFrame
) -> DataFrame:
    """Return active users with sales and adjustment totals, aggregating each source before the join."""
    sales = summarize(
        invoices,
        ["user_id"],
        completed_sales="count_if(status = 'completed')",
        returns_processed="count_if(status = 'returned')",
        total_revenue="sum(total_amount_payable) FILTER (WHERE status = 'completed')",
    )
    adjustments = summarize(
        audit_logs.filter("action_name = 'INSERT' AND entity = 'stock_adjustments'"),
        ["user_id"],
        stock_adjustments_made="count(*)",
    )
    joined = (
        active(users)
        .join(sales, "user_id", "left")
        .join(adjustments, "user_id", "left")
    )
    return joined.fillna(
        0, ["completed_sales", "returns_processed", "stock_adjustments_made"]
    )


def staff_performance(
    users: DataFrame,
    invoices: DataFrame,
    audit_logs: DataFrame,
    purchase_orders: DataFrame,
) -> DataFrame:
    """Return sales, returns, revenue, stock adjustments and goods receipts per active user."""
    receipts = purchase_orders.selectExpr("inline(receipts)").selectExpr(
        "received_by AS user_id", "grn_id"
    )
    receipt_counts = summarize(receipts, ["user_id"], receipts="count(DISTINCT grn_id)")
    workload = _compute_workload(users, invoices, audit_logs).join(
        receipt_counts, "user_id", "left"
    )
    return workload.selectExpr(
        *_USER_COLUMNS,
        "completed_sales",
        "returns_processed",
        "total_revenue",
        "stock_adjustments_made",
        "coalesce(receipts, 0) AS grns_received",
        "last_login",
    )


def score_staff_outliers(
    users: DataFrame, invoices: DataFrame, audit_logs: DataFrame
) -> DataFrame:
    """Compute each active user's adjustment and return rate z-scores within their role, and flag high outliers."""
    metrics = _compute_workload(users, invoices, audit_logs).selectExpr(
        "user_id",
        "user_role",
        "stock_adjustments_made",
        "try_divide(returns_processed, completed_sales + returns_processed) AS return_rate",
    )
    agg_exprs, score_exprs = {}, []
    for score_name, metric in (
        ("adjustments_z", "stock_adjustments_made"),
        ("return_rate_z", "return_rate"),
    ):
        agg_exprs[f"{metric}_mean"] = f"avg({metric})"
        agg_exprs[f"{metric}_spread"] = (
            f"IF(min({metric}) < max({metric}), stddev_samp({metric}), NULL)"
        )
        score_exprs.append(
            f"round(({metric} - {metric}_mean) / {metric}_spread, 6) AS {score_name}"
        )
    with_role_stats = lookup(
        metrics,
        summarize(metrics, ["user_role"], **agg_exprs),
        ["user_role"],
        match_nulls=True,
    )
    flag_expr = f"coalesce(greatest(adjustments_z, return_rate_z) > {OUTLIER_Z_SCORE}, false) AS flagged"
    return with_role_stats.selectExpr(*metrics.columns, *score_exprs, flag_expr)


def inactive_user_accounts(
    users: DataFrame, as_of: datetime, ordered: bool = False
) -> DataFrame:
    """Return active accounts with no login, or none within INACTIVE_AFTER; longest idle first if ``ordered``."""
    cutoff = as_of.astimezone(UTC) - INACTIVE_AFTER
    idle_users = active(users).filter(
        F.isnull("last_login") | (F.col("last_login") < cutoff)
    )
    days_since_login = F.datediff(
        F.lit(as_of.astimezone(UTC).date()), utc_day("last_login")
    )
    accounts = idle_users.select(
        *_USER_COLUMNS, "last_login", days_since_login.alias("days_since_login")
    )
    return (
        accounts.orderBy(F.desc_nulls_first("days_since_login"))
        if ordered
        else accounts
    )
