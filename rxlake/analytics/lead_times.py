"""Supplier lead time forecasting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.storage.scratch import materialize

# Weight of the prior based on declared lead time, as an equivalent number of delivered orders.
PRIOR_WEIGHT = 0.5


def forecast_lead_times(
    orders: DataFrame, suppliers: DataFrame, start: datetime
) -> DataFrame:
    """Predict lead times for orders created at or after ``start``, using orders delivered before it.

    Each prediction is the supplier's median lead time, which is robust to clock errors, shrunk towards
    a prior; fewer deliveries mean more shrinkage. The prior regresses actual on declared lead time
    across all suppliers, falling back to their mean when none is declared. The model works in log
    space because delays are multiplicative. ``actual_days`` is the observed lead time where available.
    """
    actual_days = (
        "IF(po_status = 'RECEIVED', actual_lead_time_days, NULL) AS actual_days"
    )
    orders = materialize(
        orders.selectExpr(
            "po_id", "supplier_id", "created_at", "received_at", actual_days
        )
    )
    delivered = orders.filter(
        F.isnotnull("actual_days") & (F.greatest("created_at", "received_at") < start)
    )
    # Lead times have a resolution of 0.1 days, so the exact median needs only a small histogram per supplier.
    delivery_stats = summarize(
        delivered,
        ["supplier_id"],
        deliveries="count(*)",
        observed="log1p(greatest(median(actual_days), 0))",
    )
    declared_lead_times = suppliers.filter("typical_lead_time_days >= 0").selectExpr(
        "supplier_id", "log1p(typical_lead_time_days) AS declared"
    )
    supplier_stats = delivery_stats.join(declared_lead_times, "supplier_id", "full")

    weighted_sum_sql = f"coalesce(deliveries * observed, 0) + {PRIOR_WEIGHT} * {_fit_prior(supplier_stats)}"
    prediction_sql = f"round(expm1(({weighted_sum_sql}) / (coalesce(deliveries, 0) + {PRIOR_WEIGHT})), 2)"
    new_orders = lookup(
        orders.filter(F.col("created_at") >= start), supplier_stats, ["supplier_id"]
    )
    return new_orders.selectExpr(
        "po_id", "supplier_id", f"{prediction_sql} AS predicted_days", "actual_days"
    )


def _fit_prior(supplier_stats: DataFrame) -> str:
    """Fit the prior and return it as a SQL expression, clamped to the observed range."""
    aggregations = {
        "slope": "regr_slope(observed, declared)",
        "intercept": "coalesce(regr_intercept(observed, declared), avg(observed))",
        "mean": "avg(observed)",
        "lowest": "min(observed)",
        "highest": "max(observed)",
    }
    fit = summarize(
        supplier_stats,
        [],
        **{name: f"round(coalesce({sql}, 0), 6)" for name, sql in aggregations.items()},
    ).first()
    regression_sql = f"double({fit.intercept}) + double({fit.slope}) * declared"
    return f"least(greatest(coalesce({regression_sql}, {fit.mean}D), {fit.lowest}D), {fit.highest}D)"
