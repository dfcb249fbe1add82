"""Point-in-time alert dashboard across all rules, the starting point for on-call triage."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.times import hour_ceiling, utc_day
from rxlake.inputs import InputTables
from rxlake.monitoring.alerts import build_compliance_alerts, evaluate_alerts
from rxlake.monitoring.status import (
    check_layer_consistency,
    layer_status,
    stage_freshness,
    volume_anomaly,
)
from rxlake.operators.frames import summarize, union_all
from rxlake.storage.scratch import materialize


def compute_latest_freshness(activity: DataFrame, now: datetime) -> DataFrame:
    """Return the freshness of each layer as of the last full hour."""
    check_time = now.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
    return stage_freshness(activity, check_time, check_time)


def evaluate_completed_days(activity: DataFrame, now: datetime) -> DataFrame:
    """Evaluate the daily alert rules through yesterday.

    Today is excluded because it is incomplete. Days with no ingested data are included.
    """
    yesterday = now.astimezone(UTC).date() - timedelta(days=1)
    volumes = volume_anomaly(activity, at_least_until=yesterday)
    return evaluate_alerts(volumes.filter(F.col("sample_date") <= yesterday))


def build_alert_board(
    activity: DataFrame, inputs: InputTables, now: datetime
) -> DataFrame:
    """Return the firing freshness, volume, quarantine, gap and compliance alerts, critical first.

    observed_value is the lag in seconds for freshness alerts and a count otherwise. Activity is
    aggregated by hour once and reused across rules. Data timestamped after ``now`` is ignored.
    """
    inputs_as_of = InputTables(
        inputs.spark, inputs.data_dir, inputs.database, known_at=now
    )
    invoices = inputs_as_of["invoices"].filter(F.col("sale_timestamp") < now)
    compliance = build_compliance_alerts(
        inputs_as_of.suppliers,
        invoices,
        inputs_as_of.products,
        now.astimezone(UTC).date(),
    )
    activity = activity.filter(F.col("stamped_at") <= now)
    time_buckets = [
        hour_ceiling("stamped_at").alias("hour"),
        utc_day("stamped_at").alias("day"),
    ]
    totals = summarize(
        activity,
        ["domain", "layer", *time_buckets],
        latest="max(stamped_at)",
        rows="sum(row_count)",
    )
    hourly = materialize(
        totals.selectExpr(
            "domain", "layer", "latest AS stamped_at", "rows AS row_count"
        )
    )

    freshness_alerts = compute_latest_freshness(hourly, now).selectExpr(
        "concat_ws(':', 'freshness', domain, layer) AS alert_id",
        "domain AS source",
        "IF(alert, upper(status), NULL) AS severity",
        "bigint(lag_seconds) AS observed_value",
    )
    gap_alerts = check_layer_consistency(layer_status(hourly)).selectExpr(
        "'bronze_silver_gap:' || domain AS alert_id",
        "domain AS source",
        "gap_severity AS severity",
        "bronze_silver_gap AS observed_value",
    )
    daily_alerts = (
        evaluate_completed_days(hourly, now)
        .filter(F.date_add("alert_date", 1) == utc_day(F.lit(now)))
        .drop("alert_date")
    )
    compliance_alerts = compliance.selectExpr(
        "alert_id", "'compliance' AS source", "severity", "affected AS observed_value"
    )
    return (
        union_all([freshness_alerts, gap_alerts, daily_alerts, compliance_alerts])
        .filter("severity IS NOT NULL")
        .orderBy("severity", "alert_id")
    )
