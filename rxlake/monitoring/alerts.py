"""Daily alert evaluation, state transitions and health summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.monitoring.status import quarantine_severity
from rxlake.operators.frames import summarize, union_all
from rxlake.reports.common import active
from rxlake.reports.prescriptions import get_unprescribed_lines
from rxlake.reports.suppliers import with_license_status
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize
from rxlake.storage.versioned import TableSpec

ACTIVE_ALERTS = TableSpec(
    "monitoring/active_alerts",
    ("alert_id",),
    "alert_id string, alert_date date, severity string, observed_value bigint",
)
ALERT_LOG = TableSpec(
    "monitoring/alert_log",
    ("alert_id", "alert_date"),
    "alert_id string, alert_date date, status string, severity string, observed_value bigint",
)

# Severity by license status, from most to least urgent. Only the first status present raises an alert.
LICENSE_ALERT_SEVERITIES = {
    "EXPIRED": "CRITICAL",
    "CRITICAL": "CRITICAL",
    "WARNING": "WARNING",
}


def evaluate_alerts(volumes: DataFrame) -> DataFrame:
    """Evaluate every volume and quarantine alert for each day in ``volumes``. Severity is null unless the alert fires."""
    daily_volumes = summarize(
        volumes.withColumnsRenamed({"domain": "source", "sample_date": "alert_date"}),
        ["source", "alert_date"],
        bronze="max(row_count) FILTER (WHERE layer = 'bronze')",
        silver="max(row_count) FILTER (WHERE layer = 'silver')",
        bronze_severity="max(severity) FILTER (WHERE layer = 'bronze')",
        silver_severity="max(severity) FILTER (WHERE layer = 'silver')",
    )
    return daily_volumes.selectExpr(
        "source",
        "alert_date",
        f"""stack(3,
            'volume:' || source || ':bronze', bronze_severity, bronze,
            'volume:' || source || ':silver', silver_severity, silver,
            'quarantine:' || source, {quarantine_severity("bronze - silver")}, bronze - silver
        ) AS (alert_id, severity, observed_value)""",
    )


def compute_alert_transitions(firing: DataFrame, last_day: date) -> DataFrame:
    """Compute when alerts open, change and resolve from the days they fired, up to ``last_day``.

    A resolved alert keeps its last severity and observed value.
    """
    window_clause = "OVER (PARTITION BY alert_id ORDER BY alert_date)"
    state = "struct(severity, observed_value)"
    flagged = firing.selectExpr(
        "*",
        f"lag(alert_date) {window_clause} <=> alert_date - 1 AND lag({state}) {window_clause} <=> {state} AS unchanged",
        f"lead(alert_date) {window_clause} <=> alert_date + 1 OR alert_date = DATE '{last_day}' AS continues",
    )
    transitions = flagged.selectExpr(
        "alert_id",
        """stack(2,
            alert_date, IF(unchanged, NULL, 'ACTIVE'),
            alert_date + 1, IF(continues, NULL, 'RESOLVED')
        ) AS (alert_date, status)""",
        "severity",
        "observed_value",
    )
    return transitions.filter("status IS NOT NULL")


def reconcile_alerts(lake: Lake, evaluations: DataFrame) -> None:
    """Upsert transitions after the last reconciled date into the alert log, then replace the active alerts.

    The ACTIVE_ALERTS version is the ordinal of its as-of date. That table is written last, and the
    log is keyed by alert and date, so an interrupted run can be retried without creating duplicates.
    """
    active_alerts = lake.table(ACTIVE_ALERTS)
    last_reconciled_date = date.fromordinal(active_alerts.latest_version() or 1)
    is_new = f"alert_date > DATE '{last_reconciled_date}'"
    new_evaluations = materialize(evaluations.filter(is_new))
    last_day = new_evaluations.agg(F.max("alert_date")).first()[0]
    if last_day is None:
        return
    firing = new_evaluations.filter("severity IS NOT NULL")
    lake.table(ALERT_LOG).upsert(
        compute_alert_transitions(
            union_all([firing, active_alerts.read()]), last_day
        ).filter(is_new)
    )
    active_alerts.replace(
        firing.filter(F.col("alert_date") == last_day), version=last_day.toordinal()
    )


def summarize_health(
    evaluations: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Return the daily health status and firing alert counts by severity, optionally limited to ``sources``."""
    if sources is not None:
        evaluations = evaluations.withColumn(
            "severity", F.when(F.col("source").isin(list(sources)), F.col("severity"))
        )
    daily_counts = summarize(
        evaluations.withColumnRenamed("alert_date", "check_date"),
        ["check_date"],
        total_alerts="count(severity)",
        critical_alerts="count_if(severity = 'CRITICAL')",
        warning_alerts="count_if(severity = 'WARNING')",
        sources="array_join(sort_array(collect_set(source) FILTER (WHERE severity IS NOT NULL)), ',')",
    )
    health_expr = "CASE WHEN critical_alerts > 0 THEN 'critical' WHEN total_alerts > 0 THEN 'warning' ELSE 'healthy' END"
    return daily_counts.withColumn("health", F.expr(health_expr))


def find_freshness_incidents(freshness: DataFrame) -> DataFrame:
    """Return one alert per stale period of a layer, regardless of how many hourly checks it spanned."""
    incidents = summarize(
        freshness.filter("alert"),
        ["domain", "layer", "last_update"],
        first_alert="min(check_time)",
        last_alert="max(check_time)",
        severity="IF(bool_or(status = 'critical'), 'CRITICAL', 'WARNING')",
        longest_lag_seconds="max(lag_seconds)",
    )
    return incidents.selectExpr(
        "concat_ws(':', 'freshness', domain, layer) AS alert_id", *incidents.columns[2:]
    )


def build_compliance_alerts(
    suppliers: DataFrame, invoices: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Build alerts for expired or expiring supplier licenses and controlled drugs dispensed without a prescription."""
    license_alerts = build_license_alerts(
        with_license_status(active(suppliers), as_of), [], "1"
    )
    return license_alerts.unionByName(
        build_dispensing_alerts(get_unprescribed_lines(invoices, products), [], "1")
    )


def build_license_alerts(
    licenses: DataFrame, keys: Sequence[str], count_expr: str
) -> DataFrame:
    """Build an alert per key for the most urgent license_status. ``count_expr`` gives each row's supplier count."""
    counts = {
        status: f"sum({count_expr}) FILTER (WHERE license_status = '{status}')"
        for status in LICENSE_ALERT_SEVERITIES
    }
    status_cases = " ".join(
        f"""WHEN {status} > 0 THEN named_struct(
            'alert_id', 'compliance:supplier_license_{status.lower()}', 'severity', '{severity}', 'affected', {status})"""
        for status, severity in LICENSE_ALERT_SEVERITIES.items()
    )
    alerts = summarize(licenses, keys, **counts).selectExpr(
        *keys, f"CASE {status_cases} END AS alert"
    )
    return alerts.select(*keys, "alert.*").filter("affected > 0")


def build_dispensing_alerts(
    unprescribed: DataFrame, keys: Sequence[str], count_expr: str
) -> DataFrame:
    """Build an alert per key for controlled drug lines without a prescription. ``count_expr`` gives each row's line count."""
    totals = summarize(unprescribed, keys, affected=f"sum({count_expr})").filter(
        "affected > 0"
    )
    alert_exprs = (
        "'compliance:controlled_substance_no_prescription' AS alert_id",
        "'CRITICAL' AS severity",
        "affected",
    )
    return totals.selectExpr(*keys, *alert_exprs)
