"""Row count, consistency, freshness and daily volume metrics derived from layer activity.

Each report adds placeholder rows for all expected keys before aggregating, so a layer with no activity
appears without a join. Window functions then run over one row per hour or day.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, INVENTORY
from rxlake.functions.text import sql_list
from rxlake.functions.times import MICROS_PER_HOUR, hour_ceiling, utc_day
from rxlake.operators.frames import summarize, union_all

LAYERS = ("bronze", "silver", "quarantine", "staging", "fact")

# Expected update interval per layer, and staleness thresholds as multiples of that interval.
EXPECTED_INTERVAL_SECONDS = {
    "bronze": 600,
    "silver": 1_800,
    "staging": 1_800,
    "warehouse": 3_600,
}
STALE_WARNING_INTERVALS = 2
STALE_CRITICAL_INTERVALS = 5
MONITORED_LAYERS = ("bronze", "silver", "warehouse")

# Daily volume is compared with the rolling mean of the preceding days.
BASELINE_DAYS, MIN_BASELINE_DAYS = 6, 3
VOLUME_WARNING_SHARE = "0.5"
VOLUME_CRITICAL_SHARE = "0.2"

QUARANTINE_CRITICAL_ROWS = 5
BLOCKED_CRITICAL_ROWS = 5


def quarantine_severity(row_count: str) -> str:
    """Return SQL for the severity of a quarantined row count, or NULL if no alert applies."""
    return f"CASE WHEN {row_count} >= {QUARANTINE_CRITICAL_ROWS} THEN 'CRITICAL' WHEN {row_count} >= 1 THEN 'WARNING' END"


def gap_severity(bronze_count: str, silver_count: str) -> str:
    """Return SQL for the severity of the bronze-to-silver row count gap, or NULL if no alert applies."""
    is_blocked = f"{silver_count} = 0 AND {bronze_count} >= {BLOCKED_CRITICAL_ROWS}"
    return f"CASE WHEN {is_blocked} THEN 'CRITICAL' WHEN {bronze_count} > {silver_count} THEN 'WARNING' END"


def staleness_severity_sql(lag: str, interval: str) -> str:
    """Return SQL classifying a lag as critical or warning for the expected interval, or NULL if within thresholds."""
    return f"""CASE WHEN {lag} > {STALE_CRITICAL_INTERVALS} * {interval} THEN 'critical'
                    WHEN {lag} > {STALE_WARNING_INTERVALS} * {interval} THEN 'warning' END"""


def volume_severity_sql(row_count: str, baseline_total: str, baseline_days: str) -> str:
    """Return SQL for the severity of a daily row count against its baseline, or NULL if no alert applies."""
    return f"""CASE WHEN {baseline_days} < {MIN_BASELINE_DAYS} OR {baseline_total} = 0 THEN NULL
                    WHEN {row_count} * {baseline_days} <= {VOLUME_CRITICAL_SHARE} * {baseline_total} THEN 'CRITICAL'
                    WHEN {row_count} * {baseline_days} <= {VOLUME_WARNING_SHARE} * {baseline_total} THEN 'WARNING' END"""


def _stack_domain_layers(
    layers: Iterable[str], *extra_pairs: tuple[str, str]
) -> Column:
    pairs = [
        *((domain.name, layer) for domain in DOMAINS for layer in layers),
        *extra_pairs,
    ]
    values_sql = ", ".join(f"'{domain}', '{layer}'" for domain, layer in pairs)
    return F.expr(f"stack({len(pairs)}, {values_sql}) AS (domain, layer)")


def layer_status(activity: DataFrame) -> DataFrame:
    """Return the row count and last update time for each domain and layer."""
    expected_layers = activity.sparkSession.range(1, numPartitions=1).select(
        _stack_domain_layers(LAYERS, (INVENTORY.name, "snapshot"))
    )
    return summarize(
        union_all([activity, expected_layers]),
        ["domain", "layer"],
        row_count="coalesce(sum(row_count), 0)",
        last_update="max(stamped_at)",
    )


def check_layer_consistency(status: DataFrame) -> DataFrame:
    """Return each domain's row count gaps between adjacent layers, with gap and quarantine severities."""
    count_exprs = {
        layer: f"max(row_count) FILTER (WHERE layer = '{layer}')"
        for layer in (*LAYERS, "snapshot")
    }
    return summarize(status, ["domain"], **count_exprs).selectExpr(
        "domain",
        "bronze - silver AS bronze_silver_gap",
        "silver - staging AS silver_staging_gap",
        "staging - fact AS staging_fact_gap",
        "fact - snapshot AS fact_snapshot_gap",
        f"{gap_severity('bronze', 'silver')} AS gap_severity",
        "quarantine AS quarantine_rows",
        f"{quarantine_severity('quarantine')} AS quarantine_severity",
    )


def stage_freshness(
    activity: DataFrame, first_check: datetime, last_check: datetime
) -> DataFrame:
    """Return the freshness of each layer at every full hour from ``first_check`` to ``last_check``.

    The fact layer is reported as warehouse. Alerts fire for stale bronze and silver layers in any
    domain, and for a stale warehouse layer in the inventory domain.
    """
    start_time = F.lit(first_check)
    end_time = F.lit(last_check)
    hours = F.explode(
        F.sequence(
            F.unix_micros(start_time), F.unix_micros(end_time), F.lit(MICROS_PER_HOUR)
        )
    )
    checks = activity.sparkSession.range(1, numPartitions=1).select(hours.alias("hour"))
    checks = checks.select(
        F.timestamp_micros("hour").alias("check_time"),
        _stack_domain_layers(EXPECTED_INTERVAL_SECONDS),
    )
    updates = (
        activity.replace("fact", "warehouse", "layer")
        .filter(
            F.col("layer").isin(*EXPECTED_INTERVAL_SECONDS)
            & F.isnotnull("domain")
            & (F.col("stamped_at") <= end_time)
        )
        .withColumn("check_time", F.greatest(hour_ceiling("stamped_at"), start_time))
    )
    hourly = summarize(
        union_all([updates, checks]),
        ["check_time", "domain", "layer"],
        latest="max(stamped_at)",
    )
    last_updates = hourly.selectExpr(
        "*",
        "max(latest) OVER (PARTITION BY domain, layer ORDER BY check_time) AS last_update",
    )

    interval_sql = (
        "CASE layer "
        + " ".join(
            f"WHEN '{layer}' THEN {seconds}"
            for layer, seconds in EXPECTED_INTERVAL_SECONDS.items()
        )
        + " END"
    )
    is_monitored = f"layer IN ('bronze', 'silver') OR (layer = 'warehouse' AND domain = '{INVENTORY.name}')"
    return last_updates.drop("latest").selectExpr(
        "*",
        "CAST((unix_micros(check_time) - unix_micros(last_update)) * 0.000001 AS decimal(18,6)) AS lag_seconds",
        f"IF(last_update IS NULL, 'idle', coalesce({staleness_severity_sql('lag_seconds', interval_sql)}, 'healthy')) AS status",
        f"status IN ('warning', 'critical') AND ({is_monitored}) AS alert",
    )


def volume_anomaly(activity: DataFrame, at_least_until: date = date.min) -> DataFrame:
    """Compare daily bronze and silver row counts against their baseline, from the first arrival date to the last.

    ``at_least_until`` extends the date range past the last arrival so that a total outage is detected.
    """
    layers = ("bronze", "silver")
    arrivals = activity.filter(
        f"layer IN {sql_list(layers)} AND stamped_at IS NOT NULL"
    )
    count_exprs = {
        f"{domain.name}_{layer}": f"sum(IF(domain = '{domain.name}' AND layer = '{layer}', row_count, 0))"
        for domain in DOMAINS
        for layer in layers
    }
    # Each date with data has a count for every series and is exploded to zero-fill the missing dates after it.
    totals = summarize(arrivals, [utc_day("stamped_at").alias("day")], **count_exprs)
    next_arrival_sql = "lead(day) OVER (PARTITION BY series ORDER BY day)"
    range_end_sql = (
        f"coalesce({next_arrival_sql} - 1, greatest(day, DATE '{at_least_until}'))"
    )
    date_ranges = totals.unpivot("day", None, "series", "rows").selectExpr(
        "*", f"{range_end_sql} AS last"
    )
    exploded_dates = date_ranges.selectExpr(
        "*", "explode(sequence(day, last)) AS sample_date"
    )
    daily_counts = exploded_dates.selectExpr(
        "series", "sample_date", "IF(sample_date = day, rows, 0) AS row_count"
    )
    frame_sql = f"ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING"
    window_sql = f"OVER (PARTITION BY series ORDER BY sample_date {frame_sql})"
    with_baseline = daily_counts.selectExpr(
        "*", f"sum(row_count) {window_sql} AS total", f"count(*) {window_sql} AS days"
    )
    return with_baseline.selectExpr(
        "substring_index(series, '_', 1) AS domain",
        "substring_index(series, '_', -1) AS layer",
        "sample_date",
        "row_count",
        f"IF(days >= {MIN_BASELINE_DAYS}, total / days, NULL) AS baseline",
        f"{volume_severity_sql('row_count', 'total', 'days')} AS severity",
    )
