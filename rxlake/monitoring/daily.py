"""Nightly evaluation of all alert rules, producing a single alert log and overall health status.

Each check runs as of UTC midnight and sees only data that arrived before it, so later data never changes
its result. Any number of checks takes a single pass: each silver event, extract row and invoice is assigned
the half-open interval [``since``, ``until``) of check dates on which it is visible. Rows are aggregated by
interval, and only these aggregates, whose count is bounded by the date range, are exploded into daily rows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, INVENTORY, PRODUCT_WAREHOUSE_KEY
from rxlake.events.silver import (
    ARRIVAL_ORDER_COLUMNS,
    IS_VALID,
    latest_first_order,
    validate,
)
from rxlake.functions.text import sql_list
from rxlake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
    utc_midnight,
)
from rxlake.monitoring import status
from rxlake.monitoring.activity import compute_bronze_activity
from rxlake.monitoring.alerts import (
    build_dispensing_alerts,
    summarize_health,
    build_license_alerts,
)
from rxlake.operators.frames import first_per_key, summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.reports.common import active, completed, invoice_lines
from rxlake.reports.prescriptions import CONTROLLED_SCHEDULES
from rxlake.reports.suppliers import license_status
from rxlake.session import run_concurrently
from rxlake.sources.master import get_entity_extracts
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize
from rxlake.storage.versioned import TableSpec

_ALERT_SCHEMA = "check_date date, alert_id string, source string, severity string, observed_value bigint"
_ALERT_KEYS = ("check_date", "alert_id")
ACTIVE_ALERTS = TableSpec("checks/active_alerts", ("alert_id",), _ALERT_SCHEMA)
OBSERVATIONS = TableSpec(
    "checks/observations",
    _ALERT_KEYS,
    f"{_ALERT_SCHEMA}, status string, logged boolean",
)
ALERT_LOG = TableSpec(
    "checks/alert_log", _ALERT_KEYS, f"{_ALERT_SCHEMA}, status string"
)
HEALTH = TableSpec(
    "checks/health",
    ("check_date",),
    """check_date date, total_alerts bigint, critical_alerts bigint, warning_alerts bigint, sources string,
       health string""",
)
TABLES = (ACTIVE_ALERTS, OBSERVATIONS, ALERT_LOG, HEALTH)


def run_checks(
    lake: Lake,
    records: DataFrame,
    extracts: DataFrame,
    invoices: DataFrame,
    first_day: date,
    last_day: date,
) -> None:
    """Run checks through ``last_day``, resuming after the last stored check or starting at ``first_day``.

    ACTIVE_ALERTS is versioned by the ordinal of its check date and written last. The other tables
    are keyed by date, so an interrupted or repeated run creates no duplicate log entries.
    """
    active_alerts_table = lake.table(ACTIVE_ALERTS)
    if active_alerts_table.exists():
        first_day = date.fromordinal(active_alerts_table.latest_version() + 1)
    if first_day > last_day:
        return
    firing_alerts = materialize(
        compute_firing_alerts(records, extracts, invoices, first_day, last_day)
    )
    observations = _build_observations(
        union_all([firing_alerts, active_alerts_table.read()]), first_day, last_day
    )
    date_spine = lake.spark.sql(
        f"SELECT explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS check_date"
    )
    health = summarize_health(
        union_all([firing_alerts, date_spine]).withColumnRenamed(
            "check_date", "alert_date"
        )
    )
    run_concurrently(
        lake.spark,
        lambda: lake.table(OBSERVATIONS).upsert(observations),
        lambda: lake.table(ALERT_LOG).upsert(observations.filter("logged")),
        lambda: lake.table(HEALTH).upsert(health),
    )
    active_alerts_table.replace(
        firing_alerts.filter(F.col("check_date") == last_day),
        version=last_day.toordinal(),
    )


def read_check_history(lake: Lake) -> DataFrame:
    """Return the active and newly resolved alerts of each stored check, with that check's health status."""
    return (
        lake.table(OBSERVATIONS)
        .read()
        .join(lake.table(HEALTH).read(), "check_date")
        .withColumn("check_time", utc_midnight("check_date"))
        .select(
            "check_time",
            "alert_id",
            "status",
            "severity",
            "observed_value",
            "logged",
            "health",
        )
    )


def compute_firing_alerts(
    records: DataFrame,
    extracts: DataFrame,
    invoices: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the freshness, volume, quarantine, gap and compliance alerts at each midnight in the date range."""

    def explode_check_dates(intervals: DataFrame) -> DataFrame:
        start_sql = f"greatest(since, DATE '{first_day}')"
        end_sql = f"least(until - 1, DATE '{last_day}')"
        return intervals.filter(f"{start_sql} <= {end_sql}").selectExpr(
            "*", f"explode(sequence({start_sql}, {end_sql})) AS check_date"
        )

    visible_records = records.filter(utc_day("source_kafka_timestamp") < last_day)
    silver = materialize(_build_silver_intervals(visible_records))
    bronze = compute_bronze_activity(visible_records).withColumn(
        "since", F.date_add(utc_day("stamped_at"), 1)
    )
    activity = union_all(
        [
            bronze,
            silver.withColumn("layer", F.lit("silver")),
            _build_fact_intervals(silver, extracts),
        ]
    )
    totals = summarize(
        activity,
        ["domain", "layer", "since", "until"],
        rows="sum(row_count)",
        latest="max(stamped_at)",
    )

    suppliers = active(_build_extract_intervals(extracts, "supplier"))
    licenses = explode_check_dates(
        summarize(
            suppliers, ["since", "until", "license_expiry_date"], suppliers="count(*)"
        )
    )
    days_to_expiry = "datediff(license_expiry_date, check_date)"
    licenses = licenses.withColumn(
        "license_status", F.expr(license_status(days_to_expiry))
    )
    compliance_alerts = union_all(
        [
            build_license_alerts(licenses, ["check_date"], "suppliers"),
            build_dispensing_alerts(
                explode_check_dates(_build_unprescribed_intervals(invoices, extracts)),
                ["check_date"],
                "lines",
            ),
        ]
    ).selectExpr(
        "check_date",
        "alert_id",
        "'compliance' AS source",
        "severity",
        "affected AS observed_value",
    )
    return (
        _evaluate_layer_alerts(explode_check_dates(totals))
        .filter("severity IS NOT NULL")
        .unionByName(compliance_alerts)
    )


def _build_silver_intervals(records: DataFrame) -> DataFrame:
    """Assign each silver event version a visibility interval, from the day after arrival until it is superseded."""
    columns = (
        "event_id",
        "violations",
        "event_time",
        *ARRIVAL_ORDER_COLUMNS,
        *PRODUCT_WAREHOUSE_KEY,
    )
    events = union_all(
        validate(records, domain).selectExpr(f"'{domain.name}' AS domain", *columns)
        for domain in DOMAINS
    )
    events = events.withColumn(
        "since", F.date_add(utc_day("source_kafka_timestamp"), 1)
    )
    intervals = first_per_key(
        events, ["domain", "event_id", "since"], latest_first_order()
    ).selectExpr(
        "*", "lead(since) OVER (PARTITION BY domain, event_id ORDER BY since) AS until"
    )
    return intervals.filter(IS_VALID).selectExpr(
        "domain",
        "since",
        "until",
        *PRODUCT_WAREHOUSE_KEY,
        "event_time",
        "source_kafka_timestamp AS stamped_at",
        "1L AS row_count",
    )


def _build_extract_intervals(extracts: DataFrame, entity: str) -> DataFrame:
    """Return an entity's extract rows, each valid from its extract date until the next extract."""
    df = get_entity_extracts(extracts, entity).withColumnRenamed(
        "extract_date", "since"
    )
    extract_dates = (
        extracts.filter(F.col("entity") == entity)
        .selectExpr("collect_set(extract_date)")
        .scalar()
    )
    return df.withColumn("until", extract_dates).withColumn(
        "until", F.expr("array_min(filter(until, day -> day > since))")
    )


def _intersect_intervals(
    intervals: DataFrame, dimension: DataFrame, join_key: str
) -> DataFrame:
    """Clip intervals to the check dates on which their join key exists in ``dimension``."""
    valid_periods = dimension.selectExpr(
        join_key, "since AS listed_since", "until AS listed_until"
    )
    since = "greatest(since, listed_since)"
    until = "least(until, listed_until)"
    overlapping = lookup(
        intervals,
        valid_periods,
        [join_key],
        "inner",
        condition=f"({since} >= {until}) IS NOT TRUE",
    )
    return overlapping.withColumns(
        {"since": F.expr(since), "until": F.expr(until)}
    ).select(*intervals.columns)


def _build_fact_intervals(silver: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build intervals for inventory facts, visible from their event time while product and warehouse are current."""
    first_check_date = F.date_add(
        utc_day(F.expr("event_time - INTERVAL 1 MICROSECOND")), 1
    )
    movements = silver.filter(F.col("domain") == INVENTORY.name).withColumn(
        "since", F.greatest("since", first_check_date)
    )
    intervals = summarize(
        movements,
        ["domain", *PRODUCT_WAREHOUSE_KEY, "since", "until"],
        stamped_at="max(event_time)",
    )
    for entity in ("product", "warehouse"):
        intervals = _intersect_intervals(
            intervals, _build_extract_intervals(extracts, entity), f"{entity}_id"
        )
    return intervals.withColumn("layer", F.lit("warehouse"))


def _build_unprescribed_intervals(
    invoices: DataFrame, extracts: DataFrame
) -> DataFrame:
    sales = completed(invoices).filter(
        "prescription_id IS NULL AND sale_timestamp IS NOT NULL"
    )
    since = F.date_add(utc_day("sale_timestamp"), 1).alias("since")
    line_counts = summarize(
        invoice_lines(sales, "product_id"), ["product_id", since], lines="count(*)"
    )
    controlled_products = _build_extract_intervals(extracts, "product").filter(
        f"drug_schedule IN {sql_list(CONTROLLED_SCHEDULES)}"
    )
    intervals = _intersect_intervals(
        line_counts.withColumn("until", F.lit(None).cast("date")),
        controlled_products,
        "product_id",
    )
    return summarize(intervals, ["since", "until"], lines="sum(lines)")


def _evaluate_layer_alerts(visible_totals: DataFrame) -> DataFrame:
    """Evaluate each domain's layer alerts from the totals visible at each check. Age 0 is the day that just ended."""
    measures = {
        f"{layer}_update": f"max(latest) FILTER (WHERE layer = '{layer}')"
        for layer in status.MONITORED_LAYERS
    }
    age_filters = {
        "rows": "true",
        "day": "age = 0",
        "before": f"age BETWEEN 1 AND {status.BASELINE_DAYS}",
    }
    for layer in ("bronze", "silver"):
        measures |= {
            f"{layer}_{name}": f"sum(IF(layer = '{layer}' AND {predicate}, rows, 0))"
            for name, predicate in age_filters.items()
        }
    totals_with_age = visible_totals.withColumn(
        "age", F.datediff("check_date", "since")
    )
    domain_metrics = summarize(
        totals_with_age, ["check_date", "domain"], oldest="max(age)", **measures
    ).select(
        "*",
        F.expr(
            f"least(max(oldest) OVER (PARTITION BY check_date), {status.BASELINE_DAYS}) AS days"
        ),
        *(
            micros_between(f"{layer}_update", utc_midnight("check_date")).alias(
                f"{layer}_lag"
            )
            for layer in status.MONITORED_LAYERS
        ),
    )

    gap_sql = "bronze_rows - silver_rows"
    alert_exprs = [
        ("'quarantine:' || domain", status.quarantine_severity(gap_sql), gap_sql),
        (
            "'gap:' || domain",
            status.gap_severity("bronze_rows", "silver_rows"),
            gap_sql,
        ),
    ]
    for layer in status.MONITORED_LAYERS:
        interval_sql = f"{status.EXPECTED_INTERVAL_SECONDS[layer] * MICROS_PER_SECOND}L"
        severity_sql = (
            f"upper({status.staleness_severity_sql(f'{layer}_lag', interval_sql)})"
        )
        alert_exprs.append(
            (
                f"'freshness:' || domain || ':{layer}'",
                severity_sql,
                f"{layer}_lag div {MICROS_PER_SECOND}",
            )
        )
    for layer in ("bronze", "silver"):
        severity_sql = status.volume_severity_sql(
            f"{layer}_day", f"{layer}_before", "days"
        )
        alert_exprs.append(
            (f"'volume:' || domain || ':{layer}'", severity_sql, f"{layer}_day")
        )
    stack_sql = f"stack({len(alert_exprs)}, {', '.join(map(', '.join, alert_exprs))}) AS (alert_id, severity, observed_value)"
    return domain_metrics.filter("domain IS NOT NULL").selectExpr(
        "check_date", "domain AS source", stack_sql
    )


def _build_observations(
    firing_alerts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return active and newly resolved alerts, flagging those that changed since the previous check."""
    window_sql = "OVER (PARTITION BY alert_id ORDER BY check_date)"
    state_sql = "struct(severity, observed_value)"
    flagged_alerts = firing_alerts.filter(
        F.col("check_date") >= first_day - timedelta(days=1)
    ).selectExpr(
        "*",
        f"lag(check_date) {window_sql} <=> check_date - 1 AND lag({state_sql}) {window_sql} <=> {state_sql} AS unchanged",
        f"lead(check_date) {window_sql} <=> check_date + 1 AS continues",
    )
    observations = flagged_alerts.selectExpr(
        "alert_id",
        "source",
        "severity",
        "observed_value",
        """stack(2,
            check_date, 'ACTIVE', NOT unchanged,
            check_date + 1, IF(continues, NULL, 'RESOLVED'), true
        ) AS (check_date, status, logged)""",
    )
    return observations.filter(
        F.isnotnull("status") & F.col("check_date").between(first_day, last_day)
    )
