"""Tests for monitoring thresholds and metrics computed from a persisted lake."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rxlake import period
from rxlake.definitions import definition
from rxlake.events import layers
from rxlake.events.domains import DOMAINS
from rxlake.inputs import InputTables
from rxlake.monitoring import alerts, board, queries, status
from rxlake.monitoring.activity import read_layer_activity
from rxlake.monitoring.artifacts import summarize_artifacts
from rxlake.plans.gold import build_gold
from rxlake.storage.lake import Lake
from rxlake.storage.scratch import materialize
from tests.support import (
    DAY,
    assert_matches,
    timestamp_at,
    make_extract_row,
    make_inputs,
    record,
    rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def full_lake(spark, tiny_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("full_lake")))
    inputs = InputTables(spark, tiny_dir)
    for domain in DOMAINS:
        layers.import_bronze(lake, domain, inputs.records)
        layers.build_silver(lake, domain)
        build_gold(lake, domain, inputs.extracts, period.PERIOD_END)
    return lake


def make_sales_bronze_counts(spark, counts_by_time):
    data = [
        ("sales", "bronze", timestamp_at(seconds), count)
        for seconds, count in counts_by_time.items()
    ]
    return spark.createDataFrame(
        data, "domain string, layer string, stamped_at timestamp, row_count bigint"
    )


def test_persisted_lake_metrics_match_reference_sql(full_lake, tiny_dir):
    activity = read_layer_activity(full_lake)
    freshness = status.stage_freshness(activity, period.PERIOD_START, period.PERIOD_END)
    assert_matches(
        status.layer_status(activity),
        run_duckdb_sql(tiny_dir, definition("layer_status")),
    )
    assert_matches(
        status.volume_anomaly(activity),
        run_duckdb_sql(tiny_dir, definition("volume_anomaly")),
    )
    assert_matches(freshness, run_duckdb_sql(tiny_dir, definition("stage_freshness")))


def test_total_outage_raises_alerts_for_completed_days_only(full_lake):
    evaluations = board.evaluate_completed_days(
        read_layer_activity(full_lake), period.PERIOD_END + timedelta(days=1, hours=5)
    )
    latest_df = evaluations.filter(F.col("alert_date") >= period.REPORTING_DAY).filter(
        "alert_id = 'volume:sales:bronze'"
    )
    assert rows(latest_df, "alert_date", "severity") == [
        (period.REPORTING_DAY, "CRITICAL")
    ]


def test_artifact_summary_matches_parquet_files_on_disk(full_lake):
    summary = rows(
        summarize_artifacts(full_lake),
        "folder",
        "file_count",
        "total_bytes",
        "unix_seconds(last_modified)",
    )
    assert len(summary) == 9
    for folder, *metrics in summary:
        file_stats = [
            file.stat() for file in Path(full_lake.path(folder)).rglob("*.parquet")
        ]
        latest_mtime = max((int(stat.st_mtime) for stat in file_stats), default=None)
        assert metrics == [
            len(file_stats),
            sum(stat.st_size for stat in file_stats),
            latest_mtime,
        ]


def test_missing_folders_have_no_artifacts(lake):
    assert set(
        rows(summarize_artifacts(lake), "file_count", "total_bytes", "last_modified")
    ) == {(0, 0, None)}


def test_volume_severity_thresholds_are_50_and_20_percent_of_baseline(spark):
    counts = [100, 1, 199, 50, 17, 37, 13, 0]
    anomalies = status.volume_anomaly(
        make_sales_bronze_counts(spark, {day * DAY: n for day, n in enumerate(counts)})
    )
    sales = anomalies.filter("domain = 'sales' AND layer = 'bronze'").orderBy(
        "sample_date"
    )
    assert [s for (s,) in rows(sales, "severity")] == [
        None,
        None,
        None,
        "WARNING",
        "CRITICAL",
        None,
        *["CRITICAL"] * 2,
    ]
    assert anomalies.filter("domain <> 'sales' AND severity IS NOT NULL").count() == 0


def test_freshness_is_warning_above_two_intervals_and_critical_above_five(spark):
    lags = [1_200, 1_201, 3_000, 3_001]
    activity = make_sales_bronze_counts(
        spark, {3_600 * hour - lag: 1 for hour, lag in enumerate(lags, start=1)}
    )
    checks = status.stage_freshness(activity, timestamp_at(0), timestamp_at(5 * 3_600))
    sales = checks.filter("domain = 'sales' AND layer = 'bronze'").orderBy("check_time")
    assert [s for (s,) in rows(sales, "status")] == [
        "idle",
        "healthy",
        "warning",
        "warning",
        "critical",
        "critical",
    ]
    incidents = alerts.find_freshness_incidents(checks).orderBy("last_update")
    assert rows(incidents, "severity", "longest_lag_seconds") == [
        ("WARNING", 1_201),
        ("WARNING", 3_000),
        ("CRITICAL", 6_601),
    ]


def test_topic_with_only_malformed_records_is_critical(spark, tmp_path):
    malformed_records = [record("heartbeat") for _ in range(5)] + [
        record("heartbeat", "sales_events")
    ]
    consistency = queries.layer_consistency(
        spark, make_inputs(spark, tmp_path, topic_records=malformed_records).data_dir
    )
    assert set(rows(consistency, "domain", "gap_severity", "quarantine_severity")) == {
        ("inventory", "CRITICAL", "CRITICAL"),
        ("procurement", None, None),
        ("sales", "WARNING", "WARNING"),
    }


def test_incremental_alert_reconciliation_matches_full_history(spark, lake, tiny_dir):
    evaluations = materialize(
        alerts.evaluate_alerts(queries.volume_anomaly(spark, tiny_dir))
    )
    for day in ("2025-11-03", "2025-11-04", "2025-11-04", "2026-02-10", "2026-12-31"):
        alerts.reconcile_alerts(lake, evaluations.filter(f"alert_date <= DATE '{day}'"))
    assert_matches(
        lake.table(alerts.ALERT_LOG).read(),
        run_duckdb_sql(tiny_dir, definition("alert_history")),
    )


def test_health_summary_filters_by_source(spark, tiny_dir):
    overall_health = queries.health_summary(spark, tiny_dir)
    sales_health = queries.health_summary(spark, tiny_dir, ["sales"])
    expected = {
        day: "sales" if "sales" in sources else ""
        for day, sources in rows(overall_health, "check_date", "sources")
    }
    assert dict(rows(sales_health, "check_date", "sources")) == expected


@pytest.mark.parametrize(
    ("days_left", "expected"),
    [
        ([-1, 0, 31], [("compliance:supplier_license_expired", "CRITICAL", 1)]),
        ([0, 30, 31], [("compliance:supplier_license_critical", "CRITICAL", 2)]),
        ([90, 91], [("compliance:supplier_license_warning", "WARNING", 1)]),
        ([91], []),
    ],
)
def test_only_most_urgent_license_alert_fires(spark, tmp_path, days_left, expected):
    extract_rows = [
        make_extract_row(
            "supplier",
            str(days),
            status="active",
            license_expiry_date=period.REPORTING_DAY + timedelta(days),
        )
        for days in days_left
    ]
    inputs = make_inputs(spark, tmp_path, master_extracts=extract_rows)
    assert rows(queries.compliance_alerts(spark, inputs.data_dir)) == expected
