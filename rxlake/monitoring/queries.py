"""Monitoring reports computed from the tables in a data directory."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxlake import period
from rxlake.events import layers
from rxlake.events.domains import DOMAINS, Domain
from rxlake.inputs import InputTables
from rxlake.monitoring import activity, alerts, artifacts, board, daily, status
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake


def layer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and last update time for each domain and layer."""
    inputs = InputTables(spark, data_dir)
    return status.layer_status(
        activity.compute_activity_totals(
            inputs.records, inputs.products, inputs.warehouses
        )
    )


def layer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count gaps between adjacent layers and the alerts they raise."""
    return status.check_layer_consistency(layer_status(spark, data_dir))


def stage_freshness(
    spark: SparkSession,
    data_dir: str,
    first_check: datetime = period.PERIOD_START,
    last_check: datetime = period.PERIOD_END,
) -> DataFrame:
    """Return the freshness of each layer at every hourly check."""
    inputs = InputTables(spark, data_dir)
    updates = activity.compute_pipeline_activity(
        inputs.records, inputs.products, inputs.warehouses
    )
    return status.stage_freshness(updates, first_check, last_check)


def freshness_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hourly freshness alerts into one incident per outage."""
    return alerts.find_freshness_incidents(stage_freshness(spark, data_dir))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily bronze and silver volumes against a rolling baseline."""
    return status.volume_anomaly(
        activity.compute_ingestion_activity(InputTables(spark, data_dir).records)
    )


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of opened, changed and resolved volume and quarantine alerts."""
    lake = Lake.scratch(spark)
    alerts.reconcile_alerts(
        lake, alerts.evaluate_alerts(volume_anomaly(spark, data_dir))
    )
    return lake.table(alerts.ALERT_LOG).read()


def health_summary(
    spark: SparkSession, data_dir: str, sources: Sequence[str] | None = None
) -> DataFrame:
    """Return the daily health status, optionally limited to alerts from the domains in ``sources``."""
    return alerts.summarize_health(
        alerts.evaluate_alerts(volume_anomaly(spark, data_dir)), sources
    )


def compliance_alerts(
    spark: SparkSession, data_dir: str, as_of: date = period.REPORTING_DAY
) -> DataFrame:
    """Return the firing license and controlled drug alerts."""
    inputs = InputTables(spark, data_dir)
    return alerts.build_compliance_alerts(
        inputs.suppliers, inputs["invoices"], inputs.products, as_of
    )


def alert_board(
    spark: SparkSession, data_dir: str, now: datetime = period.PERIOD_END
) -> DataFrame:
    """Return all alerts firing at ``now``, critical first, using only the data available at that time."""
    inputs = InputTables(spark, data_dir, known_at=now)
    return board.build_alert_board(
        activity.compute_pipeline_activity(
            inputs.records, inputs.products, inputs.warehouses
        ),
        inputs,
        now,
    )


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_CHECK_DAY,
    last_day: date = period.REPORTING_DAY,
) -> DataFrame:
    """Return all alerts and the overall health at each midnight, using only the data available at that time."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    daily.run_checks(
        lake, inputs.records, inputs.extracts, inputs["invoices"], first_day, last_day
    )
    return daily.read_check_history(lake)


def artifact_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log and summarize the files in each bronze, silver and quarantine directory."""
    lake = Lake.scratch(spark)
    records = InputTables(spark, data_dir).records

    def load_domain(domain: Domain) -> None:
        layers.import_bronze(lake, domain, records)
        layers.build_silver(lake, domain)

    run_concurrently(spark, *(partial(load_domain, domain) for domain in DOMAINS))
    return artifacts.summarize_artifacts(lake)
