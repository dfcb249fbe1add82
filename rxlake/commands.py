"""CLI command handlers. If a handler returns a DataFrame, the CLI displays or saves it."""

from argparse import Namespace
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from rxlake.catalog import get_optional_parameters
from rxlake.events.domains import DOMAINS, INVENTORY, SALES
from rxlake.events.layers import build_silver, read_bronze, require_silver
from rxlake.events.references import unknown_references
from rxlake.inputs import InputTables
from rxlake.intake import orders, outbox, policies, stock
from rxlake.monitoring import alerts, board, daily, status
from rxlake.monitoring.activity import read_layer_activity
from rxlake.monitoring.artifacts import summarize_artifacts
from rxlake.operators.frames import union_all
from rxlake.plans.gold import build_gold
from rxlake.plans.inventory_flow import run_inventory_flow
from rxlake.plans.live_load import load_live_silver
from rxlake.plans.operator_stock import load_operator_events, reconcile_operator_stock
from rxlake.plans.publish import build_warehouse, publish_warehouse
from rxlake.plans.repairs import REPAIR_OUTCOMES, apply_repairs
from rxlake.plans.tables import compact_tables, publish_tables
from rxlake.plans.views import publish_operational_views, publish_views
from rxlake.sources import broker
from rxlake.sources.jdbc import Database
from rxlake.storage.lake import Lake
from rxlake.streaming import requests as request_streams
from rxlake.streaming import silver as silver_stream
from rxlake.streaming import totals
from rxlake.streaming.bronze import (
    backfill_bronze,
    ingest_bronze,
    recover_lost_checkpoint,
)
from rxlake.warehouse import staging
from rxlake.warehouse.balance import (
    LOT_BALANCES,
    compute_lot_balances,
    refresh_balances,
)
from rxlake.warehouse.dimensions import refresh_dimensions
from rxlake.warehouse.drift import detect_fact_drift
from rxlake.warehouse.facts import fact_folder, load_facts, read_facts
from rxlake.warehouse.quality import failed_checks
from rxlake.warehouse.reorder import run_reorder_check


class MissingOption(ValueError):
    """Raised when an option required by a command is missing."""


class Run:
    """The Spark session, parsed options, lake and input tables for one CLI invocation."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options

    def required(self, name: str) -> str:
        """Return a required option's value, or raise MissingOption if it is not set."""
        value = getattr(self.options, name)
        if value is None:
            raise MissingOption(f"This command needs --{name}.")
        return value

    @cached_property
    def lake(self) -> Lake:
        """The lake specified by --lake."""
        return Lake(self.spark, self.required("lake"), self.options.checkpoints)

    @cached_property
    def inputs(self) -> InputTables:
        """The input tables specified by --data and --source-database."""
        url = self.options.source_database
        database = Database.from_settings(self.spark, url, "source") if url else None
        return InputTables(self.spark, self.required("data"), database)

    @cached_property
    def activity(self) -> DataFrame:
        """Activity data for each layer of the lake."""
        return read_layer_activity(self.lake)

    @cached_property
    def bronze(self) -> DataFrame:
        """The union of raw bronze records across all domains."""
        return union_all(read_bronze(self.lake, domain) for domain in DOMAINS)

    def records(self, topic: str, start: str = broker.EARLIEST) -> DataFrame:
        """Stream broker records from Kafka if --kafka is set, otherwise from the input tables."""
        if self.options.kafka:
            return broker.stream_kafka(self.spark, self.options.kafka, [topic], start)
        return self.inputs.stream_records()


def ingest(run: Run) -> None:
    """Stream a domain's raw records into bronze."""
    options = run.options
    skipped_records = (
        run.inputs.records
        if options.start == broker.LATEST and not options.kafka
        else None
    )
    records = run.records(options.domain.topic, options.start)
    ingest_bronze(
        run.lake, records, options.domain, options.every, skipped_records
    ).awaitTermination()


def recover(run: Run) -> None:
    """Restart a domain's ingestion after checkpoint loss and backfill the skipped records."""
    domain = run.options.domain
    captured_log = None if run.options.kafka else run.inputs.records
    recover_lost_checkpoint(run.lake, domain, captured_log)
    ingest_bronze(run.lake, run.records(domain.topic), domain).awaitTermination()
    if captured_log is not None:
        backfill_bronze(run.lake, captured_log, domain)


def silver(run: Run) -> None:
    """Rebuild a domain's silver and quarantine datasets from bronze."""
    validator = (
        partial(unknown_references, inputs=run.inputs)
        if run.options.check_references
        else None
    )
    build_silver(run.lake, run.options.domain, validator=validator)


def repair(run: Run) -> DataFrame:
    """Apply manual repairs of quarantined records to silver and the fact tables."""
    apply_repairs(run.lake, run.inputs["record_repairs"], run.options.run_time)
    return run.lake.table(REPAIR_OUTCOMES).read()


def stage(run: Run) -> None:
    """Overwrite a domain's staging table with its silver events, in the lake or an external database."""
    require_silver(run.lake, run.options.domain)
    if run.options.target_database:
        database = Database.from_settings(
            run.spark, run.options.target_database, "target"
        )
        staging.stage_to_database(run.lake, run.options.domain, database)
    else:
        staging.stage(run.lake, run.options.domain)


def load_live(run: Run) -> None:
    """Incrementally append facts from a domain's live silver table."""
    load_live_silver(run.lake, run.options.domain, run.options.run_time)


def dimensions(run: Run) -> None:
    """Merge new master data extracts into the product, supplier and warehouse dimensions."""
    refresh_dimensions(run.lake, run.inputs.extracts)


def facts(run: Run) -> None:
    """Append a domain's staged events to its fact table, skipping those already loaded."""
    run.lake.require(staging.staging_folder(run.options.domain))
    load_facts(run.lake, run.options.domain, run.options.run_time)


def check(run: Run) -> None:
    """Run a domain's quality checks and fail if any finds an issue."""
    run.lake.require(staging.staging_folder(run.options.domain))
    failed_checks(run.lake, run.options.domain, strict=True)


def gold(run: Run) -> None:
    """Stage, refresh dimensions, load facts and check quality for one domain."""
    build_gold(
        run.lake,
        run.options.domain,
        run.inputs.extracts,
        run.options.run_time,
        run.options.strict,
    )


def warehouse(run: Run) -> None:
    """Build facts and balances for all domains from the event log, and publish reports as persistent views."""
    build_warehouse(run.lake, run.inputs, run.options.run_time)
    publish_warehouse(run.lake, run.inputs, run.options.database, run.options.run_time)


def drift(run: Run) -> DataFrame:
    """List stored facts whose latest bronze record differs or is invalid."""
    return detect_fact_drift(run.lake, run.bronze)


def balances(run: Run) -> None:
    """Refresh the stored lot balances from the inventory facts."""
    run.lake.require(fact_folder(INVENTORY))
    refresh_balances(run.lake, compute_lot_balances(read_facts(run.lake, INVENTORY)))


def reorder(run: Run) -> None:
    """Draft purchase orders for stock below its reorder point."""
    run.lake.require(LOT_BALANCES.folder)
    latest_policies = policies.get_latest_policies(
        run.lake, run.inputs["reorder_policies"]
    )
    run_reorder_check(
        run.lake,
        latest_policies,
        run.inputs.products,
        run.inputs["pending_orders"],
        run.options.run_time,
    )


def inventory_flow(run: Run) -> DataFrame:
    """Run the inventory pipeline from ingestion to draft purchase orders."""
    records = run.records(INVENTORY.topic)
    return run_inventory_flow(
        run.lake, records, run.inputs, run.options.run_time, run.options.strict
    )


def stock_requests(run: Run) -> None:
    """Apply stock requests to lots and write the resulting events to the outbox."""
    stock.run_stock_intake(run.lake, run.inputs["operator_requests"])


def order_requests(run: Run) -> None:
    """Apply new order requests to draft orders and write stock receipts to the outbox."""
    orders.run_order_requests(
        run.lake, run.inputs["pending_orders"], run.inputs["operator_requests"]
    )
    orders.store_receipt_messages(run.lake)


def operator_stock(run: Run) -> DataFrame:
    """Load stock requests and order receipts directly into the warehouse, then reconcile it with operator stock."""
    load_operator_events(run.lake, run.inputs, run.options.run_time)
    return reconcile_operator_stock(run.lake)


def policy_requests(run: Run) -> None:
    """Merge the policy requests into the reorder policies."""
    policies.run_policy_requests(
        run.lake, run.inputs["reorder_policies"], run.inputs["operator_requests"]
    )


def publish(run: Run) -> None:
    """Publish pending outbox events to Kafka."""
    servers = run.required("kafka")
    for messages in (stock.STOCK_MESSAGES, orders.RECEIPT_MESSAGES):
        outbox.deliver_pending_messages(
            run.lake, messages, lambda pending: broker.send_to_kafka(pending, servers)
        )


def live_silver(run: Run) -> None:
    """Stream a domain's events into its live silver and quarantine tables."""
    domain = run.options.domain
    silver_stream.stream_silver(
        run.lake, run.records(domain.topic), domain, run.options.every
    ).awaitTermination()


LIVE_TABLES = {
    "balances": lambda run, interval: totals.stream_balances(
        run.lake, run.records(INVENTORY.topic), interval
    ),
    "revenue": lambda run, interval: totals.stream_hourly_revenue(
        run.lake, run.records(SALES.topic), interval
    ),
    "retries": lambda run, interval: request_streams.stream_retries(
        run.lake, run.inputs.stream_requests(), interval
    ),
    "lots": lambda run, interval: request_streams.stream_lots(
        run.lake, run.inputs.stream_requests(), interval
    ),
    "orders": lambda run, interval: request_streams.stream_orders(
        run.lake, run.inputs.stream_requests(), run.inputs["pending_orders"], interval
    ),
}


def live(run: Run) -> None:
    """Run the streaming query that updates the selected live table."""
    LIVE_TABLES[run.options.table](run, run.options.every).awaitTermination()


def compact(run: Run) -> None:
    """Compact pending changes in all tables for faster reads, and print the directories eligible for expiration."""
    for folder in compact_tables(run.lake):
        print(folder)


def _reconcile_alerts(run: Run, now: datetime) -> DataFrame:
    alerts.reconcile_alerts(run.lake, board.evaluate_completed_days(run.activity, now))
    return run.lake.table(alerts.ACTIVE_ALERTS).read().orderBy("severity", "alert_id")


def _check_health(run: Run, now: datetime) -> DataFrame:
    """Run outstanding midnight checks for all rules. With --source, count only alerts from those sources."""
    inputs = run.inputs
    today = now.astimezone(UTC).date()
    daily.run_checks(
        run.lake, run.bronze, inputs.extracts, inputs["invoices"], today, today
    )
    health = run.lake.table(daily.HEALTH).read()
    if run.options.source:
        active_alerts = (
            run.lake.table(daily.OBSERVATIONS).read().filter("status = 'ACTIVE'")
        )
        checks = health.select("check_date").join(active_alerts, "check_date", "left")
        health = alerts.summarize_health(
            checks.withColumnRenamed("check_date", "alert_date"), run.options.source
        )
    return health.orderBy("check_date", ascending=False)


MONITORS = {
    "board": lambda run, now: board.build_alert_board(run.activity, run.inputs, now),
    "status": lambda run, now: status.layer_status(run.activity),
    "consistency": lambda run, now: status.check_layer_consistency(
        status.layer_status(run.activity)
    ),
    "freshness": lambda run, now: board.compute_latest_freshness(run.activity, now),
    "volume": lambda run, now: status.volume_anomaly(run.activity),
    "alerts": _reconcile_alerts,
    "health": _check_health,
    "artifacts": lambda run, now: summarize_artifacts(run.lake),
}


def monitor(run: Run) -> DataFrame:
    """Run a monitoring report on the lake's layers."""
    return MONITORS[run.options.report](run, run.options.run_time)


def sql(run: Run) -> DataFrame:
    """Run SQL against the lake's tables and views, including operational table views if --data is set."""
    publish_tables(run.lake)
    for domain in DOMAINS:
        publish_views(run.lake, domain, run.options.run_time)
    if run.options.data:
        publish_operational_views(run.lake, run.inputs, run.options.run_time)
    return run.spark.sql(run.options.statement)


def query(run: Run) -> DataFrame:
    """Run a named query directly against the input tables."""
    query_fn = run.options.query
    parameters = {
        parameter.name: getattr(run.options, parameter.name)
        for parameter in get_optional_parameters(query_fn)
    }
    return query_fn(run.spark, run.required("data"), **parameters)
