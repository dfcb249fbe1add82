"""Run the streaming jobs over a data directory until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from rxlake.events.domains import DOMAINS, INVENTORY, PROCUREMENT, SALES, Domain
from rxlake.events.layers import read_bronze
from rxlake.inputs import InputTables
from rxlake.operators.frames import union_all
from rxlake.storage.lake import Lake
from rxlake.streaming import requests, silver, totals
from rxlake.streaming.bronze import ingest_bronze


def _ingest_and_read_bronze(
    spark: SparkSession, data_dir: str, domain: Domain
) -> DataFrame:
    lake = Lake.scratch(spark)
    ingest_bronze(
        lake, InputTables(spark, data_dir).stream_records(), domain
    ).awaitTermination()
    return read_bronze(lake, domain)


def inventory_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw stock movement records into bronze and return them."""
    return _ingest_and_read_bronze(spark, data_dir, INVENTORY)


def procurement_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw purchase order records into bronze and return them."""
    return _ingest_and_read_bronze(spark, data_dir, PROCUREMENT)


def sales_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw sale and cancellation records into bronze and return them."""
    return _ingest_and_read_bronze(spark, data_dir, SALES)


def silver_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Run the silver stream for every domain and return the combined events."""
    lake = Lake.scratch(spark)
    records = InputTables(spark, data_dir).stream_records(files_per_batch)
    queries = [silver.stream_silver(lake, records, domain) for domain in DOMAINS]
    for query in queries:
        query.awaitTermination()
    output_columns = (
        "event_id",
        "event_type",
        "event_time",
        "producer",
        "source_partition",
        "source_offset",
    )
    return union_all(
        silver.live_silver(lake, domain).selectExpr(
            f"'{domain.name}' AS domain", *output_columns
        )
        for domain in DOMAINS
    )


def balance_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the live stock balance per lot."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    totals.stream_balances(
        lake, inputs.stream_records(files_per_batch)
    ).awaitTermination()
    return totals.read_live_balances(lake, inputs.products, inputs.warehouses)


def hourly_revenue_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the live revenue per hour and currency."""
    lake = Lake.scratch(spark)
    records = InputTables(spark, data_dir).stream_records(files_per_batch)
    totals.stream_hourly_revenue(lake, records).awaitTermination()
    return lake.table(totals.HOURLY_REVENUE).read()


def idempotent_request_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return each well-formed stock request with its retry flag and the executed request it resolves to."""
    lake = Lake.scratch(spark)
    requests.stream_retries(
        lake, InputTables(spark, data_dir).stream_requests(files_per_batch)
    ).awaitTermination()
    decisions = lake.table(requests.RETRY_DECISIONS).read()
    return decisions.select(
        "request_id", "received_at", "replayed", "executed_request_id"
    )


def lot_ledger_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the live stock on hand per lot, with stock rules enforced."""
    lake = Lake.scratch(spark)
    requests.stream_lots(
        lake, InputTables(spark, data_dir).stream_requests(files_per_batch)
    ).awaitTermination()
    return requests.read_live_lots(lake)


def order_state_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the live status and milestones of every drafted order."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    requests.stream_orders(
        lake, inputs.stream_requests(files_per_batch), inputs["pending_orders"]
    ).awaitTermination()
    milestone_columns = ("approved_at", "approved_by", "sent_at", "received_at")
    orders = lake.table(requests.LIVE_ORDERS).read()
    return orders.select(
        "po_id", "status", *milestone_columns, "applied_requests", "refused_requests"
    )
