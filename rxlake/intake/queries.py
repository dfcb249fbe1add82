"""Entry points for running the request intake jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from rxlake.events.domains import LOT_KEY, PRODUCT_WAREHOUSE_KEY
from rxlake.inputs import InputTables
from rxlake.intake import ledger, orders, outbox, policies, stock
from rxlake.intake.stock_rules import filter_well_formed_requests
from rxlake.storage.lake import Lake


def stock_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every stock request and the stock on hand after each accepted one."""
    lake = Lake.scratch(spark)
    stock.run_stock_intake(lake, InputTables(spark, data_dir)["operator_requests"])
    return (
        lake.table(stock.STOCK_OUTCOMES)
        .read()
        .select("request_id", "route", "outcome", "on_hand_after")
    )


def lot_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock on hand for every lot after applying all stock requests."""
    outcomes = ledger.apply_requests(
        filter_well_formed_requests(InputTables(spark, data_dir)["operator_requests"])
    )
    table = Lake.scratch(spark).table(stock.LOTS)
    table.upsert(ledger.build_lot_ledger(outcomes))
    return table.read()


def stock_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory event for every accepted stock request, deserialized from its JSON message."""
    outcomes = ledger.apply_requests(
        filter_well_formed_requests(InputTables(spark, data_dir)["operator_requests"])
    )
    table = Lake.scratch(spark).table(stock.STOCK_MESSAGES)
    table.replace(stock.build_stock_messages(outcomes))
    return outbox.from_messages(table.read(), "request_id")


def order_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every order request and the resulting order status."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    orders.run_order_requests(
        lake, inputs["pending_orders"], inputs["operator_requests"]
    )
    return (
        lake.table(orders.ORDER_OUTCOMES)
        .read()
        .select("request_id", "po_id", "route", "result", "status_after")
    )


def order_receipt_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock receipt event for every order marked as received, deserialized from its JSON message."""
    inputs = InputTables(spark, data_dir)
    pending_orders = inputs["pending_orders"]
    outcomes = orders.order_outcomes(
        pending_orders, orders.order_requests(inputs["operator_requests"])
    )
    table = Lake.scratch(spark).table(orders.RECEIPT_MESSAGES)
    table.replace(orders.build_receipt_messages(pending_orders, outcomes))
    return outbox.from_messages(table.read(), "po_id").selectExpr(
        "po_id",
        "event_id",
        "event_type",
        "timestamp(event_time) AS event_time",
        "producer",
        *LOT_KEY,
        "expiry_date",
        "int(quantity_delta) AS quantity_delta",
        "supplier_id",
    )


def policy_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reorder policy, active or inactive, after applying all policy requests."""
    lake = Lake.scratch(spark)
    inputs = InputTables(spark, data_dir)
    policies.run_policy_requests(
        lake, inputs["reorder_policies"], inputs["operator_requests"]
    )
    return lake.table(policies.POLICIES).read()


def policy_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every policy request."""
    inputs = InputTables(spark, data_dir)
    return policies.compute_policy_request_outcomes(
        inputs["reorder_policies"], inputs["operator_requests"]
    )


def active_reorder_policies(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Return the active policy per product and warehouse after all policy requests, sorted by that key if ``ordered``."""
    inputs = InputTables(spark, data_dir)
    merged = policies.apply_policy_requests(
        inputs["reorder_policies"], inputs["operator_requests"]
    )
    active_policies = policies.get_active_policies(merged)
    return (
        active_policies.orderBy(*PRODUCT_WAREHOUSE_KEY) if ordered else active_policies
    )


def policy_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return constraint violation counts for stored and requested policies."""
    inputs = InputTables(spark, data_dir)
    return policies.count_policy_violations(
        inputs["reorder_policies"], inputs["operator_requests"]
    )
