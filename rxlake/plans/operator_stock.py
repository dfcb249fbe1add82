"""Load operator requests into the warehouse and reconcile its balances against the operators' stock on hand."""

from datetime import datetime

from pyspark.sql import DataFrame

from rxlake.events.domains import INVENTORY, LOT_KEY
from rxlake.events.layers import (
    append_to_bronze,
    build_silver,
    read_bronze,
    read_silver,
)
from rxlake.inputs import InputTables
from rxlake.intake import orders, outbox, stock
from rxlake.operators.frames import summarize, union_all
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.warehouse.balance import compute_lot_balances, refresh_balances
from rxlake.warehouse.dimensions import refresh_dimensions
from rxlake.warehouse.facts import load_facts, read_facts
from rxlake.warehouse.staging import stage

# Sentinel partition for events written directly from the outbox to bronze. Their offset is the request ID.
OUTBOX_PARTITION = -1


def load_operator_events(lake: Lake, inputs: InputTables, run_time: datetime) -> None:
    """Apply stock and order requests, then load their events through bronze and silver into the lot balances.

    Each event's source position is derived from its request, so rerunning after an interruption
    neither emits nor loads duplicates.
    """
    requests = inputs["operator_requests"]

    def process_order_requests() -> None:
        orders.run_order_requests(lake, inputs["pending_orders"], requests)
        orders.store_receipt_messages(lake)

    run_concurrently(
        lake.spark,
        lambda: stock.run_stock_intake(lake, requests),
        process_order_requests,
        lambda: refresh_dimensions(lake, inputs.extracts),
    )
    records = _read_outbox_messages(lake).selectExpr(
        "key AS kafka_key",
        "value AS raw_event",
        "topic AS source_topic",
        f"{OUTBOX_PARTITION} AS source_partition",
        "request_id AS source_offset",
        "timestamp(get_json_object(value, '$.event_time')) AS source_kafka_timestamp",
    )
    append_to_bronze(lake, INVENTORY, records)
    build_silver(lake, INVENTORY, read_bronze(lake, INVENTORY))
    stage(lake, INVENTORY)
    load_facts(lake, INVENTORY, run_time)
    refresh_balances(lake, compute_lot_balances(read_facts(lake, INVENTORY)))


def reconcile_operator_stock(lake: Lake) -> DataFrame:
    """For each lot with operator events, split the emitted quantity by load status and reconcile with stock on hand."""
    outbox_filter = f"source_partition = {OUTBOX_PARTITION}"
    quantities = [
        outbox.from_messages(_read_outbox_messages(lake), "request_id").selectExpr(
            *LOT_KEY, "quantity_delta AS emitted"
        ),
        read_silver(lake, INVENTORY)
        .filter(outbox_filter)
        .selectExpr(*LOT_KEY, "quantity_delta AS passed"),
        read_facts(lake, INVENTORY)
        .filter(outbox_filter)
        .selectExpr(*LOT_KEY, "quantity_delta AS loaded"),
        lake.table(stock.LOTS).read().selectExpr(*LOT_KEY, "quantity_on_hand AS held"),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("emitted", "passed", "loaded", "held")
    }
    lot_totals = summarize(
        union_all(quantities), LOT_KEY, event_count="count(emitted)", **sum_exprs
    )
    return lot_totals.filter("event_count > 0").selectExpr(
        *LOT_KEY,
        "event_count",
        "emitted AS emitted_quantity",
        "loaded AS warehouse_quantity",
        "passed - loaded AS unloaded_quantity",
        "emitted - passed AS quarantined_quantity",
        "held AS quantity_on_hand",
        "held - loaded AS difference",
    )


def _read_outbox_messages(lake: Lake) -> DataFrame:
    """Return the union of the stock and receipt outboxes, with each message's request ID."""
    receipts = (
        lake.table(orders.ORDER_OUTCOMES)
        .read()
        .filter(f"result = '{orders.RECEIVE.result}'")
    )
    receipt_messages = (
        lake.table(orders.RECEIPT_MESSAGES)
        .read()
        .join(receipts.select("po_id", "request_id"), "po_id")
    )
    return (
        lake.table(stock.STOCK_MESSAGES)
        .read()
        .unionByName(receipt_messages.drop("po_id"))
    )
