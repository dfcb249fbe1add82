"""State machine for approving, sending, receiving and cancelling purchase orders.

    DRAFT -> APPROVED -> SENT -> RECEIVED
    DRAFT or APPROVED -> CANCELLED

No state is ever re-entered, so each transition is triggered by the first request for its route after
the previous transition. This takes three min aggregations per order and avoids a sequential replay.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PRODUCT_WAREHOUSE_KEY, STOCK_RECEIVED
from rxlake.functions.text import sql_list
from rxlake.functions.times import format_utc_iso
from rxlake.intake import outbox
from rxlake.operators.frames import summarize, union_all
from rxlake.operators.skew import with_group_aggregates
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec
from rxlake.warehouse.reorder import DRAFTED_ORDERS


class OrderTransition(NamedTuple):
    """A state transition: its route, target status, and rejection code for an order in the wrong state."""

    route: str
    status: str
    refusal: str

    @property
    def result(self) -> str:
        """The result code for a successful transition."""
        return self.status.lower()


APPROVE = OrderTransition("order_approve", "APPROVED", "not_found_or_wrong_state")
SEND = OrderTransition("order_send", "SENT", "not_found_or_not_approved")
RECEIVE = OrderTransition("order_receive", "RECEIVED", "not_found_or_not_sent")
CANCEL = OrderTransition("order_cancel", "CANCELLED", "not_found_or_already_terminal")
TRANSITIONS = (APPROVE, SEND, RECEIVE, CANCEL)

ORDER_REQUEST_COLUMNS = ("request_id", "po_id", "route", "received_at", "operator_name")
ORDER_OUTCOMES = TableSpec(
    "requests/order_outcomes",
    ("request_id",),
    """request_id bigint, po_id string, route string, received_at timestamp, operator_name string,
       applied boolean, result string, status_after string""",
)
RECEIPT_MESSAGES = TableSpec(
    "outbox/order_receipts", ("po_id",), f"po_id string, {outbox.MESSAGE_SCHEMA}"
)


def order_requests(requests: DataFrame) -> DataFrame:
    """Filter requests to the four order routes."""
    return requests.filter(f"route IN {sql_list(t.route for t in TRANSITIONS)}").select(
        *ORDER_REQUEST_COLUMNS
    )


def _first(transition: OrderTransition, precondition: str) -> Column:
    return F.expr(
        f"min(IF(route = '{transition.route}' AND ({precondition}), place, NULL))"
    )


def order_outcomes(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the outcome of each order request in arrival order, starting from the order's stored status."""
    timeline = union_all(
        [
            requests.selectExpr("*", "struct(received_at, request_id) AS place"),
            orders.select("po_id", "status"),
        ]
    )
    not_cancelled = "(first_cancel IS NULL OR place < first_cancel)"
    with_transitions = with_group_aggregates(
        timeline,
        ["po_id"],
        {"stored": F.max("status"), "first_cancel": _first(CANCEL, "true")},
        {APPROVE.result: _first(APPROVE, f"stored = 'DRAFT' AND {not_cancelled}")},
        {
            SEND.result: _first(
                SEND, f"(stored = 'APPROVED' OR place > approved) AND {not_cancelled}"
            )
        },
        {RECEIVE.result: _first(RECEIVE, "stored = 'SENT' OR place > sent")},
    ).selectExpr(
        "*",
        f"IF(stored IN ('DRAFT', 'APPROVED') AND sent IS NULL, first_cancel, NULL) AS {CANCEL.result}",
    )

    is_applied = " OR ".join(f"place <=> {t.result}" for t in TRANSITIONS)
    result_cases = " ".join(
        f"WHEN '{t.route}' THEN IF(applied, '{t.result}', '{t.refusal}')"
        for t in TRANSITIONS
    )
    status_cases = " ".join(
        f"WHEN place >= {t.result} THEN '{t.status}'" for t in reversed(TRANSITIONS)
    )
    return with_transitions.filter("request_id IS NOT NULL").selectExpr(
        *ORDER_REQUEST_COLUMNS,
        f"{is_applied} AS applied",
        f"CASE route {result_cases} END AS result",
        f"CASE {status_cases} ELSE stored END AS status_after",
    )


def apply_outcomes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Update each order's status, timestamps and approver from its outcomes, and add request counts.

    Idempotent: reapplying the same outcomes has no effect.
    """
    outcome_summary = summarize(
        outcomes,
        ["po_id"],
        **{
            t.result: f"max(received_at) FILTER (WHERE result = '{t.result}')"
            for t in TRANSITIONS
        },
        approver=f"max({outbox.OPERATOR}) FILTER (WHERE result = '{APPROVE.result}')",
        applied_requests="count_if(applied)",
        refused_requests="count_if(NOT applied)",
    )
    status_cases = " ".join(
        f"WHEN {t.result} IS NOT NULL THEN '{t.status}'" for t in reversed(TRANSITIONS)
    )
    updates = {
        "status": f"CASE {status_cases} ELSE status END",
        "approved_at": "coalesce(approved, approved_at)",
        "approved_by": "coalesce(approver, approved_by)",
        "sent_at": "coalesce(sent, sent_at)",
        "received_at": "coalesce(received, received_at)",
    }
    return orders.join(outcome_summary, "po_id", "left").selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in orders.columns),
        "coalesce(applied_requests, 0) AS applied_requests",
        "coalesce(refused_requests, 0) AS refused_requests",
    )


def build_receipt_messages(
    orders: DataFrame, outcomes: DataFrame, id_seed: str = outbox.DEFAULT_ID_SEED
) -> DataFrame:
    """Build a stock receipt message for each order that a request transitioned to RECEIVED.

    Orders have no expiry date, so the silver layer quarantines these events until they are resent
    with one.
    """
    receipts = outcomes.filter(f"result = '{RECEIVE.result}'").select(
        "po_id",
        outbox.event_id(id_seed, "'po_received:' || po_id").alias("event_id"),
        format_utc_iso("received_at").alias("event_time"),
        F.expr(f"{outbox.OPERATOR} AS producer"),
    )
    order_details = orders.selectExpr(
        "po_id",
        f"'{STOCK_RECEIVED}' AS event_type",
        *PRODUCT_WAREHOUSE_KEY,
        "'PO-' || upper(left(po_id, 8)) AS batch_number",
        "ordered_quantity AS quantity_delta",
        "supplier_id",
    )
    return outbox.to_messages(receipts.join(order_details, "po_id"), "po_id")


def run_order_requests(
    lake: Lake, initial_orders: DataFrame, requests: DataFrame
) -> None:
    """Process requests that have no stored outcome yet, then update the lake's drafted orders.

    Outcomes are written first and the orders are derived from them. If a run fails between the two
    writes, the next run completes it without applying any request twice.
    """
    order_table = lake.table(DRAFTED_ORDERS)
    outcome_table = lake.table(ORDER_OUTCOMES)
    stored_orders = order_table.read() if order_table.exists() else initial_orders
    stored_outcomes = outcome_table.read()
    pending_requests = order_requests(requests).join(
        stored_outcomes.select("request_id"), "request_id", "left_anti"
    )
    outcome_table.upsert(
        order_outcomes(apply_outcomes(stored_orders, stored_outcomes), pending_requests)
    )
    order_table.replace(apply_outcomes(stored_orders, outcome_table.read()))


def store_receipt_messages(lake: Lake) -> None:
    """Rebuild the stock receipt outbox from the lake's order outcomes."""
    messages = build_receipt_messages(
        lake.table(DRAFTED_ORDERS).read(), lake.table(ORDER_OUTCOMES).read()
    )
    lake.table(RECEIPT_MESSAGES).replace(messages)
