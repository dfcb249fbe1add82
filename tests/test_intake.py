"""Test Spark's processing of operator requests against worked examples and sequential reference replays."""

import json
import uuid

import pytest

from rxlake.definitions import definition
from rxlake.events.domains import INVENTORY
from rxlake.events.producer_contract import find_contract_violations
from rxlake.events.silver import build_silver_events
from rxlake.intake import ledger, orders, outbox, policies, queries, retries, stock
from rxlake.intake.retries import detect_retries
from rxlake.intake.stock_rules import filter_well_formed_requests
from rxlake.operators.skew import SLICE_ROWS_SETTING
from rxlake.warehouse.reorder import DRAFTED_ORDERS
from tests import replay
from tests.replay import make_stock_request
from tests.support import (
    DAY,
    assert_matches,
    timestamp_at,
    bronze,
    make_input_df,
    make_inputs,
    record,
    rows,
    run_duckdb_sql,
)


def get_request_outcomes(spark, requests):
    outcomes_df = stock.stock_outcomes(
        make_input_df(spark, "operator_requests", requests)
    )
    outcome_rows = rows(outcomes_df, "request_id", "outcome", "on_hand_after")
    assert len(outcome_rows) == len(requests)
    return {
        request_id: (outcome, on_hand) for request_id, outcome, on_hand in outcome_rows
    }


def test_request_outcomes_across_lot_lifecycle(spark):
    cases = [
        (make_stock_request(1, "sold", 1, idempotency_key="k"), ("unknown_lot", None)),
        (make_stock_request(2, "received", 10), ("accepted", 10)),
        (make_stock_request(3, "sold", 11), ("insufficient_stock", None)),
        (make_stock_request(4, "sold", -4, idempotency_key="k"), ("accepted", 6)),
        (
            make_stock_request(5, "sold", 4, DAY, idempotency_key=" k "),
            ("replayed", None),
        ),
        (
            make_stock_request(6, "expired", 6, DAY + 0.000001, idempotency_key="k"),
            ("accepted", 0),
        ),
        (
            make_stock_request(7, "adjusted", -5, 2 * DAY, idempotency_key=" "),
            ("accepted", 0),
        ),
        (
            make_stock_request(8, "adjusted", 3, 2 * DAY, idempotency_key=" "),
            ("accepted", 3),
        ),
        (
            make_stock_request(9, "sold", -(2**31), 2 * DAY),
            ("insufficient_stock", None),
        ),
        (make_stock_request(10, "received", -1), ("invalid", None)),
        (make_stock_request(11, "sold", 1, sale_id=""), ("invalid", None)),
        (make_stock_request(12, "adjusted", 0), ("invalid", None)),
        (make_stock_request(13, "expired", 1, batch_number=None), ("invalid", None)),
    ]
    expected = {request["request_id"]: outcome for request, outcome in cases}
    assert (
        get_request_outcomes(spark, [request for request, _ in reversed(cases)])
        == expected
    )


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize(
    "receipt_share", [0.02, 0.35, 0.8], ids=["starved", "balanced", "plentiful"]
)
def test_stock_outcomes_match_sequential_replay(spark, configure, receipt_share):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    requests = replay.random_stock_requests(3, 400, receipt_share)
    assert get_request_outcomes(spark, requests) == replay.replay_stock(requests)


@pytest.mark.usefixtures("any_group_size")
def test_stock_outcomes_match_replay_when_every_balance_depends_on_initial_stock(spark):
    requests = [make_stock_request(0, "received", 1)]
    requests += [
        make_stock_request(n, "received" if n % 3 == 0 else "sold", 2, n)
        for n in range(1, 150)
    ]
    assert get_request_outcomes(spark, requests) == replay.replay_stock(requests)


def spy_on_row_counts(monkeypatch, module, func_name):
    """Patch a function and return a list that records its input DataFrame's row count on each call."""
    counts = []
    original_func = getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda df, *args: counts.append(df.count()) or original_func(df, *args),
    )
    return counts


def test_only_lots_with_a_conflict_are_scanned_in_python(spark, monkeypatch):
    scanned_counts = spy_on_row_counts(monkeypatch, ledger, "scan_groups")
    conflict_free_cases = [
        ("sold", 1, "k"),
        ("received", 5, "k"),
        ("sold", 9, "k"),
        ("adjusted", -9, None),
        ("received", 2, None),
    ]
    requests = [
        make_stock_request(n, route, quantity, idempotency_key=key)
        for n, (route, quantity, key) in enumerate(conflict_free_cases)
    ]
    requests += [
        make_stock_request(8, "received", 1, batch_number="low"),
        make_stock_request(9, "sold", 2, batch_number="low"),
    ]
    assert get_request_outcomes(spark, requests) == replay.replay_stock(requests)
    assert scanned_counts == [2]


@pytest.mark.parametrize("count", [150, 300])
def test_worst_case_hot_lot_processing_scales_linearly(
    spark, configure, monkeypatch, count
):
    configure({SLICE_ROWS_SETTING: 25})
    rows_per_pass = spy_on_row_counts(monkeypatch, ledger, "_decide")
    requests = [
        make_stock_request(n, "received", 1 + n, n * DAY // 11, idempotency_key="k")
        for n in range(count)
    ]
    assert get_request_outcomes(spark, requests) == replay.replay_stock(requests)
    assert len(rows_per_pass) > ledger.SPECULATIVE_PASSES
    assert 2 * count < sum(rows_per_pass) < 4.2 * count


def test_only_key_sessions_exceeding_idempotency_window_are_scanned_in_python(
    spark, monkeypatch
):
    scanned_counts = spy_on_row_counts(monkeypatch, retries, "scan_groups")
    days = [0, 0.5, 1, 5, 6, 6.5, 7.5, 10]
    requests = [
        make_stock_request(n, "received", 1, day * DAY, idempotency_key="k")
        for n, day in enumerate(days)
    ]
    result_df = detect_retries(
        filter_well_formed_requests(make_input_df(spark, "operator_requests", requests))
    )
    assert dict(rows(result_df, "request_id", "executed_request_id")) == dict(
        enumerate([0, 0, 0, 3, 3, 5, 5, 7])
    )
    assert scanned_counts == [2]


@pytest.mark.usefixtures("any_group_size")
def test_retry_detection_matches_sequential_replay(spark):
    requests = replay.random_stock_requests(4, 500, 0.3)
    result_df = detect_retries(
        filter_well_formed_requests(make_input_df(spark, "operator_requests", requests))
    )
    assert sorted(rows(result_df, "request_id", "executed_request_id")) == sorted(
        replay.replay_retries(requests).items()
    )


def test_stock_intake_writes_lots_outcomes_and_valid_events(spark, lake):
    routes = ["received", "sold", "expired", "adjusted"]
    requests = [
        make_stock_request(n, route, 5, n / 2) for n, route in enumerate(routes)
    ]
    stock.run_stock_intake(lake, make_input_df(spark, "operator_requests", requests))
    lots_df = lake.table(stock.LOTS).read()
    assert rows(
        lots_df, "quantity_on_hand", "accepted_requests", "refused_requests"
    ) == [(5, 3, 1)]
    assert lake.table(stock.STOCK_OUTCOMES).read().count() == 4

    messages = sorted(
        rows(lake.table(stock.STOCK_MESSAGES).read(), "request_id", "key", "value")
    )
    assert {key for _, key, _ in messages} == {"p1"}
    sale = json.loads(messages[1][2])
    assert sale["event_time"] == "2026-01-10T00:00:00.500000+00:00"
    assert sale["event_id"] == str(
        uuid.uuid5(uuid.NAMESPACE_URL, f"local:sold:sale1:{sale['event_time']}")
    )
    assert (sale["payload"]["supplier_id"], sale["payload"]["reason"]) == (None, None)

    bronze_df = bronze(spark, [record(value) for _, _, value in messages])
    assert find_contract_violations(bronze_df, INVENTORY).count() == 0
    assert sorted(
        rows(build_silver_events(bronze_df, INVENTORY), "quantity_delta")
    ) == [(-5,), (5,), (5,)]


def test_outbox_delivers_each_message_once(spark, lake):
    deliveries = []
    for count in (1, 3, 3):
        requests = [make_stock_request(n, "received", 5, n) for n in range(count)]
        stock.run_stock_intake(
            lake, make_input_df(spark, "operator_requests", requests)
        )
        outbox.deliver_pending_messages(
            lake,
            stock.STOCK_MESSAGES,
            lambda pending_df: deliveries.append(
                sorted(rows(pending_df, "request_id"))
            ),
        )
    assert deliveries == [[(0,)], [(1,), (2,)], []]


@pytest.mark.usefixtures("any_group_size")
@pytest.mark.parametrize(
    "query", [queries.order_request_outcomes, queries.order_receipt_events]
)
def test_order_requests_match_reference_sql(spark, tmp_path, query):
    pending_orders, requests = replay.random_orders_and_requests(5)
    data_dir = make_inputs(
        spark, tmp_path, pending_orders=pending_orders, operator_requests=requests
    ).data_dir
    assert_matches(
        query(spark, data_dir), run_duckdb_sql(data_dir, definition(query.__name__))
    )


def test_rejected_order_request_stays_rejected_on_rerun(spark, lake):
    orders_df = make_input_df(
        spark,
        "pending_orders",
        [{"po_id": "abcdef0123", "status": "DRAFT", "ordered_quantity": 7}],
    )
    routes = ["order_send", "order_approve", "order_send", "order_receive"]
    requests = [
        {
            "request_id": n,
            "received_at": timestamp_at(n),
            "route": r,
            "po_id": "abcdef0123",
        }
        for n, r in enumerate(routes)
    ]

    def apply_requests(count):
        orders.run_order_requests(
            lake, orders_df, make_input_df(spark, "operator_requests", requests[:count])
        )
        return rows(
            lake.table(DRAFTED_ORDERS).read(),
            "status",
            "approved_by",
            "approved_at",
            "sent_at",
            "received_at",
        )

    assert (
        apply_requests(2)
        == apply_requests(2)
        == [("APPROVED", "webapp", timestamp_at(1), None, None)]
    )
    assert apply_requests(4) == [
        ("RECEIVED", "webapp", timestamp_at(1), timestamp_at(2), timestamp_at(3))
    ]
    orders.store_receipt_messages(lake)
    receipts_df = outbox.from_messages(
        lake.table(orders.RECEIPT_MESSAGES).read(), "po_id"
    )
    assert rows(receipts_df, "batch_number", "quantity_delta", "expiry_date") == [
        ("PO-ABCDEF01", 7, None)
    ]


@pytest.mark.usefixtures("any_group_size")
def test_policy_requests_match_sequential_replay(spark, lake):
    existing_policies, requests = replay.random_policies_and_requests(6)
    expected = replay.replay_policies(existing_policies, requests)
    policies.run_policy_requests(
        lake,
        make_input_df(spark, "reorder_policies", existing_policies),
        make_input_df(spark, "operator_requests", requests),
    )
    merged_df = lake.table(policies.POLICIES).read()
    assert sorted(rows(merged_df)) == sorted(
        (*key, *(policy[column] for column in merged_df.columns[2:]))
        for key, policy in expected.items()
    )
    active_product_ids = {
        policy["product_id"] for policy in expected.values() if policy["active"]
    }
    assert sorted(rows(spark.table("active_policies"), "product_id")) == [
        (product_id,) for product_id in sorted(active_product_ids)
    ]
