"""Tests for edge cases in report business rules. All people and accounts are synthetic test data."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rxlake.events.domains import INVENTORY, PROCUREMENT, SALES
from rxlake.events.silver import build_silver_events
from rxlake.reports import (
    audit,
    customers,
    finance,
    inventory,
    procurement,
    queries,
    sales,
    staff,
    suppliers,
)
from rxlake.sources.master import get_latest_extract
from rxlake.warehouse.balance import compute_detailed_balances, compute_lot_balances
from tests.support import (
    DAY,
    MASTER_EXTRACTS,
    timestamp_at,
    to_row_multiset,
    bronze,
    event,
    make_extract_row,
    make_input_df,
    make_inputs,
    rows,
)

TODAY = date(2026, 2, 28)


def events(spark, domain, *records):
    return build_silver_events(bronze(spark, records), domain)


def make_current_dimension(spark, entity, extract_rows=MASTER_EXTRACTS):
    return get_latest_extract(
        make_input_df(spark, "master_extracts", extract_rows), entity
    )


def test_receipts_and_sales_are_separate_in_detailed_balances_and_netted_per_lot(spark):
    movements = events(
        spark,
        INVENTORY,
        event("STOCK_RECEIVED", quantity_delta=200),
        event("STOCK_SOLD", happened=1, quantity_delta=-24, expiry_date="2026-12-31"),
        event("STOCK_ADJUSTED", happened=2, quantity_delta=-10, expiry_date=None),
    )
    assert sorted(rows(compute_detailed_balances(movements), "current_quantity")) == [
        (-24,),
        (-10,),
        (200,),
    ]
    assert rows(compute_lot_balances(movements), "current_quantity", "expiry_date") == [
        (166, date(2026, 12, 31))
    ]


def test_risk_rank_thresholds_are_0_100_and_125_percent_of_reorder_point(spark):
    expected_ranks = {-1: 1, 1: 2, 99: 2, 100: 3, 124: 3, 125: 4}
    adjustments = (
        event("STOCK_ADJUSTED", batch_number=str(n), quantity_delta=n)
        for n in expected_ranks
    )
    policy_key = {"product_id": "p1", "warehouse_id": "w1"}
    policy_values = [(1, 5, True), (2, 100, True), (3, 7, False)]
    policies = [
        {**policy_key, "policy_id": n, "reorder_point": point, "active": is_active}
        for n, point, is_active in policy_values
    ]
    risk = inventory.reorder_risk(
        compute_lot_balances(events(spark, INVENTORY, *adjustments)),
        make_input_df(spark, "reorder_policies", policies),
        make_current_dimension(spark, "product"),
        make_current_dimension(spark, "warehouse"),
    )
    assert dict(rows(risk, "current_quantity", "risk_rank")) == expected_ranks


def test_recent_movements_are_capped_at_500_rows(spark, small_dir):
    assert rows(
        queries.recent_stock_movements(spark, small_dir, limit=3), "position"
    ) == [(1,), (2,), (3,)]
    assert queries.recent_stock_movements(spark, small_dir, limit=9_999).count() == 500


def test_order_with_two_receipts_and_late_cancellation_aggregates_to_one_row(spark):
    order_events = events(
        spark,
        PROCUREMENT,
        event("PO_CREATED"),
        event("PO_APPROVED", "a", happened=5, approved_by="first"),
        event("PO_APPROVED", "b", happened=5, approved_by="second"),
        event("PO_RECEIVED", happened=DAY, received_quantity=60),
        event("PO_RECEIVED", happened=2.25 * DAY, received_quantity=50),
        event("PO_CANCELLED", happened=3 * DAY),
        event("PO_APPROVED", po_id="never created"),
    )
    columns = ("approved_by", "received_quantity", "po_status", "actual_lead_time_days")
    assert rows(procurement.compute_order_milestones(order_events), *columns) == [
        ("second", 110, "CANCELLED", Decimal("2.3"))
    ]


def test_rolling_averages_use_row_based_window_and_skip_days_without_sales(spark):
    records = [event("SALE_CANCELLED"), event("SALE_CREATED", happened=DAY, quantity=1)]
    records += [
        event("SALE_CANCELLED", happened=2 * DAY),
        event("SALE_CREATED", happened=60 * DAY, quantity=2),
    ]
    velocity = sales.sales_velocity(
        events(spark, SALES, *records),
        make_current_dimension(spark, "product"),
        make_current_dimension(spark, "warehouse"),
    )
    assert rows(velocity.orderBy("event_date"), "rolling_7d_avg") == [
        (None,),
        (1,),
        (1,),
        (Decimal("1.5"),),
    ]


def test_cancellations_use_original_sale_price(spark):
    sales_events = events(
        spark,
        SALES,
        event("SALE_CREATED", "e1", happened=9, quantity=3, unit_price=10),
        event("SALE_CANCELLED", quantity=2, unit_price=99, currency="USD"),
        event("SALE_CANCELLED", quantity=2),
        event("SALE_CANCELLED", original_event_id="lost"),
    )
    net_revenue = sales.compute_net_revenue(sales_events)
    assert set(
        rows(
            net_revenue,
            "currency",
            "units_returned",
            "net_revenue",
            "unmatched_cancellations",
        )
    ) == {
        ("INR", 4, -10, 0),
        (None, 2, 0, 1),
    }


def test_sales_join_to_product_version_valid_at_event_time(spark, tmp_path):
    extract_rows = [
        make_extract_row("product", "p1", 1, brand_name="Old"),
        make_extract_row("product", "p1", 2, brand_name="New"),
    ]
    extract_rows.append(make_extract_row("product", "other", 3))
    time_offsets = [-10 * DAY, 22 * DAY - 1, 22 * DAY, 22 * DAY + 1, 50 * DAY]
    records = [event("SALE_CREATED", happened=seconds) for seconds in time_offsets]
    inputs = make_inputs(
        spark, tmp_path, master_extracts=extract_rows, topic_records=records
    )
    sales_by_version = queries.sales_by_product_version(spark, inputs.data_dir)
    assert dict(rows(sales_by_version, "brand_name", "transactions")) == {
        None: 2,
        "Old": 1,
        "New": 2,
    }


def test_license_status_thresholds_are_0_30_and_90_days(spark):
    expected_statuses = {
        -1: "EXPIRED",
        0: "CRITICAL",
        30: "CRITICAL",
        31: "WARNING",
        90: "WARNING",
        91: "VALID",
    }
    extract_rows = [
        make_extract_row(
            "supplier",
            str(n),
            status="active",
            license_expiry_date=TODAY + timedelta(n),
        )
        for n in expected_statuses
    ]
    extract_rows += [
        make_extract_row("supplier", "undated", status="active"),
        make_extract_row("supplier", "closed", status="inactive"),
    ]
    licenses = suppliers.supplier_license_expiry(
        make_current_dimension(spark, "supplier", extract_rows), TODAY
    )
    assert dict(rows(licenses, "days_until_expiry", "license_status")) == {
        **expected_statuses,
        None: "VALID",
    }


def test_joining_line_items_and_payments_does_not_fan_out(spark):
    line_items = [{"line_total": Decimal(60)}, None, {"line_total": Decimal(40)}]
    orders = [
        {"po_id": "owing", "status": "approved", "line_items": line_items},
        {"po_id": "empty", "status": "pending"},
    ]
    payment_values = [("completed", 10), ("completed", 20), ("failed", 70)]
    payments = [
        {"related_po_id": "owing", "status": status, "amount": Decimal(amount)}
        for status, amount in payment_values
    ]
    payable = finance.accounts_payable(
        make_input_df(spark, "purchase_orders", orders),
        make_input_df(spark, "payments", payments),
        make_current_dimension(spark, "supplier"),
        TODAY,
    )
    assert rows(payable, "po_id", "po_total_amount", "outstanding_amount") == [
        ("owing", 100, 70)
    ]


@pytest.mark.usefixtures("any_group_size")
def test_repeated_payments_are_duplicates_only_within_ten_minutes(spark):
    base_payment = {
        "related_sale_id": "sale1",
        "status": "completed",
        "amount": Decimal(5),
    }
    time_offsets = [0, 600, 1_201, *range(DAY, 40 * DAY, DAY), 39 * DAY + 1]
    payments = [
        {
            **base_payment,
            "payment_id": str(seconds),
            "payment_date": timestamp_at(seconds),
        }
        for seconds in time_offsets
    ]
    duplicates = finance.find_duplicate_payments(
        make_input_df(spark, "payments", payments)
    )
    assert dict(rows(duplicates, "payment_id", "repeated_payment_id")) == {
        "600": "0",
        str(39 * DAY + 1): str(39 * DAY),
    }


def test_ages_count_completed_years(spark):
    expected_ages = {
        date(2000, 2, 28): 26,
        date(2000, 2, 29): 25,
        TODAY: 0,
        date(2026, 3, 1): None,
        None: None,
    }
    customers_df = make_input_df(
        spark,
        "customers",
        [
            {"customer_id": str(birth_date), "date_of_birth": birth_date}
            for birth_date in expected_ages
        ],
    )
    summary = customers.customer_summary(
        customers_df,
        make_input_df(spark, "invoices", []),
        make_input_df(spark, "prescriptions", []),
        TODAY,
    )
    assert dict(rows(summary, "date_of_birth", "age_years")) == expected_ages


def test_business_hours_include_8am_and_exclude_8pm(spark):
    time_offsets = [8 * 3_600 - 1, 8 * 3_600, 20 * 3_600 - 1, 20 * 3_600]
    logs = make_input_df(
        spark,
        "audit_logs",
        [{"log_id": n, "logged_at": timestamp_at(n)} for n in time_offsets]
        + [{"log_id": 0}],
    )
    after_hours_df = audit.find_after_hours_activity(
        audit.audit_activity(logs, make_input_df(spark, "staff_users", []))
    )
    assert sorted(rows(after_hours_df, "hour_of_day")) == [(7,), (20,)]


def test_role_change_requires_top_level_string_role(spark):
    roles_by_payload = {'{"role": "admin"}': "admin", '{"x": [1], "role": ""}': ""}
    roles_by_payload |= dict.fromkeys(
        [
            '{"role": 5}',
            '{"role": {"a": "b"}}',
            '{"x": {"role": "admin"}}',
            '{"role": null}',
            None,
        ]
    )
    roles_by_payload |= dict.fromkeys(
        [
            '{"role": "admin", "x',
            '[{"role": "admin"}]',
            '"role"',
            '{"Role": "admin"}',
            "",
        ]
    )
    logs = [
        {"log_id": n, "action_name": "role_change", "new_values": payload}
        for n, payload in enumerate(roles_by_payload)
    ]
    changes = audit.find_role_changes(
        make_input_df(spark, "audit_logs", logs),
        make_input_df(spark, "staff_users", []),
    )
    assert rows(changes.orderBy("log_id"), "new_role", "role_changed") == [
        (r, r is not None) for r in roles_by_payload.values()
    ]


def test_account_is_inactive_only_after_more_than_90_days(spark):
    last_logins = {
        "just in time": timestamp_at(0),
        "too long": timestamp_at(-1),
        "never": None,
    }
    users = [
        {"user_id": user_id, "status": "active", "last_login": last_login}
        for user_id, last_login in last_logins.items()
    ]
    inactive_df = staff.inactive_user_accounts(
        make_input_df(spark, "staff_users", users), timestamp_at(90 * DAY)
    )
    assert dict(rows(inactive_df, "user_id", "days_since_login")) == {
        "too long": 91,
        "never": None,
    }


def test_staff_outliers_are_scored_within_each_role(spark):
    users = [
        {
            "user_id": str(n),
            "status": "active",
            "user_role": "manager" if n > 9 else None,
        }
        for n in range(12)
    ]
    logs = [
        {"user_id": user_id, "action_name": "INSERT", "entity": "stock_adjustments"}
        for user_id in ("0", "10", "11") * 9
    ]
    scored_df = staff.score_staff_outliers(
        make_input_df(spark, "staff_users", users),
        make_input_df(spark, "invoices", []),
        make_input_df(spark, "audit_logs", logs),
    )
    assert to_row_multiset(scored_df, "user_role", "adjustments_z", "flagged") == {
        (None, 2.84605, True): 1,
        (None, -0.316228, False): 9,
        ("manager", None, False): 2,
    }


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (queries.inventory_snapshot, "brand_name", False),
        (queries.reorder_risk, "risk_rank", False),
        (queries.po_aging, "age_days", True),
        (queries.purchase_order_status, "created_at", True),
        (queries.returns_analysis, "return_rate_pct", True),
        (queries.controlled_substance_register, "sale_timestamp", True),
        (queries.audit_activity, "logged_at", True),
    ],
)
def test_ordered_reports_sort_nulls_last(spark, small_dir, query, column, descending):
    values = [value for (value,) in rows(query(spark, small_dir, ordered=True), column)]
    non_null_values = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == non_null_values + [None] * (len(values) - len(non_null_values))


def test_purchase_orders_can_be_filtered_by_status(spark, small_dir):
    assert set(
        rows(queries.purchase_order_status(spark, small_dir, status="SENT"), "status")
    ) == {("SENT",)}
