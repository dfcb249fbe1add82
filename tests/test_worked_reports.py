"""Test reports against hand-calculated values for a small pharmacy dataset. All names are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from rxlake.analytics.customers import segment_customers
from rxlake.catalog import get_all_queries
from tests.support import (
    DAY,
    START,
    timestamp_at,
    to_row_multiset,
    event,
    make_extract_row,
    make_input_df,
    make_inputs,
    rows,
)

JANUARY_10 = START.date()
LAST_WEEK = 78 * DAY


def line(product_id, quantity, total, tax_percentage):
    amounts = {
        "line_total": Decimal(total),
        "tax_percentage_at_sale": Decimal(tax_percentage),
    }
    return {"product_id": product_id, "quantity_sold": quantity, **amounts}


def make_invoice(sale_id, day_offset, total, line_items, status="completed", **fields):
    base_fields = {
        "sale_timestamp": timestamp_at(day_offset * DAY),
        "total_amount_payable": Decimal(total),
        "line_items": line_items,
    }
    return {"sale_id": sale_id, "status": status, **base_fields, **fields}


def make_payment(day_offset, amount, status="completed", **related_ids):
    base_fields = {
        "payment_date": timestamp_at(day_offset * DAY),
        "amount": Decimal(amount),
        "status": status,
    }
    return {"payment_id": f"{day_offset}{related_ids}", **base_fields, **related_ids}


def make_purchase_order(po_id, day_offset, total, status="approved"):
    line_items = [{"line_total": Decimal(total)}]
    base_fields = {
        "supplier_id": "s1",
        "order_date": timestamp_at(day_offset * DAY).date(),
    }
    return {"po_id": po_id, "status": status, "line_items": line_items, **base_fields}


def make_prescription(prescription_id, day_offset, *product_ids):
    line_items = [
        {"prescription_item_id": f"{prescription_id}{n}", "product_id": product_id}
        for n, product_id in enumerate(product_ids)
    ]
    base_fields = {
        "doctor_name": "Dr Rao",
        "prescription_date": timestamp_at(day_offset * DAY).date(),
        "line_items": line_items,
    }
    return {"prescription_id": prescription_id, "customer_id": "c1", **base_fields}


@pytest.fixture(scope="module")
def pharmacy(spark, tmp_path_factory):
    supplier = {
        "supplier_name": "One",
        "status": "active",
        "license_expiry_date": JANUARY_10,
        "typical_lead_time_days": 2,
        "contacts": [
            {"contact_name": "Asha", "is_primary": True},
            {"contact_name": "Ravi", "is_primary": False},
        ],
        "addresses": [
            {"address_type": "billing", "city": "Pune"},
            {"address_type": "shipping", "city": "Agra"},
        ],
    }
    tables = {
        "master_extracts": [
            make_extract_row(
                "product",
                "p1",
                brand_name="Alpha",
                hsn_code="3004",
                status="recalled",
                mrp_per_unit=Decimal(2),
            ),
            make_extract_row(
                "product", "p2", brand_name="Beta", hsn_code="3004", status="active"
            ),
            make_extract_row("supplier", "s1", **supplier),
            make_extract_row("supplier", "s2", supplier_name="Two", status="active"),
            make_extract_row("supplier", "s3", status="inactive"),
            make_extract_row("warehouse", "w1"),
        ],
        "topic_records": [
            event("STOCK_RECEIVED", quantity_delta=10, expiry_date="2026-04-10"),
            event(
                "STOCK_RECEIVED",
                quantity_delta=4,
                expiry_date="2026-04-20",
                batch_number="b2",
                happened=LAST_WEEK,
            ),
            event(
                "STOCK_SOLD",
                quantity_delta=-2,
                expiry_date="2026-04-10",
                happened=LAST_WEEK,
            ),
            event("SALE_CREATED", quantity=3, unit_price=10, happened=LAST_WEEK),
            event(
                "SALE_CREATED",
                quantity=9,
                unit_price=10,
                happened=LAST_WEEK,
                sale_id="sale2",
                customer_type="HOSPITAL",
            ),
            event("PO_CREATED"),
            event("PO_RECEIVED", happened=3 * DAY + DAY // 2, received_quantity=80),
            event("PO_CREATED", po_id="po2", ordered_quantity=60),
        ],
        "customers": [{"customer_id": "c1", "full_name": "Mira"}],
        "invoices": [
            make_invoice(
                "i1",
                0,
                100,
                [line("p1", 2, "10.05", 5), line("p2", 1, "10.05", 5), None],
            )
            | {"customer_id": "c1", "prescription_id": "r1"},
            make_invoice("i2", 15, 40, [line("p1", 3, "30", 12), {}]),
            make_invoice(
                "i3", 1, 70, [line("p1", 7, "70", 5)], "returned", prescription_id="r2"
            ),
        ],
        "payments": [
            make_payment(1, 30, related_sale_id="i1"),
            make_payment(20, 50, related_sale_id="i1"),
            make_payment(2, 20, "failed", related_sale_id="i1"),
            make_payment(20, 200, related_po_id="o1"),
        ],
        "purchase_orders": [
            make_purchase_order("o1", 0, 500),
            make_purchase_order("o2", 12, 80),
            make_purchase_order("o3", 13, 90, "cancelled"),
        ],
        "prescriptions": [
            make_prescription("r1", 0, "p1", "p1", "p2"),
            make_prescription("r2", 5, "p1", "unknown"),
        ],
        "pending_orders": [
            {"po_id": status, "product_id": "p1", "status": status}
            for status in ("SENT", "RECEIVED")
        ],
        "reorder_policies": [
            {
                "policy_id": 1,
                "product_id": "p1",
                "warehouse_id": "w1",
                "lead_time_days": 31,
                "active": True,
            }
        ],
    }
    return make_inputs(spark, tmp_path_factory.mktemp("pharmacy"), **tables).data_dir


EXPECTED_REPORTS = {
    "accounts_receivable": (
        "sale_id customer_name amount_paid outstanding_amount age_days",
        [("i1", "Mira", 80, 20, 81), ("i2", None, 0, 40, 66)],
    ),
    "accounts_payable": (
        "po_id outstanding_amount age_days",
        [("o1", 300, 81), ("o2", 80, 69)],
    ),
    "unlicensed_supplier_orders": (
        "po_id supplier_name days_unlicensed",
        [("o2", "One", 12)],
    ),
    "gst_by_hsn": (
        "hsn_code tax_percentage_at_sale line_count taxable_amount tax_amount",
        [
            ("3004", 5, 2, Decimal("20.10"), Decimal("1.01")),
            ("3004", 12, 1, 30, Decimal("3.60")),
            (None, None, 1, None, None),
        ],
    ),
    "recall_impact": (
        "units_sold invoice_count customer_count anonymous_invoices lots_in_stock units_in_stock open_orders",
        [(5, 2, 1, 1, 2, 12, 1)],
    ),
    "stock_days_of_cover": (
        "on_hand units_30d days_of_cover runs_out_first",
        [(12, 12, 30, True)],
    ),
    "sales_stock_reconciliation": (
        "sale_id difference finding",
        [("sale1", 1, "quantity_mismatch"), ("sale2", 9, "no_stock_movement")],
    ),
    "supplier_performance": (
        "supplier_name total_pos fulfilled_pos open_pos fulfillment_rate_pct avg_lead_time_days fill_rate_pct",
        [("One", 2, 1, 1, 50, Decimal("3.5"), 50)],
    ),
    "supplier_scorecard": (
        "supplier_id license_status total_pos lead_time_gap_days",
        [("s1", "EXPIRED", 2, Decimal("1.5")), ("s2", "VALID", 0, None)],
    ),
    "supplier_directory": (
        "supplier_id contact_name city",
        [("s1", "Asha", "Agra"), ("s2", None, None)],
    ),
    "segment_revenue": (
        "customer_type gross_revenue revenue_share_pct",
        [("RETAIL", 30, 25), ("HOSPITAL", 90, 75)],
    ),
    "prescription_fill_rate": (
        "prescription_id customer_name prescribed_products linked_sales fulfilled",
        [("r1", "Mira", 3, 1, True), ("r2", "Mira", 2, 0, False)],
    ),
    "doctor_prescribing_patterns": (
        "brand_name total_prescriptions last_prescription_date",
        [("Alpha", 2, date(2026, 1, 15)), ("Beta", 1, JANUARY_10)],
    ),
    "stock_rollforward": (
        "batch_number month(stock_month) opening_quantity received sold closing_quantity",
        [
            ("b1", 1, 0, 10, 0, 10),
            ("b1", 2, 10, 0, 0, 10),
            ("b1", 3, 10, 0, -2, 8),
            ("b2", 3, 0, 4, 0, 4),
        ],
    ),
    "stock_expiry_risk": (
        "batch_number selling_days expected_sold units_at_risk value_at_risk",
        [("b1", 10, 4, 4, 8), ("b2", 20, 4, 0, 0)],
    ),
}

# Expected sort order for each report, as SQL expressions whose values must be ascending.
SORT_KEYS = {
    "doctor_prescribing_patterns": ["-total_prescriptions"],
    "supplier_license_expiry": ["coalesce(days_until_expiry, 99999)"],
    "accounts_payable": ["-outstanding_amount"],
    "payment_method_breakdown": [
        "coalesce(-unix_date(payment_month), 0)",
        "-total_amount",
    ],
    "daily_collections": ["coalesce(-unix_date(collection_date), 0)"],
    "recalled_product_sales": ["coalesce(-unix_micros(sale_timestamp), 0)"],
    "inactive_user_accounts": ["-coalesce(days_since_login, 99999)"],
    "active_reorder_policies": ["product_id", "warehouse_id"],
    "current_dimensions": [
        "entity",
        "display_name IS NULL",
        "coalesce(display_name, '')",
    ],
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_values(spark, pharmacy, name):
    columns, expected = EXPECTED_REPORTS[name]
    assert to_row_multiset(
        get_all_queries()[name](spark, pharmacy), *columns.split()
    ) == dict.fromkeys(expected, 1)


@pytest.mark.parametrize(
    ("name", "expected"),
    [("accounts_receivable", (30, 70, 10)), ("accounts_payable", (0, 500, 10))],
)
def test_as_of_date_excludes_later_documents_and_payments(
    spark, pharmacy, name, expected
):
    outstanding_df = get_all_queries()[name](spark, pharmacy, as_of=date(2026, 1, 20))
    assert rows(outstanding_df, "amount_paid", "outstanding_amount", "age_days") == [
        expected
    ]


def test_stock_balances_include_movements_at_cutoff_timestamp(spark, pharmacy):
    balances_df = get_all_queries()["stock_balances_at"](spark, pharmacy, START)
    assert rows(balances_df, "batch_number", "current_quantity") == [("b1", 10)]


@pytest.mark.parametrize("name", SORT_KEYS)
def test_ordered_report_is_sorted_by_expected_keys(spark, medium_dir, name):
    keys = rows(
        get_all_queries()[name](spark, medium_dir, ordered=True), *SORT_KEYS[name]
    )
    assert len(set(keys)) > 2
    assert keys == sorted(keys)


def test_spend_outliers_do_not_collapse_customer_segments(spark):
    spend_amounts = [100 + n % 20 for n in range(190)] + [
        5_200_000 + n for n in range(10)
    ]
    sales = [
        make_invoice(f"i{n}", 0, spend, [], customer_id=f"c{n}")
        for n, spend in enumerate(spend_amounts)
    ]
    invoices_df = make_input_df(spark, "invoices", sales)
    segments, repartitioned_segments = (
        to_row_multiset(segment_customers(df, JANUARY_10))
        for df in (invoices_df, invoices_df.repartition(3))
    )
    assert {row[-1] for row in segments} == set(range(5))
    assert segments == repartitioned_segments
