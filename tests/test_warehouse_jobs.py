"""Tests for cross-layer jobs: publishing, repairs, drift detection, reconciliation, live loads and nightly checks."""

import logging
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from rxlake.definitions import definition
from rxlake.events import layers
from rxlake.events.domains import INVENTORY, SALES
from rxlake.events.references import unknown_references
from rxlake.monitoring import daily
from rxlake.monitoring.queries import alert_board
from rxlake.operators import joins
from rxlake.plans import operator_stock, publish, repairs
from rxlake.plans.live_load import load_live_silver
from rxlake.streaming.silver import stream_silver
from rxlake.warehouse.dimensions import PRODUCT, refresh_dimension, refresh_dimensions
from rxlake.warehouse.drift import detect_fact_drift
from rxlake.warehouse.facts import load_facts, read_facts
from rxlake.warehouse.staging import read_staging
from tests.replay import make_stock_request
from tests.support import (
    DAY,
    MASTER_EXTRACTS,
    START,
    timestamp_at,
    to_row_multiset,
    event,
    make_extract_row,
    make_input_df,
    make_inputs,
    record,
    rows,
)


def test_published_views_reflect_later_loads_without_duplicates(spark, lake, tmp_path):
    inputs = make_inputs(spark, tmp_path, topic_records=[event("SALE_CREATED")])
    publish.build_warehouse(lake, inputs, START)
    publish.publish_warehouse(lake, inputs, "growing", START)
    new_events = [event("STOCK_RECEIVED"), event("SALE_CREATED", happened=40 * DAY)]
    publish.build_warehouse(
        lake,
        make_inputs(
            spark, tmp_path, topic_records=new_events, master_extracts=MASTER_EXTRACTS
        ),
        START,
    )
    reader_session = spark.newSession()
    assert rows(reader_session.table("growing.dim_product_current"), "brand_name") == [
        ("Alpha",)
    ]
    assert rows(
        reader_session.table("growing.inventory_snapshot"),
        "brand_name",
        "current_quantity",
    ) == [("Alpha", 10)]
    assert rows(reader_session.table("growing.segment_revenue"), "transactions") == [
        (2,)
    ]


def test_apply_repairs_records_each_outcome_and_is_idempotent(spark, lake, tmp_path):
    valid_sale = event("SALE_CREATED", "good")
    invalid_sale = event("SALE_CREATED", "s", quantity=0)
    null_record = record(None)
    malformed_record = record("?")
    missing_sale_id = event("STOCK_SOLD", "j", sale_id=None)
    missing_product_id = event("STOCK_RECEIVED", "x", product_id=None)
    cases = [
        (
            record("never arrived"),
            event("STOCK_SOLD", "new"),
            ("new", "unknown_record", None, None, None),
        ),
        (
            record("?", "refunds"),
            event("STOCK_SOLD", "new"),
            ("new", "unknown_record", None, None, None),
        ),
        (valid_sale, valid_sale, ("good", "not_quarantined", None, None, None)),
        (
            invalid_sale,
            event("SALE_CREATED", "s"),
            ("s", "superseded", None, None, None),
        ),
        (
            invalid_sale,
            event("SALE_CREATED", "s", quantity=3),
            ("s", "loaded", "quantity", None, Decimal("31.50")),
        ),
        (null_record, event("STOCK_SOLD", "j"), ("j", "duplicate", None, None, None)),
        (
            missing_sale_id,
            event("STOCK_SOLD", "j", reason="R"),
            ("j", "loaded", "reason,sale_id", -2, None),
        ),
        (malformed_record, record(None), (None, "still_invalid", None, None, None)),
        (
            event("STOCK_SOLD", "a", sale_id=None),
            event("STOCK_SOLD", "b"),
            ("b", "id_changed", None, None, None),
        ),
        (
            missing_product_id,
            event("STOCK_RECEIVED", "x", product_id="p9"),
            ("x", "silver_only", "product_id", None, None),
        ),
    ]
    topic_records = [
        valid_sale,
        valid_sale,
        invalid_sale,
        *(target for target, *_ in cases[5:]),
    ]
    repair_requests = [
        {
            **target,
            "repair_id": repair_id,
            "submitted_at": START,
            "repaired_value": replacement["record_value"],
        }
        for repair_id, (target, replacement, _) in enumerate(cases)
    ]
    inputs = make_inputs(
        spark,
        tmp_path,
        topic_records=topic_records,
        record_repairs=repair_requests,
        master_extracts=MASTER_EXTRACTS,
    )
    refresh_dimensions(lake, inputs.extracts)
    for _ in range(2):
        for domain in (INVENTORY, SALES):
            layers.build_silver(lake, domain, inputs.records)
        repairs.apply_repairs(lake, inputs["record_repairs"], START)
        outcomes = sorted(rows(lake.table(repairs.REPAIR_OUTCOMES).read()))
        assert [outcome[1:6] for outcome in outcomes] == [
            expected for *_, expected in cases
        ]
        assert rows(read_facts(lake, INVENTORY), "event_id") == [("j",)]
    assert to_row_multiset(layers.read_silver(lake, SALES), "event_id") == {
        ("good",): 1,
        ("s",): 1,
    }
    assert dict(rows(layers.read_quarantine(lake, SALES), "event_id", "repair_id")) == {
        "good": None,
        "s": 4,
    }


def test_referential_integrity_check_quarantines_orphan_events(spark, lake, tmp_path):
    topic_records = [
        event("SALE_CREATED", "e1"),
        event("SALE_CREATED", "e1", arrived=1, product_id="p9", sale_id="sale9"),
        event("SALE_CANCELLED", "undoes the orphan"),
        event("SALE_CANCELLED", "undoes nothing", original_event_id="e9"),
    ]
    inputs = make_inputs(
        spark,
        tmp_path,
        topic_records=topic_records,
        master_extracts=MASTER_EXTRACTS,
        invoices=[{"sale_id": "sale1"}],
    )
    assert layers.build_silver(
        lake, SALES, inputs.records, partial(unknown_references, inputs=inputs)
    ) == (4, 1, 3)
    assert sorted(
        rows(layers.read_quarantine(lake, SALES), "event_id", "quarantine_reasons")
    ) == [
        ("e1", ["duplicate_event_id"]),
        ("e1", ["unknown_product", "unknown_sale"]),
        ("undoes nothing", ["unknown_original"]),
    ]


@pytest.mark.parametrize(
    "limit", [10**6, 0], ids=["few unknown ids", "too many to broadcast"]
)
def test_reference_check_returns_one_row_per_event_with_duplicate_or_null_ids(
    spark, tmp_path, configure, monkeypatch, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    expected_rows = [
        ("e1", "SALE_CREATED", "p9", "sale9", None, "unknown_product,unknown_sale"),
        ("e1", "SALE_CREATED", "p1", "sale1", "e9", ""),
        (None, "SALE_CREATED", None, None, None, ""),
        (None, "SALE_CANCELLED", "P1", "sale1", "e1", "unknown_product"),
        ("e2", "SALE_CANCELLED", "p1", "", "e9", "unknown_sale,unknown_original"),
    ]
    schema = "event_id string, event_type string, product_id string, sale_id string, original_event_id string"
    events_df = spark.createDataFrame([row[:-1] for row in expected_rows * 2], schema)
    inputs = make_inputs(
        spark,
        tmp_path,
        master_extracts=MASTER_EXTRACTS * 2,
        invoices=[{"sale_id": "sale1"}, {}] * 2,
    )
    assert to_row_multiset(unknown_references(events_df, inputs)) == dict.fromkeys(
        expected_rows, 2
    )


def test_fact_drift_reports_only_resent_events_with_changed_values(
    spark, lake, tmp_path
):
    sales = [event("SALE_CREATED", event_id) for event_id in ("same", "more", "none")]
    initial_inputs = make_inputs(spark, tmp_path, topic_records=sales)
    load_facts(lake, SALES, START, initial_inputs.silver(SALES))
    resent_sales = [
        event("SALE_CREATED", event_id, arrived=1, quantity=qty)
        for event_id, qty in (("same", 2), ("more", 5), ("none", 0))
    ]
    drift_df = detect_fact_drift(
        lake, make_inputs(spark, tmp_path, topic_records=resent_sales).records
    )
    assert sorted(
        rows(
            drift_df,
            "event_id",
            "drift",
            "changed_fields",
            "loaded_quantity",
            "newest_quantity",
        )
    ) == [
        ("more", "changed", "quantity", 2, 5),
        ("none", "invalid", "quantity", 2, 0),
    ]


def test_adjustment_clamped_at_zero_causes_stock_reconciliation_mismatch(
    spark, lake, tmp_path
):
    requests = [
        make_stock_request(1, "received", 5),
        make_stock_request(2, "adjusted", -8, 1),
        make_stock_request(3, "sold", 1, 2),
    ]
    inputs = make_inputs(
        spark, tmp_path, operator_requests=requests, master_extracts=MASTER_EXTRACTS
    )
    for _ in range(2):
        operator_stock.load_operator_events(lake, inputs, START)
    assert rows(operator_stock.reconcile_operator_stock(lake)) == [
        ("p1", "w1", "b1", 2, -3, -3, 0, 0, 0, 3)
    ]
    assert layers.read_bronze(lake, INVENTORY).count() == 2


def test_live_load_stages_only_new_or_pending_events_including_late_arrivals(
    spark, lake, tmp_path
):
    def run_live_load(records=(), extracts=()):
        inputs = make_inputs(
            spark, tmp_path, topic_records=records, master_extracts=extracts
        )
        if extracts:
            refresh_dimensions(lake, inputs.extracts)
        if records:
            stream_silver(lake, inputs.stream_records(), INVENTORY).awaitTermination()
        return load_live_silver(lake, INVENTORY, START), sorted(
            rows(read_staging(lake, INVENTORY), "event_id")
        )

    initial_events = [
        event("STOCK_RECEIVED", "known"),
        event("STOCK_RECEIVED", "waits", product_id="p2"),
    ]
    assert run_live_load(initial_events, MASTER_EXTRACTS) == (
        1,
        [("known",), ("waits",)],
    )
    assert run_live_load([event("STOCK_RECEIVED", "late", arrived=-90 * DAY)]) == (
        1,
        [("late",), ("waits",)],
    )
    assert run_live_load(extracts=[make_extract_row("product", "p2", month=2)]) == (
        1,
        [("waits",)],
    )


def test_late_or_corrected_extract_logs_warning(spark, lake, caplog):
    extracts_by_month = {
        month: make_extract_row("product", "p1", month, brand_name=name)
        for month, name in ((1, "A"), (2, "A"), (4, "B"))
    }
    with caplog.at_level(logging.WARNING, "rxlake"):
        for _ in range(2):
            refresh_dimension(
                lake,
                PRODUCT,
                make_input_df(spark, "master_extracts", extracts_by_month.values()),
            )
        assert not caplog.text
        extracts_by_month |= {
            month: make_extract_row("product", "p1", month, brand_name="C")
            for month in (1, 3)
        }
        assert (
            refresh_dimension(
                lake,
                PRODUCT,
                make_input_df(spark, "master_extracts", extracts_by_month.values()),
            )
            == 0
        )
    assert "product extracts of 2026-01-01, 2026-03-01 came late" in caplog.text


def test_expired_license_alone_makes_health_critical_until_renewed(
    spark, lake, tmp_path
):
    supplier_extracts = [
        make_extract_row(
            "supplier",
            "s1",
            month,
            status="active",
            license_expiry_date=date(year, 1, 1),
        )
        for month, year in ((1, 2025), (2, 2030))
    ]
    inputs = make_inputs(spark, tmp_path, master_extracts=supplier_extracts)
    for end_date in (date(2026, 1, 30), date(2026, 1, 30), date(2026, 2, 2)):
        daily.run_checks(
            lake,
            inputs.records,
            inputs.extracts,
            inputs["invoices"],
            date(2026, 1, 30),
            end_date,
        )
    assert sorted(
        rows(lake.table(daily.ALERT_LOG).read(), "check_date", "alert_id", "status")
    ) == [
        (date(2026, 1, 30), "compliance:supplier_license_expired", "ACTIVE"),
        (date(2026, 2, 1), "compliance:supplier_license_expired", "RESOLVED"),
    ]
    health_rows = sorted(rows(lake.table(daily.HEALTH).read(), "check_date", "health"))
    assert [state for _, state in health_rows] == [
        "critical",
        "critical",
        "healthy",
        "healthy",
    ]


def test_point_in_time_alerts_ignore_later_data(spark, tmp_path):
    controlled_sale = {"status": "completed", "line_items": [{"product_id": "p1"}]}
    initial_tables = {
        "topic_records": [
            event("SALE_CREATED", "e1", arrived=-1_500),
            record("?", "sales_events", arrived=-1_500),
        ],
        "master_extracts": [make_extract_row("product", "p1", drug_schedule="NDPS")],
        "invoices": [
            {"sale_id": "early", "sale_timestamp": timestamp_at(-1), **controlled_sale}
        ],
    }
    later_tables = {
        "topic_records": [
            event("SALE_CREATED", "e1", arrived=0, quantity=0),
            record("?", arrived=None),
        ],
        "master_extracts": [
            make_extract_row("product", "p1", month=2, drug_schedule="OTC")
        ],
        "invoices": [{"sale_id": "late", "sale_timestamp": START, **controlled_sale}],
    }
    expected = {
        "compliance:controlled_substance_no_prescription": ("CRITICAL", 1),
        "freshness:sales:bronze": ("WARNING", 1_500),
        "gap:sales": ("WARNING", 1),
        "quarantine:sales": ("WARNING", 1),
    }
    for tables in (initial_tables, later_tables):
        inputs = make_inputs(spark, tmp_path, **tables)
        firing_alerts_df = daily.compute_firing_alerts(
            inputs.records,
            inputs.extracts,
            inputs["invoices"],
            START.date(),
            START.date(),
        )
        for alerts_df in (firing_alerts_df, alert_board(spark, inputs.data_dir, START)):
            alert_rows = rows(
                alerts_df,
                "replace(alert_id, 'bronze_silver_')",
                "severity",
                "observed_value",
            )
            assert {
                alert_id: (severity, value) for alert_id, severity, value in alert_rows
            } == expected
