"""Tests for fact tables, quality checks, balances, reorder drafts and the jobs that orchestrate them."""

import hashlib
from datetime import date

import pytest

from rxlake import period
from rxlake.definitions import definition
from rxlake.events.domains import INVENTORY, PROCUREMENT, SALES
from rxlake.events.layers import build_silver
from rxlake.inputs import InputTables
from rxlake.plans import inventory_flow, queries
from rxlake.plans.gold import build_gold
from rxlake.storage.lake import LayerNotReady
from rxlake.warehouse import balance, facts, quality, reorder
from rxlake.warehouse.dimensions import CUSTOMER_TYPES
from tests.support import (
    DAY,
    MASTER_EXTRACTS,
    timestamp_at,
    to_row_multiset,
    bronze,
    event,
    make_extract_row,
    make_input_df,
    rows,
)


def run_gold_build(
    lake, domain, records, extracts=MASTER_EXTRACTS, seconds=0, strict=False
):
    build_silver(lake, domain, bronze(lake.spark, records))
    return build_gold(
        lake,
        domain,
        make_input_df(lake.spark, "master_extracts", extracts),
        timestamp_at(seconds),
        strict,
    )


def test_gold_build_requires_silver(spark, lake):
    with pytest.raises(LayerNotReady):
        build_gold(
            lake,
            SALES,
            make_input_df(spark, "master_extracts", MASTER_EXTRACTS),
            timestamp_at(0),
        )


def test_loaded_facts_are_immutable_and_unmatched_events_are_retried(spark, lake):
    records = [
        event("STOCK_RECEIVED", "loaded"),
        event("STOCK_RECEIVED", "waiting", product_id="p2"),
    ]
    report = run_gold_build(lake, INVENTORY, records)
    assert (report.staged, report.inserted, report.failed_checks) == (
        2,
        1,
        {"staged_events_not_loaded": 1},
    )

    records.append(
        event(
            "STOCK_RECEIVED", "loaded", happened=40 * DAY, arrived=9, quantity_delta=99
        )
    )
    extracts = [
        *MASTER_EXTRACTS,
        make_extract_row("product", "p1", 2, brand_name="Renamed"),
        make_extract_row("product", "p2", 2),
    ]
    assert run_gold_build(lake, INVENTORY, records, extracts, seconds=60).inserted == 1
    assert run_gold_build(lake, INVENTORY, records, extracts, seconds=120).inserted == 0
    assert sorted(
        rows(
            facts.read_facts(lake, INVENTORY),
            "event_id",
            "quantity_delta",
            "inserted_at",
        )
    ) == [
        ("loaded", 10, timestamp_at(0)),
        ("waiting", 10, timestamp_at(60)),
    ]
    assert dict(
        rows(spark.table("inventory_snapshot"), "product_id", "brand_name")
    ) == {"p1": "Renamed", "p2": None}


def test_sales_facts_retain_unknown_products_and_negate_cancelled_revenue(lake):
    records = [
        event("SALE_CREATED", "sale", product_id="unknown"),
        event("SALE_CANCELLED", "priced", unit_price=3),
    ]
    report = run_gold_build(
        lake, SALES, [*records, event("SALE_CANCELLED", "unpriced")], strict=True
    )
    assert sorted(
        rows(
            facts.read_facts(lake, SALES),
            "event_id",
            "line_revenue",
            "product_sk IS NULL",
        )
    ) == [
        ("priced", -6, False),
        ("sale", 21, True),
        ("unpriced", None, False),
    ]
    assert set(report.views) == {
        "sales_facts",
        "revenue_summary",
        "sales_velocity",
        "returns_analysis",
    }
    assert rows(lake.table(CUSTOMER_TYPES).read(), "customer_type") == [("RETAIL",)]


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, tiny_dir):
    gold_df = queries.procurement_gold_build(spark, tiny_dir)
    for entity in ("product", "supplier", "warehouse"):
        key_pairs = set(
            rows(gold_df.filter(f"{entity}_known"), f"{entity}_id", f"{entity}_sk")
        )
        assert (
            len(key_pairs)
            == len(dict(key_pairs))
            == len({key for _, key in key_pairs})
            > 0
        )


def test_partition_summary_includes_empty_months_across_year_boundary(lake):
    run_gold_build(
        lake,
        PROCUREMENT,
        [
            event("PO_CREATED", happened=-50 * DAY),
            event("PO_APPROVED", happened=30 * DAY),
        ],
    )
    assert sorted(
        rows(
            facts.summarize_month_partitions(lake),
            "month_start",
            "staged_rows",
            "fact_rows",
        )
    ) == [
        (date(2025, 11, 1), 1, 1),
        (date(2025, 12, 1), 0, 0),
        (date(2026, 1, 1), 0, 0),
        (date(2026, 2, 1), 1, 1),
    ]


def append_corrupted_copy(lake, domain, **overrides):
    facts_df = facts.read_facts(lake, domain)
    corrupted_df = facts_df.selectExpr(
        *(
            f"CAST({overrides.get(c, c)} AS {dtype}) AS {c}"
            for c, dtype in facts_df.dtypes
        )
    )
    corrupted_df.write.mode("append").partitionBy("event_month").parquet(
        lake.path(facts.fact_folder(domain))
    )


def test_quality_checks_detect_corrupted_facts(lake):
    run_gold_build(lake, INVENTORY, [event("STOCK_RECEIVED")], strict=True)
    run_gold_build(lake, SALES, [event("SALE_CREATED")], strict=True)
    append_corrupted_copy(
        lake,
        INVENTORY,
        product_sk="NULL",
        warehouse_sk="-1",
        event_month="'1999-01-01'",
    )
    append_corrupted_copy(lake, SALES, line_revenue="-1", event_month="NULL")

    with pytest.raises(
        quality.QualityError, match="sales.sale_created_negative_revenue=1"
    ) as exc_info:
        quality.evaluate_quality_gate(lake, strict=True)
    assert set(exc_info.value.failures) == {
        "inventory.fact_null_dimension_keys",
        "inventory.fact_orphan_product_dimension",
        "inventory.fact_orphan_warehouse_dimension",
        "inventory.fact_rows_in_default_partition",
        "sales.sale_created_negative_revenue",
        "sales.fact_rows_in_default_partition",
    }
    assert sorted(
        rows(quality.evaluate_quality_gate(lake), "domain", "failed_checks", "passed")
    ) == [
        ("inventory", 4, False),
        ("procurement", 0, True),
        ("sales", 2, False),
    ]


def lots(spark, *balances):
    lot_rows = [
        (product, "w1", batch, None, quantity, timestamp_at(0))
        for product, batch, quantity in balances
    ]
    return spark.createDataFrame(lot_rows, balance.LOT_BALANCES.schema)


def test_balance_refresh_upserts_source_lots_and_deletes_missing_lots(spark, lake):
    assert balance.refresh_balances(
        lake, lots(spark, ("p1", "kept", 5), ("p1", "gone", 1))
    ) == (2, 0)
    assert balance.refresh_balances(
        lake, lots(spark, ("p1", "kept", 0), ("p1", "new", -2))
    ) == (2, 1)
    balances_df = lake.table(balance.LOT_BALANCES).read()
    assert dict(rows(balances_df, "batch_number", "current_quantity")) == {
        "kept": 0,
        "new": -2,
    }


def test_reorder_drafts_once_daily_per_low_stock_product_warehouse_without_open_order(
    spark, lake
):
    def make_draft_id(product):
        return hashlib.sha256(f"{product}|w1|2026-01-10".encode()).hexdigest()

    low_stock_lots = [
        (product, "b1", 9) for product in ("p1", "orphan", "ordered", "cancelled")
    ]
    balance.refresh_balances(
        lake,
        lots(
            spark,
            *low_stock_lots,
            ("p1", "b2", 0),
            ("p1", "b3", 900),
            ("level", "b1", 10),
        ),
    )
    policy_defaults = {
        "warehouse_id": "w1",
        "reorder_point": 10,
        "reorder_quantity": 50,
        "active": True,
    }
    product_ids = ["p1", "orphan", "ordered", "cancelled", "level", "unstocked"]
    policies = [
        {"policy_id": n, "product_id": product, **policy_defaults}
        for n, product in enumerate(product_ids)
    ]
    existing_orders = [
        {
            "po_id": "old",
            "product_id": "ordered",
            "warehouse_id": "w1",
            "status": "SENT",
        },
        {
            "po_id": make_draft_id("cancelled"),
            "product_id": "cancelled",
            "warehouse_id": "w1",
            "status": "CANCELLED",
        },
    ]
    products_df = spark.sql("SELECT 'p1' AS product_id, 's1' AS supplier_id")
    sources = (
        make_input_df(spark, "reorder_policies", policies),
        products_df,
        make_input_df(spark, "pending_orders", existing_orders),
    )

    assert [
        reorder.run_reorder_check(lake, *sources, timestamp_at(seconds))
        for seconds in (0, 3_600, DAY)
    ] == [2, 0, 1]
    assert to_row_multiset(
        reorder.read_drafts_for_day(lake, sources[2], timestamp_at(0)),
        "po_id",
        "supplier_id",
        "ordered_quantity",
    ) == {
        (make_draft_id("p1"), "s1", 50): 1,
        (make_draft_id("orphan"), "UNKNOWN", 50): 1,
    }
    assert lake.table(reorder.DRAFTED_ORDERS).read().count() == 5


def run_flow(lake, data_dir, strict=False):
    inputs = InputTables(lake.spark, data_dir)
    return inventory_flow.run_inventory_flow(
        lake, inputs.stream_records(), inputs, period.LAST_REORDER_RUN, strict
    )


def test_strict_mode_quality_failure_stops_flow_before_balance_refresh(lake, small_dir):
    with pytest.raises(quality.QualityError, match="staged_events_not_loaded"):
        run_flow(lake, small_dir, strict=True)
    assert not lake.table(balance.LOT_BALANCES).exists()
