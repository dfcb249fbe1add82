"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from rxlake.catalog import get_all_queries
from rxlake.events.domains import DOMAINS, SALES
from rxlake.events.layers import build_silver
from rxlake.events.references import unknown_references
from rxlake.events.silver import build_silver_events
from rxlake.operators import joins
from rxlake.operators.frames import summarize
from rxlake.operators.skew import SLICE_ROWS_SETTING
from rxlake.reports import queries as reports
from rxlake.reports.finance import TAXED_LINE_FIELDS
from rxlake.storage.scratch import materialize
from rxlake.warehouse.dimensions import refresh_dimensions
from rxlake.warehouse.facts import load_facts
from tests.support import (
    MASTER_EXTRACTS,
    START,
    bronze,
    event,
    make_input_df,
    make_inputs,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
REPORTS = [
    name
    for name, query in get_all_queries().items()
    if query.__module__ == reports.__name__
]


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(plan, monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, tiny_dir, configure, plan, name
):
    configure(NO_BROADCAST_CONF)
    assert not re.search(
        "Broadcast|Cartesian|Python|MapInArrow",
        plan(get_all_queries()[name](spark, tiny_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["inventory_snapshot", "po_lifecycle", "sales_velocity", "sales_contract_check"],
)
def test_topic_filter_is_pushed_down_and_json_is_parsed_once(
    spark, tiny_dir, plan, name
):
    plan_text = plan(get_all_queries()[name](spark, tiny_dir))
    assert "EqualTo(topic," in plan_text
    assert plan_text.count("from_json(") == 1


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir, plan):
    assert re.search(
        r"WindowGroupLimit \[event_id.*Partial",
        plan(reports.revenue_summary(spark, tiny_dir)),
    )


def test_invoice_scan_pushes_down_filter_and_prunes_nested_fields(
    spark, tiny_dir, plan
):
    scan = re.search(
        r"invoices\.parquet.*",
        plan(reports.controlled_substance_register(spark, tiny_dir)),
    ).group()
    assert "EqualTo(status,completed)" in scan
    assert "quantity_sold" in scan
    assert not re.search("notes|discount_amount", scan)


def test_lookup_between_aggregations_uses_skew_join(spark, configure, plan):
    configure(SKEW_JOIN_CONF)
    events = spark.range(100_000).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key", "xxhash64(id) AS payload"
    )
    joined_df = joins.lookup(
        events, summarize(events, ["key"], size="count(*)"), ["key"]
    )
    result = summarize(joined_df, ["key"], largest="max(payload % size)")
    result.collect()
    assert "skew=true" in plan(result)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (100, False)])
def test_batch_keys_are_broadcast_only_within_size_limit(
    spark, configure, plan, monkeypatch, limit, is_broadcast
):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    matched_df = joins.lookup(
        spark.range(1_000),
        joins.get_distinct_keys(spark.range(10), ["id"]),
        ["id"],
        "left_semi",
    )
    assert ("Broadcast" in plan(matched_df)) == is_broadcast
    assert matched_df.count() == 10


def test_sales_tax_scan_reads_only_required_line_item_fields(spark, tiny_dir, plan):
    scan = re.search(
        r"invoices\.parquet.*ReadSchema.*", plan(reports.gst_by_hsn(spark, tiny_dir))
    ).group()
    assert re.findall(r"(\w+):", scan.partition("line_items:array")[2]) == list(
        TAXED_LINE_FIELDS
    )


def test_volume_anomaly_scans_log_once_for_bronze_and_once_per_topic(
    spark, tiny_dir, plan
):
    assert (
        plan(get_all_queries()["volume_anomaly"](spark, tiny_dir)).count("FileScan")
        == 4
    )


def test_records_are_fully_parsed_once_despite_hot_key(
    spark, lake, configure, written_plans
):
    configure({SLICE_ROWS_SETTING: 25})
    records = bronze(
        spark,
        [event("SALE_CREATED", "storm") for _ in range(100)] + [event("SALE_CREATED")],
    )
    assert build_silver(lake, SALES, records) == (101, 2, 99)
    full_parse_plans = [
        text for text in written_plans if "from_json(" in text and "Sample" not in text
    ]
    assert len(written_plans) > 2
    assert [text.count("from_json(") for text in full_parse_plans] == [1]


@pytest.mark.parametrize("domain", DOMAINS, ids=lambda domain: domain.name)
def test_referential_integrity_check_does_not_reshuffle_events(
    spark, lake, tmp_path, configure, written_plans, domain
):
    configure(NO_BROADCAST_CONF)
    event_types = ("STOCK_SOLD", "PO_CREATED", "SALE_CREATED")
    records = [
        event(event_type, product_id=product_id)
        for event_type in event_types
        for product_id in ("p1", "p9")
    ]
    inputs = make_inputs(
        spark,
        tmp_path,
        topic_records=records,
        master_extracts=MASTER_EXTRACTS,
        invoices=[{"sale_id": "sale1"}],
    )
    assert build_silver(
        lake, domain, inputs.records, partial(unknown_references, inputs=inputs)
    ) == (2, 1, 1)
    ranking_plan, routing_plan = (text for text in written_plans if "raw_event" in text)
    assert ranking_plan.count("Exchange") == 1
    assert not re.search("SortMergeJoin|ShuffledHashJoin", routing_plan)


def test_fact_load_uses_skew_join_and_rebalances_by_month(
    spark, lake, configure, monkeypatch, plan
):
    refresh_dimensions(lake, make_input_df(spark, "master_extracts", MASTER_EXTRACTS))
    sale = build_silver_events(bronze(spark, [event("SALE_CREATED")]), SALES).drop(
        "event_id"
    )
    sales = sale.selectExpr("*", "explode(sequence(1, 20000)) AS n").selectExpr(
        "*", "sha1(string(n)) AS event_id"
    )
    captured_dfs = []
    sales = materialize(sales.repartition(8))
    configure(SKEW_JOIN_CONF)

    def capture_and_collect(writer, _):
        captured_dfs.append(writer._df)
        writer._df.collect()

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_collect)
    assert load_facts(lake, SALES, START, sales) == 20_000
    assert re.search(
        r"hashpartitioning\(event_month.*REBALANCE.*skew=true",
        plan(captured_dfs[0]),
        re.DOTALL,
    )
