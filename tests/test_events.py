"""Tests for event parsing, validation, deduplication and the silver job. All invalid records are synthetic."""

from dataclasses import replace
from decimal import Decimal

import pytest

from rxlake.definitions import definition
from rxlake.events import layers, queries
from rxlake.events.domains import DOMAINS, INVENTORY, SALES
from rxlake.events.parsing import parse_events
from rxlake.events.producer_contract import (
    build_contract_rules,
    find_contract_violations,
)
from rxlake.events.rules import ValidationRule
from rxlake.events.silver import classify, build_silver_events
from rxlake.sources.broker import from_kafka
from rxlake.storage.lake import LayerNotReady
from tests.support import (
    VALID_PAYLOADS,
    assert_matches,
    timestamp_at,
    to_row_multiset,
    bronze,
    event,
    make_inputs,
    record,
    rows,
    run_duckdb_sql,
)

QUARANTINE_REASONS_EXPR = "array_join(quarantine_reasons, ',')"


@pytest.fixture(scope="module")
def spoiled_dir(spark, tmp_path_factory):
    """Return a data directory with invalid and edge-case values for each field of every event type."""
    records = []
    for event_type, payload in VALID_PAYLOADS.items():
        for field, value in payload.items():
            bad_values = (
                [None, "", "other"]
                if isinstance(value, str)
                else [None, 0, 5, -5, 5.5, 2**40]
            )
            records += [
                event(event_type, **{field: bad_value}) for bad_value in bad_values
            ]
        for field in ("event_id", "event_type", "event_time", "producer"):
            records += [
                event(event_type, envelope={field: bad_value})
                for bad_value in (None, "", "other")
            ]
        records += [
            event(event_type, envelope={"schema_version": bad_value})
            for bad_value in (None, 0, 2, "1")
        ]
        records.append(event(event_type, envelope={"payload": None}))
    return make_inputs(
        spark, tmp_path_factory.mktemp("spoiled"), topic_records=records
    ).data_dir


@pytest.mark.parametrize("domain", DOMAINS, ids=lambda domain: domain.name)
def test_contract_violations_match_reference_and_cover_all_rules(
    spark, spoiled_dir, domain
):
    violations_df = getattr(queries, f"{domain.name}_contract_check")(
        spark, spoiled_dir
    )
    assert_matches(
        violations_df,
        run_duckdb_sql(spoiled_dir, definition(f"{domain.name}_contract_check")),
    )
    codes = {
        code
        for (row_codes,) in rows(violations_df, "violations")
        for code in row_codes.split(",")
    }
    assert codes == {rule.code for rule in build_contract_rules(domain)}


def test_truncated_or_non_object_json_parses_to_nulls(spark):
    valid_json = event("STOCK_SOLD", quantity_delta=5.5)["record_value"]
    raw_values = [valid_json[:end] for end in range(len(valid_json))] + [
        None,
        "null",
        "[]",
        "heartbeat",
        f"[{valid_json}]",
    ]
    parsed_df = parse_events(bronze(spark, map(record, raw_values)), INVENTORY)
    assert to_row_multiset(parsed_df, *INVENTORY.event_columns) == {
        (None,) * len(INVENTORY.event_columns): len(raw_values)
    }


def test_invalid_number_parses_to_null_without_affecting_other_fields(spark):
    cases = [(5.5, 120.505), ("7", 1e9), (2**31, 0.004), (3, 7)]
    records = [
        event("SALE_CREATED", quantity=quantity, unit_price=price)
        for quantity, price in cases
    ]
    assert rows(
        parse_events(bronze(spark, records), SALES),
        "quantity",
        "unit_price",
        "currency",
    ) == [
        (None, Decimal("120.51"), "INR"),
        (None, None, "INR"),
        (None, Decimal("0.00"), "INR"),
        (3, Decimal("7.00"), "INR"),
    ]


def test_deduplication_keeps_latest_by_arrival_then_offset_then_partition(spark):
    def make_duplicate(event_id, quantity, arrived, offset, partition):
        base_record = event(
            "STOCK_RECEIVED", event_id, arrived=arrived, quantity_delta=quantity
        )
        return {**base_record, "record_offset": offset, "partition_no": partition}

    records = [
        make_duplicate("time", 1, None, 9, 9),
        make_duplicate("time", 2, 0, 8, 9),
        make_duplicate("time", 3, 5, 1, 0),
    ]
    records += [
        make_duplicate("offset", 1, 0, 2, 9),
        make_duplicate("offset", 2, 0, 3, 0),
    ]
    records += [
        make_duplicate("partition", 1, 0, 4, 0),
        make_duplicate("partition", 2, 0, 4, 1),
    ]
    latest_rows = rows(
        build_silver_events(bronze(spark, records), INVENTORY),
        "event_id",
        "quantity_delta",
    )
    assert dict(latest_rows) == {"time": 3, "offset": 2, "partition": 2}


def test_invalid_latest_version_excludes_event_from_silver(spark):
    bronze_df = bronze(
        spark,
        [event("STOCK_SOLD", "e1"), event("STOCK_SOLD", "e1", arrived=9, sale_id=None)],
    )
    assert build_silver_events(bronze_df, INVENTORY).count() == 0
    assert dict(
        rows(classify(bronze_df, INVENTORY), "dedupe_rank", QUARANTINE_REASONS_EXPR)
    ) == {
        1: "missing_sale_id",
        2: "duplicate_event_id",
    }


@pytest.mark.usefixtures("any_group_size")
def test_skewed_duplicate_and_malformed_records_are_ranked_without_gaps(spark):
    records = [event("STOCK_SOLD", "resent", arrived=n) for n in range(70)] + [
        event("STOCK_SOLD", "captured")
    ] * 70
    records += [record(None) for _ in range(60)] + [
        record("heartbeat") for _ in range(50)
    ]
    ranked_rows = rows(
        classify(bronze(spark, records), INVENTORY),
        "coalesce(event_id, raw_event)",
        "dedupe_rank",
        QUARANTINE_REASONS_EXPR,
    )
    for group_key, size in {
        "resent": 70,
        "captured": 70,
        None: 60,
        "heartbeat": 50,
    }.items():
        assert sorted(rank for key, rank, _ in ranked_rows if key == group_key) == list(
            range(1, size + 1)
        )
    assert sorted(key for key, _, reasons in ranked_rows if not reasons) == [
        "captured",
        "resent",
    ]


def test_producer_contract_is_stricter_than_silver_validation(spark):
    bronze_df = bronze(
        spark,
        [
            event(
                "SALE_CREATED",
                sale_id="",
                currency="BTC",
                envelope={"schema_version": 2},
            )
        ],
    )
    assert build_silver_events(bronze_df, SALES).count() == 1
    assert rows(find_contract_violations(bronze_df, SALES), "violations") == [
        ("unsupported_schema_version,missing_payload_sale_id,invalid_currency",)
    ]


def test_domain_supports_custom_validation_rules(spark):
    strict_domain = replace(
        SALES, rules=(*SALES.rules, ValidationRule("bulk_sale", "quantity > 100"))
    )
    bronze_df = bronze(
        spark,
        [event("SALE_CREATED", "small"), event("SALE_CREATED", "bulk", quantity=500)],
    )
    assert dict(
        rows(classify(bronze_df, strict_domain), "event_id", QUARANTINE_REASONS_EXPR)
    ) == {"small": "", "bulk": "bulk_sale"}


def test_silver_job_overwrites_silver_and_quarantine(spark, lake):
    valid_record = event("STOCK_SOLD", "e1")
    malformed_record = record("heartbeat")
    layers.import_bronze(
        lake,
        INVENTORY,
        bronze(
            spark, [valid_record, valid_record, malformed_record, event("SALE_CREATED")]
        ),
    )
    assert (
        layers.build_silver(lake, INVENTORY)
        == layers.build_silver(lake, INVENTORY)
        == (3, 1, 2)
    )
    assert rows(layers.read_silver(lake, INVENTORY), "event_id") == [("e1",)]
    assert to_row_multiset(
        layers.read_quarantine(lake, INVENTORY), "sale_id", "raw_event"
    ) == {
        ("sale1", valid_record["record_value"]): 1,
        (None, "heartbeat"): 1,
    }

    assert layers.build_silver(lake, INVENTORY, bronze(spark, [malformed_record])) == (
        1,
        0,
        1,
    )
    with pytest.raises(LayerNotReady):
        layers.require_silver(lake, INVENTORY)


def test_kafka_rows_are_converted_to_bronze_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    bronze_df = from_kafka(
        spark.createDataFrame(
            [(None, "{✓}".encode(), "sales_events", 3, 17, timestamp_at(0))], schema
        )
    )
    assert bronze_df.dtypes == bronze(spark, []).dtypes
    assert rows(bronze_df) == [(None, "{✓}", "sales_events", 3, 17, timestamp_at(0))]
