"""Tests for the SCD Type 2 dimensions and the customer type dimension."""

from datetime import date

from pyspark.sql import functions as F

from rxlake.inputs import InputTables
from rxlake.operators import history
from rxlake.storage.lake import Lake
from rxlake.warehouse import dimensions
from rxlake.warehouse.dimensions import PRODUCT, SUPPLIER
from tests.support import (
    timestamp_at,
    to_row_multiset,
    make_extract_row,
    make_input_df,
    rows,
)

SCD_COLUMNS = (
    "supplier_id",
    "gstin",
    "month(valid_from)",
    "month(valid_to)",
    "is_current",
)


def make_supplier_extracts(spark, **monthly_gstins_by_supplier):
    extract_rows = [
        make_extract_row(
            "supplier", supplier, month, gstin=gstin, status=f"untracked {month}"
        )
        for supplier, gstin_by_month in monthly_gstins_by_supplier.items()
        for month, gstin in gstin_by_month.items()
    ]
    return make_input_df(spark, "master_extracts", extract_rows)


def test_scd2_versions_reflect_tracked_column_changes(spark, lake):
    extracts_df = make_supplier_extracts(
        spark,
        steady={1: "A", 2: "A", 3: "A"},
        blanked={1: None, 2: "", 3: None},
        recased={1: "A", 2: "a", 3: "a "},
        vanished={1: "A"},
        returned={1: "A", 3: "A"},
        late={3: "A"},
    )
    assert dimensions.refresh_dimension(lake, SUPPLIER, extracts_df) == 13
    assert set(rows(lake.table(SUPPLIER.table).read(), *SCD_COLUMNS)) == {
        ("steady", "A", 1, None, True),
        ("blanked", None, 1, None, True),
        ("recased", "A", 1, 2, False),
        ("recased", "a", 2, 3, False),
        ("recased", "a ", 3, None, True),
        ("vanished", "A", 1, 2, False),
        ("returned", "A", 1, 2, False),
        ("returned", "A", 3, None, True),
        ("late", "A", 3, None, True),
    }
    report_df = dimensions.build_refresh_report(lake, extracts_df).drop(
        "entity", "extract_date"
    )
    assert sorted(rows(report_df)) == [
        (0, 1, 2, 2, 4),
        (2, 1, 0, 2, 4),
        (5, 0, 0, 0, 5),
    ]


def test_dimension_refresh_is_idempotent(spark, lake):
    extracts_df = make_supplier_extracts(spark, changed={1: "A", 2: "B", 3: "B"})
    assert dimensions.refresh_dimensions(lake, extracts_df) == 3
    rows_before = to_row_multiset(lake.table(SUPPLIER.table).read())
    assert dimensions.refresh_dimensions(lake, extracts_df) == 0
    assert to_row_multiset(lake.table(SUPPLIER.table).read()) == rows_before


def test_incremental_merge_matches_single_batch_merge(spark, lake, small_dir, tmp_path):
    extracts_df = InputTables(spark, small_dir).extracts
    table = lake.table(PRODUCT.table)
    keys, affected_count = set(), 0
    for day in sorted(
        day for (day,) in rows(extracts_df.select("extract_date").distinct())
    ):
        affected_count += dimensions.refresh_dimension(
            lake, PRODUCT, extracts_df.filter(F.col("extract_date") == day)
        )
        previous_keys, keys = keys, set(
            rows(table.read(), "product_sk", "product_id", "valid_from")
        )
        assert previous_keys <= keys
    assert len({key for key, _, _ in keys}) == len(keys)

    batch_lake = Lake(spark, str(tmp_path / "at_once"))
    assert (
        dimensions.refresh_dimension(batch_lake, PRODUCT, extracts_df) == affected_count
    )
    assert to_row_multiset(
        batch_lake.table(PRODUCT.table).read().drop("product_sk")
    ) == to_row_multiset(table.read().drop("product_sk"))


def test_current_rows_are_published_as_a_view(spark, lake):
    dimensions.refresh_dimension(
        lake,
        SUPPLIER,
        make_supplier_extracts(spark, kept={1: "A", 2: "B"}, gone={1: "A"}),
    )
    dimensions.publish_current_view(lake, SUPPLIER)
    assert rows(
        spark.table("current_suppliers"), "supplier_id", "date(valid_from)"
    ) == [("kept", date(2026, 2, 1))]


def test_surrogate_keys_are_unique_when_rows_share_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(history, "KEY_LANES", 3)
    df = spark.range(100).selectExpr("id", "IF(id < 10, id + 1, NULL) AS key")
    keys = dict(rows(history.with_surrogate_keys(df, "key", ["id"], last_used=10)))
    assert len(set(keys.values())) == 100
    assert all(keys[n] == n + 1 if n < 10 else keys[n] > 10 for n in range(100))


def test_customer_type_upsert_preserves_surrogate_key_and_created_at(spark, lake):
    table = lake.table(dimensions.CUSTOMER_TYPES)

    def run_upsert(seconds, *customer_types):
        sales_df = spark.createDataFrame(
            [(name,) for name in customer_types], "customer_type string"
        )
        dimensions.upsert_customer_types(lake, sales_df, F.lit(timestamp_at(seconds)))
        return dict(rows(table.read(), "customer_id", "customer_sk"))

    first_keys = run_upsert(0, "RETAIL", "RETAIL", "HOSPITAL", None)
    second_keys = run_upsert(60, "RETAIL", "Retail")
    assert first_keys.items() <= second_keys.items()
    assert len(set(second_keys.values())) == 3
    assert set(rows(table.read(), "customer_id", "created_at", "updated_at")) == {
        ("HOSPITAL", timestamp_at(0), timestamp_at(0)),
        ("RETAIL", timestamp_at(0), timestamp_at(60)),
        ("Retail", timestamp_at(60), timestamp_at(60)),
    }
