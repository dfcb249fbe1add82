"""Test JDBC reads and writes against an embedded Derby database in the Spark process."""

import uuid

import pytest

from rxlake.events.domains import SALES
from rxlake.events.layers import build_silver, read_silver
from rxlake.inputs import InputTables
from rxlake.sources import jdbc
from rxlake.warehouse.staging import stage_to_database
from tests.support import to_row_multiset, bronze, event, make_input_df, rows


@pytest.fixture
def database(spark, tmp_path):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return jdbc.Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )


def load_table(database, table_name, df):
    key, key_type = df.dtypes[0]
    jdbc.reload_table(
        df,
        database,
        table_name,
        f"{key} VARCHAR(100)" if key_type == "string" else None,
    )


@pytest.mark.parametrize(
    "name", ["master_extracts", "purchase_orders", "invoices", "audit_logs"]
)
def test_partitioned_read_returns_all_rows(spark, small_dir, database, name):
    source_df = InputTables(spark, small_dir)[name]
    load_table(database, name, source_df)
    jdbc_df = InputTables(spark, small_dir, database)[name]
    assert jdbc_df.dtypes == source_df.dtypes
    assert to_row_multiset(jdbc_df, "xxhash64(*)") == to_row_multiset(
        source_df, "xxhash64(*)"
    )
    assert set(rows(jdbc_df, "spark_partition_id()")) == {(0,), (1,), (2,), (3,)}


@pytest.mark.parametrize(
    ("name", "key", "ids"),
    [
        (
            "customers",
            "customer_id",
            ["", "!", "4000", "3fff", "C000", "zebra", "ग्राहक"],
        ),
        ("audit_logs", "log_id", [None, -(2**63), 0, 2**63 - 1]),
        ("audit_logs", "log_id", [None, 7]),
        ("audit_logs", "log_id", []),
    ],
)
def test_edge_case_ids_fall_into_exactly_one_partition(spark, database, name, key, ids):
    load_table(
        database, name, make_input_df(spark, name, [{key: value} for value in ids])
    )
    assert to_row_multiset(jdbc.read_operational_table(spark, database, name), key) == {
        (value,): 1 for value in ids
    }


def test_staging_load_overwrites_existing_rows(spark, lake, database):
    for records in (
        [event("SALE_CREATED") for _ in range(3)],
        [event("SALE_CREATED"), event("SALE_CANCELLED")],
    ):
        build_silver(lake, SALES, bronze(spark, records))
        assert stage_to_database(lake, SALES, database) == len(records)
    assert to_row_multiset(
        spark.read.jdbc(database.url, "stg_sales_events")
    ) == to_row_multiset(read_silver(lake, SALES))


def test_credentials_are_read_from_spark_conf_and_excluded_from_repr(spark, configure):
    # Dummy password used only for this test.
    configure({"spark.rxlake.source.password": "swordfish"})
    database = jdbc.Database.from_settings(
        spark, "jdbc:x://host?password=swordfish", "source"
    )
    assert database.options == {"password": "swordfish"}
    assert "swordfish" not in repr(database)
