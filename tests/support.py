"""Helpers for building small input tables and comparing results with reference SQL."""

import itertools
import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxlake.inputs import InputTables
from rxlake.sources.broker import from_log
from rxlake.sources.schemas import SCHEMAS

START = datetime(2026, 1, 10, tzinfo=UTC)
DAY = 86_400

_BATCH_PAYLOAD = {
    "product_id": "p1",
    "warehouse_id": "w1",
    "batch_number": "b1",
    "expiry_date": "2027-01-31",
}
_SALE_PAYLOAD = {
    "sale_id": "sale1",
    "product_id": "p1",
    "warehouse_id": "w1",
    "quantity": 2,
}
VALID_PAYLOADS = {
    "STOCK_RECEIVED": {**_BATCH_PAYLOAD, "quantity_delta": 10, "supplier_id": "s1"},
    "STOCK_SOLD": {**_BATCH_PAYLOAD, "quantity_delta": -2, "sale_id": "sale1"},
    "STOCK_ADJUSTED": {**_BATCH_PAYLOAD, "quantity_delta": -1, "reason": "AUDIT"},
    "STOCK_EXPIRED": {**_BATCH_PAYLOAD, "quantity_delta": -3},
    "PO_CREATED": {
        "po_id": "po1",
        "product_id": "p1",
        "supplier_id": "s1",
        "ordered_quantity": 100,
        "trigger_reason": "MANUAL",
    },
    "PO_APPROVED": {"po_id": "po1", "approved_by": "buyer"},
    "PO_RECEIVED": {
        "po_id": "po1",
        "product_id": "p1",
        "warehouse_id": "w1",
        "received_quantity": 100,
    },
    "PO_CANCELLED": {"po_id": "po1", "reason": "not needed"},
    "SALE_CREATED": {
        **_SALE_PAYLOAD,
        "unit_price": 10.5,
        "currency": "INR",
        "customer_type": "RETAIL",
    },
    "SALE_CANCELLED": {**_SALE_PAYLOAD, "original_event_id": "e1"},
}
_TOPICS = {
    "STOCK": "inventory_events",
    "PO": "procurement_events",
    "SALE": "sales_events",
}
_id_counter = itertools.count(1)


def timestamp_at(seconds):
    """Return the timestamp the given number of seconds after START."""
    return START + timedelta(seconds=seconds)


def record(value, topic="inventory_events", arrived=0, offset=None, partition=0):
    """Build a topic_records row."""
    return {
        "record_offset": next(_id_counter) if offset is None else offset,
        "topic": topic,
        "partition_no": partition,
        "broker_time": None if arrived is None else timestamp_at(arrived),
        "record_value": value,
    }


def event(event_type, event_id=None, happened=0, arrived=0, envelope=None, **payload):
    """Build a topic_records row for an event with valid defaults and optional envelope and payload overrides."""
    message = {
        "event_id": event_id or f"event{next(_id_counter)}",
        "event_type": event_type,
        "event_time": timestamp_at(happened).isoformat(),
        "producer": "desk",
        "schema_version": 1,
        "payload": {**VALID_PAYLOADS[event_type], **payload},
        **(envelope or {}),
    }
    return record(json.dumps(message), _TOPICS[event_type.partition("_")[0]], arrived)


def make_extract_row(entity, entity_id, month=1, **attributes):
    """Build a master_extracts row dated the first day of the given month in 2026."""
    return {
        "entity": entity,
        "entity_id": entity_id,
        "extract_date": date(2026, month, 1),
        entity: attributes,
    }


MASTER_EXTRACTS = [
    make_extract_row(
        "product", "p1", brand_name="Alpha", supplier_id="s1", status="active"
    ),
    make_extract_row("supplier", "s1", supplier_name="Supplier One", status="active"),
    make_extract_row("warehouse", "w1", warehouse_name="Main"),
]


def _make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_input_df(spark, table_name, records):
    """Create an input DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(_make_arrow_table(table_name, records))


def bronze(spark, records):
    """Convert topic_records rows to a DataFrame with the bronze schema."""
    return from_log(make_input_df(spark, "topic_records", records))


def write_input_file(folder, table_name, records):
    """Append a new Parquet part file to an input table."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _make_arrow_table(table_name, records),
        table_dir / f"part-{next(_id_counter):08d}.parquet",
    )


def make_inputs(spark, folder, **tables):
    """Write the given rows to a data directory and return its InputTables. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        write_input_file(folder, table_name, tables.get(table_name, []))
    return InputTables(spark, str(folder))


def run_duckdb_sql(data_dir, query):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "2GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df, *columns):
    """Collect rows in order as tuples of the given columns (all by default), with timestamps in UTC."""
    return _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def to_row_multiset(df, *columns):
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(rows(df, *columns))


def assert_matches(df, expected):
    """Assert that a DataFrame and an Arrow table have the same columns, types and rows, ignoring row order."""
    actual = df.toArrow()

    def get_column_types(table):
        return [
            (field.name, "time" if pa.types.is_timestamp(field.type) else field.type)
            for field in table.schema
        ]

    def count_row_occurrences(table):
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in _to_tuples(table)
        )

    assert get_column_types(actual) == get_column_types(expected)
    assert count_row_occurrences(actual) == count_row_occurrences(expected)
