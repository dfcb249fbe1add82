"""Parallel JDBC reads and writes for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from rxlake.sources.schemas import SCHEMAS

ROWS_PER_ROUND_TRIP = 10_000

_HEX_PREFIX_COUNT = 16**4
_NESTED_TYPES = (ArrayType, StructType)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    ``options`` are passed unchanged to Spark's JDBC source, including credentials. ``quote`` is
    the database's identifier quote character.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str, role: str) -> "Database":
        """Load options from the ``spark.rxlake.<role>.*`` config, which keeps passwords off the command line."""
        prefix = f"spark.rxlake.{role}."
        settings = spark.conf.getAll.items()
        return cls(
            url,
            {
                key.removeprefix(prefix): value
                for key, value in settings
                if key.startswith(prefix)
            },
        )


def read_operational_table(
    spark: SparkSession, database: Database, table_name: str
) -> DataFrame:
    """Read a table over parallel JDBC connections, with the same schema as its Parquet equivalent.

    Each connection reads one ID range. Only SELECTs are issued, with column pruning and predicate
    pushdown from the downstream query. Arrays and structs are expected as JSON strings.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    key_field = schema.fields[0]
    properties = {"fetchsize": str(ROWS_PER_ROUND_TRIP), **database.options}
    partition_column = f"{database.quote}{key_field.name}{database.quote}"
    if isinstance(key_field.dataType, IntegralType):
        bounds_query = f"(SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table_name}) span"
        min_id, max_id = spark.read.jdbc(
            database.url, bounds_query, properties=properties
        ).first()
        boundaries = _compute_numeric_boundaries(
            min_id or 0, max_id or 0, database.connections
        )
    else:
        boundaries = _compute_uuid_boundaries(database.connections)
    df = spark.read.jdbc(
        database.url,
        table_name,
        predicates=build_range_predicates(partition_column, boundaries),
        properties=properties,
    )

    def cast_column(name: str, data_type):
        is_nested = isinstance(data_type, _NESTED_TYPES)
        return (
            F.from_json(name, data_type) if is_nested else F.col(name).cast(data_type)
        ).alias(name)

    return df.select(*(cast_column(column.name, column.dataType) for column in schema))


def build_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """Build non-overlapping predicates that cover every value, including null, from ascending SQL literals."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _compute_numeric_boundaries(
    min_id: int, max_id: int, num_partitions: int
) -> list[str]:
    return [
        str(min_id + (max_id - min_id + 1) * i // num_partitions)
        for i in range(1, num_partitions)
    ]


def _compute_uuid_boundaries(num_partitions: int) -> list[str]:
    return [
        f"'{_HEX_PREFIX_COUNT * i // num_partitions:04x}'"
        for i in range(1, num_partitions)
    ]


def reload_table(
    df: DataFrame, database: Database, table_name: str, column_types: str | None = None
) -> None:
    """Truncate a table and insert rows in parallel batches, preserving its indexes and grants.

    Arrays and structs are stored as JSON strings. A missing table is created, with ``column_types``
    overriding Spark's default type mapping.
    """
    nested_columns = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, _NESTED_TYPES)
    ]
    df = df.withColumns(
        {
            name: F.to_json(name, {"timestampFormat": _TIMESTAMP_FORMAT})
            for name in nested_columns
        }
    )
    options = {
        "truncate": "true",
        "batchsize": str(ROWS_PER_ROUND_TRIP),
        "numPartitions": str(database.connections),
    }
    if column_types:
        options["createTableColumnTypes"] = column_types
    df.write.jdbc(
        database.url,
        table_name,
        mode="overwrite",
        properties={**options, **database.options},
    )


def count_rows(spark: SparkSession, database: Database, table_name: str) -> int:
    """Return a table's row count, pushing the aggregation down to the database."""
    query = f"(SELECT COUNT(*) AS row_total FROM {table_name}) totals"
    return int(
        spark.read.jdbc(database.url, query, properties=dict(database.options)).first()[
            0
        ]
    )
