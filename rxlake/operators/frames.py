"""Helpers for combining, aggregating and deduplicating DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer prune the joins and unions that use it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize(
    rows: DataFrame, keys: Sequence[Column | str], /, **measures: str
) -> DataFrame:
    """Group rows by keys and compute SQL aggregates, using the keyword names as column aliases."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order.

    Spark plans this filter as a window group limit before the shuffle, so each map task emits only
    one row per key and a hot key does not overload a reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .filter("_position = 1")
        .drop("_position")
    )


def observe_counts(rows: DataFrame, /, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects SQL aggregates during the write, avoiding an extra scan."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in metrics.items())
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
