"""Skew-aware window operations that stay exact and parallel when a group is too large for one task.

Adaptive query execution splits skewed joins but not skewed windows. These operators first detect hot
keys. Non-skewed groups use a regular window in one shuffle. Hot groups are either aggregated map-side
or range-partitioned into ordered slices, with results corrected across slice boundaries afterwards.
Both paths produce the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.storage.scratch import materialize

SLICE_COLUMN = "_slice"
SLICE_ROWS_SETTING = "spark.rxlake.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
MIN_SLICES = 4

_SAMPLE_ROWS_PER_SLICE = 100

Sampler = Callable[[float], DataFrame]


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single group."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SkewSplit:
    """Rows split into non-skewed and hot groups. ``hot`` is None if no skew was detected."""

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slice_count: int = 0

    def hot_slices(
        self, order_by: Sequence[Column | str], position: str | None = None
    ) -> DataFrame:
        """Range-partition the hot rows and add a slice ID that is non-decreasing in each group's sort order.

        If ``position`` is set, add a column of that name that increments by one within each slice. A
        tiebreaker spreads even identical rows across slices. The tiebreaker and the slice IDs are
        materialized before use, so retried tasks see the same values.
        """
        sort_columns = [*self.keys, *order_by, "_tie"]
        with_tiebreaker = materialize(
            self.hot.withColumn("_tie", F.monotonically_increasing_id())
        )
        partitioned = with_tiebreaker.repartitionByRange(
            self.slice_count, *sort_columns
        )
        if position:
            partitioned = partitioned.sortWithinPartitions(*sort_columns).withColumn(
                position, F.monotonically_increasing_id()
            )
        return materialize(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()).drop("_tie")
        )

    def task_per_slice(self, slices: DataFrame) -> DataFrame:
        """Repartition to one task per slice, which hash partitioning on the slice ID would not guarantee."""
        return slices.repartitionById(self.slice_count, SLICE_COLUMN)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], sampler: Sampler | None = None
) -> SkewSplit:
    """Split rows into non-skewed and hot groups; every row is in exactly one of the two.

    Group sizes are estimated from a small sample. If the keys are expensive to compute, ``sampler`` can
    sample the given fraction of rows before computing them. If any group is hot, the input is materialized
    once before the split. Hot keys stay in a DataFrame, so there is no limit on their number.
    """
    rows_per_slice = get_rows_per_slice(df.sparkSession)
    fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / rows_per_slice)
    sample = sampler(fraction) if sampler else df.sample(fraction, seed=0)
    key_hash = F.xxhash64(*keys).alias("_group")
    hot_key_counts = (
        sample.groupBy(key_hash).count().filter(f"count > {rows_per_slice * fraction}")
    )
    hot_sample_size = hot_key_counts.agg(F.sum("count")).first()[0]
    if not hot_sample_size:
        return SkewSplit(keys, df)
    hashed = materialize(df).select("*", key_hash)
    hot_keys = materialize(hot_key_counts.select("_group"))
    non_skewed, hot = (
        lookup(hashed, hot_keys, ["_group"], how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return SkewSplit(
        keys,
        non_skewed,
        hot,
        max(math.ceil(hot_sample_size / fraction / rows_per_slice), MIN_SLICES),
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    sampler: Sampler | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    split = split_hot_groups(df, keys, sampler)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_skewed = split.ordinary.withColumn(output_col, row_number.cast("bigint"))
    if split.hot is None:
        return non_skewed

    slices = split.hot_slices(order_by, position=output_col)
    slice_stats = summarize(
        slices, [*keys, SLICE_COLUMN], size="count(*)", start=f"min({output_col})"
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    ) - F.col("size")
    offsets = slice_stats.select(
        *keys, SLICE_COLUMN, (preceding_count + 1 - F.col("start")).alias("_shift")
    )
    hot = _join_slice_stats(slices, offsets, keys).withColumn(
        output_col, F.col(output_col) + F.col("_shift")
    )
    return non_skewed.unionByName(hot.drop(SLICE_COLUMN, "_shift"))


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value of ``input_col`` from the next row of each group (``lead``), in ascending order."""
    split = split_hot_groups(df, keys)
    non_skewed = split.ordinary.withColumn(
        output_col, F.lead(input_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if split.hot is None:
        return non_skewed

    slices = split.hot_slices(order_by)
    first_values = slices.groupBy(*keys, SLICE_COLUMN).agg(
        F.min_by(input_col, F.struct(*order_by)).alias("_first")
    )
    next_slice_first = F.lead("_first").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    )
    boundary_values = first_values.select(
        *keys, SLICE_COLUMN, next_slice_first.alias("_successor")
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    is_last_in_slice = F.lead(SLICE_COLUMN).over(slice_window).isNull()
    next_value = F.when(is_last_in_slice, F.col("_successor")).otherwise(
        F.lead(input_col).over(slice_window)
    )
    hot = split.task_per_slice(
        _join_slice_stats(slices, boundary_values, keys)
    ).withColumn(output_col, next_value)
    return non_skewed.unionByName(hot.drop(SLICE_COLUMN, "_successor"))


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running total of a non-null column per group. The sort order must have no ties."""
    split = split_hot_groups(df, keys)
    non_skewed = split.ordinary.withColumn(
        output_col, F.sum(input_col).over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    if split.hot is None:
        return non_skewed

    slices = split.hot_slices(order_by)
    preceding_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    ) - F.col("total")
    offsets = summarize(
        slices, [*keys, SLICE_COLUMN], total=f"sum({input_col})"
    ).select(*keys, SLICE_COLUMN, preceding_total.alias("_before"))
    slice_running_total = F.sum(input_col).over(
        Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    )
    hot = split.task_per_slice(_join_slice_stats(slices, offsets, keys))
    return non_skewed.unionByName(
        hot.withColumn(output_col, F.col("_before") + slice_running_total).drop(
            SLICE_COLUMN, "_before"
        )
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *steps: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. A step may reference the results of earlier steps."""
    split = split_hot_groups(df, keys)
    group_window = Window.partitionBy(*keys)
    non_skewed, hot = split.ordinary, split.hot
    for step in steps:
        non_skewed = non_skewed.withColumns(
            {name: aggregate.over(group_window) for name, aggregate in step.items()}
        )
        if hot is not None:
            aggregated = hot.groupBy(*keys).agg(
                *(aggregate.alias(name) for name, aggregate in step.items())
            )
            hot = lookup(hot, materialize(aggregated), keys, match_nulls=True)
    return non_skewed if hot is None else non_skewed.unionByName(hot)


def _join_slice_stats(
    slices: DataFrame, slice_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join one stats row per group and slice, materialized so Spark can broadcast based on actual size."""
    return lookup(
        slices, materialize(slice_stats), [*keys, SLICE_COLUMN], match_nulls=True
    )
