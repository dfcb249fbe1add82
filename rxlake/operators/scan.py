"""Stateful, ordered scan over each group, for computations where each step depends on the previous one."""

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

StepFunction = Callable[..., tuple]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    step_factory: Callable[[], StepFunction],
    inputs: Sequence[Column | str],
    output_ddl: str,
) -> DataFrame:
    """Apply a stateful step function to each group's rows in order, appending the ``output_ddl`` columns.

    ``step_factory`` creates one step function per group, which is called with each row's ``inputs``. Other data
    columns stay in the JVM. Spark handles sorting, and a task holds one Arrow batch and one group's state at a time.
    Skewed groups must first be split into slices, with the slice ID included in ``keys``.
    """
    output_schema = StructType.fromDDL(output_ddl)
    result_type = to_arrow_type(output_schema)
    # Pickle the step function by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[step_factory.__module__])

    @F.arrow_udf(output_schema)
    def scan(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        step_fn = None
        for columns in batches:
            results = []
            for is_group_start, *values in zip(
                *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
            ):
                if is_group_start:
                    step_fn = step_factory()
                results.append(step_fn(*values))
            yield pa.array(results, result_type)

    # The UDF must see every row, so mark it nondeterministic to prevent predicate pushdown past it.
    ordered = df.withColumn(
        "_begins",
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) == 1,
    )
    scanned = ordered.withColumn(
        "_results", scan.asNondeterministic()("_begins", *inputs)
    )
    return scanned.select(*df.columns, "_results.*")
