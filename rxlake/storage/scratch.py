"""Scratch space in the shared folder configured by ``spark.checkpoint.dir``.

Data is written to storage accessible to all executors, so it survives executor loss.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rxlake.operators.frames import empty_frame

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="rxlake-")


def _get_shared_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return _get_local_scratch_root()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
    )


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder path, grouped by application ID for easy cleanup."""
    return f"{_get_shared_scratch_root(spark)}/rxlake-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and row group skipping, and
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    df.write.parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


class Spool:
    """An append-only scratch dataset. Each part is written once, and all parts are read in a single scan."""

    def __init__(self, template_df: DataFrame):
        self.spark = template_df.sparkSession
        self.schema = template_df.schema.toNullable()
        self.parts = []

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new part, keeping only the spool's columns, and read that part back."""
        self.parts.append(new_scratch_folder(self.spark))
        df.select(*self.schema.names).write.parquet(self.parts[-1])
        return self.spark.read.schema(self.schema).parquet(self.parts[-1])

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if not self.parts:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.parts)
