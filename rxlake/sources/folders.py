"""Readers for input tables stored in a data directory as ``<name>.parquet``, either a file or a folder."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxlake.sources.schemas import SCHEMAS

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table with its declared schema, or with the subset given in ``schema``."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up every new file regardless of its modification time.

    Micro-batches are capped at ``files_per_batch`` files if set, otherwise at a byte limit scaled by core count.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
