"""Broadcast and Arrow batch size helpers for sending data to Python workers."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES = 12 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to BATCH_BYTES unless the session already sets a limit.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default is suited to short rows.
    """
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definition, which a plain broadcast pickles only by reference.

    Each Python worker deserializes the object once, so its lazily built tables are reused across that worker's tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(value))
