"""Access to the layers and tables under a deployment's lake root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxlake.operators.frames import empty_frame
from rxlake.storage import files
from rxlake.storage.scratch import new_scratch_folder
from rxlake.storage.versioned import TableSpec, VersionedTable


class LayerNotReady(RuntimeError):
    """Raised when an upstream layer has not been built, so a job does not overwrite its output with an empty result."""


@dataclass(frozen=True)
class Lake:
    """A Spark session and the root folder for job output.

    Streaming checkpoints are also stored under the root, unless ``checkpoints`` specifies another folder.
    """

    spark: SparkSession
    root: str
    checkpoints: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch space for one-off runs."""
        return cls(spark, new_scratch_folder(spark))

    def path(self, folder: str) -> str:
        """Return the full path of a folder in the lake."""
        return f"{self.root}/{folder}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.checkpoints or self.path('checkpoints')}/{stream_name}"

    def has(self, folder: str) -> bool:
        """Return whether a folder or file exists in the lake."""
        return files.exists(self.spark, self.path(folder))

    def require(self, folder: str) -> None:
        """Raise LayerNotReady if the folder does not exist."""
        if not self.has(folder):
            raise LayerNotReady(
                f"{self.path(folder)} does not exist; run the job that builds it first."
            )

    def read(self, folder: str, schema: str) -> DataFrame:
        """Read a plain Parquet folder, or return an empty DataFrame if it does not exist yet."""
        if not self.has(folder):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(folder))

    def table(self, spec: TableSpec) -> VersionedTable:
        """Return the versioned table described by ``spec``."""
        return VersionedTable(self.spark, self.root, spec)
