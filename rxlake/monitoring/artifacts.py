"""File statistics for the bronze, silver and quarantine layers, used to detect stalled writes and small-file buildup."""

from pyspark.sql import DataFrame

from rxlake.events.domains import DOMAINS
from rxlake.events.layers import bronze_folder, quarantine_folder, silver_folder
from rxlake.operators.frames import empty_frame, union_all
from rxlake.storage.lake import Lake

_LAYER_FOLDERS = {
    "bronze": bronze_folder,
    "silver": silver_folder,
    "quarantine": quarantine_folder,
}


def summarize_artifacts(lake: Lake) -> DataFrame:
    """Return each folder's Parquet file count, total bytes and latest modification time, without opening any files."""
    return union_all(
        _list_parquet_files(lake, get_folder(domain)).selectExpr(
            f"'{domain.name}' AS domain",
            f"'{layer}' AS layer",
            f"'{get_folder(domain)}' AS folder",
            "count(*) AS file_count",
            "coalesce(sum(length), 0) AS total_bytes",
            "max(modificationTime) AS last_modified",
        )
        for domain in DOMAINS
        for layer, get_folder in _LAYER_FOLDERS.items()
    )


def _list_parquet_files(lake: Lake, folder: str) -> DataFrame:
    if not lake.has(folder):
        return empty_frame(lake.spark, "length bigint, modificationTime timestamp")
    reader = lake.spark.read.format("binaryFile").options(
        pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    return reader.load(lake.path(folder))
