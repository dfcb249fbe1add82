"""Exactly-once ingestion of raw Kafka records into bronze, with recovery from checkpoint loss.

Spark's file sink tracks committed batch IDs and would silently skip those reused by a new checkpoint,
so a stream never writes to a folder whose checkpoint is missing. Recovery starts a new generation
instead: a separate folder with its own checkpoint, read together with the earlier generations.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rxlake.events.domains import Domain
from rxlake.events.layers import (
    KAFKA_POSITION_COLUMNS,
    append_to_bronze,
    bronze_folder,
    generation_folder,
    read_bronze,
)
from rxlake.events.parsing import filter_by_topic
from rxlake.operators.frames import empty_frame, summarize
from rxlake.storage import files
from rxlake.storage.lake import Lake, LayerNotReady
from rxlake.storage.versioned import TableSpec, VersionedTable
from rxlake.streaming.runner import build_checkpointed_writer

log = logging.getLogger(__name__)

BROKER_PARTITION_KEYS = KAFKA_POSITION_COLUMNS[:2]


class CheckpointLost(LayerNotReady):
    """Raised when a stream has written to a bronze folder but its checkpoint is missing."""


def _skipped_files_table(lake: Lake, domain: Domain | None) -> VersionedTable:
    """Return the table of log files the current generation skips. The table version is the generation number."""
    return lake.table(
        TableSpec(
            f"generations/{bronze_folder(domain)}",
            ("source_file",),
            "source_file string",
        )
    )


def _skipped_offsets_table(lake: Lake, folder: str) -> VersionedTable:
    schema = "source_topic string, source_partition int, skipped_offset bigint"
    return lake.table(
        TableSpec(f"start_offsets/{folder}", BROKER_PARTITION_KEYS, schema)
    )


def _get_max_offsets(records: DataFrame) -> DataFrame:
    return summarize(
        records, BROKER_PARTITION_KEYS, skipped_offset="max(source_offset)"
    )


def _with_source_file(records: DataFrame) -> DataFrame:
    return records.selectExpr("*", "_metadata.file_path AS source_file")


def _get_current_generation(lake: Lake, domain: Domain | None) -> int:
    return _skipped_files_table(lake, domain).latest_version() or 0


def has_lost_checkpoint(lake: Lake, domain: Domain | None = None) -> bool:
    """Return whether the current generation has committed batches but no checkpointed offsets."""

    def has_batches(path: str) -> bool:
        return any(
            name[0].isdigit() for name in files.list_child_names(lake.spark, path)
        )

    folder = generation_folder(domain, _get_current_generation(lake, domain))
    return has_batches(f"{lake.path(folder)}/_spark_metadata") and not has_batches(
        f"{lake.checkpoint(folder)}/offsets"
    )


def ingest_bronze(
    lake: Lake,
    records: DataFrame,
    domain: Domain | None = None,
    every: str | None = None,
    start_after: DataFrame | None = None,
) -> StreamingQuery:
    """Append a stream's raw records to bronze, for one domain or for all topics.

    Ingestion starts from the earliest record. To start from the end of a captured log, pass its
    current records as ``start_after``. Like Kafka's starting offsets, this only applies to the first
    run. Later runs resume from the checkpoint and raise CheckpointLost if it is missing.
    """
    folder = generation_folder(domain, _get_current_generation(lake, domain))
    if has_lost_checkpoint(lake, domain):
        raise CheckpointLost(
            f"The checkpoint of {lake.path(folder)} is gone; recover the ingestion first."
        )
    skipped_files = _skipped_files_table(lake, domain)
    skipped_offsets = _skipped_offsets_table(lake, folder)
    columns = records.columns
    if skipped_files.exists() and not skipped_files.read().isEmpty():
        records = _with_source_file(records).join(
            skipped_files.read(), "source_file", "left_anti"
        )
    records = filter_by_topic(records, domain) if domain else records
    if (
        start_after is not None
        and not skipped_offsets.exists()
        and not files.exists(lake.spark, lake.checkpoint(folder))
    ):
        skipped_offsets.replace(_get_max_offsets(start_after))
    if skipped_offsets.exists():
        with_offsets = records.join(
            skipped_offsets.read(), list(BROKER_PARTITION_KEYS), "left"
        )
        records = with_offsets.filter(
            "skipped_offset IS NULL OR source_offset > skipped_offset"
        )
    return (
        build_checkpointed_writer(lake, records.select(*columns), folder, every)
        .format("parquet")
        .start(lake.path(folder))
    )


def recover_lost_checkpoint(
    lake: Lake, domain: Domain | None = None, captured_log: DataFrame | None = None
) -> bool:
    """Log a warning and start a new generation if the checkpoint is lost. Return whether it was lost.

    Given the current records of a ``captured_log``, ingestion restarts from the end of the log and
    backfill_bronze loads the skipped records. Otherwise, as with Kafka, it restarts after the stored offsets.
    """
    if not has_lost_checkpoint(lake, domain):
        return False
    generation = _get_current_generation(lake, domain) + 1
    skipped_files = _skipped_files_table(lake, domain)
    log.warning(
        "%s has lost its checkpoint; opening generation %d",
        bronze_folder(domain),
        generation,
    )
    if captured_log is None:
        _skipped_offsets_table(lake, generation_folder(domain, generation)).replace(
            _get_max_offsets(read_bronze(lake, domain))
        )
        skipped_files.replace(empty_frame(lake.spark, skipped_files.schema), generation)
    else:
        skipped_files.replace(
            _with_source_file(captured_log).select("source_file").distinct(), generation
        )
    return True


def backfill_bronze(
    lake: Lake, captured_log: DataFrame, domain: Domain | None = None
) -> DataFrame:
    """Append and return the records skipped during recovery whose Kafka position is not yet in bronze.

    Only skipped files are considered, so this is safe while the stream is running. The backfill is idempotent.
    """
    skipped = _with_source_file(captured_log).join(
        _skipped_files_table(lake, domain).read(), "source_file", "left_semi"
    )
    return append_to_bronze(
        lake, domain, filter_by_topic(skipped, domain) if domain else skipped
    )


def summarize_bronze_offsets(bronze: DataFrame) -> DataFrame:
    """Return record counts and offset statistics per Kafka partition, for reconciliation with the broker."""
    return summarize(
        bronze,
        BROKER_PARTITION_KEYS,
        records="count(*)",
        distinct_offsets="count(DISTINCT source_offset)",
        min_offset="min(source_offset)",
        max_offset="max(source_offset)",
    )
