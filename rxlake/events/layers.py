"""Bronze, silver and quarantine layer storage, and the bronze-to-silver batch job."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import Domain
from rxlake.events.parsing import filter_by_topic
from rxlake.events.silver import classify, with_quarantine_reasons
from rxlake.operators.frames import observe_counts, union_all
from rxlake.sources.broker import BRONZE_SCHEMA
from rxlake.storage import files
from rxlake.storage.lake import Lake, LayerNotReady
from rxlake.storage.scratch import materialize
from rxlake.storage.versioned import TableSpec

log = logging.getLogger(__name__)

KAFKA_POSITION_COLUMNS = ("source_topic", "source_partition", "source_offset")

# Takes candidate silver events and returns them all with a ``violations`` column of comma-separated reason codes.
Validator = Callable[[DataFrame], DataFrame]


class SilverCounts(NamedTuple):
    """Row counts per layer for one run of the silver job."""

    bronze: int
    silver: int
    quarantine: int


def bronze_folder(domain: Domain | None) -> str:
    """Return the bronze folder for a domain, or for all topics if ``domain`` is None."""
    return f"bronze/{domain.name if domain else 'all_topics'}"


def generation_folder(domain: Domain | None, generation: int) -> str:
    """Return the stream's output folder, where ``generation`` is the number of times its checkpoint was lost."""
    return (
        f"{_additions_folder(domain)}/stream-{generation}"
        if generation
        else bronze_folder(domain)
    )


def _additions_folder(domain: Domain | None) -> str:
    return f"{bronze_folder(domain)}_additions"


def silver_folder(domain: Domain) -> str:
    """Return the folder for a domain's silver events."""
    return f"{_refined_folder(domain)}/layer=silver"


def quarantine_folder(domain: Domain) -> str:
    """Return the folder for a domain's quarantined records."""
    return f"{_refined_folder(domain)}/layer=quarantine"


def _refined_folder(domain: Domain) -> str:
    return f"refined/{domain.name}"


def silver_schema(domain: Domain) -> str:
    """Return the silver schema as DDL: the event columns followed by the bronze columns."""
    return f"{domain.event_schema}, {BRONZE_SCHEMA}"


def repaired_events_spec(domain: Domain) -> TableSpec:
    """Return the table spec for manually repaired events, stored separately so they survive a silver rebuild."""
    return TableSpec(
        f"repairs/{domain.name}",
        ("event_id",),
        f"{silver_schema(domain)}, repair_id bigint",
    )


def read_bronze(lake: Lake, domain: Domain | None) -> DataFrame:
    """Read bronze records from the original stream, later stream generations and committed batch appends."""
    additions_folder = _additions_folder(domain)
    extra_folders = [
        f"{additions_folder}/{name}"
        for name in files.list_child_names(lake.spark, lake.path(additions_folder))
        if name.startswith("stream") or lake.has(f"{additions_folder}/{name}/_SUCCESS")
    ]
    return union_all(
        lake.read(folder, BRONZE_SCHEMA)
        for folder in (bronze_folder(domain), *extra_folders)
    )


def read_silver(lake: Lake, domain: Domain, with_repairs: bool = True) -> DataFrame:
    """Read silver events, optionally including repairs. A valid event from the producer supersedes its repair."""
    silver = lake.read(silver_folder(domain), silver_schema(domain))
    repairs = lake.table(repaired_events_spec(domain))
    if not with_repairs or not repairs.exists():
        return silver
    return silver.unionByName(
        repairs.read()
        .drop("repair_id")
        .join(silver.select("event_id"), "event_id", "left_anti")
    )


def read_quarantine(lake: Lake, domain: Domain) -> DataFrame:
    """Read quarantined records with their raw text, parsed fields, dedupe rank, reasons and any accepted repair ID."""
    schema = (
        f"{silver_schema(domain)}, dedupe_rank bigint, quarantine_reasons array<string>"
    )
    quarantined = lake.read(quarantine_folder(domain), schema)
    repairs = (
        lake.table(repaired_events_spec(domain))
        .read()
        .select(*KAFKA_POSITION_COLUMNS, "repair_id")
    )
    return quarantined.join(repairs, list(KAFKA_POSITION_COLUMNS), "left").select(
        *quarantined.columns, "repair_id"
    )


def append_to_bronze(
    lake: Lake, domain: Domain | None, records: DataFrame
) -> DataFrame:
    """Atomically append records whose Kafka position is not yet in bronze, and return the written rows."""
    additions_folder = _additions_folder(domain)
    batch_folder = f"{additions_folder}/batch-{len(files.list_child_names(lake.spark, lake.path(additions_folder)))}"
    existing = read_bronze(lake, domain)
    new_records = records.join(
        existing.select(*KAFKA_POSITION_COLUMNS),
        list(KAFKA_POSITION_COLUMNS),
        "left_anti",
    )
    new_records, counts = observe_counts(
        new_records.select(*existing.columns), added="count(*)"
    )
    new_records.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    ).parquet(lake.path(batch_folder))
    log.info("%s: %d records added", bronze_folder(domain), counts.get["added"])
    return lake.read(batch_folder, BRONZE_SCHEMA)


def import_bronze(lake: Lake, domain: Domain, records: DataFrame) -> None:
    """Create a domain's bronze folder from a static broker log, for lakes without streaming ingestion."""
    filter_by_topic(records, domain).write.parquet(lake.path(bronze_folder(domain)))


def build_silver(
    lake: Lake,
    domain: Domain,
    bronze: DataFrame | None = None,
    validator: Validator | None = None,
) -> SilverCounts:
    """Overwrite a domain's silver and quarantine folders from its bronze folder, or from ``bronze`` if given.

    Both folders are partitions of a single write, so records are parsed and shuffled once and both
    outputs always come from the same run. A ``validator`` may join other tables or self-join the
    events. Events it rejects are quarantined, with no fallback to an older duplicate.
    """
    if bronze is None:
        lake.require(bronze_folder(domain))
        bronze = read_bronze(lake, domain)
    classified = classify(bronze, domain)
    if validator:
        classified = materialize(classified, compression="zstd")
        is_valid = F.size("quarantine_reasons") == 0
        classified = classified.filter(~is_valid).unionByName(
            with_quarantine_reasons(validator(classified.filter(is_valid)))
        )
    routed, counts = observe_counts(
        classified.withColumn(
            "layer", F.expr("IF(size(quarantine_reasons) = 0, 'silver', 'quarantine')")
        ),
        bronze="count(*)",
        silver="count_if(layer = 'silver')",
        quarantine="count_if(layer = 'quarantine')",
    )
    writer = (
        routed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("layer")
    )
    writer.parquet(lake.path(_refined_folder(domain)))
    result = SilverCounts(**counts.get)
    log.info("%s silver: %s", domain.name, result)
    return result


def require_silver(lake: Lake, domain: Domain) -> None:
    """Raise LayerNotReady if a domain's silver folder is missing or empty."""
    if read_silver(lake, domain).isEmpty():
        raise LayerNotReady(
            f"No silver {domain.name} events in {lake.path(silver_folder(domain))}."
        )
