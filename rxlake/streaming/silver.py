"""Incrementally update the silver and quarantine tables without rereading bronze."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlake.events.domains import Domain
from rxlake.events.layers import silver_schema
from rxlake.events.silver import (
    IS_VALID,
    rank_duplicates,
    validate,
    with_dedupe_key,
    with_quarantine_reasons,
)
from rxlake.operators.frames import cached
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec
from rxlake.streaming.first_seen import read_matching_rows
from rxlake.streaming.runner import for_each_batch

_INTERNAL_COLUMNS = ("copy_key", "copy_seen")


def newest_copies(domain: Domain) -> TableSpec:
    """Return the table spec for the latest record per event. Its valid rows form the live silver table."""
    schema = (
        f"{silver_schema(domain)}, violations string, copy_key string, copy_seen bigint"
    )
    return TableSpec(
        f"live/newest_copies/{domain.name}",
        ("copy_key",),
        schema,
        clustered_by="copy_seen",
    )


def _superseded_folder(domain: Domain) -> str:
    return f"live/superseded/{domain.name}"


def stream_silver(
    lake: Lake, records: DataFrame, domain: Domain, every: str | None = None
) -> StreamingQuery:
    """Merge one domain's streaming records into its live silver and quarantine tables.

    The latest record for each event is stored even if invalid, because it must still supersede older
    duplicates. Superseded records never become current again and are appended to a separate folder.
    The results match the batch job regardless of record order or micro-batch boundaries.
    """
    events = with_dedupe_key(validate(records, domain))
    handler = partial(_merge_batch, domain=domain)
    return for_each_batch(
        lake,
        events,
        newest_copies(domain).folder,
        handler,
        every,
        {"copy_seen": ["copy_key"]},
    )


def _merge_batch(lake: Lake, batch: DataFrame, version: int, domain: Domain) -> None:
    table = lake.table(newest_copies(domain))
    stored = read_matching_rows(table, batch, ["copy_key"], version - 1)
    with cached(rank_duplicates(batch.unionByName(stored))) as ranked:
        superseded = with_quarantine_reasons(ranked.filter("dedupe_rank > 1")).drop(
            "dedupe_rank", *_INTERNAL_COLUMNS
        )
        superseded.write.mode("overwrite").parquet(
            lake.path(f"{_superseded_folder(domain)}/batch={version}")
        )
        table.upsert(ranked.filter("dedupe_rank = 1"), version)


def live_silver(lake: Lake, domain: Domain) -> DataFrame:
    """Read a domain's current silver events from the streaming output."""
    return (
        lake.table(newest_copies(domain))
        .read()
        .filter(IS_VALID)
        .drop("violations", *_INTERNAL_COLUMNS)
    )


def live_quarantine(lake: Lake, domain: Domain) -> DataFrame:
    """Read a domain's invalid and superseded records from the streaming output, with quarantine reasons."""
    invalid = lake.table(newest_copies(domain)).read().filter(f"NOT {IS_VALID}")
    quarantined = with_quarantine_reasons(
        invalid.withColumn("dedupe_rank", F.lit(1))
    ).drop("dedupe_rank", *_INTERNAL_COLUMNS)
    superseded = lake.read(
        _superseded_folder(domain),
        f"{silver_schema(domain)}, quarantine_reasons array<string>",
    )
    return quarantined.unionByName(superseded.select(*quarantined.columns))
