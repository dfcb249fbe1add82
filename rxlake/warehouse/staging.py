"""Staging tables that hold the events for the next fact load in a fixed schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rxlake.events.domains import Domain
from rxlake.events.layers import read_silver, silver_schema
from rxlake.operators.frames import observe_counts
from rxlake.sources import jdbc
from rxlake.storage.lake import Lake

log = logging.getLogger(__name__)


def staging_folder(domain: Domain) -> str:
    """Return the path of a domain's staging table, relative to the lake root."""
    return f"staging/{domain.name}"


def staging_table_name(domain: Domain) -> str:
    """Return the name of a domain's staging table in an external database."""
    return f"stg_{domain.topic}"


def read_staging(lake: Lake, domain: Domain) -> DataFrame:
    """Read a domain's staged events, with all event and source columns."""
    return lake.read(staging_folder(domain), silver_schema(domain))


def stage(lake: Lake, domain: Domain, events: DataFrame | None = None) -> int:
    """Overwrite a domain's staging table with its silver data, or with ``events``, and return the row count."""
    df = read_silver(lake, domain) if events is None else events
    df, observation = observe_counts(
        df.to(StructType.fromDDL(silver_schema(domain))), staged="count(*)"
    )
    df.write.mode("overwrite").parquet(lake.path(staging_folder(domain)))
    staged_count = observation.get["staged"]
    log.info("%s staging: %d rows", domain.name, staged_count)
    return staged_count


def stage_to_database(lake: Lake, domain: Domain, database: jdbc.Database) -> int:
    """Truncate a domain's staging table in an external database and reload it from the silver layer.

    Returns the table's row count after the load. Each partition is written in one transaction, so
    a failed task leaves no partial writes. However, a task lost just after committing is retried
    and writes duplicates; the row count check detects this and fails the load so it can be rerun.
    """
    silver = read_silver(lake, domain)
    table_name = staging_table_name(domain)
    jdbc.reload_table(silver, database, table_name)
    loaded_count = jdbc.count_rows(lake.spark, database, table_name)
    expected_count = silver.count()
    if loaded_count != expected_count:
        raise RuntimeError(
            f"{table_name} holds {loaded_count} rows instead of {expected_count}; load it again."
        )
    log.info("%s: %d rows", table_name, loaded_count)
    return loaded_count
