"""Deduplicate events across micro-batches by tracking the latest record for each event ID.

A duplicate can arrive months after the original, so IDs cannot be expired with a watermark.
The latest records are stored in a table clustered by the time each ID was first seen.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.silver import ARRIVAL_ORDER_COLUMNS, latest_first_order
from rxlake.operators.frames import first_per_key
from rxlake.storage.versioned import VersionedTable
from rxlake.streaming.first_seen import read_matching_rows

ADDRESS_SCHEMA = "source_kafka_timestamp timestamp, source_offset bigint, source_partition int, event_seen bigint"


def find_replacements(
    latest_table: VersionedTable, batch: DataFrame, version: int
) -> DataFrame:
    """Return the events whose latest record changes in this batch, as ``arrived`` and ``displaced`` structs.

    ``displaced`` is null for a new event ID. Records that are not newer than the stored record
    are ignored.
    """
    record_struct = f"struct({', '.join(latest_table.schema.names)})"
    with_event_id = batch.filter("event_id IS NOT NULL")
    incoming = first_per_key(
        with_event_id, ["event_id"], latest_first_order()
    ).selectExpr("event_id", f"{record_struct} AS arrived")
    stored = read_matching_rows(latest_table, with_event_id, ["event_id"], version - 1)

    def arrival_order(struct_name: str):
        return F.struct(*(f"{struct_name}.{name}" for name in ARRIVAL_ORDER_COLUMNS))

    joined = incoming.join(
        stored.selectExpr("event_id", f"{record_struct} AS displaced"),
        "event_id",
        "left",
    )
    return joined.filter(
        F.isnull("displaced") | (arrival_order("arrived") > arrival_order("displaced"))
    ).drop("event_id")


def to_signed_events(replacements: DataFrame) -> DataFrame:
    """Explode replacements into additions (``sign`` 1) and retractions (-1), keeping rows where ``counts`` is true."""
    signed_events = replacements.selectExpr(
        "explode(map(1, arrived, -1, displaced)) AS (sign, copy)"
    )
    return signed_events.filter("copy.counts").selectExpr("sign", "copy.*")
