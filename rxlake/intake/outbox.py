"""Outbox for the inventory events generated by requests, serialized as broker messages."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import INVENTORY, SCHEMA_VERSION
from rxlake.functions.text import uuid5
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec

MESSAGE_SCHEMA = "topic string, key string, value string"
DEFAULT_ID_SEED = "local"
OPERATOR = "coalesce(operator_name, 'webapp')"

_PAYLOAD = {
    INVENTORY.json_name(column): data_type
    for column, data_type in INVENTORY.payload.items()
}
_ENVELOPE = ("event_id", "event_type", "event_time", "producer")


def event_id(seed: str, name_expr: str) -> Column:
    """Build a deterministic UUID from a per-installation seed and a SQL expression that identifies the event."""
    return uuid5(F.concat(F.lit(f"{seed}:"), F.expr(name_expr)))


def to_messages(events: DataFrame, source_id_column: str) -> DataFrame:
    """Serialize flat events into JSON envelopes keyed by product, preserving ``source_id_column``."""
    payload = ", ".join(
        name if name in events.columns else f"string(NULL) AS {name}"
        for name in _PAYLOAD
    )
    envelope = f"struct({', '.join(_ENVELOPE)}, {SCHEMA_VERSION} AS schema_version, struct({payload}) AS payload)"
    return events.selectExpr(
        source_id_column,
        f"'{INVENTORY.topic}' AS topic",
        "product_id AS key",
        f"to_json({envelope}, map('ignoreNullFields', 'false')) AS value",
    )


def from_messages(messages: DataFrame, source_id_column: str) -> DataFrame:
    """Deserialize stored messages into flat events, keeping event_time as the original string."""
    payload_schema = ", ".join(
        f"{name}: {data_type}"
        for name, data_type in {**_PAYLOAD, "quantity_delta": "bigint"}.items()
    )
    schema = (
        ", ".join(f"{name} string" for name in _ENVELOPE)
        + f", payload struct<{payload_schema}>"
    )
    events = messages.selectExpr(
        source_id_column, f"inline(array(from_json(value, '{schema}')))"
    )
    return events.selectExpr(source_id_column, *_ENVELOPE, "payload.*")


def deliver_pending_messages(
    lake: Lake, outbox_spec: TableSpec, send: Callable[[DataFrame], None]
) -> None:
    """Pass undelivered outbox messages to ``send``, then mark them as delivered.

    Delivery is at-least-once: a failure between the two steps causes a resend, which the silver layer deduplicates.
    """
    delivered_table = lake.table(
        replace(outbox_spec, folder=f"{outbox_spec.folder}_delivered")
    )
    pending = (
        lake.table(outbox_spec)
        .read()
        .join(delivered_table.read(), list(outbox_spec.keys), "left_anti")
    )
    send(pending)
    delivered_table.upsert(pending)
