"""Process stock requests into outcomes, lot balances and inventory events to publish."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import LOT_KEY
from rxlake.functions.times import format_utc_iso
from rxlake.intake import outbox
from rxlake.intake.ledger import IS_ACCEPTED, apply_requests, build_lot_ledger
from rxlake.intake.stock_rules import (
    ADJUSTED,
    IS_WELL_FORMED,
    RECEIVED,
    SOLD,
    STOCK_REQUEST_SCHEMA,
    stock_requests,
)
from rxlake.operators.frames import union_all
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec

STOCK_OUTCOMES = TableSpec(
    "requests/stock_outcomes",
    ("request_id",),
    f"{STOCK_REQUEST_SCHEMA}, outcome string, on_hand_after bigint",
)
LOTS = TableSpec(
    "requests/lots",
    LOT_KEY,
    """product_id string, warehouse_id string, batch_number string, quantity_on_hand bigint, expiry_date date,
       last_received_at timestamp, accepted_requests bigint, refused_requests bigint""",
)
STOCK_MESSAGES = TableSpec(
    "outbox/stock", ("request_id",), f"request_id bigint, {outbox.MESSAGE_SCHEMA}"
)


def stock_outcomes(requests: DataFrame) -> DataFrame:
    """Return every stock request with its ledger outcome, or ``invalid`` if it is malformed."""
    normalized = stock_requests(requests)
    invalid = normalized.filter(f"NOT {IS_WELL_FORMED}").withColumn(
        "outcome", F.lit("invalid")
    )
    return union_all([apply_requests(normalized.filter(IS_WELL_FORMED)), invalid])


def build_stock_messages(
    outcomes: DataFrame, id_seed: str = outbox.DEFAULT_ID_SEED
) -> DataFrame:
    """Build an inventory event message for each accepted request, populating only the fields its route uses."""
    events = outcomes.filter(IS_ACCEPTED).withColumn(
        "event_time", format_utc_iso("received_at")
    )
    entity_key = f"IF(route = '{SOLD}', sale_id, product_id || ':' || batch_number)"
    name_expr = (
        f"concat_ws(':', substring_index(route, '_', -1), {entity_key}, event_time)"
    )
    events = events.withColumn(
        "event_id", outbox.event_id(id_seed, name_expr)
    ).selectExpr(
        "request_id",
        "event_id",
        "upper(route) AS event_type",
        "event_time",
        f"{outbox.OPERATOR} AS producer",
        *LOT_KEY,
        f"IF(route = '{ADJUSTED}', NULL, expiry_date) AS expiry_date",
        "quantity_delta",
        f"IF(route = '{RECEIVED}', supplier_id, NULL) AS supplier_id",
        f"IF(route = '{SOLD}', sale_id, NULL) AS sale_id",
        f"IF(route = '{ADJUSTED}', reason, NULL) AS reason",
    )
    return outbox.to_messages(events, "request_id")


def run_stock_intake(lake: Lake, requests: DataFrame) -> None:
    """Process the full request log and overwrite the outcome (including rejections), lot and outbox tables."""
    lake.table(STOCK_OUTCOMES).replace(stock_outcomes(requests))
    outcomes = lake.table(STOCK_OUTCOMES).read()
    run_concurrently(
        lake.spark,
        partial(lake.table(LOTS).replace, build_lot_ledger(outcomes)),
        partial(lake.table(STOCK_MESSAGES).replace, build_stock_messages(outcomes)),
    )
