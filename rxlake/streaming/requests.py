"""Process operator requests as a stream, with the same results as applying the full log in order.

Requests can arrive out of order, so each job persists its decisions. For every lot, retry key or
order in a batch, the job replays requests from the time of the batch's earliest request for that
key. Requests that arrive in order are decided only once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlake.events.domains import LOT_KEY
from rxlake.intake import ledger, orders
from rxlake.intake.retries import detect_retries
from rxlake.intake.stock_rules import (
    RETRY_WINDOW_MICROS,
    STOCK_REQUEST_SCHEMA,
    filter_well_formed_requests,
)
from rxlake.operators.frames import cached, summarize, union_all
from rxlake.operators.joins import get_distinct_keys, lookup
from rxlake.sources.schemas import SCHEMAS
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec, VersionedTable
from rxlake.streaming.first_seen import read_matching_rows
from rxlake.streaming.runner import for_each_batch

LIVE_LOTS = TableSpec(
    "live/lots",
    LOT_KEY,
    """product_id string, warehouse_id string, batch_number string, quantity_on_hand bigint,
       accepted_requests bigint, refused_requests bigint, lot_seen bigint""",
    clustered_by="lot_seen",
)
LIVE_STOCK_OUTCOMES = TableSpec(
    "live/stock_outcomes",
    ("request_id",),
    f"{STOCK_REQUEST_SCHEMA}, {ledger.OUTCOME_SCHEMA}",
    "received_at",
)
LIVE_ORDER_OUTCOMES = TableSpec(
    "live/order_outcomes",
    ("request_id",),
    f"{orders.ORDER_OUTCOMES.schema}, order_seen bigint",
    "order_seen",
)
LIVE_ORDERS = TableSpec(
    "live/orders",
    ("po_id",),
    f"{SCHEMAS['pending_orders']}, applied_requests bigint, refused_requests bigint",
)
RETRY_DECISIONS = TableSpec(
    "live/retry_decisions",
    ("request_id",),
    f"{STOCK_REQUEST_SCHEMA}, replayed boolean, executed_request_id bigint",
    clustered_by="received_at",
)
EXECUTED_REQUESTS = TableSpec(
    "live/executed_requests", ("request_id",), STOCK_REQUEST_SCHEMA
)
TABLES = (
    LIVE_LOTS,
    LIVE_STOCK_OUTCOMES,
    LIVE_ORDER_OUTCOMES,
    LIVE_ORDERS,
    RETRY_DECISIONS,
    EXECUTED_REQUESTS,
)

_NEEDS_REPLAY = "received_at >= resume_at"


def stream_lots(
    lake: Lake, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the stock on hand per lot, enforcing stock rules. Read the result with read_live_lots."""
    stock_requests = filter_well_formed_requests(requests)
    return for_each_batch(
        lake,
        stock_requests,
        LIVE_LOTS.folder,
        _update_lots,
        every,
        {"lot_seen": LOT_KEY},
    )


def read_live_lots(lake: Lake) -> DataFrame:
    """Return the received lots. The stored table also counts refused requests for lots with no receipt yet."""
    return (
        lake.table(LIVE_LOTS)
        .read()
        .filter("quantity_on_hand IS NOT NULL")
        .drop("lot_seen")
    )


def stream_retries(
    lake: Lake, requests: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain RETRY_DECISIONS, and store the requests that are not retries in EXECUTED_REQUESTS."""
    return for_each_batch(
        lake,
        filter_well_formed_requests(requests),
        RETRY_DECISIONS.folder,
        _update_retries,
        every,
    )


def stream_orders(
    lake: Lake, requests: DataFrame, drafted: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the status and milestones of the ``drafted`` orders in LIVE_ORDERS."""
    table = lake.table(LIVE_ORDERS)
    if not table.exists():
        table.replace(
            drafted.selectExpr("*", "0 AS applied_requests", "0 AS refused_requests"),
            version=0,
        )
    handler = partial(_update_orders, drafted=drafted)
    indexes = {"order_seen": ["po_id"]}
    return for_each_batch(
        lake,
        orders.order_requests(requests),
        LIVE_ORDERS.folder,
        handler,
        every,
        indexes,
    )


def _with_resume_time(
    decisions: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter decisions to the batch's keys and add ``resume_at``, the batch's earliest request time per key."""
    return lookup(
        decisions, summarize(batch, keys, resume_at="min(received_at)"), keys, "inner"
    )


def _read_recent_decisions(
    table: VersionedTable, batch: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Read the stored decisions recent enough to affect the batch. A literal cutoff enables Parquet pushdown."""
    earliest_micros = batch.selectExpr("min(unix_micros(received_at))").first()[0] or 0
    is_recent = F.col("received_at") >= F.timestamp_micros(
        F.lit(earliest_micros - RETRY_WINDOW_MICROS)
    )
    return _with_resume_time(
        table.matching(batch, keys, version - 1, is_recent), batch, keys
    )


def _update_lots(lake: Lake, batch: DataFrame, version: int) -> None:
    outcomes_table = lake.table(LIVE_STOCK_OUTCOMES)
    lots_table = lake.table(LIVE_LOTS)
    stored = read_matching_rows(lots_table, batch, LOT_KEY, version - 1)
    first_seen = batch.select(*LOT_KEY, "lot_seen").distinct()
    batch = batch.drop("lot_seen")
    with cached(
        _read_recent_decisions(outcomes_table, batch, LOT_KEY, version)
    ) as recent:
        to_replay = recent.filter(_NEEDS_REPLAY)
        rolled_back = ledger.roll_back_lots(stored, to_replay)
        opening_entries = ledger.build_opening_entries(
            rolled_back, recent.filter(f"NOT {_NEEDS_REPLAY}")
        )
        entries = ledger.apply_requests(
            union_all([batch, to_replay.select(*batch.columns), opening_entries])
        )
        with cached(entries.filter("request_id IS NOT NULL")) as outcomes:
            outcomes_table.upsert(outcomes, version)
            lots_table.upsert(
                ledger.roll_forward_lots(rolled_back, outcomes).join(
                    first_seen, list(LOT_KEY)
                ),
                version,
            )


def _update_retries(lake: Lake, batch: DataFrame, version: int) -> None:
    decisions_table = lake.table(RETRY_DECISIONS)
    recent = _read_recent_decisions(decisions_table, batch, ["retry_key"], version)
    # Replay earlier executed requests too: their results don't change, and they identify the open retry windows.
    with (
        cached(
            recent.filter(f"{_NEEDS_REPLAY} OR NOT replayed").select(*batch.columns)
        ) as to_replay,
        cached(detect_retries(batch.unionByName(to_replay))) as decisions,
    ):
        decisions_table.upsert(decisions, version)
        lake.table(EXECUTED_REQUESTS).upsert(
            decisions, version, delete=F.col("replayed")
        )


def _update_orders(
    lake: Lake, batch: DataFrame, version: int, drafted: DataFrame
) -> None:
    outcomes_table = lake.table(LIVE_ORDER_OUTCOMES)
    keys = ["po_id"]
    affected_orders = lookup(drafted, get_distinct_keys(batch, keys), keys, "left_semi")
    stored = _with_resume_time(
        read_matching_rows(
            outcomes_table, batch.dropna(subset=keys), keys, version - 1
        ),
        batch,
        keys,
    )
    history = stored.drop("result", "status_after")
    first_seen = batch.select(*keys, "order_seen").distinct()
    # Replay earlier applied transitions too: their results don't change, and they restore the order's state.
    should_replay = F.expr(f"{_NEEDS_REPLAY} OR applied")
    requests = batch.unionByName(history.filter(should_replay).select(*batch.columns))
    with cached(orders.order_outcomes(affected_orders, requests)) as outcomes:
        outcomes_table.upsert(lookup(outcomes, first_seen, keys), version)
        all_outcomes = union_all([outcomes, history.filter(~should_replay)])
        lake.table(LIVE_ORDERS).upsert(
            orders.apply_outcomes(affected_orders, all_outcomes), version
        )
