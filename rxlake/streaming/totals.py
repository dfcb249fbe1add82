"""Streaming aggregates that stay exact with late, duplicate, corrected and retracted events.

Each batch is reduced to additions and retractions. Their signed deltas are added to the stored
totals for the affected keys, and only those rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlake.events.domains import INVENTORY, LOT_KEY, SALE_CREATED, SALES
from rxlake.events.silver import IS_VALID, validate
from rxlake.functions.times import MICROS_PER_HOUR, hour_floor, micros_between
from rxlake.operators.frames import cached, summarize, union_all
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec
from rxlake.streaming.copies import ADDRESS_SCHEMA, find_replacements, to_signed_events
from rxlake.streaming.first_seen import Indexes, read_matching_rows
from rxlake.streaming.runner import BatchHandler, for_each_batch
from rxlake.warehouse.balance import filter_known_stock

LATE_AFTER_MICROS = MICROS_PER_HOUR

LIVE_BALANCES = TableSpec(
    "live/balances",
    LOT_KEY,
    """product_id string, warehouse_id string, batch_number string, current_quantity bigint, movements bigint,
       last_event_time timestamp, lot_seen bigint""",
    clustered_by="lot_seen",
)
HOURLY_REVENUE = TableSpec(
    "live/hourly_revenue",
    ("hour_start", "currency"),
    """hour_start timestamp, currency string, transactions bigint, units_sold bigint, gross_revenue decimal(30,2),
       late_transactions bigint""",
    clustered_by="hour_start",
)
COUNTED_MOVEMENTS = TableSpec(
    "live/counted_movements",
    ("event_id",),
    f"""event_id string, {ADDRESS_SCHEMA}, counts boolean, event_time timestamp, product_id string,
        warehouse_id string, batch_number string, quantity_delta int, lot_seen bigint""",
    clustered_by="event_seen",
)
COUNTED_SALES = TableSpec(
    "live/counted_sales",
    ("event_id",),
    f"""event_id string, {ADDRESS_SCHEMA}, counts boolean, event_time timestamp, currency string, quantity int,
        unit_price decimal(10,2)""",
    clustered_by="event_seen",
)
TABLES = (LIVE_BALANCES, HOURLY_REVENUE, COUNTED_MOVEMENTS, COUNTED_SALES)


def stream_balances(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain LIVE_BALANCES for all lots, including those whose product or warehouse is not yet known."""
    events = validate(records, INVENTORY).withColumn("counts", F.expr(IS_VALID))
    return _stream_deltas(
        lake, events, COUNTED_MOVEMENTS, _update_balances, every, {"lot_seen": LOT_KEY}
    )


def read_live_balances(
    lake: Lake, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return lot balances for the given products and warehouses, including late-arriving ones."""
    return filter_known_stock(
        lake.table(LIVE_BALANCES).read().drop("lot_seen"), products, warehouses
    )


def stream_hourly_revenue(
    lake: Lake, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain HOURLY_REVENUE. A late sale updates the hour of its event time."""
    events = validate(records, SALES).withColumn(
        "counts", F.expr(f"{IS_VALID} AND event_type = '{SALE_CREATED}'")
    )
    return _stream_deltas(lake, events, COUNTED_SALES, _update_revenue, every, {})


def _stream_deltas(
    lake: Lake,
    events: DataFrame,
    latest_spec: TableSpec,
    update_totals: BatchHandler,
    every: str | None,
    indexes: Indexes,
) -> StreamingQuery:
    def process_batch(lake: Lake, batch: DataFrame, version: int) -> None:
        table = lake.table(latest_spec)
        with cached(find_replacements(table, batch, version)) as replacements:
            table.upsert(replacements.select("arrived.*"), version)
            update_totals(lake, to_signed_events(replacements), version)

    projected = events.select(
        *(
            name
            for name in lake.table(latest_spec).schema.names
            if name in events.columns
        )
    )
    return for_each_batch(
        lake,
        projected,
        latest_spec.folder,
        process_batch,
        every,
        {"event_seen": ["event_id"], **indexes},
    )


def _update_revenue(lake: Lake, effects: DataFrame, version: int) -> None:
    table = lake.table(HOURLY_REVENUE)
    is_late = micros_between("event_time", "source_kafka_timestamp") > LATE_AFTER_MICROS
    deltas = effects.withColumns(
        {"hour_start": hour_floor("event_time"), "is_late": is_late}
    ).selectExpr(
        *HOURLY_REVENUE.keys,
        "sign AS transactions",
        "sign * quantity AS units_sold",
        "sign * quantity * unit_price AS gross_revenue",
        "IF(is_late, sign, 0) AS late_transactions",
    )
    stored = read_matching_rows(table, deltas, HOURLY_REVENUE.keys, version - 1)
    sum_exprs = {
        name: f"sum({name})"
        for name in deltas.columns
        if name not in HOURLY_REVENUE.keys
    }
    totals = summarize(union_all([stored, deltas]), HOURLY_REVENUE.keys, **sum_exprs)
    table.upsert(totals, version, delete=F.expr("transactions = 0"))


def _update_balances(lake: Lake, effects: DataFrame, version: int) -> None:
    table = lake.table(LIVE_BALANCES)
    deltas = effects.selectExpr(
        *LOT_KEY,
        "lot_seen",
        "sign * bigint(quantity_delta) AS current_quantity",
        "sign AS movements",
        "IF(sign > 0, event_time, NULL) AS added_time",
        "IF(sign < 0, event_time, NULL) AS withdrawn_time",
    )
    totals = summarize(
        union_all([read_matching_rows(table, deltas, LOT_KEY, version - 1), deltas]),
        [*LOT_KEY, "lot_seen"],
        current_quantity="sum(current_quantity)",
        movements="sum(movements)",
        last_event_time="greatest(max(last_event_time), max(added_time))",
        lost_latest="""(max(withdrawn_time) = max(last_event_time)) IS TRUE
                       AND (max(added_time) >= max(last_event_time)) IS NOT TRUE""",
    )
    with cached(totals) as lots:
        table.upsert(
            _recompute_latest_times(lake, lots, version),
            version,
            delete=F.expr("movements = 0"),
        )


def _recompute_latest_times(lake: Lake, lots: DataFrame, version: int) -> DataFrame:
    """Recompute ``last_event_time`` for lots whose latest movement was retracted, since max is not invertible."""
    stale_lots = lots.filter("lost_latest")
    if stale_lots.isEmpty():
        return lots
    # A correction can move an event to another lot, so reread by ID every event that ever referenced these lots.
    table = lake.table(COUNTED_MOVEMENTS)
    candidates = read_matching_rows(
        table, stale_lots, LOT_KEY, version, period="lot_seen"
    )
    movements = read_matching_rows(table, candidates, ["event_id"], version).filter(
        "counts"
    )
    joined = lots.join(
        summarize(movements, LOT_KEY, latest="max(event_time)"), list(LOT_KEY), "left"
    )
    return joined.withColumn(
        "last_event_time", F.expr("IF(lost_latest, latest, last_event_time)")
    )
