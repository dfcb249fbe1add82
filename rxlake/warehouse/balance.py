"""Stock balances, always derived from the immutable movements."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from rxlake.events.domains import LOT_KEY
from rxlake.operators.frames import observe_counts, summarize
from rxlake.operators.joins import lookup
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec

log = logging.getLogger(__name__)

LOT_BALANCES = TableSpec(
    "balances/lots",
    LOT_KEY,
    """product_id string, warehouse_id string, batch_number string, expiry_date date,
       current_quantity bigint, last_event_time timestamp""",
)


class BalanceRefreshCounts(NamedTuple):
    """Number of rows upserted and deleted by a balance table refresh."""

    upserted: int
    deleted: int


def filter_known_stock(
    df: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Keep rows with a known product and warehouse, the condition for loading a movement as a fact.

    This can be applied after aggregating movements, when there are far fewer rows to join.
    """
    with_known_product = lookup(
        df, products.select("product_id"), ["product_id"], "inner"
    )
    return lookup(
        with_known_product, warehouses.select("warehouse_id"), ["warehouse_id"], "inner"
    )


def compute_detailed_balances(movements: DataFrame) -> DataFrame:
    """Compute balances by the lot, supplier and expiry date recorded on the movements."""
    return summarize(
        movements,
        ["product_id", "warehouse_id", "supplier_id", "batch_number", "expiry_date"],
        current_quantity="sum(quantity_delta)",
        last_event_time="max(event_time)",
    )


def compute_lot_balances(movements: DataFrame) -> DataFrame:
    """Compute the balance per lot, taking the expiry date from the latest movement that has one.

    Pre-aggregating by expiry date lets the large aggregation use a hash aggregate. Selecting the
    latest date requires a sort, but only over a few rows per lot.
    """
    per_expiry = summarize(
        movements,
        [*LOT_KEY, "expiry_date"],
        quantity="sum(quantity_delta)",
        latest="max(event_time)",
    )
    return summarize(
        per_expiry,
        LOT_KEY,
        expiry_date="(max(struct(latest, expiry_date)) FILTER (WHERE expiry_date IS NOT NULL)).expiry_date",
        current_quantity="sum(quantity)",
        last_event_time="max(latest)",
    )


def refresh_balances(lake: Lake, lots: DataFrame) -> BalanceRefreshCounts:
    """Upsert ``lots`` into the balance table and delete all other lots in a single write."""
    table = lake.table(LOT_BALANCES)
    previous = table.read()
    table_existed = table.exists()
    lots, counts = observe_counts(lots, upserted="count(*)")
    table.replace(lots)
    deleted = (
        previous.join(table.read(), list(LOT_KEY), "left_anti").count()
        if table_existed
        else 0
    )
    result = BalanceRefreshCounts(counts.get["upserted"], deleted)
    log.info("lot balances: %s", result)
    return result
