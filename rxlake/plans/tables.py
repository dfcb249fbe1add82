"""Lake-wide table operations: temporary view registration and compaction."""

from rxlake.events.domains import DOMAINS
from rxlake.events.layers import read_bronze, read_quarantine, read_silver
from rxlake.intake import orders, policies, stock
from rxlake.monitoring import alerts, daily
from rxlake.plans.repairs import REPAIR_OUTCOMES
from rxlake.storage.lake import Lake
from rxlake.streaming import requests, silver, totals
from rxlake.warehouse.balance import LOT_BALANCES
from rxlake.warehouse.dimensions import CUSTOMER_TYPES, DIMENSIONS
from rxlake.warehouse.reorder import DRAFTED_ORDERS

KEYED_TABLES = (
    *(dimension.table for dimension in DIMENSIONS),
    CUSTOMER_TYPES,
    LOT_BALANCES,
    DRAFTED_ORDERS,
    stock.STOCK_OUTCOMES,
    stock.LOTS,
    stock.STOCK_MESSAGES,
    orders.ORDER_OUTCOMES,
    orders.RECEIPT_MESSAGES,
    policies.POLICIES,
    alerts.ACTIVE_ALERTS,
    alerts.ALERT_LOG,
    *daily.TABLES,
    REPAIR_OUTCOMES,
    *(silver.newest_copies(domain) for domain in DOMAINS),
    *totals.TABLES,
    *requests.TABLES,
)

_EVENT_LAYER_READERS = {
    "bronze": read_bronze,
    "silver": read_silver,
    "quarantine": read_quarantine,
    "live_silver": silver.live_silver,
    "live_quarantine": silver.live_quarantine,
}


def publish_tables(lake: Lake) -> None:
    """Register temp views for the event layers (e.g. ``sales_quarantine``) and existing tables (e.g. ``live_balances``)."""
    for domain in DOMAINS:
        for layer, read_layer in _EVENT_LAYER_READERS.items():
            read_layer(lake, domain).createOrReplaceTempView(f"{domain.name}_{layer}")
    for table in map(lake.table, KEYED_TABLES):
        if table.exists():
            table.read().createOrReplaceTempView(table.spec.folder.replace("/", "_"))


def compact_tables(lake: Lake) -> list[str]:
    """Compact every table's pending changes and return the obsolete folders that can now be expired."""
    obsolete_folders = []
    for table in map(lake.table, KEYED_TABLES):
        table.compact()
        obsolete_folders += table.obsolete_folders()
    return obsolete_folders
