"""Validation rules and the retry window for stock requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.text import sql_list, trim_to_null
from rxlake.functions.times import MICROS_PER_DAY

RECEIVED = "stock_received"
SOLD = "stock_sold"
ADJUSTED = "stock_adjusted"
EXPIRED = "stock_expired"
STOCK_ROUTES = (RECEIVED, SOLD, ADJUSTED, EXPIRED)

RETRY_WINDOW_MICROS = MICROS_PER_DAY

STOCK_REQUEST_SCHEMA = """
    request_id bigint, received_at timestamp, route string, operator_name string, retry_key string,
    product_id string, warehouse_id string, batch_number string, expiry_date date, quantity_delta bigint,
    supplier_id string, sale_id string, reason string"""

IS_WELL_FORMED = f"""(
    product_id <> '' AND warehouse_id <> '' AND batch_number <> '' AND quantity_delta <> 0 AND CASE route
        WHEN '{RECEIVED}' THEN expiry_date IS NOT NULL AND quantity_delta > 0
        WHEN '{SOLD}' THEN expiry_date IS NOT NULL AND sale_id <> ''
        WHEN '{ADJUSTED}' THEN reason <> ''
        WHEN '{EXPIRED}' THEN expiry_date IS NOT NULL
    END) IS TRUE"""


def stock_requests(requests: DataFrame) -> DataFrame:
    """Select stock requests and normalize them to STOCK_REQUEST_SCHEMA, with trimmed retry keys and negative withdrawals."""
    signed_quantity = f"IF(route IN {sql_list((SOLD, EXPIRED))}, -abs(bigint(quantity)), quantity) AS quantity_delta"
    return requests.filter(f"route IN {sql_list(STOCK_ROUTES)}").select(
        "request_id",
        "received_at",
        "route",
        "operator_name",
        trim_to_null("idempotency_key").alias("retry_key"),
        "product_id",
        "warehouse_id",
        "batch_number",
        "expiry_date",
        F.expr(signed_quantity),
        "supplier_id",
        "sale_id",
        "reason",
    )


def filter_well_formed_requests(requests: DataFrame) -> DataFrame:
    """Return the stock requests that pass validation for their route."""
    return stock_requests(requests).filter(IS_WELL_FORMED)
