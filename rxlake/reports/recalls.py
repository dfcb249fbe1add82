"""Sales and impact reports for recalled or banned products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.frames import summarize
from rxlake.reports.common import completed, invoice_lines, with_lookup_columns
from rxlake.warehouse.reorder import IS_OPEN_ORDER


def _get_withdrawn_products(products: DataFrame) -> DataFrame:
    return products.filter("status IN ('recalled', 'banned')").withColumnRenamed(
        "status", "product_status"
    )


def recalled_product_sales(
    invoices: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    users: DataFrame,
    ordered: bool = False,
) -> DataFrame:
    """Return invoice lines (any status or date) of currently recalled or banned products, latest first if ``ordered``."""
    product_columns = ("product_id", "brand_name", "generic_name", "product_status")
    lines = invoice_lines(
        invoices, "sale_item_id", "product_id", "quantity_sold", "line_total"
    )
    lines = with_lookup_columns(
        lines, _get_withdrawn_products(products), *product_columns, how="inner"
    )
    lines = with_lookup_columns(
        lines, customers, "customer_id", "full_name AS customer_name"
    )
    sales = with_lookup_columns(
        lines, users, "user_id", "username AS dispensed_by"
    ).selectExpr(
        "sale_id",
        "line_no",
        "sale_item_id",
        "invoice_number",
        "sale_timestamp",
        *product_columns,
        "quantity_sold",
        "line_total",
        "customer_name",
        "dispensed_by",
    )
    return sales.orderBy(F.desc("sale_timestamp")) if ordered else sales


def recall_impact(
    products: DataFrame, invoices: DataFrame, lots: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize units sold, affected customers, stock on hand and open orders per recalled or banned product."""
    withdrawn_products = _get_withdrawn_products(products).select(
        "product_id", "brand_name", "product_status"
    )
    lines = invoice_lines(completed(invoices), "product_id", "quantity_sold")
    invoice_totals = summarize(
        with_lookup_columns(lines, withdrawn_products, "product_id", how="inner"),
        ["product_id", "sale_id", "customer_id"],
        units="sum(quantity_sold)",
    )
    sales_totals = summarize(
        invoice_totals,
        ["product_id"],
        units_sold="sum(units)",
        invoice_count="count(*)",
        customer_count="count(DISTINCT customer_id)",
        anonymous_invoices="count_if(customer_id IS NULL)",
    )
    in_stock_lots = lots.filter("current_quantity > 0")
    stock_totals = summarize(
        in_stock_lots,
        ["product_id"],
        lots_in_stock="count(*)",
        units_in_stock="sum(current_quantity)",
    )
    open_order_counts = summarize(
        orders.filter(IS_OPEN_ORDER), ["product_id"], open_orders="count(*)"
    )
    impact = withdrawn_products
    for metrics in (sales_totals, stock_totals, open_order_counts):
        impact = impact.join(metrics, "product_id", "left")
    return impact.fillna(0)
