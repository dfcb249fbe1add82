"""Revenue, demand and returns reports built from sales events.

Reports aggregate before joining dimension tables to avoid join skew from best-selling products.
No currency conversion is applied.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PRODUCT_WAREHOUSE_KEY, SALE_CANCELLED, SALE_CREATED
from rxlake.functions.numbers import rounded_ratio
from rxlake.functions.times import utc_midnight, utc_month
from rxlake.operators.frames import summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.reports.common import with_lookup_columns

_IS_SALE = f"event_type = '{SALE_CREATED}'"
_IS_CANCELLATION = f"event_type = '{SALE_CANCELLED}'"
_UNITS_SOLD = f"sum(quantity) FILTER (WHERE {_IS_SALE})"
_UNITS_RETURNED = f"sum(quantity) FILTER (WHERE {_IS_CANCELLATION})"


def _cast_money_sql(amount_sql: str) -> str:
    return f"CAST({amount_sql} AS decimal(30,2))"


SALES_AGGREGATES = {
    "transactions": f"count_if({_IS_SALE})",
    "units_sold": _UNITS_SOLD,
    "gross_revenue": _cast_money_sql(
        f"sum(quantity * unit_price) FILTER (WHERE {_IS_SALE})"
    ),
}


def filter_created_sales(sales: DataFrame) -> DataFrame:
    """Return only SALE_CREATED events, dropping cancellation events."""
    return sales.filter(_IS_SALE)


def _with_dimension_names(
    df: DataFrame, products: DataFrame, warehouses: DataFrame, *product_columns: str
) -> DataFrame:
    """Join product and warehouse names, placing them directly after their ID columns."""
    columns_by_key = {
        "product_id": ("brand_name", "generic_name", *product_columns),
        "warehouse_id": ("warehouse_name",),
    }
    enriched = with_lookup_columns(
        df, products, "product_id", *columns_by_key["product_id"]
    )
    enriched = with_lookup_columns(
        enriched, warehouses, "warehouse_id", *columns_by_key["warehouse_id"]
    )
    return enriched.selectExpr(
        *(
            name
            for column in df.columns
            for name in (column, *columns_by_key.get(column, ()))
        )
    )


def revenue_summary(
    sales: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate daily sales, cancellations and revenue by product, warehouse, currency and customer type.

    Cancellations reduce net_revenue only if they have a unit price, which most do not. Use
    compute_net_revenue for accurate net revenue.
    """
    daily_totals = summarize(
        sales,
        ["event_date", *PRODUCT_WAREHOUSE_KEY, "currency", "customer_type"],
        **SALES_AGGREGATES,
        cancellations=f"count_if({_IS_CANCELLATION})",
        units_returned=_UNITS_RETURNED,
        net_revenue=_cast_money_sql(
            f"sum(IF({_IS_SALE}, quantity, -quantity) * unit_price)"
        ),
    )
    return _with_dimension_names(
        daily_totals, products, warehouses, "form_factor", "hsn_code"
    )


def sales_velocity(
    sales: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return daily units sold per product and warehouse, with rolling averages over the last 7 and 30 days with events.

    The windows run over daily totals, so each window partition has at most one row per calendar day.
    """
    daily_totals = summarize(
        sales, ["event_date", *PRODUCT_WAREHOUSE_KEY], daily_units_sold=_UNITS_SOLD
    )
    window_exprs, rolling_avgs = [], []
    for days in (7, 30):
        window_sql = f"OVER (PARTITION BY product_id, warehouse_id ORDER BY event_date ROWS {days - 1} PRECEDING)"
        window_exprs += [
            f"sum(daily_units_sold) {window_sql} AS units{days}",
            f"count(daily_units_sold) {window_sql} AS days{days}",
        ]
        rolling_avgs.append(
            rounded_ratio(f"units{days}", f"days{days}", 20, 2).alias(
                f"rolling_{days}d_avg"
            )
        )
    return _with_dimension_names(
        daily_totals.selectExpr("*", *window_exprs).select(
            *daily_totals.columns, *rolling_avgs
        ),
        products,
        warehouses,
    )


def returns_analysis(
    sales: DataFrame, products: DataFrame, warehouses: DataFrame, ordered: bool = False
) -> DataFrame:
    """Compute the unit return rate per product and warehouse, highest first with nulls last if ``ordered``."""
    totals = summarize(
        sales,
        PRODUCT_WAREHOUSE_KEY,
        total_units_sold=_UNITS_SOLD,
        total_units_returned=_UNITS_RETURNED,
    )
    return_rate = rounded_ratio("100 * total_units_returned", "total_units_sold", 20, 2)
    report = _with_dimension_names(
        totals.withColumn("return_rate_pct", return_rate), products, warehouses
    )
    return report.orderBy(F.desc_nulls_last("return_rate_pct")) if ordered else report


def segment_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sales by customer type and currency, with each type's share of revenue in that currency."""
    segments = summarize(
        filter_created_sales(sales), ["customer_type", "currency"], **SALES_AGGREGATES
    )
    with_currency_total = segments.selectExpr(
        "*", "sum(gross_revenue) OVER (PARTITION BY currency) AS currency_revenue"
    )
    revenue_share = rounded_ratio("100 * gross_revenue", "currency_revenue", 5, 2)
    return with_currency_total.select(
        *segments.columns, revenue_share.alias("revenue_share_pct")
    )


NET_REVENUE_INPUT_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "original_event_id",
)


def compute_net_revenue(sales: DataFrame) -> DataFrame:
    """Compute monthly net revenue per product, valuing each cancellation at its original sale price.

    Cancellations are attributed to the month they occur in. Those with no matching sale have a null price
    and currency and are counted as unmatched. ``sales`` is scanned three times, so materialize it first.
    """
    events = sales.withColumn("event_month", utc_month("event_time"))
    created_sales = filter_created_sales(events)
    original_prices = created_sales.selectExpr(
        "event_id AS original_event_id", "unit_price", "currency"
    )
    cancellation_totals = summarize(
        events.filter(_IS_CANCELLATION),
        ["event_month", "product_id", "original_event_id"],
        returned="sum(quantity)",
        cancellations="count(*)",
    )
    revenue_lines = union_all(
        [
            created_sales.selectExpr(
                "event_month",
                "product_id",
                "currency",
                "unit_price",
                "quantity AS sold",
            ),
            lookup(cancellation_totals, original_prices, ["original_event_id"]),
        ]
    )
    gross_sql = "coalesce(sum(sold * unit_price), 0)"
    returned_sql = "coalesce(sum(returned * unit_price), 0)"
    return summarize(
        revenue_lines,
        ["event_month", "product_id", "currency"],
        units_sold="coalesce(sum(sold), 0)",
        gross_revenue=_cast_money_sql(gross_sql),
        units_returned="coalesce(sum(returned), 0)",
        returned_revenue=_cast_money_sql(returned_sql),
        net_revenue=_cast_money_sql(f"{gross_sql} - {returned_sql}"),
        unmatched_cancellations="coalesce(sum(cancellations) FILTER (WHERE unit_price IS NULL), 0)",
    )


def aggregate_sales_by_product_version(
    sales: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Aggregate sales by the product version valid at the time of sale; version columns are null if none matches.

    Validity intervals start and end at midnight, so the point-in-time join uses daily totals, not individual sales.
    """
    daily_totals = summarize(
        filter_created_sales(sales),
        ["product_id", "currency", utc_midnight("event_date").alias("day")],
        **SALES_AGGREGATES,
    )
    versions = product_versions.select(
        "product_id", "valid_from", "valid_to", "brand_name", "supplier_id"
    )
    validity_condition = "valid_from <= day AND (valid_to IS NULL OR day < valid_to)"
    return summarize(
        lookup(daily_totals, versions, ["product_id"], condition=validity_condition),
        ["product_id", "valid_from", "currency", "brand_name", "supplier_id"],
        transactions="sum(transactions)",
        units_sold="sum(units_sold)",
        gross_revenue=_cast_money_sql("sum(gross_revenue)"),
    )
