"""Finance reports: payables, receivables, payments and sales tax."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.numbers import rounded_ratio
from rxlake.functions.times import micros_between, utc_day, utc_month
from rxlake.operators.frames import summarize
from rxlake.operators.skew import with_next_value
from rxlake.reports.common import completed, with_lookup_columns

DUPLICATE_PAYMENT_WINDOW = timedelta(minutes=10)
TAXED_LINE_FIELDS = ("product_id", "tax_percentage_at_sale", "line_total")


def filter_as_of_day(df: DataFrame, column: str, as_of: date | None) -> DataFrame:
    """Filter out rows dated after ``as_of`` (UTC), keeping null dates. Return all rows if ``as_of`` is None."""
    if as_of is None:
        return df
    record_date = (
        utc_day(column) if dict(df.dtypes)[column] == "timestamp" else F.col(column)
    )
    return df.filter(record_date.isNull() | (record_date <= as_of))


def accounts_payable(
    purchase_orders: DataFrame,
    payments: DataFrame,
    suppliers: DataFrame,
    as_of: date,
    ordered: bool = False,
) -> DataFrame:
    """Return outstanding balances on non-cancelled purchase orders, largest first if ``ordered``.

    Line items and payments are aggregated separately to avoid join fan-out.
    """
    sum_lambda_sql = (
        "(total, line) -> CAST(coalesce(total + line, total, line) AS decimal(22,2))"
    )
    order_total_sql = f"aggregate(line_items.line_total, CAST(NULL AS decimal(22,2)), {sum_lambda_sql})"
    orders = purchase_orders.filter("status <> 'cancelled'").selectExpr(
        "*", f"{order_total_sql} AS po_total_amount"
    )
    payment_totals = summarize(
        completed(payments).selectExpr("related_po_id AS po_id", "amount"),
        ["po_id"],
        paid="sum(amount)",
    )
    outstanding = orders.join(payment_totals, "po_id", "left").filter(
        "po_total_amount > coalesce(paid, 0)"
    )
    payables = with_lookup_columns(
        outstanding, suppliers, "supplier_id", "supplier_name"
    ).selectExpr(
        "po_id",
        "po_number",
        "supplier_id",
        "supplier_name",
        "order_date",
        "status AS po_status",
        "po_total_amount",
        "coalesce(paid, 0) AS amount_paid",
        "CAST(po_total_amount - amount_paid AS decimal(22,2)) AS outstanding_amount",
        f"datediff(DATE '{as_of}', order_date) AS age_days",
    )
    return payables.orderBy(F.desc("outstanding_amount")) if ordered else payables


def accounts_receivable(
    invoices: DataFrame, payments: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the outstanding balance and age of each completed invoice that is not fully paid."""
    completed_payments = completed(payments).selectExpr(
        "related_sale_id AS sale_id", "amount"
    )
    completed_invoices = completed(invoices).withColumn(
        "sale_date", utc_day("sale_timestamp")
    )
    completed_invoices = completed_invoices.join(
        summarize(completed_payments, ["sale_id"], paid="sum(amount)"),
        "sale_id",
        "left",
    )
    outstanding = completed_invoices.filter("total_amount_payable > coalesce(paid, 0)")
    return with_lookup_columns(
        outstanding, customers, "customer_id", "full_name"
    ).selectExpr(
        "sale_id",
        "invoice_number",
        "customer_id",
        "full_name AS customer_name",
        "sale_date",
        "total_amount_payable",
        "coalesce(paid, 0) AS amount_paid",
        "CAST(total_amount_payable - amount_paid AS decimal(22,2)) AS outstanding_amount",
        f"datediff(DATE '{as_of}', sale_date) AS age_days",
    )


def find_duplicate_payments(
    payments: DataFrame, max_gap: timedelta = DUPLICATE_PAYMENT_WINDOW
) -> DataFrame:
    """Return completed payments made within ``max_gap`` of the previous matching payment.

    Payments match on invoice or order, payer type, method and amount. Longer gaps are treated as instalments.
    """
    match_keys = [
        "related_sale_id",
        "related_po_id",
        "payer_type",
        "payment_method",
        "amount",
    ]
    candidates = (
        completed(payments)
        .dropna(subset=["payment_date", "amount"])
        .dropna(how="all", subset=match_keys[:2])
    )
    candidates = candidates.selectExpr(
        *match_keys,
        "payment_date",
        "payment_id",
        "struct(payment_id, payment_date) AS booking",
    )
    payment_pairs = with_next_value(
        candidates, match_keys, ["payment_date", "payment_id"], "booking", "repeat"
    )
    gap_micros = micros_between("payment_date", "repeat.payment_date")
    return payment_pairs.filter(
        gap_micros <= max_gap // timedelta(microseconds=1)
    ).selectExpr(
        "repeat.*",
        "payment_id AS repeated_payment_id",
        "payment_date AS repeated_payment_date",
        *match_keys,
    )


def payment_method_breakdown(payments: DataFrame, ordered: bool = False) -> DataFrame:
    """Aggregate all payments by month, payer type, method and status, latest month first if ``ordered``."""
    group_keys = [
        utc_month("payment_date").alias("payment_month"),
        "payer_type",
        "payment_method",
        "status",
    ]
    monthly_totals = summarize(
        payments, group_keys, transaction_count="count(*)", total_amount="sum(amount)"
    )
    return (
        monthly_totals.orderBy(F.desc("payment_month"), F.desc("total_amount"))
        if ordered
        else monthly_totals
    )


def daily_collections(payments: DataFrame, ordered: bool = False) -> DataFrame:
    """Aggregate completed customer payments by day and payment method, latest day first if ``ordered``."""
    group_keys = [utc_day("payment_date").alias("collection_date"), "payment_method"]
    customer_payments = completed(payments).filter("payer_type = 'customer'")
    daily_totals = summarize(
        customer_payments,
        group_keys,
        payment_count="count(*)",
        total_collected="sum(amount)",
    )
    return daily_totals.orderBy(F.desc("collection_date")) if ordered else daily_totals


def gst_by_hsn(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute GST by month, HSN code and tax rate, rounding once on the total rather than per line.

    The null check references the whole line item struct, which prevents nested schema pruning.
    Read the invoices with only TAXED_LINE_FIELDS to avoid scanning unused fields.
    """
    lines = (
        completed(invoices)
        .selectExpr("sale_timestamp", "explode(line_items) AS line")
        .filter("line IS NOT NULL")
    )
    product_totals = summarize(
        lines,
        [
            utc_month("sale_timestamp").alias("sale_month"),
            "line.product_id",
            "line.tax_percentage_at_sale",
        ],
        line_count="count(*)",
        taxable_amount="sum(line.line_total)",
    )
    hsn_totals = summarize(
        with_lookup_columns(product_totals, products, "product_id", "hsn_code"),
        ["sale_month", "hsn_code", "tax_percentage_at_sale"],
        line_count="sum(line_count)",
        taxable_amount="CAST(sum(taxable_amount) AS decimal(22,2))",
    )
    return hsn_totals.withColumn(
        "tax_amount",
        rounded_ratio("taxable_amount * tax_percentage_at_sale", "100", 22, 2),
    )
