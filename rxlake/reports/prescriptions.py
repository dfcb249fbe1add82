"""Prescription and controlled drug dispensing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.text import sql_list
from rxlake.operators.frames import summarize
from rxlake.reports.common import completed, invoice_lines, with_lookup_columns

# Drug schedules whose sales must be recorded in the controlled substance register.
CONTROLLED_SCHEDULES = ("Schedule H1", "Schedule X", "NDPS")

_DRUG_COLUMNS = ("brand_name", "generic_name", "drug_schedule")
_AMOUNT_COLUMNS = ("quantity_sold", "mrp_at_sale", "price_per_unit_at_sale")
_SALE_COLUMNS = (
    "sale_id",
    "line_no",
    "invoice_number",
    "sale_timestamp",
    "product_id",
    *_DRUG_COLUMNS,
    *_AMOUNT_COLUMNS,
)
_PATIENT_COLUMNS = ("customer_id", "customer_name", "government_id")


def prescription_fill_rate(
    prescriptions: DataFrame, invoices: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the prescribed items and linked completed sales for each prescription."""
    sale_counts = summarize(completed(invoices), ["prescription_id"], sales="count(*)")
    enriched = with_lookup_columns(
        prescriptions.join(sale_counts, "prescription_id", "left"),
        customers,
        "customer_id",
        "full_name",
    )
    return enriched.selectExpr(
        "prescription_id",
        "customer_id",
        "full_name AS customer_name",
        "doctor_name",
        "prescription_date",
        "coalesce(array_size(array_compact(line_items.prescription_item_id)), 0L) AS prescribed_products",
        "coalesce(sales, 0) AS linked_sales",
        "sales IS NOT NULL AS fulfilled",
    )


def get_controlled_lines(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Return controlled drug line items from completed invoices."""
    controlled_products = products.filter(
        f"drug_schedule IN {sql_list(CONTROLLED_SCHEDULES)}"
    )
    lines = invoice_lines(completed(invoices), "product_id", *_AMOUNT_COLUMNS)
    return with_lookup_columns(
        lines, controlled_products, "product_id", *_DRUG_COLUMNS, how="inner"
    )


def get_unprescribed_lines(invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Return controlled drug line items from completed invoices with no linked prescription."""
    return get_controlled_lines(invoices.filter("prescription_id IS NULL"), products)


def _with_patient_and_dispenser(
    lines: DataFrame, customers: DataFrame, users: DataFrame
) -> DataFrame:
    lines = with_lookup_columns(
        lines, customers, "customer_id", "full_name AS customer_name", "government_id"
    )
    return with_lookup_columns(lines, users, "user_id", "username AS dispensed_by")


def controlled_substance_register(
    invoices: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    prescriptions: DataFrame,
    users: DataFrame,
    ordered: bool = False,
) -> DataFrame:
    """Return controlled drug sales with patient, doctor and dispenser details, latest first if ``ordered``."""
    prescription_columns = ("prescription_id", "doctor_name", "prescription_date")
    lines = _with_patient_and_dispenser(
        get_controlled_lines(invoices, products), customers, users
    )
    register = with_lookup_columns(
        lines, prescriptions, *prescription_columns
    ).selectExpr(
        *_SALE_COLUMNS,
        *_PATIENT_COLUMNS,
        *prescription_columns,
        "prescription_id IS NULL AS missing_prescription",
        "dispensed_by",
    )
    return (
        register.orderBy(F.desc_nulls_last("sale_timestamp"), "sale_id", "line_no")
        if ordered
        else register
    )


def prescription_violations(
    invoices: DataFrame, products: DataFrame, customers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return register entries for controlled drugs dispensed without a prescription."""
    lines = _with_patient_and_dispenser(
        get_unprescribed_lines(invoices, products), customers, users
    )
    return lines.selectExpr(*_SALE_COLUMNS, *_PATIENT_COLUMNS, "dispensed_by")


def doctor_prescribing_patterns(
    prescriptions: DataFrame, products: DataFrame, ordered: bool = False
) -> DataFrame:
    """Count prescriptions by doctor name (exact match) and known product, highest count first if ``ordered``."""
    prescribed_products = prescriptions.selectExpr(
        "doctor_name",
        "prescription_date",
        "explode(array_distinct(line_items.product_id)) AS product_id",
    )
    aggregates = {
        "total_prescriptions": "count(*)",
        "last_prescription_date": "max(prescription_date)",
    }
    patterns = summarize(
        prescribed_products, ["doctor_name", "product_id"], **aggregates
    )
    enriched = with_lookup_columns(
        patterns,
        products,
        "product_id",
        *_DRUG_COLUMNS,
        "therapeutic_class",
        how="inner",
    )
    report = enriched.selectExpr(
        "doctor_name", "product_id", *_DRUG_COLUMNS, "therapeutic_class", *aggregates
    )
    return report.orderBy(F.desc("total_prescriptions")) if ordered else report
