"""Supplier reports: license status, contact details and delivery performance."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.reports.common import active, with_lookup_columns
from rxlake.reports.procurement import summarize_supplier_deliveries

LICENSE_CRITICAL_DAYS = 30
LICENSE_WARNING_DAYS = 90

_PRIMARY_CONTACTS = "inline_outer(filter(contacts, contact -> contact.is_primary))"
_SHIPPING_ADDRESSES = (
    "inline_outer(filter(addresses, address -> address.address_type = 'shipping'))"
)


def license_status(days_left: str) -> str:
    """Build a SQL expression that maps days until expiry to a license status. No expiry date counts as valid."""
    return f"""CASE WHEN {days_left} < 0 THEN 'EXPIRED'
                    WHEN {days_left} <= {LICENSE_CRITICAL_DAYS} THEN 'CRITICAL'
                    WHEN {days_left} <= {LICENSE_WARNING_DAYS} THEN 'WARNING'
                    ELSE 'VALID' END"""


def with_license_status(suppliers: DataFrame, as_of: date) -> DataFrame:
    """Add days_until_expiry and license_status."""
    return suppliers.selectExpr(
        "*",
        f"datediff(license_expiry_date, DATE '{as_of}') AS days_until_expiry",
        f"{license_status('days_until_expiry')} AS license_status",
    )


def supplier_license_expiry(
    suppliers: DataFrame, as_of: date, ordered: bool = False
) -> DataFrame:
    """Return drug license status per active supplier and primary contact; earliest expiry first if ``ordered``."""
    contacts = with_license_status(active(suppliers), as_of).selectExpr(
        "*", _PRIMARY_CONTACTS
    )
    licenses = contacts.selectExpr(
        "supplier_id",
        "supplier_name",
        "drug_license_no",
        "license_expiry_date",
        "gstin",
        "supplier_type",
        f"DATE '{as_of}' AS checked_date",
        "days_until_expiry",
        "license_status",
        "contact_name AS primary_contact",
        "phone AS primary_phone",
        "email AS primary_email",
    )
    return (
        licenses.orderBy(F.asc_nulls_last("days_until_expiry")) if ordered else licenses
    )


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    """Return one row per active supplier, primary contact and shipping address."""
    entries = (
        active(suppliers)
        .selectExpr("*", _PRIMARY_CONTACTS)
        .selectExpr("*", _SHIPPING_ADDRESSES)
    )
    return entries.drop("status", "contacts", "addresses", "is_primary", "address_type")


def supplier_scorecard(
    suppliers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return each active supplier's delivery metrics, declared lead time and license status."""
    supplier_metrics = with_license_status(active(suppliers), as_of).join(
        summarize_supplier_deliveries(orders), "supplier_id", "left"
    )
    return supplier_metrics.selectExpr(
        "supplier_id",
        "supplier_name",
        "supplier_type",
        "license_status",
        "coalesce(total_pos, 0) AS total_pos",
        "fulfillment_rate_pct",
        "fill_rate_pct",
        "avg_lead_time_days",
        "typical_lead_time_days",
        "avg_lead_time_days - typical_lead_time_days AS lead_time_gap_days",
    )


def unlicensed_supplier_orders(
    purchase_orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return non-cancelled orders placed after the supplier's current license expired."""
    license_columns = (
        "supplier_id",
        "supplier_name",
        "drug_license_no",
        "license_expiry_date",
    )
    non_cancelled_orders = purchase_orders.filter("status IS DISTINCT FROM 'cancelled'")
    enriched_orders = with_lookup_columns(
        non_cancelled_orders, suppliers, *license_columns, how="inner"
    )
    return enriched_orders.filter("order_date > license_expiry_date").selectExpr(
        "po_id",
        "po_number",
        "order_date",
        "status AS po_status",
        *license_columns,
        "datediff(order_date, license_expiry_date) AS days_unlicensed",
    )
