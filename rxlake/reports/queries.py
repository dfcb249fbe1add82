"""Query entry points that compute reports directly from the tables in a data directory.

Results are unsorted unless a query is called with ``ordered=True``, which adds a shuffle.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rxlake import period
from rxlake.events.domains import INVENTORY, PROCUREMENT, SALES
from rxlake.inputs import InputTables
from rxlake.reports import (
    audit,
    customers,
    finance,
    inventory,
    prescriptions,
    procurement,
    recalls,
    sales,
    staff,
    stock_history,
    suppliers,
)
from rxlake.storage.scratch import materialize
from rxlake.warehouse.balance import (
    compute_detailed_balances,
    filter_known_stock,
    compute_lot_balances,
)
from rxlake.warehouse.queries import product_dimension_refresh


def inventory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock balance per lot, supplier and expiry date."""
    inputs = InputTables(spark, data_dir)
    return filter_known_stock(
        compute_detailed_balances(inputs.silver(INVENTORY)),
        inputs.products,
        inputs.warehouses,
    )


def inventory_snapshot(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Build the main stock report: non-zero balances with product, supplier and warehouse details."""
    inputs = InputTables(spark, data_dir)
    balances = compute_detailed_balances(inputs.silver(INVENTORY))
    return inventory.inventory_snapshot(
        balances, inputs.products, inputs.warehouses, inputs.suppliers, ordered
    )


def reorder_risk(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Grade each lot's stockout risk against its reorder policy."""
    inputs = InputTables(spark, data_dir)
    lots = compute_lot_balances(inputs.silver(INVENTORY))
    return inventory.reorder_risk(
        lots, inputs["reorder_policies"], inputs.products, inputs.warehouses, ordered
    )


def recent_stock_movements(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Return the latest stock movements."""
    return inventory.recent_stock_movements(
        InputTables(spark, data_dir).silver(INVENTORY), limit
    )


def stock_days_of_cover(
    spark: SparkSession, data_dir: str, last_day: date = period.LAST_DAY
) -> DataFrame:
    """Compute days of cover and flag products projected to run out within the reorder lead time."""
    inputs = InputTables(spark, data_dir)
    return inventory.stock_days_of_cover(
        inputs.lots, inputs.silver(SALES), inputs["reorder_policies"], last_day
    )


def sales_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose units sold do not match the units issued from stock."""
    inputs = InputTables(spark, data_dir)
    return inventory.sales_stock_reconciliation(
        inputs.silver(SALES), inputs.silver(INVENTORY)
    )


def stock_rollforward(
    spark: SparkSession, data_dir: str, last_month: date = period.LAST_DAY
) -> DataFrame:
    """Build a monthly stock rollforward per lot, from opening to closing balance."""
    inputs = InputTables(spark, data_dir)
    rollforward = stock_history.stock_rollforward(inputs.silver(INVENTORY), last_month)
    return filter_known_stock(rollforward, inputs.products, inputs.warehouses)


def stock_balances_at(
    spark: SparkSession, data_dir: str, as_of: datetime = period.MID_PERIOD
) -> DataFrame:
    """Return point-in-time lot balances as of an event time, such as year end."""
    inputs = InputTables(spark, data_dir)
    return filter_known_stock(
        stock_history.compute_balances_as_of(inputs.silver(INVENTORY), as_of),
        inputs.products,
        inputs.warehouses,
    )


def stock_expiry_risk(
    spark: SparkSession, data_dir: str, as_of: date = period.REPORTING_DAY
) -> DataFrame:
    """Estimate the quantity and value of stock that will expire unsold at the current demand rate."""
    inputs = InputTables(spark, data_dir)
    return stock_history.stock_expiry_risk(
        inputs.lots, inputs.silver(SALES), inputs.products, as_of
    )


def po_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase order's status, milestones and actual lead time."""
    inputs = InputTables(spark, data_dir)
    orders = procurement.compute_order_milestones(inputs.silver(PROCUREMENT))
    return procurement.po_lifecycle(
        orders, inputs.products, inputs.suppliers, inputs.warehouses
    )


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery metrics per supplier, including fill rate and average lead time."""
    inputs = InputTables(spark, data_dir)
    return procurement.supplier_performance(
        procurement.compute_order_milestones(inputs.silver(PROCUREMENT)),
        inputs.suppliers,
    )


def po_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = period.PERIOD_END,
    ordered: bool = False,
) -> DataFrame:
    """Return open purchase orders with their age in days."""
    inputs = InputTables(spark, data_dir)
    orders = procurement.compute_order_milestones(inputs.silver(PROCUREMENT))
    return procurement.po_aging(
        orders, inputs.products, inputs.suppliers, as_of, ordered
    )


def purchase_order_status(
    spark: SparkSession, data_dir: str, status: str | None = None, ordered: bool = False
) -> DataFrame:
    """Return draft orders with product, warehouse and supplier names."""
    inputs = InputTables(spark, data_dir)
    return procurement.purchase_order_status(
        inputs["pending_orders"],
        inputs.products,
        inputs.warehouses,
        inputs.suppliers,
        status,
        ordered,
    )


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales, cancellations and revenue."""
    inputs = InputTables(spark, data_dir)
    return sales.revenue_summary(
        inputs.silver(SALES), inputs.products, inputs.warehouses
    )


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold with short- and long-window rolling averages."""
    inputs = InputTables(spark, data_dir)
    return sales.sales_velocity(
        inputs.silver(SALES), inputs.products, inputs.warehouses
    )


def returns_analysis(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Compute the unit return rate per product and warehouse."""
    inputs = InputTables(spark, data_dir)
    return sales.returns_analysis(
        inputs.silver(SALES), inputs.products, inputs.warehouses, ordered
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and units sold by customer type."""
    return sales.segment_revenue(InputTables(spark, data_dir).silver(SALES))


def net_revenue_after_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue, valuing each cancellation at its original sale price."""
    events = (
        InputTables(spark, data_dir)
        .silver(SALES)
        .select(*sales.NET_REVENUE_INPUT_COLUMNS)
    )
    return sales.compute_net_revenue(materialize(events))


def sales_by_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the product version (name and supplier) valid at the time of sale."""
    versions = product_dimension_refresh(spark, data_dir)
    return sales.aggregate_sales_by_product_version(
        InputTables(spark, data_dir).silver(SALES), versions
    )


def prescription_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each prescription has a linked completed sale."""
    inputs = InputTables(spark, data_dir)
    return prescriptions.prescription_fill_rate(
        inputs["prescriptions"], inputs["invoices"], inputs["customers"]
    )


def controlled_substance_register(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Build the legally required register of dispensed controlled drugs."""
    inputs = InputTables(spark, data_dir)
    return prescriptions.controlled_substance_register(
        inputs["invoices"],
        inputs.products,
        inputs["customers"],
        inputs["prescriptions"],
        inputs["staff_users"],
        ordered,
    )


def prescription_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items for controlled drugs dispensed without a prescription."""
    inputs = InputTables(spark, data_dir)
    return prescriptions.prescription_violations(
        inputs["invoices"], inputs.products, inputs["customers"], inputs["staff_users"]
    )


def doctor_prescribing_patterns(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Count prescriptions by doctor and product."""
    inputs = InputTables(spark, data_dir)
    return prescriptions.doctor_prescribing_patterns(
        inputs["prescriptions"], inputs.products, ordered
    )


def supplier_license_expiry(
    spark: SparkSession,
    data_dir: str,
    as_of: date = period.REPORTING_DAY,
    ordered: bool = False,
) -> DataFrame:
    """Return the time until each active supplier's drug license expires, with contact details."""
    return suppliers.supplier_license_expiry(
        InputTables(spark, data_dir).suppliers, as_of, ordered
    )


def supplier_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active suppliers with their primary contact and shipping address."""
    return suppliers.supplier_directory(InputTables(spark, data_dir).suppliers)


def supplier_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = period.REPORTING_DAY
) -> DataFrame:
    """Return each active supplier's delivery metrics, declared lead time and license status."""
    inputs = InputTables(spark, data_dir)
    orders = procurement.compute_order_milestones(inputs.silver(PROCUREMENT))
    return suppliers.supplier_scorecard(inputs.suppliers, orders, as_of)


def unlicensed_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase orders placed after the supplier's drug license expired."""
    inputs = InputTables(spark, data_dir)
    return suppliers.unlicensed_supplier_orders(
        inputs["purchase_orders"], inputs.suppliers
    )


def accounts_payable(
    spark: SparkSession, data_dir: str, as_of: date | None = None, ordered: bool = False
) -> DataFrame:
    """Return outstanding purchase order balances with their age in days.

    If ``as_of`` is set, orders and payments dated after it are excluded. Otherwise, no date filter applies.
    """
    inputs = InputTables(spark, data_dir)
    orders = finance.filter_as_of_day(inputs["purchase_orders"], "order_date", as_of)
    payments = finance.filter_as_of_day(inputs["payments"], "payment_date", as_of)
    return finance.accounts_payable(
        orders, payments, inputs.suppliers, as_of or period.REPORTING_DAY, ordered
    )


def accounts_receivable(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return outstanding customer invoice balances with their age in days.

    If ``as_of`` is set, invoices and payments dated after it are excluded. Otherwise, no date filter applies.
    """
    inputs = InputTables(spark, data_dir)
    invoices = finance.filter_as_of_day(inputs["invoices"], "sale_timestamp", as_of)
    payments = finance.filter_as_of_day(inputs["payments"], "payment_date", as_of)
    return finance.accounts_receivable(
        invoices, payments, inputs["customers"], as_of or period.REPORTING_DAY
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected duplicate payments, which the collection reports double-count."""
    return finance.find_duplicate_payments(InputTables(spark, data_dir)["payments"])


def payment_method_breakdown(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Aggregate payments by month, payer type, method and status."""
    return finance.payment_method_breakdown(
        InputTables(spark, data_dir)["payments"], ordered
    )


def daily_collections(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Aggregate completed customer payments by day and payment method."""
    return finance.daily_collections(InputTables(spark, data_dir)["payments"], ordered)


def gst_by_hsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales tax (GST) by month, HSN code and tax rate."""
    inputs = InputTables(spark, data_dir)
    return finance.gst_by_hsn(
        inputs.with_line_fields("invoices", finance.TAXED_LINE_FIELDS), inputs.products
    )


def customer_summary(
    spark: SparkSession, data_dir: str, as_of: date = period.REPORTING_DAY
) -> DataFrame:
    """Summarize each customer's lifetime value, purchases, prescriptions and age."""
    inputs = InputTables(spark, data_dir)
    return customers.customer_summary(
        inputs["customers"], inputs["invoices"], inputs["prescriptions"], as_of
    )


def recalled_product_sales(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Return all sales of currently recalled or banned products."""
    inputs = InputTables(spark, data_dir)
    return recalls.recalled_product_sales(
        inputs["invoices"],
        inputs.products,
        inputs["customers"],
        inputs["staff_users"],
        ordered,
    )


def recall_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales, customers, stock and open orders affected by each recall."""
    inputs = InputTables(spark, data_dir)
    return recalls.recall_impact(
        inputs.products, inputs["invoices"], inputs.lots, inputs["pending_orders"]
    )


def audit_activity(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Return the audit trail with user names and roles."""
    inputs = InputTables(spark, data_dir)
    return audit.audit_activity(inputs["audit_logs"], inputs["staff_users"], ordered)


def after_hours_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit entries logged outside business hours."""
    return audit.find_after_hours_activity(audit_activity(spark, data_dir))


def role_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit entries that may indicate a user role change."""
    inputs = InputTables(spark, data_dir)
    return audit.find_role_changes(inputs["audit_logs"], inputs["staff_users"])


def staff_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each active user's sales, returns, revenue, adjustments and receipts."""
    inputs = InputTables(spark, data_dir)
    return staff.staff_performance(
        inputs["staff_users"],
        inputs["invoices"],
        inputs["audit_logs"],
        inputs["purchase_orders"],
    )


def staff_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify staff whose adjustments or return rate are unusually high for their role."""
    inputs = InputTables(spark, data_dir)
    return staff.score_staff_outliers(
        inputs["staff_users"], inputs["invoices"], inputs["audit_logs"]
    )


def inactive_user_accounts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = period.PERIOD_END,
    ordered: bool = False,
) -> DataFrame:
    """Return active accounts with no login for more than 90 days."""
    return staff.inactive_user_accounts(
        InputTables(spark, data_dir)["staff_users"], as_of, ordered
    )
