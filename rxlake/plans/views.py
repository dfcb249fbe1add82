"""Publish the reports as temporary SQL views.

The views are session-scoped and reflect a snapshot of the lake at publish time. For persistent
views that are visible to other sessions, see ``plans.publish``.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rxlake.events.domains import INVENTORY, PROCUREMENT, SALES, Domain
from rxlake.inputs import InputTables
from rxlake.intake.policies import get_latest_policies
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
    suppliers,
)
from rxlake.storage.lake import Lake
from rxlake.warehouse.balance import LOT_BALANCES, compute_detailed_balances
from rxlake.warehouse.dimensions import DIMENSIONS, publish_current_view
from rxlake.warehouse.facts import read_facts
from rxlake.warehouse.reorder import DRAFTED_ORDERS


def publish_views(lake: Lake, domain: Domain, as_of: datetime) -> dict[str, DataFrame]:
    """Publish a domain's facts, its reports and the current dimensions; return the fact and report views by name."""
    facts = read_facts(lake, domain)
    products, suppliers_df, warehouses = (
        publish_current_view(lake, dimension) for dimension in DIMENSIONS
    )
    views = {f"{domain.name}_facts": facts}
    if domain.name == INVENTORY.name:
        balances = compute_detailed_balances(facts)
        views["inventory_balance"] = balances
        views["inventory_snapshot"] = inventory.inventory_snapshot(
            balances, products, warehouses, suppliers_df
        )
    elif domain.name == PROCUREMENT.name:
        orders = procurement.compute_order_milestones(facts)
        views["po_lifecycle"] = procurement.po_lifecycle(
            orders, products, suppliers_df, warehouses
        )
        views["supplier_performance"] = procurement.supplier_performance(
            orders, suppliers_df
        )
        views["po_aging"] = procurement.po_aging(orders, products, suppliers_df, as_of)
    elif domain.name == SALES.name:
        views["revenue_summary"] = sales.revenue_summary(facts, products, warehouses)
        views["sales_velocity"] = sales.sales_velocity(facts, products, warehouses)
        views["returns_analysis"] = sales.returns_analysis(facts, products, warehouses)
    return _register_views(views)


def publish_operational_views(
    lake: Lake, inputs: InputTables, as_of: datetime
) -> dict[str, DataFrame]:
    """Publish the reports that read the operational tables or the lake's balances and orders."""
    as_of_date = as_of.astimezone(UTC).date()
    products = inputs.products
    suppliers_df = inputs.suppliers
    warehouses = inputs.warehouses
    invoices = inputs["invoices"]
    prescriptions_df = inputs["prescriptions"]
    customers_df = inputs["customers"]
    users = inputs["staff_users"]
    audit_logs = inputs["audit_logs"]
    purchase_orders = inputs["purchase_orders"]
    payments = inputs["payments"]
    lot_balances = lake.table(LOT_BALANCES).read()
    policies = get_latest_policies(lake, inputs["reorder_policies"])
    drafted_orders = lake.table(DRAFTED_ORDERS).read()
    views = {
        "reorder_risk": inventory.reorder_risk(
            lot_balances, policies, products, warehouses
        ),
        "purchase_order_status": procurement.purchase_order_status(
            drafted_orders, products, warehouses, suppliers_df
        ),
        "prescription_fill_rate": prescriptions.prescription_fill_rate(
            prescriptions_df, invoices, customers_df
        ),
        "controlled_substance_register": prescriptions.controlled_substance_register(
            invoices, products, customers_df, prescriptions_df, users
        ),
        "prescription_violations": prescriptions.prescription_violations(
            invoices, products, customers_df, users
        ),
        "doctor_prescribing_patterns": prescriptions.doctor_prescribing_patterns(
            prescriptions_df, products
        ),
        "supplier_license_expiry": suppliers.supplier_license_expiry(
            suppliers_df, as_of_date
        ),
        "supplier_directory": suppliers.supplier_directory(suppliers_df),
        "accounts_payable": finance.accounts_payable(
            purchase_orders, payments, suppliers_df, as_of_date
        ),
        "payment_method_breakdown": finance.payment_method_breakdown(payments),
        "daily_collections": finance.daily_collections(payments),
        "customer_summary": customers.customer_summary(
            customers_df, invoices, prescriptions_df, as_of_date
        ),
        "audit_activity": audit.audit_activity(audit_logs, users),
        "recalled_product_sales": recalls.recalled_product_sales(
            invoices, products, customers_df, users
        ),
        "staff_performance": staff.staff_performance(
            users, invoices, audit_logs, purchase_orders
        ),
        "inactive_user_accounts": staff.inactive_user_accounts(users, as_of),
    }
    return _register_views(views)


def _register_views(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views
