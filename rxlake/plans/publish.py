"""Build the full warehouse and publish its reports as persistent views in a database.

Spark's catalog stores persistent views as SQL text, so each report has a SQL file in the ``published``
folder. The views query the stored tables and reflect later loads. With a metastore they outlive the
application; without one they are available to all of its sessions until it exits.
"""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, INVENTORY, SALES, Domain
from rxlake.events.layers import build_silver
from rxlake.inputs import InputTables
from rxlake.intake.policies import POLICIES
from rxlake.session import run_concurrently
from rxlake.sources.schemas import OPERATIONAL_TABLES, SCHEMAS
from rxlake.storage import catalog
from rxlake.storage.lake import Lake
from rxlake.streaming.bronze import ingest_bronze
from rxlake.warehouse.balance import (
    LOT_BALANCES,
    compute_lot_balances,
    refresh_balances,
)
from rxlake.warehouse.dimensions import (
    DIMENSIONS,
    refresh_dimensions,
    upsert_customer_types,
)
from rxlake.warehouse.facts import fact_folder, load_facts, read_facts
from rxlake.warehouse.quality import failed_checks
from rxlake.warehouse.reorder import DRAFTED_ORDERS, drafted_orders
from rxlake.warehouse.staging import read_staging, stage, staging_folder

# Views that the reports depend on, in dependency order.
BASE_VIEWS = (
    "products",
    "suppliers",
    "warehouses",
    "licensed_suppliers",
    "invoice_lines",
)
REPORTS = (
    "dim_product_current",
    "dim_supplier_current",
    "dim_warehouse_current",
    "inventory_balance",
    "inventory_snapshot",
    "reorder_risk",
    "purchase_order_status",
    "recent_stock_movements",
    "po_lifecycle",
    "supplier_performance",
    "po_aging",
    "revenue_summary",
    "sales_velocity",
    "returns_analysis",
    "segment_revenue",
    "prescription_fill_rate",
    "controlled_substance_register",
    "prescription_violations",
    "doctor_prescribing_patterns",
    "supplier_license_expiry",
    "supplier_directory",
    "supplier_scorecard",
    "accounts_payable",
    "payment_method_breakdown",
    "daily_collections",
    "customer_summary",
    "audit_activity",
    "recalled_product_sales",
    "staff_performance",
    "inactive_user_accounts",
)


def build_warehouse(
    lake: Lake, inputs: InputTables, run_time: datetime
) -> dict[str, dict[str, int]]:
    """Load all domains from the event log into facts and lot balances; return each domain's failed checks.

    Failed checks and empty topics do not abort the run. Every step is idempotent, so no event is loaded twice.
    """

    def ingest_and_stage(domain: Domain) -> None:
        ingest_bronze(lake, inputs.stream_records(), domain).awaitTermination()
        build_silver(lake, domain)
        stage(lake, domain)

    def load_and_check(domain: Domain) -> dict[str, int]:
        load_facts(lake, domain, run_time)
        if domain is INVENTORY:
            refresh_balances(lake, compute_lot_balances(read_facts(lake, domain)))
        if domain is SALES:
            upsert_customer_types(lake, read_staging(lake, domain), F.lit(run_time))
        return failed_checks(lake, domain)

    refresh_task = partial(refresh_dimensions, lake, inputs.extracts)
    run_concurrently(
        lake.spark,
        refresh_task,
        *(partial(ingest_and_stage, domain) for domain in DOMAINS),
    )
    failures = run_concurrently(
        lake.spark, *(partial(load_and_check, domain) for domain in DOMAINS)
    )
    return {
        domain.name: domain_failures
        for domain, domain_failures in zip(DOMAINS, failures)
    }


def publish_warehouse(
    lake: Lake, inputs: InputTables, database: str, as_of: datetime
) -> None:
    """Register the lake tables, the data directory's operational tables and all REPORTS in a database.

    Ages and license statuses are computed relative to ``as_of``. List views keep their default sort order.
    """
    spark = lake.spark
    catalog.create_database(spark, lake.root, database)
    for name in (*OPERATIONAL_TABLES, "reorder_policies"):
        location = catalog.text(f"{inputs.data_dir}/{name}.parquet")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({SCHEMAS[name]}) USING parquet LOCATION {location}"
        )

    drafted_orders(lake, inputs["pending_orders"])
    for table in map(
        lake.table,
        (
            *(dimension.table for dimension in DIMENSIONS),
            LOT_BALANCES,
            DRAFTED_ORDERS,
            POLICIES,
        ),
    ):
        table.expose(f"{database}.{catalog.table_name(table.spec.folder)}")
    for folder in (
        staging_folder(INVENTORY),
        *(_ensure_fact_folder(lake, domain) for domain in DOMAINS),
    ):
        query = f"SELECT * FROM {catalog.parquet(lake.path(folder))}"
        catalog.create_or_replace_view(
            spark, f"{database}.{catalog.table_name(folder)}", query
        )

    as_of_utc = as_of.astimezone(UTC)
    template_params = {
        "db": database,
        "now": f"TIMESTAMP '{as_of_utc.isoformat()}'",
        "today": f"DATE '{as_of_utc.date()}'",
    }
    for name in (*BASE_VIEWS, *REPORTS):
        sql_template = (Path(__file__).parent / "published" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        catalog.create_or_replace_view(
            spark, f"{database}.{name}", sql_template.format(**template_params)
        )


def _ensure_fact_folder(lake: Lake, domain: Domain) -> str:
    """Return the fact folder, writing an empty Parquet file if it has no rows so that SQL can infer the schema."""
    facts = read_facts(lake, domain)
    if facts.isEmpty():
        placeholder_partition = lake.path(
            f"{fact_folder(domain)}/event_month=1970-01-01"
        )
        facts.drop("event_month").write.mode("append").parquet(placeholder_partition)
    return fact_folder(domain)
