"""End-to-end inventory pipeline, from the raw stream to reorder drafts."""

from datetime import datetime

from pyspark.sql import DataFrame

from rxlake.events.domains import INVENTORY
from rxlake.events.layers import build_silver, read_bronze, read_quarantine, read_silver
from rxlake.inputs import InputTables
from rxlake.intake.policies import get_latest_policies
from rxlake.operators.frames import union_all
from rxlake.plans.gold import build_gold
from rxlake.storage.lake import Lake
from rxlake.streaming.bronze import ingest_bronze
from rxlake.warehouse.balance import (
    LOT_BALANCES,
    compute_lot_balances,
    refresh_balances,
)
from rxlake.warehouse.dimensions import DIMENSIONS, read_current_versions
from rxlake.warehouse.facts import read_facts
from rxlake.warehouse.reorder import read_drafts_for_day, run_reorder_check
from rxlake.warehouse.staging import read_staging


def run_inventory_flow(
    lake: Lake,
    records: DataFrame,
    inputs: InputTables,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Ingest the ``records`` stream, build silver and gold, refresh the balances and create draft orders.

    Returns one row per step with its output row count. Each step either overwrites its output or
    inserts only missing rows, so restarting after an interruption at any point produces the same
    tables and the same report. In strict mode, a failed quality check aborts the run before the
    balances are updated.
    """
    ingest_bronze(lake, records, INVENTORY).awaitTermination()
    build_silver(lake, INVENTORY)
    gold_report = build_gold(
        lake, INVENTORY, inputs.extracts, run_time, strict, allow_empty=True
    )
    facts = read_facts(lake, INVENTORY)
    refresh_balances(lake, compute_lot_balances(facts))
    policies = get_latest_policies(lake, inputs["reorder_policies"])
    pending_orders = inputs["pending_orders"]
    run_reorder_check(lake, policies, inputs.products, pending_orders, run_time)

    step_outputs = {
        "bronze": read_bronze(lake, INVENTORY),
        "silver": read_silver(lake, INVENTORY),
        "quarantine": read_quarantine(lake, INVENTORY),
        "staging": read_staging(lake, INVENTORY),
        "dimensions": union_all(
            read_current_versions(lake, dimension).select("valid_from")
            for dimension in DIMENSIONS
        ),
        "facts": facts,
        "snapshot": gold_report.views["inventory_snapshot"],
        "failed_checks": lake.spark.range(
            len(gold_report.failed_checks), numPartitions=1
        ),
        "balance": lake.table(LOT_BALANCES).read(),
        "drafts": read_drafts_for_day(lake, pending_orders, run_time),
    }
    return union_all(
        df.selectExpr(
            f"{step_no} AS step_no", f"'{step}' AS step", "count(*) AS row_count"
        )
        for step_no, (step, df) in enumerate(step_outputs.items(), start=1)
    )
