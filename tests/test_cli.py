"""End-to-end tests for the CLI commands used in daily operations."""

import pytest

from rxlake import cli
from rxlake.definitions import definition, prepend_definitions
from rxlake.events.domains import SALES
from rxlake.intake import orders, policies, stock
from rxlake.monitoring.alerts import ALERT_LOG
from rxlake.streaming import requests, silver, totals
from rxlake.warehouse.balance import LOT_BALANCES
from tests.support import assert_matches, run_duckdb_sql


@pytest.fixture
def command(lake, small_dir):
    def run_cli(*args):
        return cli.main(
            [
                "--data",
                small_dir,
                "--lake",
                lake.root,
                "--run-time",
                "2026-04-01T00:00",
                *args,
            ]
        )

    return run_cli


@pytest.mark.parametrize(
    "step",
    [
        "silver sales",
        "stage sales",
        "facts sales",
        "check sales",
        "balances",
        "reorder",
    ],
)
def test_step_fails_when_upstream_input_is_missing(lake, command, step):
    assert command(*step.split()) == 1
    assert not lake.has("")


def test_inventory_flow_and_monitors_print_reports(lake, small_dir, command, capsys):
    assert command("inventory-flow") == 0
    assert "drafts" in capsys.readouterr().out
    for report in cli.commands.MONITORS:
        assert command("monitor", report) == 0
        assert (
            "alert_id" if report == "alerts" else "inventory"
        ) in capsys.readouterr().out
    expected_alerts_sql = prepend_definitions(
        "SELECT * FROM alert_history WHERE alert_id LIKE '%inventory%'"
    )
    assert_matches(
        lake.table(ALERT_LOG).read(), run_duckdb_sql(small_dir, expected_alerts_sql)
    )


def test_warehouse_build_and_downstream_jobs_succeed(spark, lake, tiny_dir, capsys):
    def run_and_capture(*args):
        assert (
            cli.main(
                [
                    "--data",
                    tiny_dir,
                    "--lake",
                    lake.root,
                    "--run-time",
                    "2026-04-01",
                    *args,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    run_and_capture("warehouse", "--database", "pharmacy")
    assert_matches(
        spark.newSession().table("pharmacy.po_aging"),
        run_duckdb_sql(tiny_dir, definition("po_aging")),
    )
    assert "not_quarantined" in run_and_capture("repair")
    assert "quarantined_quantity" in run_and_capture("operator-stock")
    assert "|sales  |" in run_and_capture("monitor", "health", "--source", "sales")
    run_and_capture("silver", "sales", "--check-references")


def test_request_commands_populate_tables(lake, command):
    for name in ("stock-requests", "order-requests", "policy-requests"):
        assert command(name) == 0
    for table in (
        stock.LOTS,
        stock.STOCK_MESSAGES,
        orders.RECEIPT_MESSAGES,
        policies.POLICIES,
    ):
        assert lake.table(table).read().count() > 0


def test_streaming_jobs_process_available_data_and_stop(lake, command):
    assert command("live-silver", "sales") == 0
    assert silver.live_silver(lake, SALES).count() > 0
    for name in cli.commands.LIVE_TABLES:
        assert command("live", name) == 0
    tables = (
        totals.LIVE_BALANCES,
        totals.HOURLY_REVENUE,
        requests.EXECUTED_REQUESTS,
        requests.LIVE_LOTS,
    )
    assert all(
        lake.table(table).latest_version() == 1
        for table in (*tables, requests.LIVE_ORDERS)
    )


def test_facts_can_be_loaded_from_live_silver(spark, small_dir, command):
    assert (
        command("live-silver", "sales"),
        command("dimensions"),
        command("load-live", "sales"),
    ) == (0, 0, 0)
    assert command("sql", "SHOW VIEWS") == 0
    assert (
        0
        < spark.table("sales_facts").count()
        == spark.table("sales_live_silver").count()
    )
    versions_df = spark.table("dimensions_product").drop("product_sk")
    assert_matches(
        versions_df, run_duckdb_sql(small_dir, definition("product_versions"))
    )


def test_query_accepts_parameters_as_cli_options(spark, tmp_path, command):
    assert (
        command(
            "--output",
            str(tmp_path / "out"),
            "query",
            "recent_stock_movements",
            "--limit",
            "7",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["silver", "sales"], "needs --lake"),
        (["silver", "refunds"], "choose from"),
        (["publish"], "needs --kafka"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_usage_error(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err
