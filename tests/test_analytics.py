"""Test approximations against exact values and models against held-out data. All customer data is synthetic."""

import math
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlake import period
from rxlake.analytics import customers, demand, lead_times, queries
from rxlake.definitions import definition, prepend_definitions
from rxlake.events.domains import PROCUREMENT, SALES
from rxlake.events.silver import build_silver_events
from rxlake.inputs import InputTables
from rxlake.reports.procurement import compute_order_milestones
from tests.support import (
    DAY,
    START,
    to_row_multiset,
    bronze,
    event,
    make_input_df,
    rows,
    run_duckdb_sql,
)


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("any_group_size")
def test_identity_resolution_is_transitive_and_ignores_blank_and_cross_column_matches(
    spark,
):
    customer_rows = [
        {"customer_id": "c", "phone": " 555 ", "email": ""},
        {"customer_id": "b", "phone": "555", "email": "AMY@example.org"},
        {"customer_id": "a", "email": "amy@example.org", "government_id": " "},
        {"customer_id": "d", "email": "", "government_id": "555"},
        {"customer_id": "e", "email": "É", "government_id": " "},
        {"customer_id": "f", "email": "é"},
        *({"customer_id": f"ward{n:02d}", "phone": "switchboard"} for n in range(60)),
    ]
    purchases = [
        ("a", "completed", 5),
        ("c", "completed", 7),
        ("c", "returned", 100),
        ("d", "completed", None),
    ]
    invoices = [
        {"customer_id": c, "status": s, "total_amount_payable": n and Decimal(n)}
        for c, s, n in purchases
    ]
    identities_df = customers.resolve_customer_identities(
        make_input_df(spark, "customers", customer_rows),
        make_input_df(spark, "invoices", invoices),
    )
    assert to_row_multiset(identities_df.drop("customer_id")) == {
        ("a", 3, 12): 3,
        ("d", 1, None): 1,
        ("e", 1, None): 1,
        ("f", 1, None): 1,
        ("ward00", 60, None): 60,
    }


def test_segments_are_compact_and_reproducible(spark, data_dir):
    segment_rows = sorted(rows(queries.customer_segments(spark, data_dir)))
    features = np.log1p(
        np.array([row[1:4] for row in segment_rows], dtype=float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in segment_rows])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(segments)), segments].sum()
        <= 0.35 * (features**2).sum()
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95

    repartitioned_df = InputTables(spark, data_dir)["invoices"].repartition(5)
    assert (
        sorted(
            rows(customers.segment_customers(repartitioned_df, period.REPORTING_DAY))
        )
        == segment_rows
    )


def test_reach_estimate_is_within_ten_percent_of_exact_count(spark, data_dir):
    exact = run_duckdb_sql(data_dir, definition("exact_product_reach")).to_pylist()
    estimated = {
        tuple(row[:2]): row[2:]
        for row in rows(queries.product_reach_estimate(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for expected in exact:
        line_count, estimate = estimated[expected["product_id"], expected["period"]]
        assert line_count == expected["line_count"]
        assert estimate >= 1
        assert abs(estimate - expected["customers"]) <= max(
            2, expected["customers"] / 10
        )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = run_duckdb_sql(data_dir, definition("sorted_arrival_delays")).to_pylist()
    estimated = {
        tuple(row[:2]): row[2:]
        for row in rows(queries.arrival_delay_percentiles(spark, data_dir))
    }
    assert len(estimated) == len(exact)
    for expected in exact:
        count, *percentiles = estimated[expected["domain"], expected["arrival_month"]]
        delays = expected["delays"]
        assert count == len(delays)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert delays[min_rank - 1] <= value <= delays[min(max_rank, count) - 1]


def test_demand_forecast_outperforms_naive_four_week_baseline(spark, data_dir):
    forecast, naive, actual = np.array(
        [row[2:] for row in rows(queries.demand_forecast(spark, data_dir))]
    ).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((naive - actual) ** 2).sum()


def test_demand_forecast_has_no_future_data_leakage(spark, small_dir):
    start = period.DEMAND_FORECAST_START
    sales_df = InputTables(spark, small_dir).silver(SALES)
    history_only_forecast_df = demand.forecast_demand(
        sales_df.filter(F.col("event_date") < start).repartition(3), start
    )
    assert to_row_multiset(
        history_only_forecast_df.drop("actual_units")
    ) == to_row_multiset(demand.forecast_demand(sales_df, start).drop("actual_units"))


def test_demand_forecast_adapts_to_demand_shift(spark):
    product_by_age = {age: "new" if age <= 56 else "old" for age in range(1, 150)}
    sales = [
        event("SALE_CREATED", happened=-age * DAY, product_id=product)
        for age, product in product_by_age.items()
    ]
    sales += [
        event("SALE_CREATED", happened=days * DAY, product_id="wrong clock")
        for days in (-20_000, 2_000_000)
    ]
    forecast_df = demand.forecast_demand(
        build_silver_events(bronze(spark, sales), SALES), START.date()
    )
    assert dict(rows(forecast_df, "product_id", "forecast_units")) == {
        "new": pytest.approx(56, abs=5),
        "old": pytest.approx(0, abs=5),
        "wrong clock": 0,
    }


def test_reorder_points_match_brute_force_over_all_lead_time_windows(spark):
    daily_units = {
        "edges": {0: 9, 29: 4},
        "dense": {day: day % 7 + 1 for day in range(30)},
        "idle": {},
        "outside": {30: 5},
    }
    cases = [
        (product, lead_time, reorder_point)
        for product in daily_units
        for lead_time, reorder_point in ((1, 3), (4, -1), (11, 0), (30, 20))
    ]
    sales = [
        event(
            "SALE_CREATED",
            happened=day * DAY,
            product_id=product,
            warehouse_id=str(lead_time),
            quantity=units,
        )
        for product, lead_time, _ in cases
        for day, units in daily_units[product].items()
    ]
    policies = [
        {
            "product_id": product,
            "warehouse_id": str(days),
            "lead_time_days": days,
            "reorder_point": reorder_point,
            "active": True,
        }
        for product, days, reorder_point in [*cases, ("dense", 0, 1), ("dense", 31, 1)]
    ]
    expected = []
    for product, lead_time, reorder_point in cases:
        totals = sorted(
            sum(daily_units[product].get(start_day + n, 0) for n in range(lead_time))
            for start_day in range(31 - lead_time)
        )
        p95_demand = next(
            total
            for rank, total in enumerate(totals, start=1)
            if 100 * rank >= 95 * len(totals)
        )
        expected.append(
            (
                product,
                str(lead_time),
                lead_time,
                reorder_point,
                len(totals),
                sum(t > reorder_point for t in totals),
                p95_demand,
            )
        )
    tuned_df = demand.tune_reorder_points(
        build_silver_events(bronze(spark, sales), SALES),
        make_input_df(spark, "reorder_policies", policies),
        START.date(),
        START.date() + timedelta(29),
    )
    assert sorted(rows(tuned_df)) == sorted(expected)


def test_lead_time_forecast_outperforms_mean_baseline(spark, data_dir):
    training_filter = (
        "po_status = 'RECEIVED' AND greatest(created_at, received_at) < '2026-02-01'"
    )
    mean = run_duckdb_sql(
        data_dir,
        prepend_definitions(
            f"SELECT avg(actual_lead_time_days) FROM po_lifecycle WHERE {training_filter}"
        ),
    )
    predicted, actual = np.array(
        [row[2:] for row in rows(queries.lead_time_forecast(spark, data_dir))],
        dtype=float,
    ).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.nanmean(abs(predicted - actual)) <= 0.75 * np.nanmean(
        abs(mean[0][0].as_py() - actual)
    )


def test_lead_time_forecast_has_no_future_data_leakage(spark, small_dir):
    start = period.LEAD_TIME_FORECAST_START
    inputs = InputTables(spark, small_dir)
    orders_df = compute_order_milestones(inputs.silver(PROCUREMENT))
    perturbed_days = F.when(F.col("received_at") >= start, 999).otherwise(
        F.col("actual_lead_time_days")
    )
    forecasts = [
        lead_times.forecast_lead_times(history_df, inputs.suppliers, start).drop(
            "actual_days"
        )
        for history_df in (
            orders_df,
            orders_df.withColumn("actual_lead_time_days", perturbed_days),
        )
    ]
    assert to_row_multiset(forecasts[0]) == to_row_multiset(forecasts[1])
