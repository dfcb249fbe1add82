"""Analytics queries over the input tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rxlake import period
from rxlake.analytics import customers, demand, estimates, lead_times
from rxlake.events.domains import DOMAINS, PROCUREMENT, SALES
from rxlake.inputs import InputTables
from rxlake.operators.frames import union_all
from rxlake.reports.procurement import compute_order_milestones


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer records and compute their combined lifetime value."""
    inputs = InputTables(spark, data_dir)
    return customers.resolve_customer_identities(
        inputs["customers"], inputs["invoices"]
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = period.REPORTING_DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return customers.segment_customers(InputTables(spark, data_dir)["invoices"], as_of)


def product_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per product, by month and overall."""
    return estimates.estimate_product_reach(InputTables(spark, data_dir)["invoices"])


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate broker arrival delay percentiles per domain and month."""
    inputs = InputTables(spark, data_dir)
    events = union_all(
        inputs.silver(domain).selectExpr(
            f"'{domain.name}' AS domain", "event_time", "source_kafka_timestamp"
        )
        for domain in DOMAINS
    )
    return estimates.compute_arrival_delay_percentiles(events)


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = period.DEMAND_FORECAST_START
) -> DataFrame:
    """Forecast units sold per product and warehouse for the four weeks from ``start``."""
    return demand.forecast_demand(InputTables(spark, data_dir).silver(SALES), start)


def reorder_point_tuning(
    spark: SparkSession,
    data_dir: str,
    first_day: date = period.FIRST_DAY,
    last_day: date = period.LAST_DAY,
) -> DataFrame:
    """Suggest a reorder point per policy that covers historical lead-time demand at a 95% service level."""
    inputs = InputTables(spark, data_dir)
    return demand.tune_reorder_points(
        inputs.silver(SALES), inputs["reorder_policies"], first_day, last_day
    )


def lead_time_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = period.LEAD_TIME_FORECAST_START,
) -> DataFrame:
    """Predict the lead time of each order created at or after ``start``."""
    inputs = InputTables(spark, data_dir)
    return lead_times.forecast_lead_times(
        compute_order_milestones(inputs.silver(PROCUREMENT)), inputs.suppliers, start
    )
