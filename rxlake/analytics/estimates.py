"""Approximate distinct counts and percentiles using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.analytics.customers import filter_identified_purchases
from rxlake.functions.times import MICROS_PER_SECOND, micros_between, utc_month
from rxlake.operators.frames import summarize
from rxlake.reports.common import invoice_lines

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
REACH_SKETCH_BITS = 13
# The relative rank error of a percentile is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 5_000


def estimate_product_reach(invoices: DataFrame) -> DataFrame:
    """Estimate distinct customers per product, by month and overall (period ``all``).

    Monthly sketches are merged for the overall count, so invoice lines are read and shuffled only once.
    """
    lines = invoice_lines(filter_identified_purchases(invoices), "product_id").filter(
        "product_id IS NOT NULL"
    )
    monthly_sketches = summarize(
        lines,
        ["product_id", utc_month("sale_timestamp").alias("month")],
        line_count="count(*)",
        buyers=f"hll_sketch_agg(xxhash64(customer_id), {REACH_SKETCH_BITS})",
    )
    return summarize(
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(month), 7), 'all')) AS period"
        ),
        ["product_id", "period"],
        line_count="sum(line_count)",
        customers_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
    )


def compute_arrival_delay_percentiles(events: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from event time to broker arrival for silver events, per ``domain`` and month."""
    delay = micros_between("event_time", "source_kafka_timestamp") / MICROS_PER_SECOND
    monthly_delays = summarize(
        events.filter(F.isnotnull("source_kafka_timestamp")).withColumn("delay", delay),
        ["domain", utc_month("source_kafka_timestamp").alias("arrival_month")],
        event_count="count(*)",
        delays=f"approx_percentile(delay, array(0.5, 0.95, 0.99), {DELAY_ACCURACY})",
    )
    percentiles = (
        "delays[0] AS p50_seconds",
        "delays[1] AS p95_seconds",
        "delays[2] AS p99_seconds",
    )
    return monthly_delays.selectExpr(
        "domain", "arrival_month", "event_count", *percentiles
    )
