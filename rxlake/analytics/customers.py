"""Customer identity resolution and RFM segmentation."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.text import ascii_lower, trim_to_null
from rxlake.functions.times import utc_day
from rxlake.operators.clustering import with_clusters
from rxlake.operators.components import connected_components
from rxlake.operators.frames import summarize
from rxlake.operators.joins import lookup
from rxlake.reports.common import completed
from rxlake.storage.scratch import materialize

IDENTIFIERS = ("phone", "email", "government_id")
NUM_SEGMENTS = 5


def build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each customer to the lowest customer_id sharing an identifier, ignoring case and surrounding whitespace.

    This yields the same connected components as linking all pairs, with only one edge per customer identifier.
    """
    identifiers = customers.unpivot("customer_id", list(IDENTIFIERS), "kind", "value")
    identifiers = identifiers.withColumn(
        "value", ascii_lower(trim_to_null("value"))
    ).filter("value IS NOT NULL")
    shared = summarize(
        identifiers, ["kind", "value"], target="min(customer_id)", holders="count(*)"
    ).filter("holders > 1")
    return lookup(identifiers, shared, ["kind", "value"], "inner").selectExpr(
        "customer_id AS source", "target"
    )


def resolve_customer_identities(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each customer's identity group ID (the lowest linked customer_id), group size and group lifetime value."""
    labels = connected_components(build_identity_edges(customers)).withColumnRenamed(
        "node", "customer_id"
    )
    spend = summarize(
        completed(invoices), ["customer_id"], spend="sum(total_amount_payable)"
    )
    members = (
        customers.select("customer_id")
        .join(labels, "customer_id", "left")
        .join(spend, "customer_id", "left")
    )
    members = materialize(
        members.withColumn("label", F.coalesce("label", "customer_id"))
    )
    groups = summarize(
        members,
        ["label"],
        group_id="min(customer_id)",
        group_size="count(*)",
        group_lifetime_value="CAST(sum(spend) AS decimal(22,2))",
    )
    return lookup(members, groups, ["label"]).drop("label", "spend")


def filter_identified_purchases(invoices: DataFrame) -> DataFrame:
    """Return completed invoices with a non-null customer_id and sale_timestamp."""
    return completed(invoices).filter(
        "customer_id IS NOT NULL AND sale_timestamp IS NOT NULL"
    )


def segment_customers(invoices: DataFrame, as_of: date) -> DataFrame:
    """Cluster customers on log-transformed recency, frequency and spend. Segment 0 has the lowest spend."""
    rfm_metrics = summarize(
        filter_identified_purchases(invoices).withColumn(
            "day", utc_day("sale_timestamp")
        ),
        ["customer_id"],
        recency_days=f"datediff(DATE '{as_of}', max(day))",
        purchases="count(*)",
        spend="coalesce(sum(total_amount_payable), 0)",
    )
    features = [
        f"log1p(greatest(double({name}), 0))"
        for name in ("recency_days", "purchases", "spend")
    ]
    return with_clusters(materialize(rfm_metrics), features, NUM_SEGMENTS, "segment")
