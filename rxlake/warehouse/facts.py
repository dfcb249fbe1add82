"""Append-only fact tables, partitioned by event month."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import (
    DOMAINS,
    INVENTORY,
    PROCUREMENT,
    SALE_CANCELLED,
    SALES,
    Domain,
)
from rxlake.functions.times import utc_month
from rxlake.operators.frames import observe_counts, summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.storage.lake import Lake
from rxlake.warehouse.dimensions import (
    PRODUCT,
    SUPPLIER,
    WAREHOUSE,
    Dimension,
    read_current_versions,
)
from rxlake.warehouse.staging import read_staging

log = logging.getLogger(__name__)

# Facts keep the source record's Kafka metadata for lineage; the raw payload stays in bronze and silver.
_LINEAGE_COLUMNS = {
    "source_partition": "int",
    "source_offset": "bigint",
    "source_kafka_timestamp": "timestamp",
}


@dataclass(frozen=True)
class FactLayout:
    """A fact table's dimensions and computed measures (name mapped to data type and SQL expression).

    An event is not loaded until it has a matching row in every ``required`` dimension.
    """

    required: tuple[Dimension, ...] = ()
    optional: tuple[Dimension, ...] = ()
    measures: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """All dimensions referenced by the fact table."""
        return self.required + self.optional


FACT_LAYOUTS = {
    INVENTORY.name: FactLayout(required=(PRODUCT, WAREHOUSE), optional=(SUPPLIER,)),
    PROCUREMENT.name: FactLayout(optional=(PRODUCT, SUPPLIER, WAREHOUSE)),
    SALES.name: FactLayout(
        optional=(PRODUCT, WAREHOUSE),
        measures={
            "line_revenue": (
                "decimal(20,2)",
                f"IF(event_type = '{SALE_CANCELLED}', -quantity, quantity) * unit_price",
            )
        },
    ),
}


def fact_folder(domain: Domain) -> str:
    """Return the path of a domain's fact table, relative to the lake root."""
    return f"facts/{domain.name}"


def _fact_columns(domain: Domain) -> dict[str, str]:
    layout = FACT_LAYOUTS[domain.name]
    return {
        **domain.event_columns,
        **{name: data_type for name, (data_type, _) in layout.measures.items()},
        **{dimension.key_column: "bigint" for dimension in layout.dimensions},
        **_LINEAGE_COLUMNS,
        "inserted_at": "timestamp",
        "event_month": "date",
    }


def read_facts(lake: Lake, domain: Domain) -> DataFrame:
    """Read a domain's fact table. Filtering on event_month enables partition pruning."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _fact_columns(domain).items()
    )
    return lake.read(fact_folder(domain), schema)


def load_facts(
    lake: Lake, domain: Domain, run_time: datetime, events: DataFrame | None = None
) -> int:
    """Append new events from staging, or from ``events``, with the current dimension surrogate keys.

    The load is idempotent: existing facts never change, and a rerun or restart inserts only missing events.
    Event ids are checked against all partitions, because a later duplicate may have a different event time.
    Returns the number of rows inserted.
    """
    layout = FACT_LAYOUTS[domain.name]
    events = read_staging(lake, domain) if events is None else events
    events = events.join(
        read_facts(lake, domain).select("event_id"), "event_id", "left_anti"
    )
    for dimension in layout.dimensions:
        dimension_keys = read_current_versions(lake, dimension).select(
            dimension.id_column, dimension.key_column
        )
        events = lookup(
            events,
            dimension_keys,
            [dimension.id_column],
            "inner" if dimension in layout.required else "left",
        )

    measures = {
        name: F.expr(sql).cast(data_type)
        for name, (data_type, sql) in layout.measures.items()
    }
    facts = events.withColumns(
        {
            **measures,
            "inserted_at": F.lit(run_time),
            "event_month": utc_month("event_time"),
        }
    )
    rebalanced_facts = facts.selectExpr(*_fact_columns(domain)).hint(
        "rebalance", "event_month"
    )
    facts, observation = observe_counts(rebalanced_facts, inserted="count(*)")
    sorted_facts = facts.sortWithinPartitions("event_month", "event_time")
    sorted_facts.write.mode("append").partitionBy("event_month").parquet(
        lake.path(fact_folder(domain))
    )
    inserted_count = observation.get["inserted"]
    log.info("%s facts: %d rows inserted", domain.name, inserted_count)
    return inserted_count


def summarize_month_partitions(lake: Lake) -> DataFrame:
    """Return staging and fact row counts for every month from each domain's first event to its last."""
    flagged_dfs = []
    for domain in DOMAINS:
        domain_col = F.lit(domain.name).alias("domain")
        flagged_dfs += [
            read_staging(lake, domain).select(
                domain_col,
                utc_month("event_time").alias("month"),
                F.lit(1).alias("staged"),
            ),
            read_facts(lake, domain).select(
                domain_col,
                F.col("event_month").alias("month"),
                F.lit(1).alias("loaded"),
            ),
        ]
    monthly_counts = summarize(
        union_all(flagged_dfs),
        ["domain", "month"],
        staged="count(staged)",
        loaded="count(loaded)",
    )
    gap_end_expr = "coalesce(add_months(lead(month) OVER (PARTITION BY domain ORDER BY month), -1), month)"
    all_months = monthly_counts.selectExpr(
        "*", f"{gap_end_expr} AS gap_end"
    ).selectExpr(
        "*", "explode(sequence(month, gap_end, INTERVAL 1 MONTH)) AS month_start"
    )
    return all_months.selectExpr(
        "domain",
        "month_start",
        "add_months(month_start, 1) AS month_end",
        "IF(month_start = month, staged, 0) AS staged_rows",
        "IF(month_start = month, loaded, 0) AS fact_rows",
    )
