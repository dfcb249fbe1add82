"""Build a domain's gold layer from silver: quality-checked facts and published views."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import SALES, Domain
from rxlake.events.layers import require_silver
from rxlake.plans.views import publish_views
from rxlake.session import run_concurrently
from rxlake.storage.lake import Lake
from rxlake.warehouse.dimensions import refresh_dimensions, upsert_customer_types
from rxlake.warehouse.facts import load_facts
from rxlake.warehouse.quality import failed_checks
from rxlake.warehouse.staging import read_staging, stage


class GoldBuildReport(NamedTuple):
    """Results of each step of a gold build."""

    staged: int
    dimension_rows_affected: int
    inserted: int
    views: dict[str, DataFrame]
    failed_checks: dict[str, int]


def build_gold(
    lake: Lake,
    domain: Domain,
    extracts: DataFrame,
    run_time: datetime,
    strict: bool = False,
    allow_empty: bool = False,
) -> GoldBuildReport:
    """Stage silver, refresh the dimensions, append new facts, publish the views and run data quality checks.

    Raises LayerNotReady if there are no silver events, unless ``allow_empty`` is set, and QualityError if
    a check fails in strict mode. Every step is idempotent, so an interrupted build can be rerun.
    """
    if not allow_empty:
        require_silver(lake, domain)

    def stage_events() -> int:
        staged_count = stage(lake, domain)
        if domain.name == SALES.name:
            upsert_customer_types(lake, read_staging(lake, domain), F.lit(run_time))
        return staged_count

    staged_count, affected_count = run_concurrently(
        lake.spark, stage_events, partial(refresh_dimensions, lake, extracts)
    )
    inserted_count = load_facts(lake, domain, run_time)
    views, failures = run_concurrently(
        lake.spark,
        partial(publish_views, lake, domain, run_time),
        partial(failed_checks, lake, domain, strict),
    )
    return GoldBuildReport(
        staged_count, affected_count, inserted_count, views, failures
    )
