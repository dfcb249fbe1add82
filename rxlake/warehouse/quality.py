"""Data quality checks and the quality gate for the staging and fact tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import (
    DOMAINS,
    INVENTORY,
    PROCUREMENT,
    SALE_CREATED,
    SALES,
    Domain,
)
from rxlake.functions.times import utc_month
from rxlake.operators.frames import summarize, union_all
from rxlake.storage.lake import Lake
from rxlake.warehouse.facts import FACT_LAYOUTS, read_facts
from rxlake.warehouse.staging import read_staging

log = logging.getLogger(__name__)

# Row-level checks per domain: each issue name maps to a SQL predicate that matches invalid rows.
STAGING_CHECKS = {
    INVENTORY.name: {
        "staging_null_business_keys": "product_id IS NULL OR warehouse_id IS NULL OR batch_number IS NULL"
    },
    PROCUREMENT.name: {"staging_null_po_id": "po_id IS NULL"},
    SALES.name: {"staging_null_sale_id": "sale_id IS NULL"},
}
FACT_CHECKS = {
    INVENTORY.name: {
        "fact_null_dimension_keys": "product_sk IS NULL OR warehouse_sk IS NULL"
    },
    PROCUREMENT.name: {},
    SALES.name: {
        "sale_created_negative_revenue": f"event_type = '{SALE_CREATED}' AND line_revenue < 0"
    },
}
_PARTITION_CHECKS = {
    "fact_rows_in_default_partition": "(event_month = own_month) IS NOT TRUE"
}


class QualityError(RuntimeError):
    """Raised when quality checks fail; ``failures`` maps each failed check to its issue count."""

    def __init__(self, failures: Mapping[str, int]):
        super().__init__(
            "Quality checks failed: "
            + ", ".join(f"{name}={n}" for name, n in sorted(failures.items()))
        )
        self.failures = dict(failures)


def run_quality_checks(lake: Lake, domain: Domain) -> DataFrame:
    """Run a domain's checks and return one row per check with issue_name, issue_count and passed."""
    facts = read_facts(lake, domain)
    results = [_run_row_and_id_checks(read_staging(lake, domain), facts, domain)]
    for dimension in FACT_LAYOUTS[domain.name].required:
        results.append(
            _run_orphan_check(
                facts,
                lake.table(dimension.table).read(),
                dimension.key_column,
                dimension.entity,
            )
        )
    return union_all(results).selectExpr(
        "issue_name",
        "coalesce(issue_count, 0) AS issue_count",
        "coalesce(issue_count, 0) = 0 AS passed",
    )


def _run_row_and_id_checks(
    staging: DataFrame, facts: DataFrame, domain: Domain
) -> DataFrame:
    """Run all checks except the orphan checks, using one scan per table and one shuffle on event_id."""
    staging_checks = STAGING_CHECKS[domain.name]
    fact_checks = {**FACT_CHECKS[domain.name], **_PARTITION_CHECKS}

    def flag_rows(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
        return df.selectExpr(
            "event_id",
            *(f"({condition}) AS {name}" for name, condition in checks.items()),
        )

    flags = union_all(
        [
            flag_rows(staging, {"staged": "true", **staging_checks}),
            flag_rows(
                facts.withColumn("own_month", utc_month("event_time")),
                {"loaded": "true", **fact_checks},
            ),
        ]
    )
    counts_by_event = summarize(
        flags, ["event_id"], **{name: f"count_if({name})" for name in flags.columns[1:]}
    )
    totals = summarize(
        counts_by_event,
        [],
        staging_duplicate_event_ids="count_if(staged > 1)",
        staged_events_not_loaded="sum(IF(event_id IS NULL OR loaded = 0, staged, 0))",
        **{name: f"sum({name})" for name in (*staging_checks, *fact_checks)},
    )
    return totals.unpivot([], None, "issue_name", "issue_count")


def _run_orphan_check(
    facts: DataFrame, dimension_df: DataFrame, join_key: str, entity: str
) -> DataFrame:
    orphans = summarize(facts, [join_key], uses="count(*)").join(
        dimension_df.select(join_key), join_key, "left_anti"
    )
    return orphans.selectExpr(
        f"'fact_orphan_{entity}_dimension' AS issue_name", "sum(uses) AS issue_count"
    )


def failed_checks(lake: Lake, domain: Domain, strict: bool = False) -> dict[str, int]:
    """Return the issue count for each of a domain's failed checks. In strict mode, any failure raises QualityError."""
    failures = {
        row.issue_name: row.issue_count
        for row in run_quality_checks(lake, domain).filter("NOT passed").collect()
    }
    if failures and strict:
        raise QualityError(failures)
    if failures:
        log.warning("%s quality checks failed: %s", domain.name, failures)
    return failures


def evaluate_quality_gate(
    lake: Lake, domains: Sequence[Domain] = DOMAINS, strict: bool = False
) -> DataFrame:
    """Return one row per domain with its pass/fail status and failed checks.

    In strict mode, any failure raises a QualityError listing the failed checks across all domains.
    """
    checks = union_all(
        run_quality_checks(lake, domain).withColumn("domain", F.lit(domain.name))
        for domain in domains
    )
    if strict and (failures := checks.filter("NOT passed").collect()):
        raise QualityError(
            {f"{row.domain}.{row.issue_name}": row.issue_count for row in failures}
        )
    return summarize(
        checks,
        ["domain"],
        checks_run="int(count(*))",
        failed_checks="int(count_if(NOT passed))",
        issue_total="sum(issue_count)",
        failed_names="array_join(sort_array(collect_set(IF(passed, NULL, issue_name))), ',')",
        passed="bool_and(passed)",
    )
