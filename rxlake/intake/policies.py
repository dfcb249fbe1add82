"""Create, update, deactivate and validate reorder policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import PRODUCT_WAREHOUSE_KEY
from rxlake.operators.frames import first_per_key, summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.operators.skew import with_next_value
from rxlake.storage.lake import Lake
from rxlake.storage.versioned import TableSpec

DEFAULT_LEAD_TIME_DAYS = 7

# Range checks on policy settings: check name -> SQL predicate matching invalid values.
SETTING_CHECKS = {
    "negative_reorder_point": "reorder_point < 0",
    "non_positive_reorder_quantity": "reorder_quantity < 1",
    "non_positive_lead_time": "lead_time_days < 1",
}

POLICIES = TableSpec(
    "requests/policies",
    ("origin", "source_id"),
    """origin string, source_id bigint, product_id string, warehouse_id string, reorder_point int,
       reorder_quantity int, preferred_supplier_id string, lead_time_days int, active boolean,
       updated_at timestamp""",
)

_SETTINGS = (
    "reorder_point",
    "reorder_quantity",
    "preferred_supplier_id",
    "lead_time_days",
)
_REQUEST_SORT_KEY = "struct(received_at, request_id)"


def _validate_requests(requests: DataFrame) -> DataFrame:
    """Select the policy requests and add a ``result`` based only on each request's own fields."""
    has_missing_field = " OR ".join(
        f"{name} IS NULL"
        for name in (*PRODUCT_WAREHOUSE_KEY, "reorder_point", "reorder_quantity")
    )
    has_no_settings = " AND ".join(f"{name} IS NULL" for name in _SETTINGS)
    policy_requests = requests.filter(
        "route IN ('policy_create', 'policy_update', 'policy_deactivate')"
    )
    return policy_requests.withColumnRenamed(
        "supplier_id", "preferred_supplier_id"
    ).selectExpr(
        "*",
        f"""CASE WHEN route = 'policy_deactivate' THEN 'deactivated'
                 WHEN route = 'policy_create' AND ({has_missing_field}) THEN 'missing_field'
                 WHEN {" OR ".join(SETTING_CHECKS.values())} THEN 'out_of_range'
                 WHEN route = 'policy_create' THEN 'created'
                 WHEN {has_no_settings} THEN 'no_changes'
                 ELSE 'updated' END AS result""",
    )


def compute_policy_request_outcomes(
    policies: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the result of each policy request: the action taken or the reason it was ignored."""
    joined = lookup(
        _validate_requests(requests),
        policies.selectExpr("policy_id", "true AS known"),
        ["policy_id"],
    )
    result_expr = "IF(result IN ('updated', 'deactivated') AND known IS NULL, 'not_found', result) AS result"
    return joined.selectExpr(
        "request_id", "received_at", "route", "policy_id", result_expr
    )


def apply_policy_requests(policies: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply policy requests in arrival order and return all stored and newly created policies.

    Requests with out-of-range values or missing required fields are ignored. A create supersedes the
    active policies for its product and warehouse, which are retained as inactive rows. Updates and
    deactivations match stored policies by id.
    """
    validated = _validate_requests(requests)
    creates = validated.filter("result = 'created'")
    return _update_stored_policies(policies, validated, creates).unionByName(
        _build_created_policies(creates)
    )


def _update_stored_policies(
    policies: DataFrame, requests: DataFrame, creates: DataFrame
) -> DataFrame:
    updates = requests.filter("result = 'updated'")
    deactivations = requests.filter("result = 'deactivated'").selectExpr(
        "policy_id", "received_at", f"{_REQUEST_SORT_KEY} AS stop"
    )
    changes = summarize(
        union_all([updates, deactivations]),
        ["policy_id"],
        **{
            f"new_{name}": f"max_by({name}, {_REQUEST_SORT_KEY}) FILTER (WHERE {name} IS NOT NULL)"
            for name in _SETTINGS
        },
        first_stop="min(stop)",
        last_edit="max(received_at)",
    )
    replacements = summarize(
        creates, PRODUCT_WAREHOUSE_KEY, first_create=f"min({_REQUEST_SORT_KEY})"
    )
    replaced_while_active = (
        "active AND (first_stop IS NULL OR first_create < first_stop)"
    )
    return lookup(
        policies.join(changes, "policy_id", "left"), replacements, PRODUCT_WAREHOUSE_KEY
    ).selectExpr(
        "'stored' AS origin",
        "policy_id AS source_id",
        *PRODUCT_WAREHOUSE_KEY,
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in _SETTINGS),
        "active AND first_stop IS NULL AND first_create IS NULL AS active",
        f"""coalesce(
                greatest(last_edit, IF({replaced_while_active}, first_create.received_at, NULL)), updated_at
            ) AS updated_at""",
    )


def _build_created_policies(creates: DataFrame) -> DataFrame:
    settings = creates.select(
        "request_id", "received_at", *PRODUCT_WAREHOUSE_KEY, *_SETTINGS
    )
    created = with_next_value(
        settings,
        PRODUCT_WAREHOUSE_KEY,
        ["received_at", "request_id"],
        "received_at",
        "replaced_at",
    )
    return created.fillna({"lead_time_days": DEFAULT_LEAD_TIME_DAYS}).selectExpr(
        "'created' AS origin",
        "request_id AS source_id",
        *PRODUCT_WAREHOUSE_KEY,
        *_SETTINGS,
        "replaced_at IS NULL AS active",
        "coalesce(replaced_at, received_at) AS updated_at",
    )


def get_active_policies(merged: DataFrame) -> DataFrame:
    """Return one active policy per product and warehouse, preferring the highest source_id."""
    return first_per_key(
        merged.filter("active"), PRODUCT_WAREHOUSE_KEY, [F.desc("source_id")]
    ).drop("active")


def get_latest_policies(lake: Lake, fallback_policies: DataFrame) -> DataFrame:
    """Return the policies for a reorder check: the lake's merged table if it exists, otherwise ``fallback_policies``."""
    table = lake.table(POLICIES)
    return (
        table.read().withColumnRenamed("source_id", "policy_id")
        if table.exists()
        else fallback_policies
    )


def run_policy_requests(lake: Lake, policies: DataFrame, requests: DataFrame) -> None:
    """Apply all policy requests, store the result and register the ``active_policies`` temporary view."""
    table = lake.table(POLICIES)
    table.replace(apply_policy_requests(policies, requests))
    get_active_policies(table.read()).createOrReplaceTempView("active_policies")


def count_policy_violations(policies: DataFrame, requests: DataFrame) -> DataFrame:
    """Count violations of each policy table constraint, separately for stored and requested policies."""
    columns = (
        *PRODUCT_WAREHOUSE_KEY,
        "reorder_point",
        "reorder_quantity",
        "lead_time_days",
    )
    requested = requests.filter("route IN ('policy_create', 'policy_update')")
    sources = {
        "stored": policies.select(*columns, "active"),
        "requested": requested.selectExpr(
            *columns, "route = 'policy_create' AS active"
        ),
    }
    results = []
    for source, df in sources.items():
        violation_exprs = {
            name: f"count_if({condition})" for name, condition in SETTING_CHECKS.items()
        }
        totals = summarize(
            summarize(
                df, PRODUCT_WAREHOUSE_KEY, actives="count_if(active)", **violation_exprs
            ),
            [],
            **{name: f"coalesce(sum({name}), 0)" for name in SETTING_CHECKS},
            several_active_per_pair="count_if(actives > 1 AND product_id IS NOT NULL AND warehouse_id IS NOT NULL)",
        )
        checks = totals.unpivot([], None, "check_name", "violations")
        results.append(
            checks.selectExpr(f"'{source}' AS source", "*", "violations = 0 AS passed")
        )
    return union_all(results)
