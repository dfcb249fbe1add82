"""Audit trail and security review reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions.times import utc_hour_of_day
from rxlake.reports.common import with_lookup_columns

_AUDIT_COLUMNS = (
    "user_id",
    "username",
    "user_role",
    "action_name",
    "entity",
    "entity_id",
)


def audit_activity(
    audit_logs: DataFrame, users: DataFrame, ordered: bool = False
) -> DataFrame:
    """Return all audit entries with username and role but no other user attributes; newest first if ``ordered``."""
    enriched = with_lookup_columns(
        audit_logs, users, "user_id", "username", "user_role"
    )
    audit_trail = enriched.selectExpr(
        "log_id", "logged_at", *_AUDIT_COLUMNS, "old_values", "new_values", "ip_address"
    )
    return (
        audit_trail.orderBy(F.desc_nulls_last("logged_at"), F.desc("log_id"))
        if ordered
        else audit_trail
    )


def find_after_hours_activity(
    audit_trail: DataFrame, opening_hour: int = 8, closing_hour: int = 20
) -> DataFrame:
    """Return audit entries logged before ``opening_hour`` or at or after ``closing_hour`` (UTC)."""
    with_hour = audit_trail.withColumn("hour_of_day", utc_hour_of_day("logged_at"))
    after_hours = with_hour.filter(
        f"hour_of_day < {opening_hour} OR hour_of_day >= {closing_hour}"
    )
    return after_hours.selectExpr(
        "log_id", "logged_at", "hour_of_day", *_AUDIT_COLUMNS, "ip_address"
    )


def _extract_role_sql(json_column: str) -> str:
    role_expr = f"try_variant_get(try_parse_json({json_column}), '$.role')"
    return f"IF(schema_of_variant({role_expr}) = 'STRING', CAST({role_expr} AS string), NULL)"


def find_role_changes(audit_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Return audit entries that may have changed a user's role, with the old and new roles."""
    candidates = audit_logs.filter(
        "action_name = 'role_change' OR (action_name = 'UPDATE' AND entity = 'users')"
    )
    with_roles = candidates.selectExpr(
        "*",
        f"{_extract_role_sql('old_values')} AS old_role",
        f"{_extract_role_sql('new_values')} AS new_role",
    )
    with_roles = with_lookup_columns(
        with_roles, users, "user_id", "username AS changed_by"
    )
    target_users = users.withColumnRenamed("user_id", "entity_id")
    return with_lookup_columns(
        with_roles, target_users, "entity_id", "username AS target_username"
    ).selectExpr(
        "log_id",
        "logged_at",
        "action_name",
        "changed_by",
        "target_username",
        "old_role",
        "new_role",
        "new_role IS NOT NULL AND old_role IS DISTINCT FROM new_role AS role_changed",
    )
