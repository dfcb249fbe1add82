"""SCD Type 2 history: convert a series of full snapshots into versions with validity periods."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.times import utc_midnight
from rxlake.operators.frames import union_all

KEY_LANES = 65_536


def with_surrogate_keys(
    rows: DataFrame, name: str, natural_key: Sequence[str], last_used: int
) -> DataFrame:
    """Fill nulls in column ``name`` with unique surrogate keys greater than ``last_used``.

    Rows are hashed into buckets and numbered within each, and every bucket uses a distinct remainder
    modulo KEY_LANES. The keys are deterministic, need no global sort and, unlike hashes, cannot collide.
    """
    bucket = F.expr(f"pmod(xxhash64({', '.join(natural_key)}), {KEY_LANES})")
    bucket_window = Window.partitionBy("_lane").orderBy(
        F.asc_nulls_first(name), *natural_key
    )
    numbered_rows = rows.withColumn("_lane", bucket).withColumn(
        "_place", F.row_number().over(bucket_window)
    )
    new_key_sql = f"{last_used + 1}L + (_place - 1L) * {KEY_LANES} + _lane"
    return numbered_rows.withColumn(
        name, F.expr(f"coalesce({name}, {new_key_sql})")
    ).drop("_lane", "_place")


def merge_snapshots(
    current_versions: DataFrame,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    dates: Sequence[date],
) -> DataFrame:
    """Merge the snapshots taken on ``dates`` into the current SCD Type 2 versions in a single shuffle.

    ``snapshots`` contains the key, the tracked string columns and snapshot_date. At midnight on each date,
    a version is closed if its key is missing or a tracked value changed, and a version is opened for each
    new, reappearing or changed key. Nulls and empty strings compare as equal. Returns the input versions,
    closed where applicable, plus the new versions, in which columns found only in ``current_versions``
    are null. Each key's window partition holds at most one row per date.
    """
    dates_sql = "array(" + ", ".join(f"DATE '{day}'" for day in sorted(dates)) + ")"
    tracked_values_sql = (
        "array(" + ", ".join(f"coalesce({name}, '')" for name in tracked_cols) + ")"
    )
    combined_rows = union_all(
        [
            current_versions.selectExpr("*", "0 AS _step"),
            snapshots.selectExpr(
                key,
                *tracked_cols,
                f"int(array_position({dates_sql}, snapshot_date)) AS _step",
            ),
        ]
    ).withColumn("_content", F.expr(tracked_values_sql))

    window_sql = f"OVER (PARTITION BY {key} ORDER BY _step DESC)"
    matches_previous = f"lead(_step) {window_sql} <=> _step - 1 AND lead(_content) {window_sql} <=> _content"
    matches_next = f"lag(_step) {window_sql} <=> _step + 1 AND lag(_content) {window_sql} <=> _content"
    flagged_rows = combined_rows.selectExpr(
        "*",
        f"NOT ({matches_previous}) AS _opens",
        f"IF({matches_next}, NULL, _step + 1) AS _gone",
    )
    versions = flagged_rows.selectExpr(
        "*", f"min(_gone) {window_sql} AS _closes"
    ).filter("_opens")
    return versions.withColumns(
        {
            "valid_from": F.coalesce(
                "valid_from", utc_midnight(F.expr(f"get({dates_sql}, _step - 1)"))
            ),
            "valid_to": utc_midnight(F.expr(f"get({dates_sql}, _closes - 1)")),
            "is_current": F.expr(f"_closes > {len(dates)}"),
        }
    ).select(*current_versions.columns)
