"""Join helpers that tolerate key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def lookup(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    condition: str = "true",
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``join_keys`` and ``condition``, tolerating skewed keys.

    Adaptive query execution (AQE) splits a skewed join only if both sides are shuffled for that join alone.
    A plain equi-join loses this optimization when it shares its partitioning with an upstream or downstream
    aggregation or window on the same key. Null-safe equality uses a different partitioning, so
    the join keeps its own exchanges. Spark still broadcasts the table if it is small enough.
    """
    if not match_nulls:
        table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in join_keys))
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = rows.join(
        table.withColumnsRenamed(aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined.drop(*aliases.values())


def get_distinct_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys in ``rows``, for filtering a large table to the keys of a micro-batch.

    Their size is estimated eagerly. Up to MAX_BROADCAST_BYTES, the keys are broadcast to avoid shuffling
    the large table; above that threshold, the join shuffles both sides.
    """
    distinct_keys = rows.select(*keys).distinct()
    row_bytes = F.octet_length(F.concat_ws("", *keys)) + _ROW_OVERHEAD_BYTES
    total_bytes = distinct_keys.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(distinct_keys)
        if total_bytes <= MAX_BROADCAST_BYTES
        else distinct_keys
    )
