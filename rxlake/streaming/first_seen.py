"""An index of each key's first-seen time, used for data skipping when a batch looks up stored rows.

IDs are random, so a Parquet lookup would scan the full history. Spark's state store supports point
lookups, and an aggregation in update mode needs no watermark. The state is 16 bytes per key: a hash
and the timestamp of the first batch containing it. Tables are clustered by that timestamp, so a new
key scans no stored rows and a known key scans only the rows first seen in the same batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.frames import summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.storage.versioned import VersionedTable

# Maps each first-seen column to add to the key columns it indexes.
Indexes = Mapping[str, Sequence[str]]


def _entry(index_name: str, keys: Sequence[str]) -> str:
    return f"xxhash64('{index_name}', {', '.join(keys)})"


def with_index_rows(stream: DataFrame, indexes: Indexes) -> DataFrame:
    """Add an index row with ``_entry`` and ``_first_seen`` for every key in each micro-batch."""
    hash_exprs = ", ".join(_entry(*index) for index in indexes.items())
    key_hashes = stream.selectExpr(
        f"explode(array({hash_exprs})) AS _entry",
        "unix_micros(current_timestamp()) AS batch",
    )
    return union_all(
        [stream, summarize(key_hashes, ["_entry"], _first_seen="first(batch)")]
    )


def apply_index_rows(batch: DataFrame, indexes: Indexes) -> DataFrame:
    """Return the data rows of a with_index_rows batch, with a first-seen column for each index."""
    data_rows = batch.filter("_entry IS NULL").drop("_entry", "_first_seen")
    index_rows = batch.filter("_entry IS NOT NULL")
    for name, keys in indexes.items():
        first_seen = index_rows.selectExpr("_entry", f"_first_seen AS {name}")
        data_rows = lookup(
            data_rows.selectExpr("*", f"{_entry(name, keys)} AS _entry"),
            first_seen,
            ["_entry"],
        ).drop("_entry")
    return data_rows


def read_matching_rows(
    table: VersionedTable,
    keys_df: DataFrame,
    keys: Sequence[str],
    as_of: int,
    period: str | None = None,
) -> DataFrame:
    """Read the rows matching the keys in ``keys_df``, using its ``period`` values for data skipping.

    ``period`` defaults to the table's clustering column and holds batch timestamps or whole hours.
    Its cardinality is bounded by elapsed time, so the values fit in an IN filter pushed down to Parquet.
    """
    if not table.exists():
        return table.read()
    period = period or table.spec.clustered_by
    is_timestamp = dict(keys_df.dtypes)[period] == "timestamp"
    period_values = (
        keys_df.select(F.unix_micros(period) if is_timestamp else period)
        .dropna()
        .distinct()
        .collect()
    )
    in_list = ", ".join(
        f"timestamp_micros({micros}L)" if is_timestamp else f"{micros}L"
        for (micros,) in period_values
    )
    return table.matching(keys_df, keys, as_of, f"{period} IN ({in_list or 'NULL'})")
