"""Lookups and transformations shared across reports."""

from pyspark.sql import DataFrame

from rxlake.operators.joins import lookup


def with_lookup_columns(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *columns: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` on ``join_key`` to add ``columns``, given as SQL expressions."""
    return lookup(df, lookup_df.selectExpr(join_key, *columns), [join_key], how)


def completed(df: DataFrame) -> DataFrame:
    """Filter to completed invoices or payments."""
    return df.filter("status = 'completed'")


def active(df: DataFrame) -> DataFrame:
    """Filter to active suppliers or staff users."""
    return df.filter("status = 'active'")


def invoice_lines(invoices: DataFrame, *fields: str) -> DataFrame:
    """Explode invoices to one row per line item, with the header columns, a 1-based line_no and the given fields.

    Fields are projected before the explode so that the Parquet scan prunes the other nested fields.
    """
    fields_sql = ", ".join(f"line_items.{name}" for name in fields)
    header_columns = [name for name in invoices.columns if name != "line_items"]
    lines = invoices.selectExpr(
        *header_columns, f"posexplode(arrays_zip({fields_sql})) AS (place, line)"
    )
    return lines.selectExpr(*header_columns, "place + 1 AS line_no", "line.*")
