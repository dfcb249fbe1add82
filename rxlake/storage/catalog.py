"""Register lake tables in the Spark catalog so that other sessions can query them by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rxlake.storage import files

DELETED_COLUMN = "_deleted"


def table_name(folder: str) -> str:
    """Return the SQL table name for a lake folder."""
    return folder.replace("/", "_")


def create_database(spark: SparkSession, root: str, name: str) -> None:
    """Create a database for a lake. Its location is an empty marker folder that lets writers discover it."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {text(f'{root}/databases/{name}')}"
    )


def list_published_views(spark: SparkSession, root: str, folder: str) -> list[str]:
    """Return the qualified names of the views published for a lake table."""
    names = (
        f"{database}.{table_name(folder)}"
        for database in files.list_child_names(spark, f"{root}/databases")
    )
    return [name for name in names if spark.catalog.tableExists(name)]


def create_or_replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a persistent view."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def text(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parquet(path: str) -> str:
    """Return a SQL table reference for a Parquet folder. Its files are re-listed on every query."""
    return f"parquet.`{path.replace('`', '``')}`"


def merge_on_read_sql(
    paths: Sequence[str], schema: StructType, keys: Sequence[str]
) -> str:
    """Build SQL that merges a full snapshot with its change sets. ``paths`` must be ordered oldest first."""
    select_list = ", ".join(schema.names)
    if not paths:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    if len(paths) == 1:
        return f"SELECT {select_list} FROM {parquet(paths[0])}"
    union_sql = " UNION ALL ".join(
        f"SELECT {select_list}, {DELETED_COLUMN if index else 'false'} AS gone, {index} AS age FROM {parquet(path)}"
        for index, path in enumerate(paths)
    )
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY age DESC) AS place FROM ({union_sql})"
    return (
        f"SELECT {select_list} FROM ({ranked_sql}) WHERE place = 1 AND gone IS NOT TRUE"
    )
