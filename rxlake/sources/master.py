"""Product, supplier and warehouse master data from periodic full extracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_entity_extracts(extracts: DataFrame, entity: str) -> DataFrame:
    """Return an entity's rows from all extracts, flattened to ``<entity>_id``, extract_date and its attributes."""
    return extracts.filter(f"entity = '{entity}'").selectExpr(
        f"entity_id AS {entity}_id", "extract_date", f"{entity}.*"
    )


def get_latest_extract(extracts: DataFrame, entity: str) -> DataFrame:
    """Return an entity's rows from its latest extract, regardless of status."""
    latest_date = (
        extracts.filter(f"entity = '{entity}'").selectExpr("max(extract_date)").scalar()
    )
    return (
        get_entity_extracts(extracts, entity)
        .filter(F.col("extract_date") == latest_date)
        .drop("extract_date")
    )
