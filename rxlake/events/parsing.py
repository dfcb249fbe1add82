"""Parse the raw JSON in bronze records into flattened events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import Domain
from rxlake.functions.times import parse_iso_date, parse_iso_time, utc_day

_ENVELOPE = {
    "event_id": "string",
    "event_type": "string",
    "event_time": "string",
    "producer": "string",
    "schema_version": "int",
}


def filter_by_topic(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Filter bronze records to a domain's topic."""
    return bronze.filter(f"source_topic = '{domain.topic}'")


def with_parsed_json(bronze: DataFrame, schema: str) -> DataFrame:
    """Parse raw_event into a ``document`` struct, which is null unless the input is a well-formed JSON object.

    Spark returns partial results for both type mismatches and truncated JSON. Only the former are
    accepted, so the few records flagged as corrupt are checked again for well-formedness.
    The single-element explode stops the optimizer from inlining from_json into downstream filters.
    """
    parse_sql = f"from_json(raw_event, '{schema}, _flagged string', map('columnNameOfCorruptRecord', '_flagged'))"
    is_well_formed = (
        "document._flagged IS NULL OR json_object_keys(document._flagged) IS NOT NULL"
    )
    parsed = bronze.selectExpr("*", f"explode(array({parse_sql})) AS document")
    return parsed.withColumn(
        "document", F.expr(f"CASE WHEN {is_well_formed} THEN document END")
    )


def extract_fields(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Add the envelope and payload fields to a domain's records, leaving timestamps and dates as strings."""
    envelope_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _ENVELOPE.items()
    )
    payload_ddl = ", ".join(
        f"{domain.json_name(name)}: {'string' if data_type == 'date' else data_type}"
        for name, data_type in domain.payload.items()
    )
    return with_parsed_json(
        filter_by_topic(bronze, domain),
        f"{envelope_ddl}, payload struct<{payload_ddl}>",
    ).selectExpr(
        *(f"document.{name}" for name in _ENVELOPE),
        *(
            f"document.payload.{domain.json_name(name)} AS {name}"
            for name in domain.payload
        ),
        *bronze.columns,
    )


def parse_events(bronze: DataFrame, domain: Domain) -> DataFrame:
    """Add the typed event columns to a domain's records. Unparseable values become null."""
    dates = {
        name: parse_iso_date(F.col(name))
        for name, data_type in domain.payload.items()
        if data_type == "date"
    }
    typed = extract_fields(bronze, domain).withColumns(
        {"event_time": parse_iso_time(F.col("event_time")), **dates}
    )
    return typed.withColumn("event_date", utc_day("event_time")).selectExpr(
        *domain.event_columns, *bronze.columns
    )
