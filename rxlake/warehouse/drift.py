"""Detect drift between facts and their source events, which arises because loaded facts are immutable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import DOMAINS, INVENTORY, PROCUREMENT, SALES, Domain
from rxlake.events.silver import IS_VALID, latest_first_order, validate
from rxlake.operators.frames import first_per_key, union_all
from rxlake.storage.lake import Lake
from rxlake.warehouse.facts import read_facts

_QUANTITY_COLUMNS = {
    INVENTORY.name: ("quantity_delta",),
    PROCUREMENT.name: ("ordered_quantity", "received_quantity"),
    SALES.name: ("quantity",),
}


def detect_fact_drift(lake: Lake, records: DataFrame) -> DataFrame:
    """Return the stored facts whose latest source record is invalid or differs in any field."""
    return union_all(
        _detect_domain_drift(read_facts(lake, domain), records, domain)
        for domain in DOMAINS
    )


def _detect_domain_drift(
    facts: DataFrame, records: DataFrame, domain: Domain
) -> DataFrame:
    def quantity_expr(struct_name: str) -> str:
        return f"coalesce({', '.join(f'{struct_name}.{name}' for name in _QUANTITY_COLUMNS[domain.name])})"

    event_struct = F.struct(*domain.event_columns)
    latest_records = first_per_key(
        validate(records, domain), ["event_id"], latest_first_order()
    ).withColumn("newest", event_struct)
    joined = facts.select("event_id", event_struct.alias("loaded")).join(
        latest_records, "event_id"
    )
    joined = joined.withColumn(
        "changed_fields", F.expr(domain.changed_fields("loaded", "newest"))
    )
    return joined.filter(f"NOT {IS_VALID} OR changed_fields <> ''").selectExpr(
        f"'{domain.name}' AS domain",
        "event_id",
        f"IF({IS_VALID}, 'changed', 'invalid') AS drift",
        "changed_fields",
        "loaded.event_type",
        "loaded.event_time",
        f"{quantity_expr('loaded')} AS loaded_quantity",
        f"{quantity_expr('newest')} AS newest_quantity",
        "source_partition AS newest_partition",
        "source_offset AS newest_offset",
        "source_kafka_timestamp AS newest_broker_time",
    )
