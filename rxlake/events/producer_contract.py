"""Data contract checks for event producers.

The contract is stricter than silver validation: empty strings and zero count as missing, and the schema
version and currency are checked. Violations do not quarantine an event; they identify the producer to fix.
"""

from pyspark.sql import DataFrame

from rxlake.events import domains as d
from rxlake.events.parsing import extract_fields
from rxlake.events.rules import ValidationRule, violation_codes
from rxlake.functions.text import sql_list

# Required (non-blank) envelope fields for all events, and required payload columns by event type.
REQUIRED_ENVELOPE = (
    "event_id",
    "event_type",
    "event_time",
    "producer",
    "schema_version",
)
REQUIRED_PAYLOAD = {
    d.STOCK_RECEIVED: (*d.LOT_KEY, "expiry_date"),
    d.STOCK_SOLD: (*d.LOT_KEY, "expiry_date", "sale_id"),
    d.STOCK_ADJUSTED: (*d.LOT_KEY, "adjustment_reason"),
    d.STOCK_EXPIRED: (*d.LOT_KEY, "expiry_date"),
    d.PO_CREATED: (
        "po_id",
        "product_id",
        "ordered_quantity",
        "supplier_id",
        "trigger_reason",
    ),
    d.PO_APPROVED: ("po_id", "approved_by"),
    d.PO_RECEIVED: ("po_id", "product_id", "received_quantity", "warehouse_id"),
    d.PO_CANCELLED: ("po_id", "reason"),
    d.SALE_CREATED: (
        "sale_id",
        *d.PRODUCT_WAREHOUSE_KEY,
        "quantity",
        "unit_price",
        "currency",
        "customer_type",
    ),
    d.SALE_CANCELLED: (
        "sale_id",
        *d.PRODUCT_WAREHOUSE_KEY,
        "quantity",
        "original_event_id",
    ),
}


def _not_in_sql(column: str, allowed: tuple[str, ...]) -> str:
    return f"{column} <> '' AND {column} NOT IN {sql_list(allowed)}"


# Validation rules for values that are present but invalid, keyed by domain.
VALUE_RULES = {
    d.INVENTORY.name: (
        ValidationRule(
            "missing_payload_quantity_delta",
            "quantity_delta IS NULL",
            d.INVENTORY.event_types,
        ),
        ValidationRule(
            "invalid_quantity_sign", "quantity_delta <= 0", (d.STOCK_RECEIVED,)
        ),
        ValidationRule(
            "invalid_quantity_sign",
            "quantity_delta >= 0",
            (d.STOCK_SOLD, d.STOCK_EXPIRED),
        ),
        ValidationRule(
            "invalid_quantity_zero", "quantity_delta = 0", (d.STOCK_ADJUSTED,)
        ),
    ),
    d.PROCUREMENT.name: (
        ValidationRule(
            "ordered_quantity_must_be_positive",
            "ordered_quantity <= 0",
            (d.PO_CREATED,),
        ),
        ValidationRule(
            "invalid_trigger_reason",
            _not_in_sql("trigger_reason", d.TRIGGER_REASONS),
            (d.PO_CREATED,),
        ),
        ValidationRule(
            "received_quantity_must_be_positive",
            "received_quantity <= 0",
            (d.PO_RECEIVED,),
        ),
    ),
    d.SALES.name: (
        ValidationRule(
            "quantity_must_be_positive", "quantity <= 0", d.SALES.event_types
        ),
        ValidationRule(
            "unit_price_must_be_positive", "unit_price <= 0", (d.SALE_CREATED,)
        ),
        ValidationRule(
            "invalid_customer_type",
            _not_in_sql("customer_type", d.CUSTOMER_TYPES),
            (d.SALE_CREATED,),
        ),
        ValidationRule(
            "invalid_currency", _not_in_sql("currency", d.CURRENCIES), (d.SALE_CREATED,)
        ),
    ),
}


def build_contract_rules(domain: d.Domain) -> list[ValidationRule]:
    """Build a domain's contract rules, in the order violations are reported."""

    def is_blank_sql(column: str) -> str:
        empty_literal = (
            "0" if domain.event_columns[column].startswith(("int", "decimal")) else "''"
        )
        return f"{column} IS NULL OR {column} = {empty_literal}"

    return [
        *(
            ValidationRule(f"missing_{column}", is_blank_sql(column))
            for column in REQUIRED_ENVELOPE
        ),
        ValidationRule(
            "unsupported_schema_version", f"schema_version <> {d.SCHEMA_VERSION}"
        ),
        ValidationRule(
            "unsupported_event_type",
            f"event_type IS NULL OR event_type NOT IN {sql_list(domain.event_types)}",
        ),
        *(
            ValidationRule(
                f"missing_payload_{domain.json_name(column)}",
                is_blank_sql(column),
                (event_type,),
            )
            for event_type in domain.event_types
            for column in REQUIRED_PAYLOAD[event_type]
        ),
        *VALUE_RULES[domain.name],
    ]


def find_contract_violations(bronze: DataFrame, domain: d.Domain) -> DataFrame:
    """Return the Kafka position and violations of each record that fails the contract. Requires no shuffle."""
    validated = extract_fields(bronze, domain).withColumn(
        "violations", violation_codes(build_contract_rules(domain))
    )
    # The optimizer would inline every rule into a plain filter, generating a method too large for the JVM to compile.
    nonempty_violations = (
        "explode(IF(violations = '', NULL, array(violations))) AS violations"
    )
    return validated.selectExpr(
        "source_partition",
        "source_offset",
        "event_id",
        "event_type",
        nonempty_violations,
    )
