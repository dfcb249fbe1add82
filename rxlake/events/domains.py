"""Payload schemas and silver validation rules for the three event domains.

For stricter validation, pass ``dataclasses.replace(SALES, rules=SALES.rules + extra)`` to the jobs.
Rules that depend on other tables belong in a validator; see ``layers.build_silver``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from rxlake.events.rules import ValidationRule
from rxlake.functions.text import sql_list

# Event types and field values used by producers.
STOCK_RECEIVED = "STOCK_RECEIVED"
STOCK_SOLD = "STOCK_SOLD"
STOCK_ADJUSTED = "STOCK_ADJUSTED"
STOCK_EXPIRED = "STOCK_EXPIRED"
PO_CREATED = "PO_CREATED"
PO_APPROVED = "PO_APPROVED"
PO_RECEIVED = "PO_RECEIVED"
PO_CANCELLED = "PO_CANCELLED"
SALE_CREATED = "SALE_CREATED"
SALE_CANCELLED = "SALE_CANCELLED"
TRIGGER_REASONS = ("AUTO_REORDER", "MANUAL")
CUSTOMER_TYPES = ("RETAIL", "HOSPITAL", "DISTRIBUTOR")
CURRENCIES = ("INR", "USD", "EUR", "GBP")
SCHEMA_VERSION = 1

PRODUCT_WAREHOUSE_KEY = ("product_id", "warehouse_id")
LOT_KEY = (*PRODUCT_WAREHOUSE_KEY, "batch_number")


@dataclass(frozen=True, eq=False)
class Domain:
    """The event schema and validation rules for one topic.

    ``payload`` maps column names to data types; ``json_names`` maps column names to JSON payload
    field names where the two differ.
    """

    name: str
    event_types: tuple[str, ...]
    payload: Mapping[str, str]
    rules: tuple[ValidationRule, ...]
    json_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def topic(self) -> str:
        """The broker topic for this domain's events."""
        return f"{self.name}_events"

    @property
    def event_columns(self) -> dict[str, str]:
        """The names and types of a parsed event's columns, envelope first."""
        return {
            "event_id": "string",
            "event_type": "string",
            "event_time": "timestamp",
            "event_date": "date",
            "producer": "string",
            "schema_version": "int",
            **self.payload,
        }

    @property
    def event_schema(self) -> str:
        """The event schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.event_columns.items()
        )

    @property
    def silver_rules(self) -> tuple[ValidationRule, ...]:
        """The envelope validation rules, followed by the domain-specific rules."""
        return (
            ValidationRule("missing_event_id", "event_id IS NULL"),
            ValidationRule("missing_event_type", "event_type IS NULL"),
            ValidationRule("invalid_event_time", "event_time IS NULL"),
            ValidationRule("missing_producer", "producer IS NULL"),
            ValidationRule(
                "unsupported_event_type",
                f"event_type NOT IN {sql_list(self.event_types)}",
            ),
            *self.rules,
        )

    def changed_fields(self, old: str, new: str) -> str:
        """Build SQL for the sorted, comma-separated JSON names of the fields that differ between two event structs."""
        field_names = sorted(
            (self.json_name(column), column)
            for column in self.event_columns
            if column != "event_date"
        )
        comparisons = (
            f"IF({old}.{column} <=> {new}.{column}, NULL, '{name}')"
            for name, column in field_names
        )
        return f"concat_ws(',', {', '.join(comparisons)})"

    def json_name(self, column: str) -> str:
        """Return the JSON payload field name for a column."""
        return self.json_names.get(column, column)


# Payload fields and quarantine reason codes for each topic. Reason codes are reported in the order listed.
INVENTORY = Domain(
    name="inventory",
    event_types=(STOCK_RECEIVED, STOCK_SOLD, STOCK_ADJUSTED, STOCK_EXPIRED),
    payload={
        "product_id": "string",
        "warehouse_id": "string",
        "batch_number": "string",
        "expiry_date": "date",
        "quantity_delta": "int",
        "supplier_id": "string",
        "sale_id": "string",
        "adjustment_reason": "string",
    },
    json_names={"adjustment_reason": "reason"},
    rules=(
        ValidationRule("missing_product_id", "product_id IS NULL"),
        ValidationRule("missing_warehouse_id", "warehouse_id IS NULL"),
        ValidationRule("missing_batch_number", "batch_number IS NULL"),
        ValidationRule("missing_quantity_delta", "quantity_delta IS NULL"),
        ValidationRule(
            "missing_expiry_date",
            "expiry_date IS NULL",
            (STOCK_RECEIVED, STOCK_SOLD, STOCK_EXPIRED),
        ),
        ValidationRule(
            "received_quantity_must_be_positive",
            "quantity_delta <= 0",
            (STOCK_RECEIVED,),
        ),
        ValidationRule(
            "decrement_event_must_be_negative",
            "quantity_delta >= 0",
            (STOCK_SOLD, STOCK_EXPIRED),
        ),
        ValidationRule(
            "adjustment_quantity_must_be_non_zero",
            "quantity_delta = 0",
            (STOCK_ADJUSTED,),
        ),
        ValidationRule(
            "missing_adjustment_reason", "adjustment_reason IS NULL", (STOCK_ADJUSTED,)
        ),
        ValidationRule("missing_sale_id", "sale_id IS NULL", (STOCK_SOLD,)),
    ),
)

PROCUREMENT = Domain(
    name="procurement",
    event_types=(PO_CREATED, PO_APPROVED, PO_RECEIVED, PO_CANCELLED),
    payload={
        "po_id": "string",
        "product_id": "string",
        "ordered_quantity": "int",
        "supplier_id": "string",
        "trigger_reason": "string",
        "approved_by": "string",
        "received_quantity": "int",
        "warehouse_id": "string",
        "reason": "string",
    },
    rules=(
        ValidationRule("po_created_missing_po_id", "po_id IS NULL", (PO_CREATED,)),
        ValidationRule(
            "po_created_missing_product_id", "product_id IS NULL", (PO_CREATED,)
        ),
        ValidationRule(
            "po_created_invalid_ordered_quantity",
            "coalesce(ordered_quantity, 0) < 1",
            (PO_CREATED,),
        ),
        ValidationRule(
            "po_created_missing_supplier_id", "supplier_id IS NULL", (PO_CREATED,)
        ),
        ValidationRule(
            "po_created_invalid_trigger_reason",
            f"trigger_reason NOT IN {sql_list(TRIGGER_REASONS)}",
            (PO_CREATED,),
        ),
        ValidationRule("po_approved_missing_po_id", "po_id IS NULL", (PO_APPROVED,)),
        ValidationRule(
            "po_approved_missing_approved_by", "approved_by IS NULL", (PO_APPROVED,)
        ),
        ValidationRule("po_received_missing_po_id", "po_id IS NULL", (PO_RECEIVED,)),
        ValidationRule(
            "po_received_missing_product_id", "product_id IS NULL", (PO_RECEIVED,)
        ),
        ValidationRule(
            "po_received_invalid_received_quantity",
            "coalesce(received_quantity, 0) < 1",
            (PO_RECEIVED,),
        ),
        ValidationRule(
            "po_received_missing_warehouse_id", "warehouse_id IS NULL", (PO_RECEIVED,)
        ),
        ValidationRule("po_cancelled_missing_po_id", "po_id IS NULL", (PO_CANCELLED,)),
        ValidationRule(
            "po_cancelled_missing_reason", "reason IS NULL", (PO_CANCELLED,)
        ),
    ),
)

SALES = Domain(
    name="sales",
    event_types=(SALE_CREATED, SALE_CANCELLED),
    payload={
        "sale_id": "string",
        "product_id": "string",
        "warehouse_id": "string",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "currency": "string",
        "customer_type": "string",
        "original_event_id": "string",
    },
    rules=(
        ValidationRule("missing_sale_id", "sale_id IS NULL"),
        ValidationRule("missing_product_id", "product_id IS NULL"),
        ValidationRule("missing_warehouse_id", "warehouse_id IS NULL"),
        ValidationRule("quantity_must_be_positive", "coalesce(quantity, 0) < 1"),
        ValidationRule(
            "sale_created_missing_unit_price", "unit_price IS NULL", (SALE_CREATED,)
        ),
        ValidationRule(
            "sale_created_unit_price_must_be_positive",
            "unit_price <= 0",
            (SALE_CREATED,),
        ),
        ValidationRule(
            "sale_created_missing_currency", "currency IS NULL", (SALE_CREATED,)
        ),
        ValidationRule(
            "sale_created_invalid_customer_type",
            f"customer_type NOT IN {sql_list(CUSTOMER_TYPES)}",
            (SALE_CREATED,),
        ),
        ValidationRule(
            "sale_cancelled_missing_original_event_id",
            "original_event_id IS NULL",
            (SALE_CANCELLED,),
        ),
    ),
)

DOMAINS = (INVENTORY, PROCUREMENT, SALES)
DOMAINS_BY_NAME = {domain.name: domain for domain in DOMAINS}
