"""Referential integrity validator for silver events."""

from pyspark.sql import DataFrame

from rxlake.events.domains import PO_CREATED, SALE_CANCELLED, SALE_CREATED
from rxlake.events.rules import ValidationRule, violation_codes
from rxlake.inputs import InputTables
from rxlake.operators.joins import get_distinct_keys, lookup
from rxlake.storage.scratch import materialize


def unknown_references(events: DataFrame, inputs: InputTables) -> DataFrame:
    """Add ``violations`` for foreign keys with no matching current master row, invoice, created order or original sale.

    Only columns present in ``events`` are checked, and null keys pass. Orders and sales are
    looked up across all input events, so rejections never cascade.

    The referenced tables grow with event volume, so a direct join would shuffle every event, including its raw
    text, once per foreign key. Instead, only the keys are anti-joined, and the orphan IDs are joined back to the events.
    """
    orders, sales = (
        events.filter(f"event_type = '{event_type}'")
        for event_type in (PO_CREATED, SALE_CREATED)
    )
    references = (
        ("unknown_product", "product_id", inputs.products, "product_id", ()),
        ("unknown_warehouse", "warehouse_id", inputs.warehouses, "warehouse_id", ()),
        ("unknown_supplier", "supplier_id", inputs.suppliers, "supplier_id", ()),
        ("unknown_sale", "sale_id", inputs["invoices"], "sale_id", ()),
        ("unknown_order", "po_id", orders, "po_id", ()),
        ("unknown_original", "original_event_id", sales, "event_id", (SALE_CANCELLED,)),
    )
    flagged, rules = events, []
    for code, fk_col, ref_table, ref_col, event_types in references:
        if fk_col in events.columns:
            orphans = _find_orphan_ids(events, fk_col, ref_table, ref_col).selectExpr(
                fk_col, f"true AS _unknown_{fk_col}"
            )
            flagged = lookup(flagged, orphans, [fk_col])
            rules.append(ValidationRule(code, f"_unknown_{fk_col}", event_types))
    return flagged.select(*events.columns, violation_codes(rules).alias("violations"))


def _find_orphan_ids(
    events: DataFrame, fk_col: str, ref_table: DataFrame, ref_col: str
) -> DataFrame:
    """Return the distinct foreign keys with no match in ``ref_table``, broadcast if their measured size allows."""
    referenced_ids = events.select(fk_col).dropna().distinct()
    known_ids = ref_table.selectExpr(f"{ref_col} AS {fk_col}").distinct()
    return get_distinct_keys(
        materialize(referenced_ids.join(known_ids, fk_col, "left_anti")), [fk_col]
    )
