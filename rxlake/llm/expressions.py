"""Spark SQL expression builders used by the text operators."""

from collections.abc import Mapping

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def words(text_expr: str) -> str:
    """Return SQL that splits text into words. Null produces an empty array."""
    return (
        f"regexp_extract_all(coalesce({text_expr}, ''), {sql_literal(WORD_PATTERN)}, 0)"
    )


def count_characters(text_expr: str, character_class: str) -> str:
    """Return SQL that counts the characters matching a regex character class, given without brackets."""
    return f"length(regexp_replace({text_expr}, {sql_literal(f'[^{character_class}]+')}, ''))"


def share(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two counts, treating 0 / 0 as 0."""
    return f"({numerator}) / greatest({denominator}, 1)"


def struct(fields: Mapping[str, object]) -> str:
    """Return SQL that builds a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def let(bindings: Mapping[str, str], body: str) -> str:
    """Return SQL that evaluates each binding once and exposes it by name to later bindings and ``body``.

    Spark re-evaluates expressions inside a lambda for every element, without common subexpression
    elimination. Bound names also shadow columns, so they cannot conflict with a table's column names.
    """
    for name, value in reversed(list(bindings.items())):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, step_expr: str) -> str:
    """Return SQL for a prefix scan over an integer array: 0, followed by the state after each element.

    ``step_expr`` computes the next state from ``state`` and ``item``. Appending to an array copies it,
    so the scan runs in blocks of sqrt(n) elements to keep the cost at O(n * sqrt(n)) instead of O(n^2).
    """
    next_state = step_expr.replace("state", "element_at(states, -1)")
    scan = f"aggregate(block, array(element_at(done, -1)), (states, item) -> concat(states, array({next_state})))"
    blocks = (
        "transform(sequence(0, size(items), width), at -> slice(items, at + 1, width))"
    )
    return let(
        {"items": array_expr, "width": "int(sqrt(size(items))) + 1"},
        f"aggregate({blocks}, array(0), (done, block) -> concat(done, slice({scan}, 2, width)))",
    )
