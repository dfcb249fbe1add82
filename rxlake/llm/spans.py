"""SQL expression builders for finding, formatting and redacting text spans with built-in Spark functions only.

A span is a struct of start, rank, end and kind. Offsets are zero-based code point positions and the end is
exclusive. The rank is the pattern's index in its list, so spans sort by start and then by pattern order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from rxlake.llm.expressions import let, sql_literal, prefix_scan, struct

CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class Pattern:
    """A Java regex that never matches the empty string, with a SQL ``check`` that validates each matched ``value``.

    Matches are leftmost and non-overlapping; a match that fails the check is dropped without retrying.
    ``hint`` is a cheaper pre-filter regex that must match every text containing a match.
    """

    kind: str
    regex: str
    check: str = "true"
    hint: str = ""

    def may_match(self, text: str) -> str:
        """Return a SQL predicate that pre-filters text using ``hint``."""
        return f"{text} RLIKE {sql_literal(self.hint)}" if self.hint else "true"


def find_matches(text: str, pattern: Pattern, rank: int) -> str:
    """Return SQL for a pattern's spans in non-null text, each with its ``value`` and ``before``/``after`` context.

    Spark has no function that returns all match offsets, so they are derived from the cumulative
    lengths of the matches and the gaps between them.
    """
    regex = sql_literal(pattern.regex)
    span = {
        "start": "ends[n + 1] - length(value)",
        "rank": rank,
        "end": "ends[n + 1]",
        "kind": sql_literal(pattern.kind),
        "value": "value",
        "before": f"right(gaps[n], {CONTEXT_CHARACTERS})",
        "after": f"left(gaps[n + 1], {CONTEXT_CHARACTERS})",
    }
    segment_lengths = "transform(found, (value, n) -> length(gaps[n]) + length(value))"
    valid_spans = let(
        {
            "gaps": f"split({text}, {regex})",
            "ends": prefix_scan(segment_lengths, "state + item"),
        },
        f"filter(transform(found, (value, n) -> IF({pattern.check}, {struct(span)}, NULL)), s -> s IS NOT NULL)",
    )
    return let(
        {"found": f"regexp_extract_all({text}, {regex}, 0)"},
        f"IF(size(found) = 0, array(), {valid_spans})",
    )


def find_all_matches(text: str, patterns: Sequence[Pattern]) -> str:
    """Return SQL for the matches of all patterns, in no particular order. Each distinct hint is evaluated once."""
    matches_by_hint = {}
    for rank, pattern in enumerate(patterns):
        matches_by_hint.setdefault(pattern.may_match(text), []).append(
            find_matches(text, pattern, rank)
        )
    groups = (
        f"IF({prefilter}, concat({', '.join(matches)}), array())"
        for prefilter, matches in matches_by_hint.items()
    )
    return f"concat({', '.join(groups)})"


def sort_spans(spans: str) -> str:
    """Return SQL that drops extra span fields and sorts by start, then rank."""
    return (
        f"sort_array(transform({spans}, s -> struct(s.start, s.rank, s.end, s.kind)))"
    )


def format_spans(spans: str) -> str:
    """Return SQL that formats spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def running_max_end(spans: str) -> str:
    """Return SQL for the running maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(f"transform({spans}, s -> s.end)", "greatest(state, item)")


def redact_spans(text: str, spans: str) -> str:
    """Return SQL that replaces sorted spans with placeholders for their kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. The text is sliced as UTF-32 for constant-time
    indexing. Each slice is prefixed with a byte order mark (BOM), which decoding strips, so that any
    BOM in the original text is preserved.
    """

    def slice_text(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    segment = f"IF(s.start < covered[n], '', concat({slice_text('covered[n]', 's.start')}, '[', upper(s.kind), ']'))"
    suffix = slice_text("element_at(covered, -1)", "length(original)")
    redacted = let(
        {"wide": "encode(original, 'UTF-32')", "covered": running_max_end("cuts")},
        f"concat(array_join(transform(cuts, (s, n) -> {segment}), ''), {suffix})",
    )
    bindings = {
        "given": struct({"text": text, "spans": spans}),
        "original": "given.text",
        "cuts": "given.spans",
    }
    return f"IF(size({spans}) > 0, {let(bindings, redacted)}, {text})"
