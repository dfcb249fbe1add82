"""PII detection using strict regex patterns plus a boosted-tree classifier over broader candidate matches.

Strict matches are always accepted. High-recall candidate patterns generate many more spans, which may overlap.
The classifier scores each candidate from its format and surrounding words, and a per-kind threshold,
calibrated on held-out examples, selects the spans to redact. Detection is a single column expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.boosting import BoostedTrees, fit_trees
from rxlake.llm.expressions import count_characters, let, sql_literal, struct
from rxlake.llm.sampling import take_bounded_sample
from rxlake.llm.spans import (
    Pattern,
    find_all_matches,
    sort_spans,
    running_max_end,
    redact_spans,
)
from rxlake.operators.frames import summarize
from rxlake.storage.scratch import materialize

_DIGITS = "regexp_replace(value, '[^0-9]+', '')"
_LUHN_TERM = "(ascii(digit) - 48) * (1 + place % 2)"
_PASSES_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> {_LUHN_TERM}), 0,"
    " (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0"
)

# Possessive quantifiers and anchoring at the start of a character run keep matching linear and avoid stack overflows.
STRICT_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Pattern(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), p -> double(p) <= 255)",
        "[0-9]",
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        f"length({_DIGITS}) <= 19 AND {_PASSES_LUHN}",
        "[0-9]",
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        f"length({_DIGITS}) IN (9, 10, 11, 12, 13, 14, 15)",
        "[0-9]",
    ),
)
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++@[\pL\pN-]++(?:\.[\pL\pN-]++)*+",
        hint="@",
    ),
    Pattern(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint=r"[\[(][Aa][Tt][\])]",
    ),
    Pattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        hint=":",
    ),
    Pattern(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
        hint="[0-9]",
    ),
    Pattern(
        "phone",
        r"(?<![0-9])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,12}(?![0-9]|\.[0-9])",
        hint="[0-9]",
    ),
    Pattern(
        "national_id",
        r"(?<![0-9])[0-9]{3,4}([ -]?)[0-9]{2,4}\1[0-9]{4}(?![0-9])",
        hint="[0-9]",
    ),
    Pattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4})(?: ?[0-9]{4}){1,6}(?: ?[0-9]{1,3})?\b",
        hint="[0-9]",
    ),
    Pattern(
        "birth_date",
        r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])",
        hint="[0-9]",
    ),
    Pattern(
        "address",
        r"(?<![0-9])[0-9]{1,5}(?: \p{Lu}\pL{1,30}+){1,3} (?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Way)\b",
        hint="[0-9]",
    ),
)

# Context keywords that typically precede PII, and those that typically precede non-personal numbers.
PERSONAL_CUES = (
    "account address birth birthday born call card client contact dob email iban id lives mail mobile passport "
    "phone security ssn tel telephone visa write"
)
IMPERSONAL_CUES = (
    "barcode batch build commit device install invoice isbn issue order part population posted published ref "
    "released serial sku ticket time timestamp total tracking updated version"
)


def _has_preceding_cue(cues: str) -> str:
    """Return SQL that checks whether any cue appears in the three words before the candidate."""
    return f"int(lower(c.before) RLIKE {sql_literal(rf'\b({cues.replace(" ", "|")})\b\W*+(\w++\W*+){{0,2}}$')})"


FEATURES = {
    **{
        f"generator_{i}": f"int(c.rank = {len(STRICT_PATTERNS) + i})"
        for i in range(len(CANDIDATE_PATTERNS))
    },
    "size": "length(value)",
    "digits": f"length({_DIGITS})",
    "letters": count_characters("value", r"\pL"),
    "spaces": count_characters("value", " "),
    "dots": count_characters("value", "."),
    "dashes": count_characters("value", r"\-"),
    "colons": count_characters("value", ":"),
    "opens_like_phone": "int(value RLIKE '^[+(0]')",
    "first_group": "length(regexp_extract(value, '[0-9A-Za-z]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '^[0-9]*', 0))",
    "passes_luhn": f"int({_PASSES_LUHN})",
    "joined_before": f"int(c.before RLIKE {sql_literal(r'([\pL\pN_/#=$€£]|[0-9][.,-])\z')})",
    "joined_after": f"int(c.after RLIKE {sql_literal(r'^([\pL\pN_/]|[.,:-][0-9])')})",
    "group_after": "int(c.after RLIKE '^ [0-9]{2,4}( |$)')",
    "personal_cue": _has_preceding_cue(PERSONAL_CUES),
    "impersonal_cue": _has_preceding_cue(IMPERSONAL_CUES),
}
_CANDIDATE_FEATURES_SQL = let({"value": "c.value"}, struct(FEATURES))
_CANDIDATES_SQL = let(
    {"body": "coalesce(text, '')"},
    find_all_matches("body", STRICT_PATTERNS + CANDIDATE_PATTERNS),
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidates, with a log-odds threshold per PII kind (default 0, or probability 0.5)."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def accepts(self) -> str:
        """Return a SQL predicate that is true when candidate ``c`` is classified as PII."""
        threshold_sql = "0D"
        for kind, threshold in self.thresholds.items():
            threshold_sql = (
                f"IF(c.kind = {sql_literal(kind)}, {threshold!r}D, {threshold_sql})"
            )
        return f"{let({'features': _CANDIDATE_FEATURES_SQL}, self.trees.log_odds('features.'))} > {threshold_sql}"


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 20_000, false_negative_cost: float = 3.0
) -> PiiModel:
    """Train a PII model on annotated examples: ``text``, and ``spans`` with kind, start and end.

    A candidate is positive if it exactly matches an annotated span. At most ``max_candidates`` are used.
    Candidates from a quarter of the texts are held out for threshold calibration, where a false negative
    costs ``false_negative_cost`` times as much as a false positive. With no examples, only the strict
    patterns detect PII.
    """
    is_annotated = (
        "exists(marked, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    candidates = examples.selectExpr(
        "xxhash64(text) AS example",
        "spans AS marked",
        f"explode({_CANDIDATES_SQL}) AS c",
    )
    features = candidates.filter(f"c.rank >= {len(STRICT_PATTERNS)}").selectExpr(
        "example",
        "c.kind",
        f"int(({is_annotated}) IS TRUE) AS label",
        f"inline(array({_CANDIDATE_FEATURES_SQL}))",
    )
    sample = materialize(take_bounded_sample(materialize(features), max_candidates))
    trees = fit_trees(
        sample.filter("example % 4 <> 0"), list(FEATURES), trees=12, depth=6, min_leaf=3
    )
    held_out = sample.filter("example % 4 = 0").selectExpr(
        "kind", "label", f"{trees.log_odds()} AS score"
    )
    return PiiModel(trees, calibrate_thresholds(held_out, false_negative_cost))


def calibrate_thresholds(
    scored: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Return the minimum-cost score threshold for each kind with both classes in a bounded, held-out sample."""
    label_counts = summarize(
        scored, ["kind", "score"], right="sum(label)", wrong="sum(1 - label)"
    )
    score_window = Window.partitionBy("kind").orderBy("score")
    kind_window = Window.partitionBy("kind")
    thresholds = label_counts.select(
        "kind",
        ((F.col("score") + F.lead("score").over(score_window)) / 2).alias("cut"),
        F.sum(false_negative_cost * F.col("right") - F.col("wrong"))
        .over(score_window)
        .alias("cost"),
        F.least(
            F.sum("right").over(kind_window), F.sum("wrong").over(kind_window)
        ).alias("rarer_label"),
    ).filter("cut IS NOT NULL AND rarer_label > 0")
    return dict(
        sorted(
            summarize(thresholds, ["kind"], cut="min(struct(cost, cut)).cut").collect()
        )
    )


def _detected_spans_sql(model: PiiModel) -> str:
    sort_key = "struct(c.start, -c.end AS reverse_end, c.rank, c.end, c.kind)"
    accepted = f"filter({_CANDIDATES_SQL}, c -> c.rank < {len(STRICT_PATTERNS)} OR {model.accepts()})"
    return let(
        {
            "accepted": f"sort_array(transform({accepted}, c -> {sort_key}))",
            "covered": running_max_end("accepted"),
        },
        sort_spans(
            f"filter(accepted, (c, n) -> c.rank < {len(STRICT_PATTERNS)} OR c.end > covered[n])"
        ),
    )


def with_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans``, the sorted PII spans in the full ``text``. Null or empty text yields an empty array.

    Spans with a rank below ``len(STRICT_PATTERNS)`` are strict matches and are always kept. An accepted
    candidate is dropped if it is contained in another span.
    """
    return docs.withColumn("spans", F.expr(_detected_spans_sql(model)))


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Null text stays null."""
    return docs.withColumn(
        "text",
        F.expr(
            let(
                {"detected": _detected_spans_sql(model)},
                redact_spans("text", "detected"),
            )
        ),
    )
