"""Tests for strict PII patterns against Python's re and model predictions on unseen text. All PII is synthetic."""

import random
import re

import pytest

from rxlake.llm import pii, queries
from rxlake.llm.boosting import BoostedTrees
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.support import rows

STRICT_ONLY_MODEL = pii.PiiModel(BoostedTrees(()), {})
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (regex, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(regex, text or "")
        if is_valid(match.group())
    )


def collect_spans(df):
    return [[tuple(span.values()) for span in spans] for (spans,) in rows(df, "spans")]


def make_annotated_sentences(seed, count):
    """Yield annotated sentences where PII and non-PII numbers share a format and differ only by the preceding word."""
    rng = random.Random(seed)
    cases = [
        ("call", "999-999-9999", "phone"),
        ("order", "999-999-9999", None),
        ("ssn", "999-99-9999", "national_id"),
    ]
    cases += [
        ("born", "1999-09-19", "birth_date"),
        ("released", "1999-09-19", None),
        ("part", "999-99-9999", None),
    ]
    for context_word, template, kind in rng.choices(cases, k=count):
        prefix = f"😀 {context_word} "
        value = re.sub("9", lambda _: str(rng.randrange(10)), template)
        yield f"{prefix}{value} today", (
            [(kind, len(prefix), len(prefix + value))] if kind else []
        )


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(
        spark.createDataFrame(
            [*make_annotated_sentences(0, 400), (None, None), ("", [None])],
            EXAMPLE_SCHEMA,
        )
    )


def test_strict_spans_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ ()_é😀\n",
        "a",
        "b.c",
        "a@b.cd",
        "0",
        "18",
        "256",
        "1.2.3",
        "10.0.0.1",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555 0100"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=25)) for _ in range(800)),
    ]
    expected = list(map(plain_spans, texts))
    assert {kind for spans in expected for *_, kind in spans} == set(REFERENCE_RULES)
    assert (
        collect_spans(pii.with_pii_spans(documents(spark, texts), STRICT_ONLY_MODEL))
        == expected
    )


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "x" * 500_000 + " @",
        "1 " * 200_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        "a@b.cd " * 20_000,
    ]
    result = pii.with_pii_spans(documents(spark, texts), model)
    assert rows(
        queries.build_span_report(result, pii.STRICT_PATTERNS), "n_email", "n_card"
    ) == [(0, 0)] * 3 + [(1, 0), (20_000, 0)]


def test_model_detects_pii_from_context_in_unseen_sentences(spark, model):
    texts, annotations = zip(*make_annotated_sentences(2, 200))
    detected_spans = collect_spans(pii.with_pii_spans(documents(spark, texts), model))
    predictions = [
        [(kind, start, end) for start, _, end, kind in spans]
        for spans in detected_spans
    ]
    assert (
        sum(spans == expected for spans, expected in zip(predictions, annotations))
        >= 196
    )
    assert set(model.thresholds) == {"phone", "national_id", "birth_date"}


@pytest.mark.parametrize(("miss_cost", "cut"), [(1.0, 3.5), (3.0, 0.5)])
def test_higher_false_negative_cost_lowers_threshold(spark, miss_cost, cut):
    scored_rows = [
        ("phone", label, float(score)) for score, label in enumerate([0, 1, 0, 0, 1, 1])
    ]
    scored_rows += [("card", 1, 1.0), ("card", 1, 2.0)]
    holdout_df = spark.createDataFrame(
        scored_rows, "kind string, label int, score double"
    )
    assert pii.calibrate_thresholds(holdout_df, miss_cost) == {"phone": cut}


def test_redaction_preserves_non_pii_and_avoids_python_udfs_and_shuffles(
    spark, model, capsys
):
    pii_text = "\ufeff😀 jo@example.com\ufeff, call 555-010-0199; order 555-010-0199"
    texts = [pii_text, "+1.2.3.4 555 010", "clean", "", None]
    docs = with_colliding_columns(documents(spark, texts, ids=[1, 1, None, 2, 3]))
    redacted = pii.redact_pii(docs, model)
    expected = [
        "\ufeff😀 [EMAIL]\ufeff, call [PHONE]; order 555-010-0199",
        "[PHONE]",
        "clean",
        "",
        None,
    ]
    assert [text for (text,) in rows(redacted, "text")] == expected
    assert_colliding_columns_preserved(redacted)
    redacted.explain()
    assert not re.search("Python|Pandas|InArrow|Exchange", capsys.readouterr().out)


def test_training_and_detection_handle_empty_input(spark):
    assert (
        pii.fit_pii_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
        == STRICT_ONLY_MODEL
    )
    assert rows(pii.with_pii_spans(documents(spark, []), STRICT_ONLY_MODEL)) == []
