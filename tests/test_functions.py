"""Test the column helpers against equivalent results computed in Python."""

import uuid
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxlake.functions import times
from rxlake.functions.numbers import rounded_ratio
from rxlake.functions.text import ascii_lower, trim_to_null, uuid5
from tests.support import rows


def evaluate(spark, values, expression):
    return [
        value
        for (value,) in rows(
            spark.createDataFrame(pa.table({"x": values})).select(expression)
        )
    ]


def test_uuid5_matches_standard_library(spark):
    names = ["", "local:received:p1:b1", "लॉट ✓", *map(str, range(40))]
    assert evaluate(spark, names, uuid5(F.col("x"))) == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, n)) for n in names
    ]


def test_text_normalisation_only_lowercases_ascii_and_trims_spaces(spark):
    normalised = evaluate(
        spark, [" AbÉ ", "\tX", "  ", None], ascii_lower(trim_to_null("x"))
    )
    assert normalised == ["abÉ", "\tx", None, None]


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    cases = [
        (1, 8),
        (-1, 8),
        (1, 3),
        (-2, 3),
        (0, 5),
        (10**15 - 1, 2 * 10**17),
        (10**15, 2 * 10**17),
    ]
    df = spark.createDataFrame(
        [*cases, (1, 0), (None, 2), (1, None)], "top bigint, bottom bigint"
    )
    expected = [
        (Decimal(numerator) / denominator).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for numerator, denominator in cases
    ]
    assert [r for (r,) in rows(df.select(rounded_ratio("top", "bottom", 20, 2)))] == [
        *expected,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_parse_iso_time_accepts_only_complete_valid_timestamps(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    noon = datetime(2026, 1, 2, 12, tzinfo=UTC)
    cases = {
        "2026-01-02T12:00:00": noon,
        "2026-01-02T12:00:00Z": noon,
        "2026-01-02T17:30:00+05:30": noon,
        "2026-01-02T12:00:00.25+00:00": noon.replace(microsecond=250_000),
        **dict.fromkeys(
            [
                "2026-02-30T12:00:00Z",
                "2026-01-02T25:00:00Z",
                "2026",
                "now",
                "",
                "2026-01-02T12:00:00\n",
            ]
        ),
    }
    assert evaluate(spark, list(cases), times.parse_iso_time(F.col("x"))) == list(
        cases.values()
    )


def test_parse_iso_date_accepts_only_complete_valid_dates(spark):
    date_strings = [
        "2024-02-29",
        "2026-02-29",
        "2026-1-2",
        "2026-01",
        "2026-01-02T00:00:00",
        "03/2027",
    ]
    assert evaluate(spark, date_strings, times.parse_iso_date(F.col("x"))) == [
        date(2024, 2, 29),
        *[None] * 5,
    ]


def test_calendar_helpers_ignore_the_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    iso_strings = [
        "1969-12-31T23:59:59.999999",
        "2025-11-02T04:00:00",
        "2026-03-01T00:00:00.000100",
        "2026-03-08T02:30:00",
    ]
    timestamps = [
        datetime.fromisoformat(text).replace(tzinfo=UTC) for text in iso_strings
    ]
    assert evaluate(spark, timestamps, times.utc_day("x")) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, timestamps, times.utc_month("x")) == [
        ts.date().replace(day=1) for ts in timestamps
    ]
    assert evaluate(spark, timestamps, times.utc_hour_of_day("x")) == [
        ts.hour for ts in timestamps
    ]
    assert evaluate(spark, timestamps, times.format_utc_iso("x")) == [
        ts.isoformat() for ts in timestamps
    ]
    assert [ts.hour for ts in evaluate(spark, timestamps, times.hour_floor("x"))] == [
        23,
        4,
        0,
        2,
    ]
    assert [ts.hour for ts in evaluate(spark, timestamps, times.hour_ceiling("x"))] == [
        0,
        4,
        1,
        3,
    ]
