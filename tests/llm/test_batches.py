"""Tests for batch slicing, prefetching and shared SQL expressions."""

import itertools
import time

import pyarrow as pa
import pytest

from rxlake.llm import batches
from rxlake.llm.expressions import sql_literal, prefix_scan
from tests.support import rows


def test_slicing_preserves_row_boundaries_and_order():
    texts = [
        pa.array(["ab", None, "cd", "x" * 50, "e"]),
        pa.array([], pa.string()),
        pa.array(["f"]),
    ]
    assert [batch.to_pylist() for batch in batches.slice_text_batches(texts, 4)] == [
        ["ab", "", "cd"],
        ["x" * 50],
        ["e"],
        ["f"],
    ]


def test_prefetch_is_bounded_and_only_runs_when_consumer_stalls():
    source = itertools.count()
    assert list(itertools.islice(batches.prefetch_batches(source), 5)) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert next(source) == 5

    fetched = []
    batch_iter = batches.prefetch_batches(
        (fetched.append(n) or n for n in range(10)), patience=0.001
    )
    assert next(batch_iter) == 0
    time.sleep(0.5)
    assert len(fetched) == 1 + batches.MAX_PREFETCH_BATCHES
    assert list(batch_iter) == list(range(1, 10))


def test_prefetch_propagates_source_errors():
    batch_iter = batches.prefetch_batches((1 // n for n in (1, 0)), patience=0.001)
    next(batch_iter)
    time.sleep(0.2)
    with pytest.raises(ZeroDivisionError):
        next(batch_iter)


def test_prefix_scan_computes_running_sums_across_block_boundaries(spark):
    running_sums = prefix_scan("slice(sequence(1, 40), 1, int(id))", "state + item")
    expected = [(list(itertools.accumulate(range(count + 1))),) for count in range(40)]
    assert rows(spark.range(40), running_sums) == expected


def test_sql_literal_escapes_special_characters(spark):
    text = 'it\'s \\d "x" %_\n'
    assert rows(spark.range(1), sql_literal(text)) == [(text,)]
