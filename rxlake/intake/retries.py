"""Detect retried requests by idempotency key (``retry_key``), regardless of lot.

A request is executed unless another with the same key was executed within the preceding retry window.
Retries do not extend the window, so each key has at most one execution per day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.intake.stock_rules import RETRY_WINDOW_MICROS
from rxlake.operators.frames import summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.operators.scan import StepFunction, scan_groups
from rxlake.operators.skew import SLICE_COLUMN, split_hot_groups
from rxlake.storage.scratch import Spool, materialize

_KEY = ["retry_key"]
_ORDER = ["_micros", "request_id"]


def detect_retries(requests: DataFrame) -> DataFrame:
    """Add ``replayed`` and ``executed_request_id`` (the original request's id for a retry, otherwise its own)."""
    unkeyed = requests.filter("retry_key IS NULL").selectExpr(
        "*", "request_id AS executed_request_id"
    )
    keyed = requests.filter("retry_key IS NOT NULL").withColumn(
        "_micros", F.unix_micros("received_at")
    )
    skew_split = split_hot_groups(keyed, _KEY)
    results = [unkeyed, _resolve_retries(skew_split.ordinary)]
    if skew_split.hot is not None:
        slices = skew_split.hot_slices(_ORDER)
        results.append(
            _match_to_executions(
                slices.drop(SLICE_COLUMN), _find_hot_key_executions(slices)
            )
        )
    return (
        union_all(results)
        .drop("_micros")
        .selectExpr("*", "executed_request_id <> request_id AS replayed")
    )


def with_run_start(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sessionize requests on gaps longer than the retry window, adding each run's first (_micros, request_id) as ``_run``."""
    window_spec = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(_ORDER)})"
    continues_run = f"_micros - lag(_micros) {window_spec} <= {RETRY_WINDOW_MICROS}"
    marked = requests.withColumn(
        "_run", F.expr(f"IF({continues_run}, NULL, struct({', '.join(_ORDER)}))")
    )
    return marked.withColumn("_run", F.expr(f"last(_run, true) {window_spec}"))


def _make_retry_step() -> StepFunction:
    window_end, executed_id = None, None

    def resolve_request(micros: int, request_id: int) -> tuple[int]:
        nonlocal window_end, executed_id
        if window_end is None or micros > window_end:
            window_end, executed_id = micros + RETRY_WINDOW_MICROS, request_id
        return (executed_id,)

    return resolve_request


def _resolve_retries(requests: DataFrame) -> DataFrame:
    """Map requests in a run's first retry window to its first request, and scan only the rest sequentially."""
    runs = with_run_start(requests, _KEY)
    in_first_window = f"_micros - _run._micros <= {RETRY_WINDOW_MICROS}"
    first_window = runs.filter(in_first_window).withColumn(
        "executed_request_id", F.col("_run.request_id")
    )
    scanned = scan_groups(
        runs.filter(f"NOT {in_first_window}"),
        _KEY,
        _ORDER,
        _make_retry_step,
        _ORDER,
        "executed_request_id long",
    )
    return first_window.unionByName(scanned).drop("_run")


def _find_hot_key_executions(slices: DataFrame) -> DataFrame:
    """Find the executed requests for hot keys by skipping to the slice where each retry window expires.

    Each pass reads one slice per key and writes only the executions it finds (at least one). The number of
    passes is therefore bounded by both the slice count and the day count, and retry-only slices are never read.
    """
    requests = slices.select(*_KEY, *_ORDER, SLICE_COLUMN)
    slice_ends = materialize(
        summarize(requests, [*_KEY, SLICE_COLUMN], last_micros="max(_micros)")
    )
    pending_slices = slice_ends.selectExpr("*", "bigint(NULL) AS covered_until")
    executions = Spool(requests.drop(SLICE_COLUMN))
    while True:
        frontier = summarize(
            pending_slices,
            [*_KEY, "covered_until"],
            **{SLICE_COLUMN: f"min({SLICE_COLUMN})"},
        )
        slice_ids = [
            row[SLICE_COLUMN]
            for row in frontier.select(SLICE_COLUMN).distinct().collect()
        ]
        if not slice_ids:
            return executions.read()
        candidates = lookup(
            requests.filter(F.col(SLICE_COLUMN).isin(slice_ids)),
            frontier,
            [*_KEY, SLICE_COLUMN],
            "inner",
        )
        resolved = _resolve_retries(
            candidates.filter("covered_until IS NULL OR _micros > covered_until")
        )
        new_executions = executions.add(
            resolved.filter("executed_request_id = request_id")
        )
        window_ends = summarize(
            new_executions, _KEY, covered_until=f"max(_micros) + {RETRY_WINDOW_MICROS}"
        )
        pending_slices = slice_ends.join(window_ends, _KEY).filter(
            "last_micros > covered_until"
        )


def _match_to_executions(requests: DataFrame, executions: DataFrame) -> DataFrame:
    """Range join requests to executions using retry-window-sized time buckets. Each window overlaps two buckets."""
    time_bucket = (
        f"(_micros - pmod(_micros, {RETRY_WINDOW_MICROS})) div {RETRY_WINDOW_MICROS}"
    )
    retry_windows = executions.selectExpr(
        *_KEY,
        f"explode(array({time_bucket}, {time_bucket} + 1)) AS _period",
        "_micros AS _opened",
        "request_id AS executed_request_id",
    )
    in_window = f"_micros - _opened BETWEEN 0 AND {RETRY_WINDOW_MICROS}"
    matched = lookup(
        requests.selectExpr("*", f"{time_bucket} AS _period"),
        retry_windows,
        [*_KEY, "_period"],
        condition=in_window,
    )
    return matched.drop("_period", "_opened")
