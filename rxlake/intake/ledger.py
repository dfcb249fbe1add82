"""Stock ledger that applies requests to lots in arrival order and prevents overselling.

For most lots, no request is rejected once the lot exists, so the stock is a running sum computed with
window functions. When that sum reveals a conflict, each outcome depends on the previous ones. Only
those lots fall back to a sequential scan.

A hot lot (too many requests for one task) is split into slices. The slices are first processed
speculatively in parallel, each from a predicted opening state, and those before the first misprediction
are finalized. This usually converges within SPECULATIVE_PASSES: away from zero the stock is a running
sum, and near zero it quickly becomes independent of the opening state. Any remaining slices are
processed sequentially, so each request is processed at most SPECULATIVE_PASSES + 1 times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.events.domains import LOT_KEY
from rxlake.intake.retries import with_run_start
from rxlake.intake.stock_rules import ADJUSTED, RECEIVED, RETRY_WINDOW_MICROS
from rxlake.operators.frames import observe_counts, summarize, union_all
from rxlake.operators.joins import lookup
from rxlake.operators.scan import StepFunction, scan_groups
from rxlake.operators.skew import SLICE_COLUMN, SkewSplit, split_hot_groups
from rxlake.storage.scratch import Spool, materialize

ACCEPTED, REPLAYED = "accepted", "replayed"
UNKNOWN_LOT, INSUFFICIENT_STOCK = "unknown_lot", "insufficient_stock"
IS_ACCEPTED = f"outcome = '{ACCEPTED}'"

REQUEST_ORDER = ("received_at", "request_id")
OUTCOME_SCHEMA = "outcome string, on_hand_before bigint, on_hand_after bigint"
SPECULATIVE_PASSES = 3

_IS_REJECTED = f"outcome IN ('{UNKNOWN_LOT}', '{INSUFFICIENT_STOCK}')"
_FINAL_STOCK = f"(max(struct(received_at, request_id, on_hand_after)) FILTER (WHERE {IS_ACCEPTED})).on_hand_after"
_LOT_COLUMNS = ", ".join(LOT_KEY)


def apply_requests(requests: DataFrame) -> DataFrame:
    """Add ``outcome``, ``on_hand_before`` and ``on_hand_after`` (null unless accepted) to well-formed stock requests."""
    skew_split = split_hot_groups(requests, LOT_KEY)
    outcomes = _decide(skew_split.ordinary.repartition(*LOT_KEY), LOT_KEY)
    if skew_split.hot is None:
        return outcomes
    return outcomes.unionByName(_resolve_hot_lots(skew_split))


def build_lot_ledger(outcomes: DataFrame) -> DataFrame:
    """Return the final stock and request counts for every lot created by a receipt."""
    lots = summarize(
        outcomes,
        LOT_KEY,
        quantity_on_hand=_FINAL_STOCK,
        expiry_date=f"(min(struct(received_at, request_id, expiry_date)) FILTER (WHERE {IS_ACCEPTED})).expiry_date",
        last_received_at=f"max(received_at) FILTER (WHERE {IS_ACCEPTED} AND route = '{RECEIVED}')",
        accepted_requests=f"count_if({IS_ACCEPTED})",
        refused_requests=f"count_if({_IS_REJECTED})",
    )
    return lots.filter("accepted_requests > 0")


def roll_back_lots(lots: DataFrame, latest_outcomes: DataFrame) -> DataFrame:
    """Revert each lot's stock and request counts to their values before ``latest_outcomes``."""
    rollbacks = summarize(
        latest_outcomes,
        LOT_KEY,
        restored="min(struct(received_at, request_id, on_hand_before))",
        accepted=f"count_if({IS_ACCEPTED})",
        refused=f"count_if({_IS_REJECTED})",
    )
    return lots.join(rollbacks, list(LOT_KEY), "left").selectExpr(
        *LOT_KEY,
        "IF(restored IS NULL, quantity_on_hand, restored.on_hand_before) AS quantity_on_hand",
        "accepted_requests - coalesce(accepted, 0) AS accepted_requests",
        "refused_requests - coalesce(refused, 0) AS refused_requests",
    )


def roll_forward_lots(lots: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """Update each lot's stock and request counts with new outcomes. The stock is null until the lot exists."""
    return summarize(
        union_all([lots, new_outcomes]),
        LOT_KEY,
        quantity_on_hand=f"coalesce({_FINAL_STOCK}, max(quantity_on_hand))",
        accepted_requests=f"coalesce(sum(accepted_requests), 0) + count_if({IS_ACCEPTED})",
        refused_requests=f"coalesce(sum(refused_requests), 0) + count_if({_IS_REJECTED})",
    )


def build_opening_entries(lots: DataFrame, recent_outcomes: DataFrame) -> DataFrame:
    """Build opening entries that restore each lot's state when applied together with new requests.

    State is encoded as synthetic receipts with a null request_id: one for the full stock balance, which
    has a null timestamp so it sorts first, and one with zero quantity for each recently accepted retry key.
    """
    stock = lots.filter("quantity_on_hand IS NOT NULL").selectExpr(
        *LOT_KEY, "quantity_on_hand AS quantity_delta"
    )
    retry_keys = recent_outcomes.filter(
        f"{IS_ACCEPTED} AND retry_key IS NOT NULL"
    ).select(*LOT_KEY, "received_at", "retry_key")
    return _as_receipts(stock, retry_keys)


def _as_receipts(stock: DataFrame, retry_keys: DataFrame) -> DataFrame:
    entries = union_all([stock, retry_keys.selectExpr("*", "0L AS quantity_delta")])
    return entries.withColumn("route", F.lit(RECEIVED))


def _make_lot_step() -> StepFunction:
    stock = None
    accepted_at = {}

    def apply_request(
        route: str, delta: int, retry_key: str | None, micros: int
    ) -> tuple[str, int | None, int | None]:
        nonlocal stock
        stock_before, remaining = stock, (stock or 0) + delta
        if (
            retry_key in accepted_at
            and micros - accepted_at[retry_key] <= RETRY_WINDOW_MICROS
        ):
            return REPLAYED, stock_before, None
        if stock_before is None and route != RECEIVED:
            return UNKNOWN_LOT, stock_before, None
        if remaining < 0 and route != ADJUSTED:
            return INSUFFICIENT_STOCK, stock_before, None
        stock = max(remaining, 0)
        if retry_key is not None:
            accepted_at[retry_key] = micros
        return ACCEPTED, stock_before, stock

    return apply_request


def _decide(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute outcomes per group with window functions, falling back to a sequential scan for groups with conflicts."""
    timestamped = requests.withColumn(
        "_micros", F.expr("coalesce(unix_micros(received_at), 0)")
    )
    optimistic = _compute_optimistic_outcomes(timestamped, keys)
    conflicting = optimistic.filter("_conflict").select(*timestamped.columns)
    input_columns = ["route", "quantity_delta", "retry_key", "_micros"]
    scanned = scan_groups(
        conflicting, keys, REQUEST_ORDER, _make_lot_step, input_columns, OUTCOME_SCHEMA
    ).drop("_micros")
    return (
        optimistic.filter("NOT _conflict").select(*scanned.columns).unionByName(scanned)
    )


def _compute_optimistic_outcomes(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute outcomes assuming stock is always sufficient and each run of a retry key fits in one retry window.

    ``_conflict`` flags groups that violate either assumption. Stock is clamped at zero by subtracting
    the running minimum from the running sum.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    running_window = f"OVER ({partition_by} ORDER BY {', '.join(REQUEST_ORDER)}, retry_key ROWS UNBOUNDED PRECEDING)"
    with_receipt_count = requests.selectExpr(
        "*", f"count_if(route = '{RECEIVED}') {running_window} AS _receipts"
    )
    outcomes = with_run_start(
        with_receipt_count.selectExpr("*", "_receipts > 0 AS _exists"),
        [*keys, "_exists", "retry_key"],
    )
    outcomes = outcomes.selectExpr(
        "*",
        f"""CASE WHEN NOT _exists THEN '{UNKNOWN_LOT}'
                 WHEN retry_key IS NULL OR _run = struct(_micros, request_id) THEN '{ACCEPTED}'
                 ELSE '{REPLAYED}' END AS outcome""",
        f"IF({IS_ACCEPTED}, quantity_delta, 0) AS _change",
    )
    with_running_sum = outcomes.selectExpr(
        "*", f"sum(_change) {running_window} - _change AS _sum"
    )
    with_stock = with_running_sum.selectExpr(
        "*", f"_sum - min(_sum) {running_window} AS _stock"
    )
    oversells = f"_stock + _change < 0 AND route <> '{ADJUSTED}'"
    exceeds_retry_window = (
        f"outcome = '{REPLAYED}' AND _micros - _run._micros > {RETRY_WINDOW_MICROS}"
    )
    return with_stock.selectExpr(
        *requests.columns,
        "outcome",
        f"IF(_receipts > int(route = '{RECEIVED}'), _stock, NULL) AS on_hand_before",
        f"IF({IS_ACCEPTED}, greatest(_stock + _change, 0), NULL) AS on_hand_after",
        f"bool_or(({oversells}) OR ({exceeds_retry_window})) OVER ({partition_by}) AS _conflict",
    )


def _resolve_hot_lots(skew_split: SkewSplit) -> DataFrame:
    requests = skew_split.hot_slices(REQUEST_ORDER).withColumn("_carried", F.lit(False))
    null_stock_exprs = (
        "bigint(NULL) AS on_hand_before",
        "bigint(NULL) AS on_hand_after",
    )
    all_accepted = requests.selectExpr(
        "*", f"'{ACCEPTED}' AS outcome", *null_stock_exprs
    )
    finalized = Spool(all_accepted)
    pending = requests
    predicted = materialize(_derive_slice_opening_entries(all_accepted))
    entries = predicted
    for _ in range(SPECULATIVE_PASSES):
        outcomes = materialize(
            _decide(
                skew_split.task_per_slice(union_all([pending, entries])),
                [*LOT_KEY, SLICE_COLUMN],
            )
        )
        revised = materialize(
            _derive_slice_opening_entries(finalized.read().unionByName(outcomes))
        )
        frontier, metrics = observe_counts(
            _find_first_mismatched_slices(revised, predicted), lots="count(*)"
        )
        frontier = materialize(frontier)
        if not metrics.get["lots"]:
            break
        finalized.add(
            lookup(
                outcomes,
                frontier,
                LOT_KEY,
                "left_anti",
                condition=f"{SLICE_COLUMN} >= _frontier",
            )
        )
        pending, entries = (
            lookup(
                df,
                frontier,
                LOT_KEY,
                "left_semi",
                condition=f"{SLICE_COLUMN} >= _frontier",
            )
            for df in (requests, revised)
        )
        predicted = revised
    else:
        outcomes = _process_slices_sequentially(requests, finalized.read(), frontier)
    return (
        finalized.read()
        .unionByName(outcomes)
        .filter("NOT _carried")
        .drop("_carried", SLICE_COLUMN)
    )


def _process_slices_sequentially(
    requests: DataFrame, finalized: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Process slices from each lot's ``_frontier`` onward, one slice per lot in each iteration (``turn``).

    Each iteration carries the stock forward to the next, and each accepted retry key to the next one that uses it.
    A lot's rows are contiguous in the sorted requests, so the iteration index is the slice number minus the frontier.
    """

    def rebase_slices(df: DataFrame) -> DataFrame:
        return (
            lookup(df, frontier, LOT_KEY, "inner")
            .withColumn(SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} - _frontier"))
            .drop("_frontier")
        )

    pending, metrics = observe_counts(
        rebase_slices(requests).filter(f"{SLICE_COLUMN} >= 0"),
        last_turn=f"max({SLICE_COLUMN})",
    )
    pending = materialize(pending.sortWithinPartitions(SLICE_COLUMN))
    last_turn = metrics.get["last_turn"]
    keyed = pending.filter("retry_key IS NOT NULL")
    previous_turn_expr = f"lag(_next, 1, -1) OVER (PARTITION BY {_LOT_COLUMNS}, retry_key ORDER BY _next) AS {SLICE_COLUMN}"
    key_uses = summarize(
        keyed,
        [*LOT_KEY, "retry_key", F.col(SLICE_COLUMN).alias("_next")],
        next_use="min(received_at)",
    )
    next_key_uses = materialize(
        key_uses.selectExpr("*", previous_turn_expr).orderBy(SLICE_COLUMN)
    )

    results = Spool(finalized)
    state = materialize(
        _carry_forward_entries(rebase_slices(finalized), next_key_uses, turn=-1)
    )
    for turn in range(last_turn + 1):
        entries = union_all([pending, state]).filter(F.col(SLICE_COLUMN) == turn)
        outcomes = results.add(_decide(entries.repartition(*LOT_KEY), LOT_KEY))
        state = materialize(
            state.filter(F.col(SLICE_COLUMN) > turn).unionByName(
                _carry_forward_entries(outcomes, next_key_uses, turn)
            )
        )
    return results.read()


def _carry_forward_entries(
    outcomes: DataFrame, next_key_uses: DataFrame, turn: int
) -> DataFrame:
    """Build opening entries for later iterations from the finalized outcomes up to iteration ``turn``."""
    accepted = outcomes.filter(IS_ACCEPTED)
    stock = summarize(accepted, LOT_KEY, quantity_delta=_FINAL_STOCK).withColumn(
        SLICE_COLUMN, F.lit(turn + 1)
    )
    last_accepted = summarize(
        accepted, [*LOT_KEY, "retry_key"], received_at="max(received_at)"
    )
    active_keys = last_accepted.join(
        next_key_uses.filter(F.col(SLICE_COLUMN) == turn), [*LOT_KEY, "retry_key"]
    ).filter(
        f"unix_micros(next_use) - unix_micros(received_at) <= {RETRY_WINDOW_MICROS}"
    )
    key_entries = active_keys.selectExpr(
        *LOT_KEY, f"_next AS {SLICE_COLUMN}", "received_at", "retry_key"
    )
    return _as_receipts(stock, key_entries).withColumn("_carried", F.lit(True))


def _derive_slice_opening_entries(outcomes: DataFrame) -> DataFrame:
    """Derive each slice's opening state from the preceding slices. The result is exact if their opening states were."""
    return _as_receipts(
        _predict_opening_stock(outcomes), _find_active_retry_keys(outcomes)
    ).withColumn("_carried", F.lit(True))


def _predict_opening_stock(outcomes: DataFrame) -> DataFrame:
    """Predict each slice's opening stock by modeling a slice as the function x -> max(floor, x + change).

    The floor is the slice's last computed closing stock if it had a stockout, and 0 otherwise. These functions
    compose into a running sum and a running maximum, so one correction propagates to all later slices.
    """
    has_stockout = f"bool_or(outcome = '{INSUFFICIENT_STOCK}' OR (route = '{ADJUSTED}' AND on_hand_after = 0))"
    counts_toward_change = (
        f"NOT _carried AND outcome IN ('{ACCEPTED}', '{INSUFFICIENT_STOCK}')"
    )
    slice_stats = summarize(
        outcomes,
        [*LOT_KEY, SLICE_COLUMN],
        received_at="min(received_at) FILTER (WHERE NOT _carried)",
        stocked=f"bool_or(NOT _carried AND route = '{RECEIVED}')",
        change=f"coalesce(sum(quantity_delta) FILTER (WHERE {counts_toward_change}), 0)",
        floor=f"IF({has_stockout}, {_FINAL_STOCK}, 0)",
    )
    running_window = f"OVER (PARTITION BY {_LOT_COLUMNS} ORDER BY {SLICE_COLUMN})"
    preceding_window = f"OVER (PARTITION BY {_LOT_COLUMNS} ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    opening_stock = slice_stats.selectExpr(
        "*", f"floor - sum(change) {running_window} AS lift"
    ).selectExpr(
        *LOT_KEY,
        SLICE_COLUMN,
        "received_at",
        f"sum(change) {preceding_window} + greatest(max(lift) {preceding_window}, 0) AS quantity_delta",
        f"bool_or(stocked) {preceding_window} AS lot_exists",
    )
    return opening_stock.filter("lot_exists").drop("lot_exists")


def _find_active_retry_keys(outcomes: DataFrame) -> DataFrame:
    """Find each slice's retry keys that were accepted in an earlier slice and are still within the retry window."""
    key_uses = summarize(
        outcomes.filter("NOT _carried AND retry_key IS NOT NULL"),
        [*LOT_KEY, "retry_key", SLICE_COLUMN],
        first_use="min(received_at)",
        last_accepted=f"max(received_at) FILTER (WHERE {IS_ACCEPTED})",
    )
    preceding_frame = (
        f"ORDER BY {SLICE_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    previous_accepted_at = f"max(last_accepted) OVER (PARTITION BY {_LOT_COLUMNS}, retry_key {preceding_frame})"
    active_keys = key_uses.selectExpr(
        "*", f"{previous_accepted_at} AS received_at"
    ).filter(
        f"unix_micros(first_use) - unix_micros(received_at) <= {RETRY_WINDOW_MICROS}"
    )
    return active_keys.select(*LOT_KEY, SLICE_COLUMN, "received_at", "retry_key")


def _find_first_mismatched_slices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the first mismatched slice, as ``_frontier``, for each lot whose entries differ between the inputs."""
    tagged = union_all(
        [left.selectExpr("*", "1 AS _side"), right.selectExpr("*", "-1 AS _side")]
    )
    differences = summarize(tagged, left.columns, surplus="sum(_side)").filter(
        "surplus <> 0"
    )
    return summarize(differences, LOT_KEY, _frontier=f"min({SLICE_COLUMN})")
