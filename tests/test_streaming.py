"""Tests that streams converge to batch results regardless of record order, micro-batch boundaries or restarts."""

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from rxlake.definitions import definition
from rxlake.events.domains import INVENTORY
from rxlake.events.layers import read_bronze
from rxlake.events.silver import classify
from rxlake.inputs import InputTables
from rxlake.sources import folders
from rxlake.storage import versioned
from rxlake.streaming import queries, requests, silver, totals
from rxlake.streaming.bronze import (
    CheckpointLost,
    backfill_bronze,
    ingest_bronze,
    recover_lost_checkpoint,
    summarize_bronze_offsets,
)
from tests import replay
from tests.support import (
    MASTER_EXTRACTS,
    write_input_file,
    assert_matches,
    timestamp_at,
    to_row_multiset,
    event,
    make_inputs,
    record,
    rows,
    run_duckdb_sql,
)


def shuffle_and_split(records, num_chunks):
    shuffled = random.Random(8).sample(records, len(records))
    return [shuffled[i::num_chunks] for i in range(num_chunks)]


def make_corrected_events():
    """Generate synthetic events with duplicates, corrections that change the lot or hour, and malformed records."""
    rng = random.Random(9)
    records = [record("heartbeat"), record("heartbeat"), record(None)]
    for _ in range(150):
        event_kwargs = {
            "event_id": rng.choice(
                ["storm", *(f"e{rng.randrange(40)}" for _ in range(2))]
            ),
            "happened": rng.randrange(30) * 1_800,
            "arrived": rng.choice([None, *range(0, 60_000, 3_600)]),
        }
        lot = {
            "product_id": rng.choice(["p1"] * 5 + ["unknown"]),
            "batch_number": f"b{rng.randrange(15)}",
        }
        records.append(
            event(
                "STOCK_RECEIVED",
                **event_kwargs,
                **lot,
                quantity_delta=rng.randint(-2, 9),
            )
        )
        sale_type = rng.choice(["SALE_CREATED"] * 5 + ["SALE_CANCELLED"])
        records.append(event(sale_type, **event_kwargs, quantity=rng.randrange(5)))
    return records + records[:40]


def make_multi_file_inputs(spark, data_dir, table_name, records, **other_tables):
    first_chunk, *remaining_chunks = shuffle_and_split(records, 3)
    inputs = make_inputs(spark, data_dir, **{table_name: first_chunk}, **other_tables)
    for chunk in remaining_chunks:
        write_input_file(data_dir, table_name, chunk)
    return inputs


@pytest.fixture
def stop_once(monkeypatch):
    """Fail a stream once before and once after its second micro-batch writes a table, then run it to completion."""

    def run_with_failures(start_stream, folder_prefix):
        original_upsert = versioned.VersionedTable.upsert
        for fail_after_write in (False, True):

            def failing_upsert(
                table,
                changes,
                version=None,
                fail_after_write=fail_after_write,
                **kwargs,
            ):
                is_target = table.spec.folder.startswith(folder_prefix) and version == 2
                if fail_after_write or not is_target:
                    original_upsert(table, changes, version, **kwargs)
                if is_target:
                    raise InterruptedError

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(versioned.VersionedTable, "upsert", failing_upsert)
                start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run_with_failures


def test_bronze_ingestion_is_exactly_once_across_restarts(spark, lake, tmp_path):
    duplicate = record("captured twice", offset=0)
    inputs = make_inputs(
        spark,
        tmp_path,
        topic_records=[duplicate, duplicate, record("other", "sales_events")],
    )
    for new_records in ([], [record(None, arrived=None, offset=1)], []):
        write_input_file(tmp_path, "topic_records", new_records)
        ingest_bronze(lake, inputs.stream_records(), INVENTORY).awaitTermination()
    assert rows(summarize_bronze_offsets(read_bronze(lake, INVENTORY))) == [
        ("inventory_events", 0, 3, 2, 0, 1)
    ]


def test_starting_from_latest_offsets_skips_records_only_on_first_run(
    spark, lake, tmp_path
):
    inputs = make_inputs(spark, tmp_path, topic_records=[record("old", offset=5)])
    for new_records in (
        [],
        [record("new", offset=6), record("new partition", offset=0, partition=1)],
    ):
        write_input_file(tmp_path, "topic_records", new_records)
        existing_records = InputTables(spark, inputs.data_dir).records
        ingest_bronze(
            lake, inputs.stream_records(), INVENTORY, start_after=existing_records
        ).awaitTermination()
    assert sorted(rows(read_bronze(lake, INVENTORY), "raw_event")) == [
        ("new",),
        ("new partition",),
    ]


def test_lost_checkpoint_raises_then_recovers_without_loss_or_duplicates(
    spark, lake, tmp_path
):
    def append_records(*records):
        write_input_file(tmp_path, "topic_records", records)
        return InputTables(spark, str(tmp_path))

    ingest_bronze(
        lake, append_records(record("before", offset=1)).stream_records(), INVENTORY
    ).awaitTermination()
    assert not recover_lost_checkpoint(lake, INVENTORY)
    lake, missed_record = replace(
        lake, checkpoints=str(tmp_path / "new checkpoints")
    ), record("missed", offset=9)
    inputs = append_records(
        missed_record,
        missed_record,
        record("before", offset=1),
        record("other", "sales_events"),
    )
    with pytest.raises(CheckpointLost):
        ingest_bronze(lake, inputs.stream_records(), INVENTORY)

    assert [
        recover_lost_checkpoint(lake, INVENTORY, inputs.records) for _ in range(2)
    ] == [True, False]
    inputs = append_records(record("after", offset=2))
    assert [
        backfill_bronze(lake, inputs.records, INVENTORY).count() for _ in range(2)
    ] == [2, 0]
    ingest_bronze(lake, inputs.stream_records(), INVENTORY).awaitTermination()
    assert to_row_multiset(read_bronze(lake, INVENTORY), "raw_event") == {
        ("before",): 1,
        ("missed",): 2,
        ("after",): 1,
    }

    lake = replace(lake, checkpoints=str(tmp_path / "lost again"))
    assert recover_lost_checkpoint(lake, INVENTORY)
    ingest_bronze(
        lake,
        append_records(record("next offset", offset=10)).stream_records(),
        INVENTORY,
    ).awaitTermination()
    assert read_bronze(lake, INVENTORY).count() == 5


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "BATCH_BYTES_PER_CORE", 1)
    inputs = make_multi_file_inputs(
        spark, tmp_path, "topic_records", [record(str(n)) for n in range(9)]
    )
    stream = ingest_bronze(lake, inputs.stream_records(), INVENTORY)
    stream.awaitTermination()
    assert [progress.numInputRows for progress in stream.recentProgress] == [3, 3, 3]
    assert read_bronze(lake, INVENTORY).count() == 9


def test_stream_with_processing_time_trigger_stays_active(spark, lake, tmp_path):
    stream = ingest_bronze(
        lake,
        make_inputs(spark, tmp_path).stream_records(),
        INVENTORY,
        every="100 milliseconds",
    )
    try:
        write_input_file(tmp_path / "upload", "topic_records", [record("later")])
        for file in (tmp_path / "upload").glob("*/*.parquet"):
            (tmp_path / "topic_records.parquet" / file.name).hardlink_to(file)
        stream.processAllAvailable()
        assert stream.isActive
    finally:
        stream.stop()
    assert rows(read_bronze(lake, INVENTORY), "raw_event") == [("later",)]


@pytest.mark.usefixtures("any_group_size")
def test_streaming_silver_and_quarantine_match_batch_results(
    spark, lake, tmp_path, stop_once
):
    inputs = make_multi_file_inputs(
        spark,
        tmp_path,
        "topic_records",
        make_corrected_events() + [record("heartbeat")] * 90,
    )
    stop_once(
        lambda: silver.stream_silver(lake, inputs.stream_records(1), INVENTORY),
        "live/newest_copies",
    )
    assert to_row_multiset(silver.live_silver(lake, INVENTORY)) == to_row_multiset(
        inputs.silver(INVENTORY)
    )
    columns = ("source_offset", "raw_event", "array_join(quarantine_reasons, ',')")
    quarantined_df = classify(inputs.records, INVENTORY).filter(
        "size(quarantine_reasons) > 0"
    )
    assert to_row_multiset(
        silver.live_quarantine(lake, INVENTORY), *columns
    ) == to_row_multiset(quarantined_df, *columns)


def test_streaming_balances_apply_corrections(spark, lake, tmp_path, stop_once):
    inputs = make_multi_file_inputs(
        spark,
        tmp_path,
        "topic_records",
        make_corrected_events(),
        master_extracts=MASTER_EXTRACTS,
    )
    stop_once(
        lambda: totals.stream_balances(lake, inputs.stream_records(1)),
        totals.LIVE_BALANCES.folder,
    )
    balances = totals.read_live_balances(lake, inputs.products, inputs.warehouses)
    assert_matches(balances, run_duckdb_sql(tmp_path, definition("balance_stream")))


def test_retracting_movements_reverts_balance_then_deletes_lot(spark, lake, tmp_path):
    receipts = [
        event("STOCK_RECEIVED", "early"),
        event("STOCK_RECEIVED", "late", happened=60),
    ]
    inputs = make_inputs(spark, tmp_path, master_extracts=MASTER_EXTRACTS)

    def ingest_and_read_balances(*records):
        write_input_file(tmp_path, "topic_records", records)
        totals.stream_balances(lake, inputs.stream_records()).awaitTermination()
        return rows(
            lake.table(totals.LIVE_BALANCES).read(),
            "current_quantity",
            "movements",
            "last_event_time",
        )

    assert ingest_and_read_balances(*receipts) == [(20, 2, timestamp_at(60))]
    assert ingest_and_read_balances(
        event("STOCK_RECEIVED", "late", arrived=1, quantity_delta=0)
    ) == [(10, 1, timestamp_at(0))]
    assert (
        ingest_and_read_balances(
            receipts[1], event("STOCK_RECEIVED", "early", arrived=1, quantity_delta=0)
        )
        == []
    )


def test_late_arriving_product_balance_includes_earlier_movements(
    spark, lake, tmp_path
):
    inputs = make_inputs(
        spark, tmp_path, topic_records=[event("STOCK_RECEIVED", quantity_delta=100)]
    )
    totals.stream_balances(lake, inputs.stream_records()).awaitTermination()
    assert (
        rows(totals.read_live_balances(lake, inputs.products, inputs.warehouses)) == []
    )
    inputs = make_inputs(
        spark,
        tmp_path,
        topic_records=[event("STOCK_SOLD")],
        master_extracts=MASTER_EXTRACTS,
    )
    totals.stream_balances(lake, inputs.stream_records()).awaitTermination()
    assert rows(
        totals.read_live_balances(lake, inputs.products, inputs.warehouses),
        "current_quantity",
    ) == [(98,)]


def count_input_rows(spark, stream):
    """Wait for the stream to terminate and return the total input rows across its stages."""
    stream.awaitTermination()
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(stream.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    started_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in started_stage_ids
    )


@pytest.mark.parametrize(
    "start", [totals.stream_balances, partial(silver.stream_silver, domain=INVENTORY)]
)
def test_rows_read_per_batch_stay_bounded_as_history_grows(
    spark, lake, tmp_path, start
):
    inputs = make_inputs(spark, tmp_path)

    def ingest_and_count_input_rows(ids, arrived=0):
        receipts = [
            event("STOCK_RECEIVED", f"e{n}", arrived=arrived, batch_number=f"b{n}")
            for n in ids
        ]
        write_input_file(tmp_path, "topic_records", receipts)
        return count_input_rows(spark, start(lake, inputs.stream_records()))

    ingest_and_count_input_rows(range(1_000))
    baseline_count = ingest_and_count_input_rows([0, 1, -1, -2], arrived=1)
    ingest_and_count_input_rows(range(1_000, 10_000))
    assert (
        0
        < ingest_and_count_input_rows([2, 3, -3, -4], arrived=1)
        < 1.25 * baseline_count
    )


def test_streaming_revenue_applies_corrections_across_compaction(
    spark, lake, tmp_path, stop_once, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_AT", 2)
    inputs = make_multi_file_inputs(
        spark, tmp_path, "topic_records", make_corrected_events()
    )
    stop_once(
        lambda: totals.stream_hourly_revenue(lake, inputs.stream_records(1)),
        totals.HOURLY_REVENUE.folder,
    )
    assert_matches(
        lake.table(totals.HOURLY_REVENUE).read(),
        run_duckdb_sql(tmp_path, definition("hourly_revenue_stream")),
    )


@pytest.mark.usefixtures("any_group_size")
def test_streaming_lots_match_sequential_replay(spark, lake, tmp_path, stop_once):
    request_log = replay.random_stock_requests(10, 150, 0.35)
    inputs = make_multi_file_inputs(spark, tmp_path, "operator_requests", request_log)
    stop_once(
        lambda: requests.stream_lots(lake, inputs.stream_requests(1)),
        requests.LIVE_LOTS.folder,
    )
    assert_matches(
        requests.read_live_lots(lake),
        run_duckdb_sql(tmp_path, definition("lot_ledger_stream")),
    )
    outcome_rows = rows(
        lake.table(requests.LIVE_STOCK_OUTCOMES).read(),
        "request_id",
        "outcome",
        "on_hand_after",
    )
    assert {
        request_id: tuple(outcome) for request_id, *outcome in outcome_rows
    } == replay.replay_stock(request_log)


def test_in_order_requests_are_processed_only_once(spark, lake, tmp_path):
    request_log = replay.sort_requests(replay.random_stock_requests(11, 300, 0.35))
    cutoff = request_log[150]["received_at"]
    first_batch = [r for r in request_log if r["received_at"] < cutoff]
    second_batch = [r for r in request_log if r["received_at"] >= cutoff]
    inputs = make_inputs(spark, tmp_path)
    outcomes_table = lake.table(requests.LIVE_STOCK_OUTCOMES)
    for batch in (first_batch, second_batch):
        write_input_file(tmp_path, "operator_requests", batch)
        requests.stream_lots(lake, inputs.stream_requests()).awaitTermination()
    assert spark.read.parquet(*outcomes_table.read().inputFiles()).count() == len(
        request_log
    )
    assert_matches(
        requests.read_live_lots(lake),
        run_duckdb_sql(tmp_path, definition("lot_ledger_stream")),
    )


@pytest.mark.usefixtures("any_group_size")
def test_streaming_retry_decisions_match_sequential_replay(
    spark, lake, tmp_path, stop_once
):
    request_log = replay.random_stock_requests(12, 200, 0.35)
    inputs = make_multi_file_inputs(spark, tmp_path, "operator_requests", request_log)
    stop_once(
        lambda: requests.stream_retries(lake, inputs.stream_requests(1)),
        requests.EXECUTED_REQUESTS.folder,
    )
    expected = replay.replay_retries(request_log)
    decisions = lake.table(requests.RETRY_DECISIONS).read()
    executed_requests = lake.table(requests.EXECUTED_REQUESTS).read()
    assert sorted(rows(decisions, "request_id", "executed_request_id")) == sorted(
        expected.items()
    )
    assert sorted(rows(executed_requests, "request_id")) == [
        (request_id,) for request_id in sorted(set(expected.values()))
    ]


@pytest.mark.usefixtures("any_group_size")
def test_streaming_orders_match_sequential_replay(spark, tmp_path):
    pending_orders, request_log = replay.random_orders_and_requests(13)
    inputs = make_multi_file_inputs(
        spark, tmp_path, "operator_requests", request_log, pending_orders=pending_orders
    )
    order_states = queries.order_state_stream(spark, inputs.data_dir, files_per_batch=1)
    assert_matches(
        order_states, run_duckdb_sql(tmp_path, definition("order_state_stream"))
    )
