"""Test Huffman codes against brute force and verify lossless token store round trips."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from rxlake.llm import huffman, queries, token_store
from rxlake.llm.vocabulary import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    prose,
    with_colliding_columns,
)
from tests.support import rows


@pytest.mark.parametrize("max_bits", [3, 4, 6])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [1, 10, 100, 1_000, 10_000], [7] * 6, [4, 9]]
)
def test_code_lengths_are_optimal_within_length_limit(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    unused_id_length, *lengths = huffman.compute_code_lengths(
        np.array([0, *counts]), max_bits
    ).tolist()
    assert (
        unused_id_length,
        np.dot(counts, lengths),
        sum(2.0**-bits for bits in lengths),
    ) == (0, min_cost, 1)
    assert max(lengths) <= max_bits


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="5 ids cannot"):
        huffman.compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical_and_packed_msb_first():
    code = huffman.CanonicalCode(np.array([3, 1, 0, 3, 2], np.uint8))
    checkpoints, payloads = code.pack(
        np.array([4, 0, 130]), np.array([0, 1, 3, 4] + [4] * 130)
    )
    assert payloads.to_pylist()[:2] == [bytes([0b110_0_111_1, 0b0_0000000]), b""]
    assert checkpoints.to_pylist() == [[0], [], [0, 256]]


@pytest.mark.parametrize(("alphabet", "max_bits"), [(1, 1), (40, 6), (40, 24)])
def test_blocks_decode_independently(alphabet, max_bits):
    code = huffman.CanonicalCode(
        huffman.compute_code_lengths(2 ** np.arange(alphabet), max_bits)
    )
    token_counts = np.array([0, 1, 127, 128, 129, 0, 1_000, 0])
    ids = np.random.default_rng(0).integers(alphabet, size=token_counts.sum())
    checkpoints, payloads = code.pack(token_counts, ids)
    assert code.unpack(token_counts, checkpoints, payloads).tolist() == ids.tolist()
    fourth_block = code.unpack(
        np.array([128]), pa.array([checkpoints[6].as_py()[3:4]]), payloads[6:7]
    )
    assert fourth_block.tolist() == ids[-1_000:][384:512].tolist()


def test_store_is_sorted_compressed_and_lossless(spark, tmp_path):
    rng = np.random.default_rng(1)
    input_rows = [
        (int(doc_id), rng.zipf(1.5, 300).clip(max=99_999).astype("<u4").tobytes())
        for doc_id in rng.permutation(200)
    ]
    input_rows += [
        input_rows[0],
        (input_rows[0][0], bytes(8)),
        (None, bytes(4)),
        (-(2**62), b""),
        (2**62, None),
    ]
    packed_df = with_colliding_columns(
        spark.createDataFrame(input_rows, "doc_id long, packed binary")
    ).drop("ids")
    tokens = token_store.PackedIds(
        packed_df.withColumnRenamed("packed", "ids"), 100_000
    )
    path = str(tmp_path / "store")
    token_store.write_store(tokens, path, shard_ids=5_000)

    stored_rows = sorted(
        rows(token_store.read_store(spark, path)), key=lambda row: (row[1], len(row[2]))
    )
    assert sorted((str(doc_id), ids) for doc_id, _, ids in stored_rows) == sorted(
        (str(doc_id), ids or b"") for doc_id, ids in input_rows
    )
    assert [start for _, start, _ in stored_rows] == [
        0,
        *itertools.accumulate(len(ids) // 4 for *_, ids in stored_rows),
    ][:-1]
    files = sorted((tmp_path / "store/documents").glob("*.parquet"))
    parquet_table = pa.concat_tables(map(pq.read_table, files))
    assert parquet_table["doc_id"].to_pylist() == [
        None,
        *sorted(doc_id for doc_id, _ in input_rows if doc_id is not None),
    ]
    assert parquet_table["start"].to_pylist() == [start for _, start, _ in stored_rows]
    assert len(files) >= 12
    assert parquet_table["payload"].nbytes < 200 * 300
    assert rows(token_store.read_store(spark, path, "doc_id IS NULL")) == [
        (None, 0, bytes(4))
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_store(tokens, path)


def test_consecutive_long_documents_are_spread_across_files(spark, tmp_path):
    packed_df = spark.range(2_000).selectExpr(
        "id AS doc_id", "binary(repeat('ab', IF(id < 100, 1000, 1))) AS ids"
    )
    token_store.write_store(
        token_store.PackedIds(packed_df, 2**16),
        str(tmp_path / "store"),
        shard_ids=10_000,
    )
    files = (tmp_path / "store/documents").glob("*.parquet")
    assert (
        max(sum(pq.read_table(file)["n_tokens"].to_pylist()) for file in files) < 25_000
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("256k", True), ("1", False)])
def test_start_offsets_are_broadcast_only_below_threshold(
    spark, tmp_path, configure, monkeypatch, capsys, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    original_write = DataFrameWriter.parquet
    path = str(tmp_path / "store")

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    packed_df = spark.range(100, numPartitions=2).selectExpr(
        "id AS doc_id", "binary('ababcd') AS ids"
    )
    token_store.write_store(token_store.PackedIds(packed_df, 2**16), path)
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert sorted(rows(token_store.read_store(spark, path), "doc_id", "start")) == [
        (doc_id, 3 * doc_id) for doc_id in range(100)
    ]


@pytest.mark.parametrize(
    "texts", [[], [None], [*EDGE_CASE_TEXTS, prose(random.Random(2), 100_000)]], ids=len
)
def test_round_trip_query_matches_reference_tokenizer(spark, tmp_path, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in enumerate(reversed(texts)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    data_dir = write_data_folder(
        tmp_path, documents=make_document_table(texts, reversed(range(len(texts))))
    )
    assert sorted(rows(queries.token_store_round_trip(spark, data_dir))) == expected
