"""Test Golay blocking keys, SimHash fingerprints and near-duplicate groups against brute force."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from rxlake.llm import golay, queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    make_document_table,
    documents,
    prose,
    with_colliding_columns,
    split_on_whitespace,
)
from tests.support import to_row_multiset, rows


def plain_fingerprint(text):
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match.group().lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[left] | component_by_node[right], merged
            )
    return {node: min(component) for node, component in component_by_node.items()}


def test_nearby_codewords_match_brute_force_decoding():
    shifted_messages = np.arange(4096) << golay.CHECK_BITS
    codewords = shifted_messages | golay.compute_syndromes(shifted_messages)
    assert np.bitwise_count(codewords[1:]).min() == 7
    words = np.random.default_rng(0).integers(1 << 23, size=60)
    word_indices, codeword_indices = golay.find_nearby_codewords(
        words, golay.build_correction_table()
    )
    for i, word in enumerate(words):
        neighbours = word ^ np.append(0, 1 << np.arange(23))
        decoded = np.bitwise_count(neighbours[:, None] ^ codewords).argmin(axis=1)
        assert sorted(codeword_indices[word_indices == i]) == sorted(set(decoded))


@pytest.mark.parametrize(
    "fingerprint",
    [0, -1, *np.random.default_rng(1).integers(-(2**63), 2**63, size=6).tolist()],
)
def test_fingerprints_within_two_bits_share_a_blocking_key(fingerprint):
    bit_masks = np.left_shift(1, np.arange(64))
    neighbours = np.unique(fingerprint ^ (bit_masks[:, None] | bit_masks))
    correction_table = golay.build_correction_table()
    fingerprints, keys = golay.compute_blocking_keys(neighbours, correction_table)
    assert set(
        fingerprints[
            np.isin(
                keys,
                golay.compute_blocking_keys(np.array([fingerprint]), correction_table)[
                    1
                ],
            )
        ]
    ) == set(neighbours)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1_000), (2, 4), (1, 4), (0, 4)]
)
def test_oversized_buckets_preserve_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bit_positions = [*range(0, 64, 3), 1, 2]
    bit_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(7)))
        for _ in range(500)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in bit_masks}
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
        )
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in rows(
            simhash.build_near_duplicate_edges(
                fingerprints_df, max_distance, max_bucket
            )
        )
    ]
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert components(fingerprints, edges) == components(fingerprints, expected_edges)


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="up to 2 bits"):
        simhash.build_near_duplicate_edges(spark.range(1).toDF("fingerprint"), 3)


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir, tmp_path):
    rng = random.Random(3)
    mutated_texts = []
    words = prose(rng, 1_500).split(" ")
    for _ in range(40):
        words[rng.randrange(len(words))] = "changed"
        mutated_texts.append(" ".join(words))
    fixture_texts = pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "É a",
        "é a",
        *mutated_texts,
        *fixture_texts,
        prose(rng, 150_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in components(fingerprints, expected_edges).items()
    ]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 2
        for doc_id, _, group_id in expected
    )
    data_dir = write_data_folder(tmp_path, documents=make_document_table(texts))
    assert sorted(rows(queries.near_duplicates(spark, data_dir))) == expected


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    texts = [
        "The same three words",
        "the SAME three words",
        "the SAME three words",
        None,
        "",
        "alone",
        "no id",
    ]
    docs_df = with_colliding_columns(
        documents(spark, texts, ids=[9, 4, 4, 6, 7, 1, None])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df) == to_row_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id IN (4, 6, 1)").distinct()
    )


def test_keeps_unique_text_that_shares_its_id_with_a_duplicate(spark):
    docs_df = documents(
        spark, ["a common text", "a common text", "found nowhere else"], ids=[1, 2, 2]
    )
    assert (2, "found nowhere else") in rows(
        simhash.drop_near_duplicates(docs_df), "doc_id", "text"
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash.find_near_duplicate_groups(documents(spark, []))) == []
