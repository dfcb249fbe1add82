"""Tests comparing the trie-based BPE encoder and the decoder with the tokenizers library."""

import hashlib
import json
import random
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxlake.llm import bpe, queries
from rxlake.llm.vocabulary import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import rows


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_library(request):
    return bpe.TrieCodec(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_library(codec, tokenizer, texts):
    expected = [encode_with_library(tokenizer, text) for text in texts]
    encoded = codec.encode(pa.array(texts, pa.string()), codec.encode_words)
    assert encoded.to_pylist() == expected
    assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_edge_cases_match_library_individually_and_batched(codec_and_library):
    for batch in (EDGE_CASE_TEXTS[1:], *([text] for text in EDGE_CASE_TEXTS[1:])):
        assert_matches_library(*codec_and_library, batch)


def test_european_characters_match_library_in_mixed_contexts(codec_and_library):
    assert_matches_library(
        *codec_and_library, [f"a{c}b 1{c}{c}. '{c} {c}" for c in map(chr, range(0x530))]
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aabhet'sn!. \n"), min_size=1, max_size=8))
def test_arbitrary_texts_match_library(codec_and_library, texts):
    assert_matches_library(*codec_and_library, texts)


def test_concatenated_vocabulary_tokens_match_library(codec_and_library):
    rng = random.Random(0)
    tokens = sorted(
        token.removesuffix("</w>").lstrip("Ġ")
        for token in codec_and_library[1].get_vocab()
    )
    assert_matches_library(
        *codec_and_library, ["".join(rng.choices(tokens, k=3)) for _ in range(5_000)]
    )


@pytest.mark.parametrize("letters", ["acgt", "漢字仮名交文"])
def test_encoding_long_words_uses_linear_memory(codec_and_library, letters):
    codec, tokenizer = codec_and_library
    word = "".join(random.Random(2).choices(letters, k=20_000))
    assert_matches_library(codec, tokenizer, [word, f"{word[:-9]} {word}s"])
    tracemalloc.start()
    try:
        codec.encode(pa.array([word]), codec.encode_words)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200 * len(word.encode())


def test_trie_shares_nodes_for_common_prefixes(codec_and_library):
    depths, _, is_terminal = codec_and_library[0].trie(
        pa.array(["car", "card", "care", "cares", "do"])
    )
    assert depths.tolist() == [1, 2, 3, 3, 4, 4, 4, 5, 1, 2]
    assert depths[is_terminal].tolist() == [3, 4, 4, 5, 2]


def test_decoding_skips_unknown_and_null_ids(codec_and_library):
    codec, tokenizer = codec_and_library
    decoded = codec.decode(
        pa.array([None, [], [300, 99_999, None, -1, 127, 400]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", "", tokenizer.decode([300, 99_999, 127, 400])]


def test_rejects_out_of_order_merges(tmp_path):
    definition = json.loads(bpe.TrieCodec(get_tokenizer_path()).definition)
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="order of their merges"):
        bpe.TrieCodec(str(tmp_path / "reversed.json"))


def test_fused_and_two_step_round_trips_handle_edge_cases_and_preserve_columns(
    spark, library
):
    codec = bpe.TrieCodec(get_tokenizer_path())
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(1), 150_000)]
    docs = with_colliding_columns(
        documents(spark, texts, ids=[None, 1, 1, 2, 2, *range(5, len(texts))])
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False))
        for ids in (encode_with_library(library, t) for t in texts)
    ]
    for result in (
        bpe.with_decoded_text(bpe.with_token_ids(docs, codec), codec),
        bpe.with_round_trip(docs, codec),
    ):
        assert rows(result, "ids", "decoded") == expected
        assert_colliding_columns_preserved(result, "ids")
    assert rows(bpe.with_round_trip(documents(spark, []), codec)) == []


def test_round_trip_query_returns_token_count_and_hashes_per_document(
    spark, tiny_dir, library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for document in pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist():
        ids = encode_with_library(library, document["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                document["doc_id"],
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(decoded),
            )
        )
    assert sorted(rows(queries.bpe_round_trip(spark, tiny_dir))) == sorted(expected)
