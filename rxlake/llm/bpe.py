"""BPE encoding and decoding. The encoder traverses a trie of distinct words depth-first.

Removing the last token of a BPE encoding gives the encoding of the remaining prefix. An encoding is
therefore determined by the last token of each prefix, which can be derived from those of shorter
prefixes. Each trie node represents one prefix, so that state is computed once for all words sharing it.

Each task builds tries for its own batches, so texts are never shuffled.
"""

import json
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.batches import (
    to_list_array,
    from_binary_array,
    slice_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from rxlake.llm.sharing import BATCH_BYTES, broadcast, limit_arrow_batch_size
from rxlake.llm.vocabulary import BYTE_SYMBOLS, Vocabulary

_ENCODE_BATCH_BYTES = BATCH_BYTES // 2
_DECODE_BATCH_IDS = 1 << 18


class TrieCodec(Vocabulary):
    """A trie-based BPE codec. Each merge must create a new token from earlier ones, as in standard BPE training."""

    def __init__(self, path: str):
        super().__init__(path)
        model = json.loads(self.definition)["model"]
        vocab = model["vocab"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in merge_pairs
        ]
        self.merges = np.array(merge_ids, np.int32).reshape(-1, 3)
        left, right, merged = self.merges.T
        is_ordered = (np.diff(merged) > 0).all() and (
            np.maximum(left, right) < merged
        ).all()
        if not is_ordered or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(
                f"{path} is not plain BPE with its tokens numbered in the order of their merges."
            )
        if self.decoder not in (None, "ByteLevel"):
            raise ValueError(f"The {self.decoder} decoder of {path} is not supported.")
        word_suffix = model["end_of_word_suffix"] or ""
        self.byte_ids = np.zeros((2, ord(max(BYTE_SYMBOLS)) + 1), np.int32)
        for symbol in BYTE_SYMBOLS:
            self.byte_ids[:, ord(symbol)] = vocab[symbol], vocab[symbol + word_suffix]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct, non-empty words as lists of token IDs."""
        order = pc.sort_indices(words).to_numpy()
        reversed_ids, offsets = map(
            np.asarray, self._walk(*self.trie(words.take(order)))
        )
        return to_list_array(
            len(reversed_ids) - offsets[::-1], reversed_ids[::-1]
        ).take(np.argsort(order[::-1]))

    def trie(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build a trie of sorted words, returning node depths, byte IDs and end-of-word flags in depth-first order.

        Each word adds nodes only for the bytes after its common prefix with the previous word.
        The last byte is always a separate leaf, because a vocabulary may have distinct end-of-word tokens.
        """
        lengths = pc.utf8_length(words).to_numpy()
        _, utf8 = from_binary_array(words, "u1")
        symbols = np.frombuffer(utf8.tobytes().decode().encode("utf-16-le"), "<u2")
        position = np.arange(len(symbols), dtype=np.int32)
        word_start = np.repeat(sizes_to_offsets(lengths)[:-1].astype(np.int32), lengths)
        depth = position - word_start + 1
        is_word_end = depth == np.repeat(lengths, lengths)
        byte_ids = self.byte_ids[is_word_end.view(np.uint8), symbols]

        prev_length = np.repeat(
            np.concatenate([[0], lengths])[:-1].astype(np.int32), lengths
        )
        diverges = (
            is_word_end
            | (depth >= prev_length)
            | (byte_ids != byte_ids[position - prev_length])
        )
        is_new_node = (
            np.maximum.accumulate(np.where(diverges, position, -1)) >= word_start
        )
        return depth[is_new_node], byte_ids[is_new_node], is_word_end[is_new_node]

    def _walk(
        self, depths: np.ndarray, byte_ids: np.ndarray, is_word_end: np.ndarray
    ) -> tuple[array, array]:
        """Traverse the trie and return each word's token IDs in reverse order, along with the word offsets.

        The stack stores only the last token of each ancestor, so time and memory are linear in word length.
        The last token of a prefix was built from its final byte through successively longer suffix tokens.
        A new token merges with the first of these suffixes whose merge with it precedes the merge that
        consumes the suffix. The process then repeats against the remaining prefix.
        """
        merges_by_right, suffixes, token_lengths = self._tables
        last_token = [-1] * (int(depths.max(initial=0)) + 1)
        reversed_ids = array("i")
        offsets = array("i", [0])
        for depth, token, is_leaf in zip(
            memoryview(depths), memoryview(byte_ids), memoryview(is_word_end)
        ):
            prefix_length = depth - 1
            while prefix_length:
                candidates = merges_by_right[token]
                for suffix, consumed_rank in suffixes[last_token[prefix_length]]:
                    if suffix in candidates and candidates[suffix] < consumed_rank:
                        token = candidates[suffix]
                        prefix_length -= token_lengths[suffix]
                        break
                else:
                    break
            if is_leaf:
                reversed_ids.append(token)
                while prefix_length:
                    token = last_token[prefix_length]
                    reversed_ids.append(token)
                    prefix_length -= token_lengths[token]
                offsets.append(len(reversed_ids))
            else:
                last_token[depth] = token
        return reversed_ids, offsets

    @cached_property
    def _tables(self) -> tuple[list[dict], list[tuple], list[int]]:
        """Lookup tables indexed by token ID, which also serves as the merge rank.

        For each token they hold a map from left token to merged token, its suffix tokens paired with
        the rank of the merge that consumes each, and its length in bytes.
        """
        merges_by_right = [{} for _ in range(self.size)]
        suffixes = [((token, self.size),) for token in range(self.size)]
        token_lengths = [1] * self.size
        for left, right, merged in self.merges.tolist():
            merges_by_right[right][left] = merged
            suffixes[merged] = (
                *suffixes[right][:-1],
                (right, merged),
                (merged, self.size),
            )
            token_lengths[merged] = token_lengths[left] + token_lengths[right]
        return merges_by_right, suffixes, token_lengths

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of token IDs, skipping unknown and null IDs. A null list decodes to an empty string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = self._pieces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if token_bytes.null_count:
            offsets = sizes_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        if self.decoder is None:
            return pc.binary_join(to_list_array(offsets, token_bytes), b" ").view(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(offsets, token_bytes), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _pieces(self) -> pa.Array:
        """Decoded bytes indexed by token ID, with a trailing null entry for unknown IDs."""
        symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        pieces = [None] * (self.size + 1)
        for token, token_id in json.loads(self.definition)["model"]["vocab"].items():
            pieces[token_id] = (
                token.translate(symbol_to_byte).encode("latin-1")
                if self.decoder
                else token.encode()
            )
        for token, token_id in self.special_ids.items():
            pieces[token_id] = token.encode()
        return pa.array(pieces, pa.binary())


def with_token_ids(docs_df: DataFrame, codec: TrieCodec) -> DataFrame:
    """Add an ``ids`` column encoding the full ``text``, matching the tokenizers library without added special tokens.

    Null or empty text produces an empty array. A special token that appears in the text maps to its own ID.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    codec_bc = broadcast(docs_df.sparkSession, codec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
            yield codec_bc.value.encode(texts, codec_bc.value.encode_words)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every expression that uses the IDs.
    return docs_df.withColumn("ids", encode.asNondeterministic()("text"))


def with_decoded_text(df: DataFrame, codec: TrieCodec) -> DataFrame:
    """Add a ``decoded`` column from ``ids``, matching the tokenizers library with special tokens included.

    If the vocabulary has no decoder, tokens are joined with spaces. Null or empty ``ids`` decode to an empty string.
    """
    codec_bc = broadcast(df.sparkSession, codec)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            codec_bc.value.decode,
            slice_batches(batches, pc.list_value_length, _DECODE_BATCH_IDS),
        )

    return df.withColumn("decoded", decode("ids"))


def with_round_trip(docs_df: DataFrame, codec: TrieCodec) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns in a single UDF.

    Equivalent to ``with_token_ids`` then ``with_decoded_text``, but uses one Python worker per task instead of two.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    codec_bc = broadcast(docs_df.sparkSession, codec)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_text_batches(batches, _ENCODE_BATCH_BYTES):
            encoded = codec_bc.value.encode(texts, codec_bc.value.encode_words)
            for ids in slice_batches(
                [encoded], pc.list_value_length, _DECODE_BATCH_IDS
            ):
                yield pa.StructArray.from_arrays(
                    [ids, codec_bc.value.decode(ids)], ["ids", "decoded"]
                )

    round_trip_df = docs_df.withColumn(
        "decoded", round_trip.asNondeterministic()("text")
    )
    return round_trip_df.withColumn("ids", F.col("decoded.ids")).withColumn(
        "decoded", F.col("decoded.decoded")
    )
