"""Byte-level BPE tokenizer loading and batch pre-tokenization with word deduplication.

A batch of natural text has about ten times fewer distinct words than total words, so words are
deduplicated and each is encoded only once per batch.
"""

import codecs
import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from rxlake.llm.batches import to_list_array, concatenate_lists

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all others to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)

# Configuration of tokenizers that lowercase text, split it into words and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Printable Latin characters are already in NFC, with the same categories and lowercase mappings in all Unicode versions.
_LATIN_PATTERN = r"^[!-~\x{A1}-\x{24F}]*$"


def get_tokenizer_path(
    name: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A ``tokenizers`` definition file. Only the raw JSON is sent to executors, which parse it on first use."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        added_tokens = config["added_tokens"]
        if config["model"]["type"] != "BPE" or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError(
                f"{path} is not a BPE tokenizer whose added tokens match literally."
            )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.size = 1 + max(
            [*config["model"]["vocab"].values(), *self.special_ids.values()]
        )
        self.decoder = (config["decoder"] or {}).get("type")
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self.keeps_only_words = (
            normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_PRE_TOKENIZERS
        )

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, loaded lazily."""
        return Tokenizer.from_str(self.definition)

    def encode(
        self, texts: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of each text. ``encode_words`` receives the distinct words in the BYTE_SYMBOLS alphabet."""
        if self.keeps_only_words:
            chunked = pc.ascii_split_whitespace(texts)
        else:
            chunked = to_list_array(np.arange(len(texts) + 1), texts)
        chunks_by_text, chunks = _dictionary_encode_lists(chunked)
        words_by_chunk, words = _dictionary_encode_lists(self._split(chunks))

        # Special tokens are marked with a leading space, which never occurs in BYTE_SYMBOLS.
        is_special = pc.starts_with(words, " ")
        special_ids = [
            [self.special_ids[word[1:]]]
            for word in words.filter(is_special).to_pylist()
        ]
        regular_ids = encode_words(words.filter(pc.invert(is_special)))
        ids_by_word = _merge_by_mask(
            is_special, pa.array(special_ids, regular_ids.type), regular_ids
        )
        return concatenate_lists(
            chunks_by_text, concatenate_lists(words_by_chunk, ids_by_word)
        )

    def _split(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks into words. Latin chunks take a batched fast path; the library splits the rest one by one."""
        use_fast_path = pc.and_(
            pc.match_substring_regex(chunks, _LATIN_PATTERN), self.keeps_only_words
        )
        for special_token in self.special_ids:
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(chunks, special_token)
            )
        fallback_words = [
            self._split_one(chunk)
            for chunk in chunks.filter(pc.invert(use_fast_path)).to_pylist()
        ]
        return _merge_by_mask(
            use_fast_path,
            _split_latin(chunks.filter(use_fast_path)),
            pa.array(fallback_words, pa.list_(pa.string())),
        )

    def _split_one(self, chunk: str) -> list[str]:
        normalizer, pre_tokenizer, special_pattern = self._steps
        words = []
        for position, part in enumerate(special_pattern.split(chunk)):
            if position % 2:
                words.append(f" {part}")
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                words += [
                    word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    @cached_property
    def _steps(self) -> tuple:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        return self.library.normalizer, self.library.pre_tokenizer, special_pattern


def _split_latin(chunks: pa.Array) -> pa.ListArray:
    """Split all chunks into words in a single regex pass, using a newline as the chunk terminator."""
    lines = pc.binary_join(
        to_list_array(np.array([0, len(chunks)]), chunks.cast(pa.string())), "\n"
    )[0].as_py()
    joined_matches = " ".join(
        regex.findall(rf"\n|{_WORD_PATTERN}", f"{lines.lower()}\n")
    )
    symbols, _ = codecs.charmap_decode(joined_matches.encode(), "strict", BYTE_SYMBOLS)
    words = pc.split_pattern(pa.array([symbols]), BYTE_SYMBOLS[ord(" ")]).values
    is_terminator = pc.equal(words, BYTE_SYMBOLS[ord("\n")]).to_numpy(
        zero_copy_only=False
    )
    end_offsets = np.flatnonzero(is_terminator)[: len(chunks)] - np.arange(len(chunks))
    return to_list_array(
        np.concatenate([[0], end_offsets]), words.filter(~is_terminator)
    )


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the list elements, returning the lists of indices and the dictionary."""
    encoded = lists.values.dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _merge_by_mask(
    mask: pa.Array, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original order."""
    numpy_mask = mask.to_numpy(zero_copy_only=False)
    indices = (
        np.where(
            numpy_mask, np.cumsum(numpy_mask), len(true_values) + np.cumsum(~numpy_mask)
        )
        - 1
    )
    return pa.concat_arrays([true_values, false_values]).take(indices)
