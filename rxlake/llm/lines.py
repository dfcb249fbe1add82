"""Exact line-level counts and features for a batch of texts.

Blank lines are ignored. Character statistics are computed once per distinct word.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlake.llm.batches import from_binary_array, sizes_to_offsets

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

# Word prefixes typical of menus, consent banners and legal footers.
BOILERPLATE_WORDS = "advertis cookie copyright © javascript licen login menu newsletter privacy reserved rights subscri terms"

FEATURES = (
    "constant",
    "log_words",
    "few_words",
    "document_share",
    "word_length",
    "symbol_share",
    "punctuation_share",
    "digit_share",
    "upper_case_words",
    "boilerplate_words",
    "repeated_word_share",
    "stuttered_words",
    "ends_sentence",
    "occurs_again",
    "is_first",
    "is_last",
    "is_only",
)


@dataclass(frozen=True)
class LineFeatures:
    """Per-line arrays for a batch, in line order. ``document`` is the index of the line's text in the batch."""

    document: np.ndarray
    begins_document: np.ndarray
    words: np.ndarray
    word_chars: np.ndarray
    symbols: np.ndarray
    repeats_earlier: np.ndarray
    repeated_words: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split non-null texts into lines and words, and compute counts and features for each line."""
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(lines.values)
    has_word = pc.not_equal(trimmed, "")
    doc_index = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_words = pc.ascii_split_whitespace(trimmed.filter(has_word))
    offsets = line_words.offsets.to_numpy()
    encoded = line_words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    vocab = encoded.dictionary
    word_counts = np.diff(offsets)

    def sum_per_line(vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.add.reduceat(
            np.asarray(vocab_values, np.int32).take(word_ids), offsets[:-1]
        )

    char_counts = sum_per_line(pc.utf8_length(vocab))
    symbol_counts = sum_per_line(_count_bytes(vocab, SYMBOLS))
    in_repeated_ngram = _in_repeated_window(np.repeat(doc_index, word_counts), word_ids)
    repeat_counts = np.add.reduceat(in_repeated_ngram, offsets[:-1], dtype=np.int64)
    line_ids = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_index, inverse, occurrences = np.unique(
        doc_index * len(doc_index) + line_ids, True, True, True
    )
    is_first = np.diff(doc_index, prepend=-1) != 0
    is_last = np.diff(doc_index, append=-1) != 0
    repeats_prev_word = np.diff(word_ids, prepend=-1) == 0
    repeats_prev_word[offsets[:-1][is_first]] = False
    is_boilerplate = pc.match_substring_regex(
        vocab, f"^({BOILERPLATE_WORDS.replace(' ', '|')})", ignore_case=True
    )
    features = {
        "constant": np.ones(len(word_counts)),
        "log_words": np.log(np.minimum(word_counts, 64)) - 3,
        "few_words": word_counts <= 3,
        "document_share": np.sqrt(
            word_counts / np.bincount(doc_index, word_counts)[doc_index]
        ),
        "word_length": np.log(char_counts / word_counts / 5),
        "symbol_share": np.sqrt(symbol_counts / char_counts),
        "punctuation_share": sum_per_line(
            _count_bytes(vocab, b"!\"'()+-/:;=?@[\\]^_`{}~")
        )
        / char_counts,
        "digit_share": sum_per_line(_count_bytes(vocab, b"0123456789")) / char_counts,
        "upper_case_words": sum_per_line(pc.utf8_is_upper(vocab)) / word_counts,
        "boilerplate_words": np.sqrt(sum_per_line(is_boilerplate) / word_counts),
        "repeated_word_share": repeat_counts / word_counts,
        "stuttered_words": np.add.reduceat(
            repeats_prev_word, offsets[:-1], dtype=np.int64
        )
        / word_counts,
        "ends_sentence": pc.match_substring_regex(
            vocab.take(word_ids[offsets[1:] - 1]), r"[\pL\pN][.!?。][\"')]?$"
        ),
        "occurs_again": occurrences[inverse] > 1,
        "is_first": is_first,
        "is_last": is_last,
        "is_only": is_first & is_last,
    }
    matrix = np.column_stack([np.asarray(features[name], float) for name in FEATURES])
    is_repeat = first_index[inverse] != np.arange(len(doc_index))
    return LineFeatures(
        doc_index,
        is_first,
        word_counts,
        char_counts,
        symbol_counts,
        is_repeat,
        repeat_counts,
        matrix,
    )


def _count_bytes(words: pa.Array, target_bytes: bytes) -> np.ndarray:
    sizes, data = from_binary_array(words, "u1")
    is_target = np.isin(np.arange(256), list(target_bytes))
    return np.add.reduceat(
        is_target[data], sizes_to_offsets(sizes)[:-1], dtype=np.int32
    )


def _in_repeated_window(doc_index: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words covered by an n-gram of REPEAT_WINDOW words that repeats within its document.

    An n-gram can only repeat if its prefix does, so n-grams are extended one word at a time and unique
    ones are pruned. This avoids n-gram hashes, and nearly all candidates are pruned after two words.
    """
    base = len(word_ids) + 1
    doc_index = np.append(doc_index, -1)
    word_ids = np.append(word_ids, 0)
    starts = np.arange(base - 1)
    groups = doc_index[:-1]
    for offset in range(REPEAT_WINDOW):
        in_doc = doc_index[starts + offset] == doc_index[starts]
        starts = starts[in_doc]
        groups = (
            pa.array(groups[in_doc] * base + word_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated].astype(np.int64)
    is_covered = np.zeros(base - 1, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
