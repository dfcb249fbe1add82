"""Fuzzy blocking keys for 64-bit fingerprints, based on the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. Decoding a word and its 23 neighbours yields one or six codewords. Two words within
distance 2 have overlapping neighbourhoods, so they share a codeword.

Each fingerprint is split into three segments. If two bits differ, one segment is unchanged and the next
has at most two errors. Each key therefore combines one exact segment with one codeword of the next.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A word is 12 index bits followed by 11 check bits.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS = 23, 11

# (lowest bit, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def build_correction_table() -> np.ndarray:
    """Map each syndrome to up to six XOR masks that turn a word's index bits into those of nearby codewords.

    Unused entries are -1.
    """
    bit_masks = 1 << np.arange(WORD_BITS)
    errors = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(bit_masks.tolist(), weight)
        ]
    )
    error_table = errors[np.argsort(compute_syndromes(errors))]
    flips = np.append(0, bit_masks)
    corrections = np.sort(
        (flips ^ error_table[compute_syndromes(error_table[:, None] ^ flips)])
        >> CHECK_BITS,
        axis=1,
    )
    corrections[np.diff(corrections, axis=1, prepend=-1) == 0] = -1
    return np.sort(corrections, axis=1)[:, -6:]


def find_nearby_codewords(
    words: np.ndarray, correction_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word positions and the indices of their nearby codewords."""
    corrections = correction_table[compute_syndromes(words)]
    positions, slots = np.nonzero(corrections >= 0)
    return positions, words[positions] >> CHECK_BITS ^ corrections[positions, slots]


def compute_blocking_keys(
    fingerprints: np.ndarray, correction_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints and blocking keys, with 3 to 18 keys per fingerprint.

    Fingerprints within Hamming distance MAX_DISTANCE share at least one key.
    """
    segments = [
        fingerprints >> low_bit & (1 << width) - 1 for low_bit, width in SEGMENTS
    ]
    key_fingerprints, keys = [], []
    for index, segment in enumerate(segments):
        positions, codewords = find_nearby_codewords(
            segments[(index + 1) % len(segments)], correction_table
        )
        key_fingerprints.append(fingerprints[positions])
        keys.append(
            (index << WORD_BITS | segment[positions]) << (WORD_BITS - CHECK_BITS)
            | codewords
        )
    return np.concatenate(key_fingerprints), np.concatenate(keys)
