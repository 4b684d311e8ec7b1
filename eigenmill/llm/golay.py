"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's hash keys are the
codeword indices that it and its 23 one-bit neighbours decode to, which gives either one key or six. Two words
within Hamming distance 2 share such a neighbour, and therefore a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def nearby_codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's hash keys as a row of six values, padded with -1."""
    xor_masks = _SYNDROME_TABLE[_syndromes(words)]
    return np.where(xor_masks < 0, -1, xor_masks ^ (words >> _CHECK_BITS)[:, None])


def _syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> shift + _CHECK_BITS & 1) * (_GENERATOR << shift)
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's leading bits into the indices of its nearby codewords."""
    bit_masks = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_syndromes(errors))]
    flips = np.array([0, *bit_masks])
    xor_masks = (
        flips ^ errors[np.arange(len(errors))[:, None] ^ _syndromes(flips)]
    ) >> _CHECK_BITS
    return np.array(
        [[*sorted(set(row)), -1, -1, -1, -1, -1][:6] for row in xor_masks.tolist()],
        np.int16,
    )


_SYNDROME_TABLE = _build_syndrome_table()
