"""Pre-tokenization for byte-level BPE tokenizers, vectorized over a batch of texts.

A word is an added token, an English contraction, or a run of letters, digits or symbols with at most one leading
space. The remaining whitespace forms its own runs, excluding the last character before a word.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from eigenmill.llm.batches import EncodedWords, to_flat_bytes, from_flat_bytes

# Suffixes that form one word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# One example of each non-whitespace character class: letter, digit and symbol.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def pretokenize(texts: pa.Array, added_tokens: Collection[str] = ()) -> EncodedWords:
    """Split valid UTF-8 texts into words. Every byte belongs to exactly one word."""
    data, text_offsets = to_flat_bytes(texts)
    joined = data.tobytes().decode()
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    char_offsets = np.searchsorted(char_to_byte, text_offsets)

    pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    text_ranges = (
        pairwise(char_offsets.tolist())
        if added_tokens and pattern.search(joined)
        else ()
    )
    added_spans = [
        match.span()
        for text_range in text_ranges
        for match in pattern.finditer(joined, *text_range)
    ]
    hard_boundaries = np.zeros(len(char_to_byte), bool)
    hard_boundaries[char_offsets] = hard_boundaries[np.array(added_spans, int)] = True

    is_start = _find_word_starts(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), hard_boundaries
    )
    for start, stop in added_spans:
        is_start[start + 1 : stop] = False
    word_offsets = char_to_byte[np.flatnonzero(is_start)]
    return EncodedWords.of(
        from_flat_bytes(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def _find_word_starts(
    code_points: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points that start a word. No word or splitting rule crosses `hard_boundaries`."""
    char_classes = _classify_code_points(code_points)
    is_start = hard_boundaries.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _WHITE_SPACE_CLASS
    before_word = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_start[before_word] = True
    is_start[before_word + 1] = code_points[before_word] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Uses `tokenizers` because Unicode versions differ on new letters."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    lookup = np.zeros(max(code_points.max(initial=0), 127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        matches = (
            i
            for i, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(split(example + chr(code_point))) == 1
        )
        lookup[code_point] = next(matches, _WHITE_SPACE_CLASS)
    return lookup[code_points]
