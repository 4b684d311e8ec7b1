"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Tokenize lowercased text into maximal runs of Unicode letters and numbers. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def normalise_label(label: Column) -> Column:
    """Trim and lowercase a manually entered category label."""
    return F.lower(F.trim(label))


def passages(text: Column, max_words: int, max_chars: int = 250) -> Column:
    """Split text into sentences, collapsing whitespace and splitting long sentences into chunks.

    A sentence ends at `.!?` before a space, and at `。！？` anywhere. Every non-whitespace character appears in
    exactly one passage of at most `max_words` words and `max_chars` characters. A long passage is split at a space
    if possible, otherwise after a token, and as a last resort at any character.
    """
    normalized = F.trim(F.regexp_replace(text, r"[\s\p{Z}]+", " "))
    word_char = r"[^ 。！？]"
    sentence_pattern = rf"(?! |\z)(?:{word_char}++(?<![.!?]) ){{0,{max_words - 1}}}+{word_char}*+[。！？]*+"
    bounded_span = f".{{1,{max_chars}}}"
    chunk_pattern = rf"(?s)(?! )(?:{bounded_span}(?![^ ])|{bounded_span}(?![\p{{L}}\p{{N}}])|{bounded_span})"
    sentences = F.regexp_extract_all(normalized, F.lit(sentence_pattern), 0)
    return F.flatten(
        F.transform(
            sentences,
            lambda sentence: F.regexp_extract_all(sentence, F.lit(chunk_pattern), 0),
        )
    )
