"""Word unigram model with add-one (Laplace) smoothing, used as an exact baseline for language-model scores.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent words are
shipped to the tasks for a map-side lookup, and only the remaining words are joined to the vocabulary. That keeps
the join small and free of hot keys.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.llm.batches import EncodedWords, owners, pieces
from eigenmill.llm.documents import whole_text
from eigenmill.sources.storage import checkpoint

LOOKUP_RESULT_TYPE = (
    "struct<words: long, known: long, logs: double, rare: array<binary>>"
)

# Longer words are replaced by a digest, which bounds the size of the frequent-word lookup table.
_MAX_WORD_BYTES = 32


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words across all texts, with their counts in the training texts."""

    words: pa.Array
    counts: pa.Array

    def look_up(self, words: EncodedWords) -> pa.Array:
        """Return a `LOOKUP_RESULT_TYPE` struct per text: word count, sums over frequent words, and the rare words."""
        keys = _word_keys(words.distinct)
        matched_counts = self.counts.take(pc.index_in(keys, self.words))
        is_rare = np.asarray(matched_counts.is_null())
        counts = matched_counts.fill_null(0).to_numpy()
        rare_words = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_rare)), keys.filter(is_rare)
        )
        stats = (
            np.diff(words.bounds),
            words.sums(counts > 0).astype(np.int64),
            words.sums(np.log10(counts + 1)),
        )
        return pa.StructArray.from_arrays(
            [*stats, words.joined(rare_words)], ["words", "known", "logs", "rare"]
        )


@dataclass(frozen=True)
class UnigramModel:
    """The training count (`trained`) of each `word`, and the numbers of training texts, tokens and distinct tokens.

    Texts are split on ASCII whitespace, A to Z are lowercased, and each text gets one end token.
    """

    counts: DataFrame
    frequent: FrequentWords
    texts: int
    tokens: int
    distinct: int

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `n_tokens`, `n_known`, `train_tokens` and `base_score` to rows with a unique `number` and `looked_up`.

        The score is the sum of log10((c + 1) / (N + V + 1)), where c is the token's count, N the total token count
        and V the vocabulary size, all from the training texts. A token is known if c > 0.
        """
        rare_words = df.select("number", F.explode("looked_up.rare").alias("word"))
        known_by_doc = rare_words.join(
            self.counts.filter("trained > 0"), "word"
        ).groupBy("number")
        rare_sums = known_by_doc.agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("trained") + 1)).alias("logs"),
        )
        base_df = df.withColumn("looked_up", F.col("looked_up").dropFields("rare"))

        n_tokens = F.col("looked_up.words") + 1
        log_count_sum = (
            F.col("looked_up.logs") + F.zeroifnull("logs") + math.log10(self.texts + 1)
        )
        score_cols = {
            "n_tokens": n_tokens,
            "n_known": F.col("looked_up.known")
            + F.zeroifnull("known")
            + int(self.texts > 0),
            "train_tokens": F.lit(self.tokens).cast("long"),
            "base_score": log_count_sum
            - n_tokens * math.log10(self.tokens + self.distinct + 1),
        }
        return (
            base_df.join(rare_sums, "number", "left")
            .withColumns(score_cols)
            .drop("known", "logs")
        )


def fit_unigrams(
    docs: DataFrame, is_training: Column, max_frequent_words: int, text: str = "text"
) -> UnigramModel:
    """Fit word counts on the rows where `is_training` is true, collecting at most `max_frequent_words` words."""
    texts = docs.select(
        whole_text(text).alias("text"), is_training.eqNullSafe(True).alias("training")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "word binary, trained long, seen long"
    )
    counts = checkpoint(
        partial_counts.groupBy("word").sum().toDF("word", "trained", "seen")
    )
    n_texts = texts.filter("training").count()
    n_words, n_distinct = counts.agg(
        F.zeroifnull(F.sum("trained")), F.count_if(F.col("trained") > 0)
    ).first()
    return UnigramModel(
        counts,
        _collect_frequent_words(counts, max_frequent_words),
        n_texts,
        n_words + n_texts,
        n_distinct + (n_texts > 0),
    )


def _collect_frequent_words(counts: DataFrame, limit: int) -> FrequentWords:
    """Collect the words above the lowest count that at most `limit` words exceed, using a histogram of counts."""
    histogram = (
        counts.groupBy("seen")
        .count()
        .orderBy(F.desc("seen"))
        .limit(limit + 1)
        .toArrow()
    )
    counts_over_limit = histogram["seen"].filter(np.cumsum(histogram["count"]) > limit)
    cutoff = counts_over_limit[0].as_py() if len(counts_over_limit) else 0
    top_words = (
        counts.filter(F.col("seen") > cutoff).select("word", "trained").toArrow()
    )
    return FrequentWords(*(values.combine_chunks() for values in top_words))


def _word_keys(words: pa.Array) -> pa.Array:
    # Words never contain a space, so a space-prefixed digest cannot collide with one.
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    digests = [
        " " + hashlib.sha256(word).hexdigest()
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(
        words.cast(pa.binary()), is_long, pa.array(digests, pa.binary())
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[rows] for batch in batches for rows in pieces(batch["text"])):
        words = EncodedWords.folded(chunk["text"])
        in_training = np.asarray(chunk["training"])[owners(words.bounds)]
        train_counts, total_counts = (
            np.bincount(x, minlength=len(words.distinct))
            for x in (words.codes[in_training], words.codes)
        )
        yield pa.record_batch(
            {
                "word": _word_keys(words.distinct),
                "trained": train_counts,
                "seen": total_counts,
            }
        )
