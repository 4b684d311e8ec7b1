"""A binary multinomial naive Bayes text classifier.

The vocabulary grows with the data, so the model is a table of token weights and scoring is a join. An empty
sentinel token is appended to every document. Its count is the document count, its weight is the prior log
odds, and it prevents the inner join from dropping documents that have no in-vocabulary tokens.
"""

import math
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, number, quote, require_columns
from eigenmill.functions.text import tokens
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import Folder, checkpoint
from eigenmill.sources.tables import create_local_df

# Weights are quantized to this step so that their sums are exact and independent of summation order.
_WEIGHT_STEP = 2.0**-38


class NaiveBayesClassifier:
    """A classifier that stores each `_token`'s contribution (`_weight`) to the positive-class log odds."""

    def __init__(self, weights: DataFrame, count_repeats: bool):
        self.weights = LookupTable(weights, ["_token"])
        self.count_repeats = count_repeats

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            folder.read_table("token_weights"), **folder.read_document("text_filter")
        )

    def save(self, folder: Folder) -> None:
        folder.write_table("token_weights", self.weights.table)
        folder.write_document("text_filter", {"count_repeats": self.count_repeats})

    def transform(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace the text column with `log_odds` and `probability`. The other columns must form a unique key."""
        require_columns(df, [text_col])
        key_cols = [quote(name) for name in df.columns if name != text_col]
        weighted_df = self.weights.attach(
            df.select(*key_cols, _explode_tokens(text_col, self.count_repeats)), "inner"
        )
        scored_df = weighted_df.groupBy(*key_cols).agg(
            F.sum("_weight").alias("log_odds")
        )
        return scored_df.withColumn("probability", F.expr("1 / (1 + exp(-log_odds))"))


def fit_naive_bayes(
    df: DataFrame,
    text_col: str,
    label_col: str,
    *,
    count_repeats: bool = True,
    shrinkage: float | None = None,
) -> NaiveBayesClassifier:
    """Fit the classifier on rows with a non-null boolean label.

    If `count_repeats` is False, tokens are deduplicated per document (Metsis, Androutsopoulos and Paliouras
    2006), which prevents one very long document from dominating its class.

    The default is Laplace (add-one) smoothing, which biases rare tokens towards the smaller class. With
    `shrinkage`, that pseudocount is split in proportion to class size, so rare tokens get near-zero weights.
    """
    require_columns(df, [text_col, label_col])
    counts_df = checkpoint(
        df.filter(column(label_col).isNotNull())
        .select(
            column(label_col).alias("label"), _explode_tokens(text_col, count_repeats)
        )
        .groupBy("_token")
        .agg(
            F.expr("count_if(label) AS positive"),
            F.expr("count_if(NOT label) AS negative"),
        )
    )
    totals_df = counts_df.groupBy(F.col("_token") != "").agg(
        F.count("*"), F.sum("positive"), F.sum("negative")
    )
    totals_by_is_word = {is_word: totals for is_word, *totals in totals_df.collect()}
    vocab_size, *class_token_counts = totals_by_is_word.get(True, (0, 0, 0))
    _, n_positive_docs, n_negative_docs = totals_by_is_word.get(False, (0, 0, 0))

    pseudocounts = [
        1 if shrinkage is None else shrinkage * (n + 1) / (sum(class_token_counts) + 2)
        for n in class_token_counts
    ]
    positive_log_prob, negative_log_prob = (
        f"ln(({count_col} + {number(pseudocount)}) / {number(n + pseudocount * vocab_size)})"
        for count_col, n, pseudocount in zip(
            ("positive", "negative"), class_token_counts, pseudocounts
        )
    )
    prior_rows = [("", math.log((n_positive_docs + 1) / (n_negative_docs + 1)))]
    weights = (
        counts_df.filter("_token != ''")
        .selectExpr("_token", f"{positive_log_prob} - {negative_log_prob} AS _weight")
        .union(
            create_local_df(
                df.sparkSession, prior_rows, "_token string, _weight double"
            )
        )
        .withColumn("_weight", F.rint(F.col("_weight") / _WEIGHT_STEP) * _WEIGHT_STEP)
    )
    return NaiveBayesClassifier(weights, count_repeats)


def _explode_tokens(text_col: str, count_repeats: bool) -> Column:
    words = tokens(column(text_col))
    return F.explode(
        F.array_append(words if count_repeats else F.array_distinct(words), "")
    ).alias("_token")
