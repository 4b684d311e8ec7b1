"""Spam classification for short messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.text import tokens
from eigenmill.operators.features import (
    SPLIT,
    select_features,
    train_test_split,
    get_train_rows,
)
from eigenmill.operators.naive_bayes import fit_naive_bayes
from eigenmill.sources.tables import load_table

__all__ = ["spam_filter"]

TABLE = "inbox_messages"
KEY = "message_id"
TEXT = "body"
LABEL = "is_spam"


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key, body and label of each message. The result may contain exact duplicate rows."""
    return select_features(load_table(spark, data_dir, TABLE), [KEY, TEXT, LABEL])


def spam_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a naive Bayes classifier on the labelled training messages and classify every message.

    Training rows are deduplicated by normalized text and label, so a bulk campaign counts as one example.
    Each token is counted at most once per message.
    """
    messages = train_test_split(load_messages(spark, data_dir), KEY)
    normalized_text = F.array_join(tokens(F.col(TEXT)), " ").alias(TEXT)
    train_df = get_train_rows(messages).select(normalized_text, LABEL).distinct()
    model = fit_naive_bayes(train_df, TEXT, LABEL, count_repeats=False, shrinkage=4)
    scored = model.transform(messages.dropDuplicates([KEY]), TEXT)
    return scored.selectExpr(
        KEY, SPLIT, LABEL, "probability", "probability > 0.5 AS predicted"
    )
