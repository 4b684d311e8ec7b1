"""Key terms, summaries and topic modeling for blog posts. A repost with a different id counts as a separate post."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.operators.features import select_features
from eigenmill.operators.key_terms import key_terms, summarize_texts
from eigenmill.operators.topics import fit_topic_model
from eigenmill.sources.storage import Folder, checkpoint
from eigenmill.sources.tables import load_table

__all__ = ["blog_key_terms", "discover_blog_topics", "summarize_blog_posts"]

KEY = "post_id"
TEXT = "body"
N_TOPICS = 6


def blog_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five most distinctive terms of each post."""
    return key_terms(_load_posts(spark, data_dir), KEY, TEXT).withColumnRenamed(
        "text_count", "post_count"
    )


def summarize_blog_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extractive summary of each post from the one or two sentences that best cover its key terms."""
    return summarize_texts(_load_posts(spark, data_dir), KEY, TEXT)


def discover_blog_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a six-topic model and label each post with its dominant topic and that topic's top ten terms.

    Writes a report with the top terms, the number of passes and whether the fit converged.
    """
    posts_df = checkpoint(_load_posts(spark, data_dir))
    model = fit_topic_model(posts_df, KEY, TEXT, N_TOPICS)
    fit_summary = {
        "topics": model.descriptions,
        "passes": model.passes,
        "converged": model.converged,
    }
    Folder.for_output(spark, output_dir).report("fit", fit_summary)
    return model.transform(posts_df, KEY, TEXT).select(
        KEY, "topic_id", "topic_weights", "topic_terms"
    )


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_features(
        load_table(spark, data_dir, "blog_posts"), [KEY, TEXT]
    ).dropDuplicates([KEY])
