"""TF-IDF key term extraction and extractive summarization based on those terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, number, require_columns
from eigenmill.functions.text import passages, tokens
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import checkpoint

SCORE_DECIMALS = 9


def key_terms(df: DataFrame, key: str, text: str, n: int = 5) -> DataFrame:
    """Return the top `n` terms of each text by TF-IDF score.

    `score` = `term_count` * ln(number of texts with at least one token / `text_count`).
    `term_rank` orders by the score rounded to nine decimals, then by term. `key` must be unique.
    """
    require_columns(df, [key, text])
    # Each text has exactly one term at position 0, so counting those terms gives the number of texts.
    term_counts = checkpoint(
        df.select(
            column(key), F.posexplode(tokens(column(text))).alias("position", "term")
        )
        .groupBy(column(key), "term")
        .agg(F.count("*").alias("term_count"), (F.min("position") == 0).alias("opens"))
    )
    vocabulary = checkpoint(
        term_counts.groupBy("term").agg(
            F.count("*").alias("text_count"), F.count_if("opens").alias("openings")
        )
    )
    n_texts = vocabulary.agg(F.sum("openings")).first()[0] or 0
    rank_window = Window.partitionBy(column(key)).orderBy(
        F.rint(F.col("score") * 10**SCORE_DECIMALS).desc(), "term"
    )
    return (
        LookupTable(vocabulary.drop("openings"), ["term"])
        .attach(term_counts.drop("opens"), "inner")
        .withColumn("score", F.expr(f"term_count * ln({number(n_texts)} / text_count)"))
        .withColumn("term_rank", F.row_number().over(rank_window))
        .filter(F.col("term_rank") <= n)
        .select(column(key), "term_rank", "term", "term_count", "text_count", "score")
    )


def summarize_texts(
    df: DataFrame,
    key: str,
    text: str,
    max_passages: int = 2,
    passage_words: int = 25,
    passage_chars: int = 250,
    n_terms: int = 10,
) -> DataFrame:
    """Return an extractive `summary` and the `key_terms` used to select it, for each text with at least one token.

    Passages are sentences of at most `passage_words` words and `passage_chars` characters, from anywhere in the
    text. They are selected greedily by the total score of the key terms they newly cover, which avoids redundancy,
    and are output in their original order. `coverage` is the fraction of the total key term score they cover.
    """
    require_columns(df, [key, text])
    passages_df = checkpoint(
        df.select(
            column(key),
            passages(column(text), passage_words, passage_chars).alias("passages"),
        )
    )
    # Extract terms from the passages, so a token too long for one passage cannot become an uncoverable key term.
    rejoined_df = passages_df.withColumn("passages", F.array_join("passages", " "))
    # Apply a minimum score so a passage is still selected when all of a text's terms have zero IDF.
    ranked_term = F.struct(
        "term_rank",
        "term",
        F.greatest("score", F.lit(10.0**-SCORE_DECIMALS)).alias("score"),
    )
    sorted_terms = F.sort_array(F.collect_list(ranked_term)).alias("subject")
    key_terms_df = (
        key_terms(rejoined_df, key, "passages", n_terms)
        .groupBy(column(key))
        .agg(sorted_terms)
    )

    def annotate_passage(passage: Column, position: Column) -> Column:
        terms = F.array_intersect(F.col("subject.term"), tokens(passage))
        return F.struct(
            position.alias("position"), passage.alias("text"), terms.alias("terms")
        )

    selection_df = (
        passages_df.join(key_terms_df, key)
        .select(
            column(key),
            "subject",
            F.transform("passages", annotate_passage).alias("passages"),
        )
        .withColumns(
            {"chosen": F.slice("passages", 1, 0), "uncovered": F.col("subject")}
        )
    )
    for _ in range(max_passages):
        selection_df = _choose_next_passage(selection_df)
    return selection_df.select(
        column(key),
        F.array_join(F.sort_array("chosen")["text"], " ").alias("summary"),
        F.col("subject.term").alias("key_terms"),
        (1 - _total_score(F.col("uncovered")) / _total_score(F.col("subject"))).alias(
            "coverage"
        ),
    )


def _choose_next_passage(df: DataFrame) -> DataFrame:
    """Add the passage that minimizes the uncovered score (earliest on ties), if it covers any new term."""

    def get_remaining_terms(passage: Column) -> Column:
        return F.filter(
            "uncovered",
            lambda entry: ~F.array_contains(passage["terms"], entry["term"]),
        )

    def score_passage(passage: Column) -> Column:
        return F.struct(
            _total_score(get_remaining_terms(passage)).alias("left"),
            passage.alias("passage"),
        )

    adds_coverage = F.size("left") < F.size("uncovered")
    return (
        df.withColumn(
            "best", F.array_min(F.transform("passages", score_passage))["passage"]
        )
        .withColumn("left", get_remaining_terms(F.col("best")))
        .withColumn(
            "chosen",
            F.when(adds_coverage, F.array_append("chosen", F.col("best"))).otherwise(
                F.col("chosen")
            ),
        )
        .withColumn("uncovered", F.col("left"))
    )


def _total_score(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, entry: acc + entry["score"])
