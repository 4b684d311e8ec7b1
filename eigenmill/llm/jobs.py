"""Jobs that run the document operators with production settings on the `documents` and `labels` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.llm import bpe, simhash
from eigenmill.llm.batches import configure_arrow_batch_size
from eigenmill.llm.documents import in_fold, whole_text
from eigenmill.llm.exact_dedup import exact_duplicates
from eigenmill.llm.language import fit_language_identifier
from eigenmill.llm.likelihood import score_documents
from eigenmill.llm.line_dedup import remove_repeated_runs
from eigenmill.llm.mixing import Mix, mix_sources
from eigenmill.llm.quality import fit_quality_model
from eigenmill.llm.spotsigs import SpotSigs
from eigenmill.llm.token_counts import CountCache, TokenCounter, count_tokens
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import load_table

__all__ = [
    "count_document_tokens",
    "encode_and_decode",
    "find_exact_duplicates",
    "find_near_duplicates",
    "find_similar_prose",
    "identify_languages",
    "mix_document_sources",
    "remove_repeated_lines",
    "score_likelihood",
    "score_quality",
]

TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the session to use small Arrow batches and load the `documents` table."""
    configure_arrow_batch_size(spark)
    return load_table(spark, data_dir, "documents")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train a quality classifier on 80% of the labels, holding out the rest, and return its score column."""
    return fit_quality_model(docs, labels.filter(~in_fold("doc_id", 0, 5))).score()


def build_training_mix(docs: DataFrame) -> Mix:
    """Mix sources with cycling weights 5, 2 and 1, a budget of 150% of the words, and at most two epochs each."""
    return mix_sources(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that differ only in whitespace, and keep the longest of each group."""
    return exact_duplicates(
        load_table(spark, data_dir, "documents"), priority=-F.length(whole_text("text"))
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster texts transitively, linking those whose SimHash fingerprints are within Hamming distance 4."""
    return simhash.near_duplicates(
        load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def find_similar_prose(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster texts whose SpotSigs similarity is at least `threshold`, ignoring boilerplate like menus and banners."""
    return SpotSigs().near_duplicates(load_documents(spark, data_dir), threshold)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every run of at least three lines or 200 characters that occurs earlier in the corpus."""
    return remove_repeated_runs(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix takes from each document."""
    return build_training_mix(
        load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).usage()


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text for quality, and flag those held out from training."""
    docs = load_documents(spark, data_dir)
    score = quality_score(docs, load_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", in_fold("doc_id", 0, 5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every text's language.

    `lang_pred` is the best-matching language. `lang_accepted` is the same, or 'und' if the margin is too small.
    """
    docs = load_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, 4)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    renamed = predictions.withColumnsRenamed(
        {"closest": "lang_pred", "language": "lang_accepted"}
    )
    return renamed.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "lang_accepted",
        "margin",
    )


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Compute every text's log10 probability under the word unigram model and the attention model.

    Both models are trained on six sevenths of the documents.
    """
    return score_documents(
        load_documents(spark, data_dir),
        ~in_fold("doc_id", 2, 7),
        bpe.ByteBpe.load(tokenizer),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = TOKENIZER,
    limit: int = 1024,
) -> DataFrame:
    """Count every text's tokens and flag those over the limit.

    The counts are cached in `output_dir`, so a later run with the same directory encodes only new texts.
    """
    cache = CountCache(Folder.for_output(spark, output_dir))
    counts = count_tokens(
        load_documents(spark, data_dir), TokenCounter.load(tokenizer), cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Encode and decode every text, returning SHA-256 digests of the token ids and decoded text for auditing."""
    return bpe.round_trip(
        load_documents(spark, data_dir), bpe.ByteBpe.load(tokenizer)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
