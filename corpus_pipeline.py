"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage is written to Parquet and read back by the next, so every stage sees exactly the previous stage's output,
and an executor failure never requires recomputing more than one stage.

Every stage treats null text as empty, processes long text without truncation, sorts null ids last, and returns an
empty result for empty input. Additional columns, regardless of name, pass through all stages except the last.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill import cli
from eigenmill.llm import bpe, jobs, simhash
from eigenmill.llm.batches import configure_arrow_batch_size
from eigenmill.llm.line_dedup import remove_repeated_runs
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below the threshold.

    Duplicate rows get the same score. If there are no labels, all documents are kept.
    """
    configure_arrow_batch_size(spark)
    return docs.filter(
        jobs.quality_score(docs, load_table(spark, sf_dir, "labels"))
        >= jobs.MIN_QUALITY
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become empty as a result.

    Rows with the same id and text count as one document and are not deduplicated against each other.
    `n_chars` is recomputed.
    """
    deduped_df = remove_repeated_runs(docs, drop_emptied=True, removed=None)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group: the document with the smallest id, even if its row is duplicated.

    Null texts and texts with no words form a single group.
    """
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the ordered training mix, sampling each document in full zero, one or two times.

    A null source is treated as a separate source, duplicate rows count as separate documents, and texts with no
    words are never sampled.
    """
    return jobs.build_training_mix(docs).documents()


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix and return (`doc_id`, `ids`, `n_tokens`, `decoded_sha256`).

    The hash of the decoded text can be used to verify the round trip.
    """
    configure_arrow_batch_size(spark)
    encoded_df = bpe.round_trip(docs, bpe.ByteBpe.load(jobs.TOKENIZER))
    audit_cols = F.size("ids").cast("long").alias("n_tokens"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "ids", *audit_cols)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the final stage's output.

    The output of every stage is written to a new run folder.
    """
    docs = jobs.load_documents(spark, sf_dir)
    with Folder.for_output(spark, output_dir).new_run() as run_folder:
        for name, stage in STAGES:
            docs = run_folder.write_table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(["run", *sys.argv[1:]], {"run": run})
