"""Document log-likelihood under the attention model and a word unigram baseline.

The texts are scanned twice: once to count words and once to build both models' inputs. They are never shuffled.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.llm.attention import Attention
from eigenmill.llm.batches import EncodedWords, apply_arrow_kernel
from eigenmill.llm.bpe import ByteBpe
from eigenmill.llm.documents import require_document_schema, whole_text
from eigenmill.llm.language_model import SubwordEncoder, fit_language_model
from eigenmill.llm.unigrams import LOOKUP_RESULT_TYPE, fit_unigrams
from eigenmill.sources.storage import checkpoint


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer: ByteBpe,
    network: Attention = Attention(),
    epochs: int = 1,
    frequent_words: int = 2**18,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`) for every row.

    Both models are trained on all rows where `is_training` is true; the rest are held out. `score` is the text's
    log10 probability under the attention model, and the other metrics come from `Unigrams.with_scores`.

    Null texts and texts without words consist of just the end-of-sequence token, and long texts are not truncated.
    Duplicate rows count each time, ids may be null, other columns are ignored, and empty input gives empty output.
    `frequent_words` does not affect the results.
    """
    require_document_schema(docs, key, text)
    df = docs.select(column(key), ~is_training.eqNullSafe(True), whole_text(text)).toDF(
        "id", "held_out", "text"
    )
    unigrams = fit_unigrams(df, ~F.col("held_out"), frequent_words)
    frequent_vocab = unigrams.frequent
    encoder = SubwordEncoder.of(tokenizer, unigrams.frequent.words)

    def featurize(texts: pa.Array) -> pa.Array:
        words = EncodedWords.folded(texts)
        return pa.StructArray.from_arrays(
            [frequent_vocab.look_up(words), encoder.pack(words)], ["looked_up", "ids"]
        )

    features = df.withColumn(
        "text",
        apply_arrow_kernel(
            featurize, f"looked_up {LOOKUP_RESULT_TYPE}, ids binary", F.col("text")
        ),
    )
    # Checkpoint to materialize the non-deterministic row ids before anything depends on them.
    indexed = checkpoint(
        features.select(
            "id", "held_out", "text.*", F.monotonically_increasing_id().alias("number")
        )
    )
    model = fit_language_model(
        indexed.filter("NOT held_out"), tokenizer, network, epochs=epochs
    )
    scored = unigrams.with_scores(
        indexed.withColumn("score", model.score(F.col("ids")))
    )
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    return scored.select(F.col("id").alias(key), "held_out", *metric_cols)
