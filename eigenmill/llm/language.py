"""Compression-based language identification: a text compresses best with a dictionary of its own language.

Each language's dictionary is a sample of its texts, used as a Zstandard raw-content dictionary. The samples are
the entire model, so they are serialized with the tasks and classification needs no shuffle.

Predictions should depend only on vocabulary. Formatting is therefore stripped, each text's words are deduplicated,
and the samples store their words in reverse order so that boilerplate, such as a licence line, cannot match in full.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, require_columns
from eigenmill.llm.batches import apply_arrow_kernel
from eigenmill.llm.documents import require_document_schema, whole_text
from eigenmill.sources.tables import collect_bounded

UNDETERMINED = "und"

_EXCERPT_BYTES = 512
# Texts are compressed in frames of this size. In larger frames, back-references would outweigh dictionary matches.
_FRAME_BYTES = 4096
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one dictionary per language, most frequent first, and a Zstandard compression level."""

    dictionaries: dict[str, bytes]
    level: int = 3

    def identify(
        self,
        docs: DataFrame,
        min_margin: float = 0.02,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Predict each text's language and return (id, `language`, `closest`, `margin`, `score`) for every row.

        `closest` is the language with the smallest compressed size; ties go to the most frequent language. `margin`
        is its relative size reduction over the runner-up. `language` is `closest`, or 'und' if the margin is below
        `min_margin`. `score` is the closest language's normalised weight, where each extra byte halves a weight.

        If the text is null or has no letters, or the model has no languages, both language columns are 'und' and
        the margin and score are 0. Long texts are not truncated, duplicate rows and null ids are classified as
        usual, other columns are ignored, and empty input gives empty output.
        """
        require_document_schema(docs, key, text)
        input_text = F.when(
            whole_text(text).rlike(r"\p{L}"), whole_text(text)
        ).otherwise("")
        prediction = apply_arrow_kernel(
            self._classify, "closest string, margin double, score double", input_text
        )
        predictions = docs.select(column(key), prediction).toDF("id", "verdict")
        language = F.when(
            F.col("verdict.margin") >= min_margin, F.col("verdict.closest")
        ).otherwise(UNDETERMINED)
        return predictions.select(
            F.col("id").alias(key), language.alias("language"), "verdict.*"
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        languages = list(self.dictionaries)
        compressors = [self._compressor(self.dictionaries[lang]) for lang in languages]

        def classify_text(text: str) -> tuple[str, float, float]:
            if not text or not languages:
                return UNDETERMINED, 0.0, 0.0
            content = _join_words(dict.fromkeys(_split_words(text)))
            frames = [
                content[start : start + _FRAME_BYTES]
                for start in range(0, len(content), _FRAME_BYTES)
            ]
            sizes = np.array(
                [
                    sum(len(cctx.compress(frame)) for frame in frames)
                    for cctx in compressors
                ],
                float,
            )
            smallest, runner_up, *_ = *np.sort(sizes), np.inf
            return (
                languages[sizes.argmin()],
                1 - smallest / runner_up,
                1 / np.exp2(smallest - sizes).sum(),
            )

        result_type = pa.struct(
            {"closest": pa.string(), "margin": pa.float64(), "score": pa.float64()}
        )
        return pa.array(list(map(classify_text, texts.to_pylist())), result_type)

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        parameters = zstandard.ZstdCompressionParameters.from_level(
            self.level, source_size=_FRAME_BYTES, dict_size=len(content), min_match=4
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        )


def fit_language_identifier(
    docs: DataFrame,
    dictionary_bytes: int = 2**18,
    max_languages: int = 200,
    text: str = "text",
    language: str = "lang",
) -> LanguageIdentifier:
    """Build each language's dictionary by uniformly sampling up to `dictionary_bytes` of excerpts from its texts.

    Rows with a null language or no letters are skipped. Sampling is without replacement and depends only on the
    texts. Raises `TooLargeError` if the excerpts exceed the capacity of `max_languages` dictionaries.
    """
    require_columns(docs, [text, language])
    num_buckets = max(dictionary_bytes // _EXCERPT_BYTES, 1)
    labelled = docs.select(
        column(language).cast("string").alias("language"),
        whole_text(text).alias("text"),
    )
    labelled = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.select(
        "language", F.col("text").cast("binary").alias("content")
    )
    starts = F.sequence(F.lit(1), F.length("content"), F.lit(_EXCERPT_BYTES))
    chunks = F.transform(
        starts, lambda start: F.substring("content", start, _EXCERPT_BYTES)
    )
    excerpts = labelled.select(
        "language", F.explode(chunks).alias("excerpt")
    ).withColumn("draw", F.xxhash64("excerpt"))
    # Keep the lowest-hash excerpt per bucket. Map-side aggregation bounds the shuffle, however large a language is.
    sampled = excerpts.groupBy("language", F.pmod("draw", num_buckets)).agg(
        F.min_by("excerpt", "draw"), F.count("*")
    )

    samples = defaultdict(list)
    excerpt_counts = Counter()
    for lang, _, excerpt, n in sorted(
        collect_bounded(sampled, max_languages * num_buckets, "excerpts of languages")
    ):
        samples[lang].append(
            _join_words(reversed(_split_words(excerpt.decode(errors="ignore"))))
        )
        excerpt_counts[lang] += n
    return LanguageIdentifier(
        {lang: b"".join(samples[lang]) for lang, _ in excerpt_counts.most_common()}
    )


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(None, _NON_LETTER_BYTES).split()


def _join_words(words: Iterable[bytes]) -> bytes:
    return b" ".join([b"", *words])
