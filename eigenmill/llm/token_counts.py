"""Token counting backed by a cache keyed on the content digest and the tokenizer digest.

The digests of all texts are joined to the cached counts. Only distinct cache misses are tokenized, and their
counts are appended to the cache as a new part. Recounting a filtered, reordered or extended corpus therefore
costs a scan plus tokenizing the new texts.
"""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.llm.batches import apply_arrow_kernel
from eigenmill.llm.bpe import ByteBpe, tokenizer_path
from eigenmill.llm.documents import require_document_schema, whole_text
from eigenmill.llm.partitioning import salted_join
from eigenmill.sources.storage import Folder, checkpoint
from eigenmill.sources.tables import create_local_df

_CACHE_ENTRY_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
_MAX_BROADCAST_DIGESTS = 100_000


@dataclass(frozen=True)
class TokenCounter:
    """A batch token-counting function, versioned by a digest of everything the counts depend on."""

    version: str
    count: Callable[[pa.Array], pa.Array]

    @classmethod
    def load(cls, name: str) -> Self:
        """Load a counter that matches `sentencepiece` for a .model file and `tokenizers` for any other file.

        No BOS or EOS token is added, and nothing is truncated or padded.
        """
        content = tokenizer_path(name).read_bytes()
        library = sentencepiece if str(name).endswith(".model") else tokenizers
        version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        if library is sentencepiece:
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            return cls(version, _make_batch_counter(model.encode))
        try:
            return cls(version, ByteBpe.load(name).count)
        except NotImplementedError:
            tokenizer = tokenizers.Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return cls(
                version,
                _make_batch_counter(
                    lambda text: tokenizer.encode(text, add_special_tokens=False)
                ),
            )


@dataclass(frozen=True)
class CountCache:
    """Append-only cache of token counts.

    Each append writes its own folder and marks it complete last, so failed or concurrent jobs are safe.
    """

    folder: Folder

    def entries(self) -> DataFrame:
        paths = [
            part.child("counts").path
            for part in self.folder.complete_children("part-*")
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(_CACHE_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_local_df(spark, [], _CACHE_ENTRY_SCHEMA)
        )

    def counts(self, version: str) -> DataFrame:
        """Return (`digest`, `n_tokens`) for one tokenizer, deduplicating digests written by concurrent jobs."""
        tokenizer_entries = self.entries().filter(F.col("tokenizer") == version)
        return tokenizer_entries.groupBy("digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )

    def append(self, version: str, counts: DataFrame) -> None:
        part = self.folder.child(f"part-{uuid.uuid4().hex}")
        part.write_table(
            "counts",
            counts.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens"),
        )
        part.mark_complete()


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache: CountCache,
    normalise: Callable[[Column], Column] = lambda text: text,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, `n_bytes`, `n_tokens`) for each row's normalised text. The cache is updated eagerly.

    Nulls become empty strings, which have no tokens, and invalid UTF-8 is repaired before `normalise` is applied.
    Long texts are not truncated. Duplicate rows and null ids are counted, other columns are ignored, and empty input
    leaves the cache unchanged.
    """
    require_document_schema(docs, key, text)
    contents = docs.select(
        column(key).alias("id"), normalise(whole_text(text)).alias("content")
    )
    contents = contents.withColumn("digest", F.unhex(F.sha2("content", 256)))
    digests = checkpoint(
        contents.select(
            "id", "digest", F.octet_length("content").cast("long").alias("n_bytes")
        )
    )

    misses = checkpoint(
        digests.select("digest")
        .distinct()
        .join(cache.counts(counter.version), "digest", "anti")
    )
    if n_misses := misses.count():
        # Spark pushes a broadcast join below the shuffle, so with few cache misses only their texts are shuffled.
        missing_digests = (
            F.broadcast(misses) if n_misses <= _MAX_BROADCAST_DIGESTS else misses
        )
        uncached = contents.dropDuplicates(["digest"]).join(
            missing_digests, "digest", "semi"
        )
        cache.append(
            counter.version,
            uncached.withColumn(
                "n_tokens", apply_arrow_kernel(counter.count, "long", F.col("content"))
            ),
        )
    with_counts = salted_join(digests, cache.counts(counter.version), "digest", "id")
    return with_counts.select(F.col("id").alias(key), "n_bytes", "n_tokens")


def _make_batch_counter(
    encode: Callable[[str], object],
) -> Callable[[pa.Array], pa.Array]:
    return lambda texts: pa.array(
        [len(encode(text)) for text in texts.to_pylist()], pa.int64()
    )
