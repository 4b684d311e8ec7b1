"""Mix sources to target weights using a low-discrepancy schedule.

Each source is shuffled into one stream of words, repeated as needed to reach its target, and split into equal-size
blocks. Slot i of the mix is assigned to the source whose interval of the cumulative targets contains the i-th van der
Corput point. A source's n-th slot receives its n-th block. As a result, every contiguous range of the mix, not just
the full mix, is within a few blocks of the target weights.

Stream offsets and block numbers are computed in chunks of about the square root of the total row count, so no task
has to hold an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, require_columns
from eigenmill.functions.sampling import uniform
from eigenmill.llm.documents import (
    document_identity,
    pack_row,
    require_document_schema,
    whole_text,
    word_count,
)
from eigenmill.llm.partitioning import RangeBounds, with_offsets
from eigenmill.settings import SEED
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import collect_bounded, create_local_df

# Composite key that identifies a row in a mix, even when the input has duplicate rows.
_PLACEMENT_COLUMNS = ["doc", "stream", "start"]


@dataclass(frozen=True)
class Mix:
    """A scheduled mix of the rows of `docs`.

    `placed` has one row per input row, with its source's `stream` and its `start` offset in that stream. `spans`
    describes the contents of each `slot`: a span of `words` words begins at `first_word` in the document and at
    `position` in the slot, and belongs to the given `epoch` of the source. Slot numbers define the order of the mix
    and are not contiguous.
    """

    docs: DataFrame
    key: str
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return (id, `size`, `source_size`, `target`, `taken`, `source`) per row; `taken` sums over all epochs."""
        words_taken = self.spans.groupBy(*_PLACEMENT_COLUMNS).agg(
            F.sum("words").alias("taken")
        )
        joined = self.placed.join(words_taken, _PLACEMENT_COLUMNS, "left").fillna(
            0, ["taken"]
        )
        return joined.select(
            F.col("doc.id").alias(self.key),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return untruncated input rows in mix order, once per epoch that uses at least half of the row's words."""
        epoch_usage = self.spans.groupBy(*_PLACEMENT_COLUMNS, "size", "epoch").agg(
            F.sum("words").alias("words"),
            F.min(F.struct("slot", "position")).alias("turn"),
        )
        occurrences = epoch_usage.filter("2 * words >= size").select("doc", "turn")
        deduped = self.docs.select(
            _row_identity(self.docs, self.key), pack_row(self.docs)
        ).dropDuplicates(["doc"])
        return (
            deduped.join(occurrences, "doc")
            .orderBy("turn.slot", "turn.position")
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    volume: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = SEED,
    max_sources: int = 100_000,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mix:
    """Schedule a mix of `volume` times the corpus word count, allocated across sources by weight.

    `weights` is either a mapping from source to weight, where omitted sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. No source is read more than `max_epochs` times; any shortfall
    is redistributed to the others. Each source then contributes its target, rounded to a whole word.

    Null is treated as a regular source. Texts that are null or have no words have size 0 and are never selected.
    Duplicate rows and rows with a null id are separate documents, and a long text spans multiple blocks. Additional
    columns may have any name and affect only a row's shuffle position. The mix depends on the rows and `seed`, not
    on the input partitioning. Empty input gives an empty mix. Raises `TooLargeError` if there are more than
    `max_sources` sources.
    """
    require_document_schema(docs, key, text)
    require_columns(docs, [source])
    if volume < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "the volume must not be negative, and the epochs and the block size must be positive"
        )
    spark = docs.sparkSession
    metadata_cols = column(source).cast("string").alias("source"), word_count(
        whole_text(text)
    ).alias("size")
    doc_sizes = checkpoint(docs.select(_row_identity(docs, key), *metadata_cols))

    totals = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
        max_sources,
        "sources",
    )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names, word_counts, row_counts = ([row[i] for row in totals] for i in range(3))
    limits = [Fraction(max_epochs) * size for size in word_counts]
    targets = allocate_capped_shares(
        Fraction(volume) * sum(word_counts), _resolve_weights(names, weights), limits
    )
    quotas = [
        min(round(target), math.floor(limit)) for target, limit in zip(targets, limits)
    ]
    chunk_counts = [
        math.ceil(count / math.sqrt(sum(row_counts))) for count in row_counts
    ]
    streams = create_local_df(
        spark,
        zip(
            names,
            range(len(names)),
            word_counts,
            map(float, targets),
            quotas,
            chunk_counts,
        ),
        "name string, stream int, source_size bigint, target double, quota bigint, chunks bigint",
    )

    placed = checkpoint(_shuffle_into_streams(doc_sizes, streams, seed))
    slots = build_block_schedule(spark, [-(-quota // block_words) for quota in quotas])
    return Mix(
        docs,
        key,
        placed,
        _split_into_blocks(placed, block_words).join(slots, ["stream", "block"]),
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], limits: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate `total` by weight, capping each share at its limit and redistributing the excess by weight."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: limits[i] / weights[i],
    ):
        shares[i] = min(limits[i], total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def build_block_schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Return (`slot`, `stream`, `block`) rows that evenly interleave `block_counts[i]` blocks of each stream i.

    The first 2^m van der Corput points, scaled by 2^m, are the bit-reversed slot numbers, a permutation of [0, 2^m).
    Each stream therefore gets exactly its block count, and slots whose points fall beyond the last stream are unused.
    """
    bits = max(sum(block_counts) - 1, 1).bit_length()
    point_sql = " | ".join(
        f"shiftleft(shiftright(id, {bit}) & 1, {bits - 1 - bit})" for bit in range(bits)
    )
    slots = spark.range(1 << bits).selectExpr(
        "id AS slot", f"{point_sql} AS point", f"id div {1 << bits // 2} AS chunk"
    )
    stream = RangeBounds(list(accumulate(block_counts))).range_of(F.col("point"))
    used_slots = slots.filter(F.col("point") < sum(block_counts)).select(
        "slot", "chunk", stream.alias("stream")
    )
    return with_offsets(
        used_slots, "block", "stream", "chunk", ["slot"], F.lit(1)
    ).select("slot", "stream", "block")


def _row_identity(docs: DataFrame, key: str) -> Column:
    values = [column(name).cast("string") for name in docs.columns]
    return document_identity(key, *values, *(value.isNull() for value in values)).alias(
        "doc"
    )


def _resolve_weights(
    names: Sequence[str | None], weights: Mapping[str | None, float] | Sequence[float]
) -> list[Fraction]:
    weight_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    if any(weight < 0 for weight in weight_by_source.values()):
        raise ValueError("weights must not be negative")
    return [Fraction(weight_by_source.get(name, 0)) for name in names]


def _shuffle_into_streams(
    doc_sizes: DataFrame, streams: DataFrame, seed: int
) -> DataFrame:
    joined = doc_sizes.join(
        F.broadcast(streams), F.col("source").eqNullSafe(F.col("name"))
    )
    chunked = joined.withColumn("draw", uniform("doc", seed=seed)).withColumn(
        "chunk", F.expr("floor(draw * chunks)")
    )
    placed = with_offsets(
        chunked, "start", "stream", "chunk", ["draw", "doc"], F.col("size")
    )
    return placed.select(
        *_PLACEMENT_COLUMNS, "size", "source", "source_size", "target", "quota"
    )


def _split_into_blocks(placed: DataFrame, block_words: int) -> DataFrame:
    """Split each document into spans at block boundaries, once per epoch, truncating at the source's quota."""
    doc_blocks = (
        placed.filter("size > 0 AND start < quota")
        .withColumn(
            "epoch",
            F.expr("explode(sequence(0L, (quota - start - 1) div source_size))"),
        )
        .withColumn("low", F.expr("epoch * source_size + start"))
        .withColumn("high", F.expr("least(low + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(low div {block_words:d}, (high - 1) div {block_words:d}))"
            ),
        )
    )
    block_start = F.col("block") * block_words
    low = F.greatest("low", block_start)
    high = F.least("high", block_start + block_words)
    span_cols = {
        "position": low - block_start,
        "first_word": low - F.col("low"),
        "words": high - low,
    }
    return doc_blocks.withColumns(span_cols).select(
        *_PLACEMENT_COLUMNS, "size", "epoch", "block", *span_cols
    )
