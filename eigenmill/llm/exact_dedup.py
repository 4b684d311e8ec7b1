"""Sort-based exact deduplication.

The normalised texts are range-partitioned on sampled boundaries, Spark's external sort makes equal texts
adjacent, and each text is compared in full with the previous one. Equality never depends on a hash, and the
texts are shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.llm.documents import (
    require_document_schema,
    whole_text,
    without_white_space,
)
from eigenmill.llm.partitioning import RangeBounds
from eigenmill.sources.storage import checkpoint

_PREFIX_BYTES = 16


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    priority: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group rows by normalised text and return (id, `keep_id`, `group_size`, `kept`, `text_sha256`) for every row.

    Each group keeps the row with the lowest `priority`, breaking ties by smallest id with nulls last. Null texts
    are treated as empty. Duplicate rows all count towards `group_size`, and `kept` is true for exactly one row per
    group. Texts of any length are compared in full, other columns are ignored, and empty input gives empty output.
    """
    require_document_schema(docs, key, text)
    doc_id = column(key).cast("long")
    priority = F.lit(0) if priority is None else priority
    rank = F.struct(
        priority.alias("priority"), doc_id.isNull().alias("unnamed"), doc_id.alias("id")
    )
    ranked = docs.select(rank.alias("rank"), whole_text(text).alias("text"))

    runs = checkpoint(_with_run_stats(ranked, normalise(F.col("text")).cast("binary")))
    # At most two runs per partition touch a range boundary, which bounds the broadcast size.
    merged = runs.join(
        F.broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    )
    return merged.select(
        F.col("id").alias(key),
        F.coalesce("winner.best", "best")["id"].alias("keep_id"),
        F.coalesce("total", "length").alias("group_size"),
        (
            F.col("opens_run") & (F.coalesce("winner.range", "range") == F.col("range"))
        ).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _with_run_stats(df: DataFrame, content: Column) -> DataFrame:
    """Assign each row to a run of adjacent equal texts, and add the run's minimum rank (`best`) and `length`."""
    bounds = RangeBounds.sample(
        df, _range_key(_abbreviated_key(content, _digest(content)))
    )
    hashed = df.select("rank", content.alias("content")).withColumn(
        "digest", _digest(F.col("content"))
    )
    abbreviated_key = _abbreviated_key(F.col("content"), F.col("digest"))
    with_range = hashed.withColumn(
        "range", bounds.range_of(_range_key(abbreviated_key))
    )

    sort_window = Window.partitionBy("range").orderBy("content", "rank")
    is_run_start = ~F.col("content").eqNullSafe(F.lag("content").over(sort_window))
    on_lower, on_upper = (
        bounds.cut(F.col("range") + offset).startswith(abbreviated_key)
        for offset in (-1, 0)
    )
    flagged = (
        with_range.repartitionById(bounds.ranges, "range")
        .withColumns(
            {"opens_run": is_run_start, "place": F.row_number().over(sort_window)}
        )
        .withColumn(
            "content",
            F.when(F.col("opens_run") & (on_lower | on_upper), F.col("content")),
        )
    )
    numbered = flagged.withColumn(
        "run",
        F.count_if("opens_run").over(Window.partitionBy("range").orderBy("place")),
    )
    run_window = Window.partitionBy("range", "run")
    run_stats = F.min("rank").over(run_window).alias("best"), F.count("*").over(
        run_window
    ).alias("length")
    return numbered.select(
        "rank.id", "digest", "range", "run", "opens_run", "content", *run_stats
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Compute `winner` and `total` across partitions for runs on a range boundary. Only these retain their content."""
    groups = runs.filter(F.col("content").isNotNull()).groupBy("content")
    merged = groups.agg(
        F.min(F.struct("best", "range")).alias("winner"),
        F.sum("length").alias("total"),
        F.collect_list(F.struct("range", "run")).alias("parts"),
    )
    return merged.select(F.inline("parts"), "winner", "total")


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _abbreviated_key(content: Column, digest: Column) -> Column:
    """Build a short key from the leading bytes plus part of the digest, so texts sharing a prefix can be split up."""
    return F.concat(
        F.hex(F.rpad(content, _PREFIX_BYTES, F.lit(b"\0"))),
        F.hex(F.substring(digest, 1, 8)),
    )


def _range_key(abbreviated_key: Column) -> Column:
    """Salt the key with a hash of the row's rank, so a very large group of duplicates can span partitions."""
    return F.concat(abbreviated_key, F.hex(F.hash("rank")))
