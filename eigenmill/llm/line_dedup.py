"""Deduplication of repeated runs of lines by winnowing (Schleimer, Wilkerson and Aiken 2003).

1. Hash every line. Each line starts a window, the shortest span that qualifies as a run, whose minimum hash is a
   fingerprint. Two copies of a run contain the same window, so they share a fingerprint.
2. Join positions on their fingerprints, and discard those whose fingerprint is unique.
3. Extend the remaining positions backwards and forwards. A line may occur millions of times, so instead of a
   pairwise comparison, positions are grouped by each extension and matched with the earliest in their group.
4. Merge overlapping matches into full runs, and delete those from the later documents.

Only hashes are shuffled until the last step, which joins the deletions to the texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, quote
from eigenmill.llm.documents import (
    WHITE_SPACE,
    document_identity,
    pack_row,
    require_document_schema,
    whole_text,
)
from eigenmill.llm.partitioning import salted_join
from eigenmill.sources.storage import checkpoint


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    drop_emptied: bool = False,
    removed: str | None = "removed_lines",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from each text, preserving all other columns.

    Texts with nothing to remove are returned unchanged, including nulls. Rows left with only whitespace are kept
    unless `drop_emptied` is set. The deleted line numbers are written to the column named by `removed`, overwriting
    it if it exists. Duplicate rows get the same result, null ids sort last, texts may have any length, and empty
    input gives empty output.
    """
    deletions = find_repeated_lines(docs, min_lines, min_chars, key, text)
    df = docs.select(
        document_identity(key, column(text)).alias("doc"), pack_row(docs)
    ).join(deletions, "doc", "left")
    original_text = F.col("row")[text]
    has_deletions = F.col("removed").isNotNull()
    df = df.withColumn(
        "lines", F.when(has_deletions, F.split(original_text.cast("string"), "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    df = df.withColumn(
        "rest",
        F.array_join(F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"),
    )
    if drop_emptied:
        df = df.filter(~has_deletions | F.col("rest").rlike(f"[^{WHITE_SPACE}]"))
    row = F.col("row").withField(quote(text), F.coalesce("rest", original_text))
    if removed:
        row = row.withField(quote(removed), F.coalesce("removed", F.array()))
    return df.select(row.alias("row")).select("row.*")


def find_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (`doc`, `removed`), listing the zero-based numbers of exactly those lines in runs that occurred earlier.

    A run is a span of consecutive lines with at least `min_lines` lines or `min_chars` characters. "Earlier" means
    in a document with a smaller id, or higher up in the same document, so a line's first occurrence is always
    kept. Lines are trimmed before comparison. Blank lines neither count towards a run nor interrupt it, and are
    removed only from inside one. Rows with the same id and text are treated as one document; different texts with
    the same id are ordered by hash.
    """
    require_document_schema(docs, key, text)
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    if min_lines == 1:
        # This matches the same runs but also extends to line pairs, which are needed to chain across blank lines.
        min_lines, min_chars = 2, 1
    run_exprs = _RunExpressions(min_lines, min_chars)
    hashed = docs.select(
        document_identity(key, column(text)).alias("doc"),
        _hashed_lines(text).alias("lines"),
    )
    hashed = checkpoint(hashed.withColumn("fingerprints", run_exprs.winnow()))

    positions = hashed.select("doc", F.inline("fingerprints"))
    shared_fingerprints = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    shared_positions = salted_join(positions, shared_fingerprints, "fingerprint", "doc")
    anchors = shared_positions.groupBy("doc").agg(F.collect_set("index").alias("at"))
    extensions = F.array_compact(F.flatten(F.transform("at", run_exprs.through)))
    candidates = checkpoint(
        hashed.join(anchors, "doc").select("doc", F.inline(extensions))
    )

    location = F.struct("doc", "first")
    run_stats = candidates.groupBy("run").agg(
        F.min(location).alias("earliest"), F.count("*").alias("copies")
    )
    repeats = salted_join(
        candidates, run_stats.filter("copies > 1"), "run", "doc"
    ).filter(location != F.col("earliest"))
    line_numbers = repeats.select(
        "doc", F.explode(F.sequence("first", "last")).alias("number")
    )
    return line_numbers.groupBy("doc").agg(
        F.sort_array(F.collect_set("number")).alias("removed")
    )


def _hashed_lines(text: str) -> Column:
    """Hash each non-blank line. Two hashes give 128 bits, since 64 bits would collide among a trillion lines."""

    def trim_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITE_SPACE)).alias("text"), line_number.alias("number")
        )

    def hash_line(line: Column) -> Column:
        hashes = F.xxhash64(line.text).alias("hash"), F.xxhash64(
            F.lit(1), line.text
        ).alias("check")
        return F.struct(
            *hashes, line.number.alias("number"), F.length(line.text).alias("chars")
        )

    lines = F.transform(F.split(whole_text(text), "\n"), trim_line)
    return F.transform(F.filter(lines, lambda line: line.text != ""), hash_line)


@dataclass(frozen=True)
class _RunExpressions:
    """Column expressions that find runs in a document's `lines` array.

    Lines are accessed by index because `slice` inside a lambda copies the whole array, which takes quadratic time
    on long texts.
    """

    min_lines: int
    min_chars: int

    def winnow(self) -> Column:
        """Return the `index` and hash of each line that has a window's minimum hash. Ties go to the first line."""

        def window_minimum(_: Column, start: Column) -> Column:
            lines = _line_window(start, self.min_lines)
            hashes = [
                F.struct(line.hash.alias("hash"), (start + i).alias("index"))
                for i, line in enumerate(lines)
            ]
            lengths = range(1, self.min_lines + 1)
            return F.coalesce(
                *(
                    F.when(self._is_run(lines[:n]), F.array_min(F.array(hashes[:n])))
                    for n in lengths
                )
            )

        indices = F.array_distinct(
            F.array_compact(F.transform("lines", window_minimum))["index"]
        )
        return F.transform(
            indices,
            lambda i: F.struct(
                i.alias("index"), F.get("lines", i).hash.alias("fingerprint")
            ),
        )

    def through(self, index: Column) -> Column:
        """Return every span of up to `min_lines` lines that contains line `index`, with null for those not runs.

        Longer runs are found by chaining these spans.
        """

        def extend_line(before: int, after: int) -> Column:
            lines = _line_window(index - before, before + 1 + after)
            run_key = F.struct(
                *(
                    F.xxhash64(*(line[name] for line in lines)).alias(name)
                    for name in ("hash", "check")
                )
            )
            span = F.struct(
                run_key.alias("run"),
                lines[0].number.alias("first"),
                lines[-1].number.alias("last"),
            )
            return F.when(self._is_run(lines), span)

        max_span = self.min_lines
        return F.array(
            [
                extend_line(before, after)
                for before in range(max_span)
                for after in range(max_span - before)
            ]
        )

    def _is_run(self, lines: list[Column]) -> Column:
        """Test whether the span is long enough to be a run. Null if it extends past either end of the text."""
        return sum(line.chars for line in lines) >= (
            self.min_chars if len(lines) < self.min_lines else 0
        )


def _line_window(start: Column, length: int) -> list[Column]:
    return [F.get("lines", start + i) for i in range(length)]
