import random
from collections import Counter

import pytest

from eigenmill.llm import jobs
from eigenmill.llm.documents import WHITE_SPACE
from eigenmill.llm.line_dedup import remove_repeated_runs
from tests.llm import corpus


def reference_line_dedup(rows, min_lines, min_chars, max_lines=12):
    """Deduplicate lines by brute force, scanning documents in id order and tracking spans of up to `max_lines` lines."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (n, line.strip(WHITE_SPACE))
            for n, line in enumerate(lines)
            if line.strip(WHITE_SPACE)
        ]
        for start in range(len(non_blank)):
            for stop in range(start + 1, min(start + max_lines, len(non_blank)) + 1):
                line_numbers, span = zip(*non_blank[start:stop])
                if span in seen and (
                    len(span) >= min_lines or sum(map(len, span)) >= min_chars
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(span)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        cleaned[doc_id, text] = (
            doc_id,
            deduplicated_text if removed else text,
            tuple(sorted(removed)),
        )
    return Counter(cleaned[row] for row in rows)


def collect_row_counts(df):
    return Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in df.collect()
    )


def test_job_matches_brute_force(spark, corpus_folder):
    rows = [(row["doc_id"], row["text"]) for row in corpus.read(corpus_folder)]
    assert collect_row_counts(
        jobs.remove_repeated_lines(spark, corpus_folder)
    ) == reference_line_dedup(rows, 3, 200)


@pytest.mark.parametrize("min_lines, min_chars", [(1, 99), (3, 9), (4, 99)])
def test_finds_all_repeated_runs_with_low_cardinality_lines(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c", "dddd", "eeeee", "long enough", "", " "]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for i in range(80)]
    result = remove_repeated_runs(corpus.documents(spark, rows), min_lines, min_chars)
    assert collect_row_counts(result) == reference_line_dedup(
        rows, min_lines, min_chars
    )


def test_removes_later_occurrences_and_preserves_short_repeats_and_other_columns(spark):
    passage = corpus.generate_text("passage", 51, per_line=51)
    texts = [
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny",
        "a\nb\nz",
        f"{passage}\nown",
        f"mine\n{passage}",
        "k\nk\nk\nk\nk",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(texts)))
    )
    result = remove_repeated_runs(docs)
    assert result.columns == docs.columns
    rows = sorted(result.collect())
    assert [row.text for row in rows] == [
        texts[0],
        "x\ny",
        texts[2],
        texts[3],
        "mine",
        "k",
    ]
    assert {(row.doc, row.lines, row.removed) for row in rows} == {("unrelated",) * 3}


def test_removes_duplicated_half_of_very_long_document(spark):
    half = "\n".join(map(str, range(50_000)))
    (row,) = remove_repeated_runs(
        corpus.documents(spark, [(1, f"{half}\n{half}\nend")])
    ).collect()
    assert row.text == f"{half}\nend"
