"""Small test corpora. All texts are synthetic, including the edge cases and deliberately corrupt ones."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
COMMON_WORDS = {
    "en": "the of and to a in is that",
    "de": "der die und den von zu das",
    "fr": "le la et les des un",
}
SYLLABLES = {
    "en": "th ing wh ly ea sh ou ed",
    "de": "sch ung ei keit ü pf tz ä",
    "fr": "eau oi é què eux ç ai ment",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "Two words",
    "1234 !!! 5678",
    "It's they'll  we'VE 'tis ''s I'd\n'm",
    "ÉCOLE İstanbul straße 한국어 文字。😀\u00a0no-break\u2003wide\x1cseparator\x00nul",
    "before<|endoftext|>after \n\n<|endoftext|>  <|endoftext",
]
# Names of the intermediate and output columns used by the operators.
INTERNAL_COLUMN_NAMES = (
    "doc row rank content digest range run lines removed removed_lines fingerprint count size stream start name "
    "chunk score label node leader component_id kept ids n_tokens held_out language word id _salt"
).split()


def generate_text(seed, n_words=80, lang="en", per_line=12):
    """Generate synthetic sentences in which about a third of the words come from `COMMON_WORDS`."""
    rng = random.Random(f"{seed} {lang}")
    common_words = COMMON_WORDS[lang].split()
    syllables = SYLLABLES[lang].split()
    words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]).capitalize() + "."
        for i in range(0, n_words, per_line)
    )


def make_edge_case_rows():
    """Build (id, text, language, source) rows with nulls in every column, duplicate texts, ids and rows, and a long text."""
    languages = list(SYLLABLES)
    sources = ["web", "web", "books", "Zines", None]
    rows = [
        (i, generate_text(i, lang=languages[i % 3]), languages[i % 3], sources[i % 5])
        for i in range(45)
    ]
    rows += [
        (100 + i, text, [None, "en"][i % 2], "web")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(200 + i, rows[3][1], "en", "books") for i in range(6)]
    rows += [
        rows[4],
        rows[4],
        (5, generate_text("same id"), "en", "web"),
        (None, generate_text("no id"), "en", "web"),
    ]
    return rows + [
        (-(2**62), generate_text("long", 30_000), "en", "books"),
        (2**62, rows[6][1] + " \n", None, None),
    ]


def table(rows):
    """Build an Arrow table with the `documents` schema from (id, text[, language[, source]]) rows."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    records = [
        dict(zip(SCHEMA.names, (*row, None if row[1] is None else len(row[1]))))
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, SCHEMA)


def documents(spark, rows, n_partitions=3):
    return spark.createDataFrame(table(rows)).coalesce(n_partitions)


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("unrelated") for name in INTERNAL_COLUMN_NAMES}
    )


def write(folder, rows, labels=()):
    """Write the `documents` and `labels` (id, quality) tables as Parquet and return the folder path."""
    pq.write_table(table(rows), folder / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    records = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "labels.parquet")
    return str(folder)


def read(folder, table_name="documents"):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def reference_connected_components(ids, adjacency):
    """Return the smallest id in each row's connected component, given a boolean adjacency matrix. Nulls sort last."""
    reachable = np.asarray(adjacency, dtype=np.float32) + np.eye(
        len(ids), dtype=np.float32
    )
    for _ in range(len(ids).bit_length()):
        reachable = np.sign(reachable @ reachable)
    return [
        min((ids[j] for j in np.flatnonzero(row)), key=lambda i: (i is None, i))
        for row in reachable
    ]
