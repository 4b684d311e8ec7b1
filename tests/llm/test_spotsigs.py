import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eigenmill.llm.spotsigs import COMMON_WORDS, SpotSigs, jaccard
from eigenmill.sources.tables import load_table
from tests.llm import corpus

TEXTS = st.lists(st.sampled_from("The of a cat dog, Fox ! été".split())).map(" ".join)
SIGNATURE_PARAMS = st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(0, 24))


def reference_signatures(text, chain_length=2, distance=1, max_gap=24):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    content_words = [word for word in words if word not in COMMON_WORDS]
    spots = []
    n_seen = 0
    for word in words:
        n_seen += word not in COMMON_WORDS
        spots.append(
            (
                word,
                *content_words[
                    n_seen + distance - 1 : n_seen + distance * chain_length : distance
                ],
            )
        )
    anchored_spots = [
        spot for spot in spots if spot[0] in COMMON_WORDS and len(spot) > 1
    ]
    gaps = (
        list(run)
        for is_anchor, run in groupby(spots, lambda spot: spot[0] in COMMON_WORDS)
        if not is_anchor
    )
    return Counter(
        anchored_spots + [spot for gap in gaps if len(gap) > max_gap for spot in gap]
        or spots
    )


def multiset_jaccard(a, b):
    intersection = (a & b if len(a) < len(b) else b & a).total()
    return intersection / (a.total() + b.total() - intersection) if a or b else 1.0


@given(texts=st.lists(TEXTS, min_size=2, max_size=4), shape=SIGNATURE_PARAMS)
def test_jaccard_similarity_matches_reference_implementation(texts, shape):
    a, b, *_ = SpotSigs(COMMON_WORDS, *shape).extract(pa.array(texts))
    assert jaccard(a, b, 1e-6) == multiset_jaccard(
        reference_signatures(texts[0], *shape), reference_signatures(texts[1], *shape)
    )


@given(
    st.integers(0, 900),
    st.integers(0, 900),
    st.integers(1, 900),
    st.sampled_from([0.05, 0.5, 0.8, 1.0]),
)
def test_pruning_only_zeroes_similarity_below_threshold(
    n_only_a, n_only_b, n_shared, threshold
):
    exact = n_shared / (n_only_a + n_only_b + n_shared)
    a = np.arange(-n_only_a, n_shared)
    b = np.arange(n_shared + n_only_b)
    assert jaccard(a, b, threshold) == (exact if exact >= threshold else 0)
    assert jaccard(a, b, exact) == exact


def test_fingerprint_ignores_boilerplate_without_anchor_words(spark):
    prose = corpus.generate_text(1)
    texts = [
        prose,
        f"Home | Shop | Contact\n{prose}",
        prose + " the very end",
        None,
        "",
        "?!",
        "Home",
        "Shop",
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(texts)))
    )
    fingerprints = [
        row.fingerprint for row in sorted(SpotSigs().fingerprint(docs).collect())
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        2,
        3,
        3,
        3,
        6,
        7,
    ]


def test_footer_does_not_dominate_similarity_of_tabular_text():
    table_a, table_b = (
        " | ".join(f"{name}{i}" for i in range(100)) for name in ("left", "right")
    )
    footer = "\nThis table is part of the archive."
    original, with_footer, unrelated = SpotSigs().extract(
        pa.array([table_a, table_a + footer, table_b + footer])
    )
    assert jaccard(original, with_footer, 0.05) > 0.9
    assert jaccard(with_footer, unrelated, 0.05) == 0


def test_compare_scores_columns_within_each_row(spark):
    rows = [
        (1, "the cat sat on a mat", "the cat sat on a log"),
        (2, None, ""),
        (3, "words", None),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    result = sorted(SpotSigs().compare(docs, "text", ["lang"]).collect())
    assert [
        (row.near_lang, row.fingerprint == row.lang_fingerprint, row.row)
        for row in result
    ] == [
        (0.2, False, "unrelated"),
        (1.0, True, "unrelated"),
        (0.0, False, "unrelated"),
    ]


def assert_classes_match_brute_force(docs, threshold, chunk_rows):
    rows = docs.collect()
    ids = [row.doc_id for row in rows]
    signatures = [reference_signatures(row.text) for row in rows]
    adjacency = np.reshape(
        [multiset_jaccard(a, b) >= threshold for a in signatures for b in signatures],
        (len(ids), len(ids)),
    )
    result = SpotSigs().near_duplicates(docs, threshold, chunk_rows).collect()
    assert Counter(map(tuple, result)) == Counter(
        zip(ids, corpus.reference_connected_components(ids, adjacency))
    )
    return len({row.class_id for row in result})


def test_near_duplicates_match_brute_force_on_edge_cases(spark, corpus_folder):
    assert_classes_match_brute_force(
        load_table(spark, corpus_folder, "documents"), 0.8, 256
    )


@pytest.mark.parametrize("threshold, piece_rows", [(0.8, 256), (0.7, 3)])
def test_finds_links_across_length_partitions_and_chunks(spark, threshold, piece_rows):
    rng = random.Random(1)
    base_docs = [corpus.generate_text(seed, 150).split() for seed in range(4)]
    texts = [
        " ".join(w for w in words[: rng.randint(20, 150)] if rng.random() < 0.97)
        for words in base_docs * 30
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(texts)))
    )
    assert 4 < assert_classes_match_brute_force(docs, threshold, piece_rows) < 90
