import hashlib
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eigenmill.llm import batches, bpe, jobs
from eigenmill.llm.merges import MergeRules
from tests.llm import corpus
from tests.support import physical_plan

FRAGMENTS = [
    *" \n\t\xa0\u2003\x85\x1c'stdmA1٣!<é語😀\u088f",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_job_matches_library_tokenizer(spark, corpus_folder, library_tokenizer):
    expected = Counter()
    for doc in corpus.read(corpus_folder):
        ids = library_tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded)
        ] += 1
    result = jobs.encode_and_decode(spark, corpus_folder)
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    assert Counter(map(tuple, result.collect())) == expected


@settings(max_examples=150)
@given(texts=st.lists(TEXTS, min_size=1, max_size=12))
def test_batch_encoding_matches_library_and_round_trips(
    tokenizer, library_tokenizer, texts
):
    ids = tokenizer.encode(pa.array(["a neighbour", *texts])[1:])
    assert ids.to_pylist() == [library_tokenizer.encode(text).ids for text in texts]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_very_long_words_match_library_tokenizer(tokenizer, library_tokenizer):
    letters = "".join(random.Random(1).choices(string.ascii_letters, k=200_000))
    texts = [
        "a" * 200_001,
        "=" * 3_333,
        "0" * 1_025,
        " " * 999 + "x",
        "ab" * 700,
        "語" * 4_000,
        letters,
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library_tokenizer.encode(text).ids for text in texts
    ]


def test_token_pair_is_compatible_iff_merge_reproduces_it(tokenizer):
    pairs = np.random.default_rng(1).integers(0, 3_000, (20_000, 2))
    pairs[:3_000, 0] = pairs[:3_000, 1] = np.arange(3_000)
    data, offsets = batches.to_flat_bytes(tokenizer.spellings.take(pairs.ravel()))
    is_reproduced = (
        tokenizer.rules.merge(data, offsets[::2])[offsets[:-1]].reshape(-1, 2) == pairs
    ).all(axis=1)
    assert 0.02 < 1 - is_reproduced.mean() < 0.98
    assert (tokenizer.rules.compatible(*pairs.T) == is_reproduced).all()


def test_merge_runs_only_for_words_with_invalid_candidate_tokenization(
    tokenizer, monkeypatch
):
    merge_inputs = []
    original_merge = MergeRules.merge
    monkeypatch.setattr(
        MergeRules,
        "merge",
        lambda *args: merge_inputs.append(bytes(args[1])) or original_merge(*args),
    )
    tokenizer.encode(pa.array(["the tokenizer reads thatanoushon quickly"]))
    assert merge_inputs == [b" thatanoushon"]


def test_encode_and_decode_work_as_separate_steps(spark, tokenizer, library_tokenizer):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(corpus.EDGE_CASE_TEXTS)))
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        text or "" for text in corpus.EDGE_CASE_TEXTS
    ]

    partial_emoji_ids = library_tokenizer.encode("😀").ids[:1]
    rows = [(1, None), (2, [None, -5, 10**6, 0]), (3, partial_emoji_ids)]
    malformed_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    expected = ["", "!", library_tokenizer.decode(partial_emoji_ids)]
    assert [
        row.decoded for row in sorted(bpe.decode(malformed_df, tokenizer).collect())
    ] == expected


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.round_trip(docs, tokenizer).first().decoded == "a\ufffdb"


def test_large_batch_is_split_on_row_boundaries(monkeypatch):
    monkeypatch.setattr(batches, "PIECE_BYTES", 10)
    texts = pa.array(["1234", None, "123456", "1" * 35, "", "12"])
    assert [(chunk.start, chunk.stop) for chunk in batches.pieces(texts)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_unsupported_tokenizer_type_raises():
    with pytest.raises(NotImplementedError):
        bpe.ByteBpe.load("word_bpe_49k.json")
