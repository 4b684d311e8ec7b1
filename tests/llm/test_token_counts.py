from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eigenmill.llm import jobs, token_counts
from eigenmill.llm.bpe import tokenizer_path
from eigenmill.llm.token_counts import CountCache, TokenCounter, count_tokens
from eigenmill.sources.storage import Folder
from tests.llm import corpus


def test_count_document_tokens_matches_library_tokenizer(
    spark, corpus_folder, library_tokenizer
):
    texts = [(doc["doc_id"], doc["text"] or "") for doc in corpus.read(corpus_folder)]
    counts = [
        (doc_id, len(text.encode()), len(library_tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    result = jobs.count_document_tokens(spark, corpus_folder)
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, row[2] > 1024) for row in counts
    )


@pytest.mark.parametrize("broadcast_digests", [0, 100])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(token_counts, "_MAX_BROADCAST_DIGESTS", broadcast_digests)
    cache = CountCache(Folder(spark, str(tmp_path)))
    n_encoded = spark.sparkContext.accumulator(0)

    def count_characters(texts):
        n_encoded.add(len(texts))
        return pc.utf8_length(texts).cast(pa.int64())

    def run_and_count_misses(version, texts):
        n_encoded.value = 0
        docs = corpus.with_conflicting_columns(
            corpus.documents(spark, list(enumerate(texts)))
        )
        rows = sorted(
            count_tokens(
                docs, TokenCounter(version, count_characters), cache, normalise=F.trim
            ).collect()
        )
        assert [row.n_tokens for row in rows] == [
            len((text or "").strip()) for text in texts
        ]
        return n_encoded.value

    assert run_and_count_misses("first", ["a", " a ", "bb", "bb", None, ""]) == 3
    assert run_and_count_misses("first", ["bb", "ccc", "ccc", "a"]) == 1
    assert run_and_count_misses("first", ["ccc", None]) == 0
    assert run_and_count_misses("second", ["ccc"]) == 1
    assert cache.entries().count() == 5


def test_cache_ignores_uncommitted_and_duplicate_appends(spark, tmp_path):
    cache = CountCache(Folder(spark, str(tmp_path)))
    counts = spark.sql("SELECT X'01' AS digest, 7L AS n_tokens")
    cache.append("version", counts)
    cache.append("version", counts)
    uncommitted_df = spark.sql(
        "SELECT 'version' AS tokenizer, X'02' AS digest, 1L AS n_tokens"
    )
    cache.folder.child("part-crashed").write_table("counts", uncommitted_df)
    assert cache.counts("version").collect() == [(b"\x01", 7)]


def test_counts_match_sentencepiece_and_hugging_face_tokenizers(spark, tmp_path):
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS]
    docs = corpus.documents(spark, list(enumerate(texts)))
    cache = CountCache(Folder(spark, str(tmp_path)))
    sp_tokens = SentencePieceProcessor(
        model_file=str(tokenizer_path("piece_bpe_32k.model"))
    ).encode(texts)
    hf_tokens = Tokenizer.from_file(
        str(tokenizer_path("word_bpe_49k.json"))
    ).encode_batch(texts, add_special_tokens=False)
    for name, expected in {
        "piece_bpe_32k.model": sp_tokens,
        "word_bpe_49k.json": hf_tokens,
    }.items():
        rows = sorted(count_tokens(docs, TokenCounter.load(name), cache).collect())
        assert [row.n_tokens for row in rows] == list(map(len, expected))
