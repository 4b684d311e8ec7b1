from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from eigenmill.errors import TooLargeError
from eigenmill.llm import jobs
from eigenmill.llm.mixing import (
    allocate_capped_shares,
    mix_sources,
    build_block_schedule,
)
from tests.llm import corpus
from tests.support import to_sorted_pandas


def reference_redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)), [5, 2, 1] * len(sizes)
        )
    )
    capped = {}
    while True:
        remaining, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return capped | targets
        capped |= newly_capped


def test_job_samples_each_source_to_its_target_size(spark, corpus_folder):
    docs = [
        (d["doc_id"], d["source"], len((d["text"] or "").encode().split()))
        for d in corpus.read(corpus_folder)
    ]
    sizes = {
        name: sum(size for _, source, size in docs if source == name)
        for _, name, _ in docs
    }
    rows = jobs.mix_document_sources(spark, corpus_folder).collect()

    assert Counter((row.doc_id, row.source, row.size) for row in rows) == Counter(docs)
    assert all(
        0 <= row.taken <= 2 * row.size and row.source_size == sizes[row.source]
        for row in rows
    )
    for name, target in reference_redistributed_targets(sizes).items():
        source_rows = [row for row in rows if row.source == name]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=0.5)


def test_excess_is_redistributed_until_no_share_exceeds_its_cap():
    def allocate(total, weights, caps):
        return allocate_capped_shares(
            Fraction(total), list(map(Fraction, weights)), list(map(Fraction, caps))
        )

    assert allocate(100, [5, 2, 1, 1, 0], [10, 40, 99, 99, 99]) == [10, 40, 25, 25, 0]
    assert allocate(100, [1, 1], [0, 30]) == [0, 30]


def test_every_schedule_prefix_is_proportional_to_weights(spark):
    block_counts = [700, 0, 251, 49]
    schedule = to_sorted_pandas(build_block_schedule(spark, block_counts))
    for stream, count in enumerate(block_counts):
        stream_mask = (schedule.stream == stream).to_numpy()
        assert list(schedule.block[stream_mask]) == list(range(count))
        assert (
            np.abs(stream_mask.cumsum() - np.arange(1, 1001) * count / 1000).max() < 4
        )


def test_mix_has_equal_size_blocks_and_complete_documents_in_deterministic_order(spark):
    rows = [
        (
            i % 55,
            corpus.generate_text(i % 55, 10),
            "en",
            ["web", None, "unwanted"][i % 55 % 3],
        )
        for i in range(60)
    ]

    def build_mix(rows, n_partitions):
        docs = corpus.with_conflicting_columns(
            corpus.documents(spark, rows, n_partitions)
        )
        return mix_sources(docs, {"web": 3, None: 1}, volume=0.8, block_words=15)

    mix = build_mix(rows, 3)
    assert set(to_sorted_pandas(mix.spans.groupBy("slot").sum("words")).iloc[:, 1]) == {
        15
    }
    ordered_rows = [row[:4] for row in mix.documents().collect()]
    assert Counter(row[3] for row in ordered_rows) == {"web": 36, None: 12}
    assert not Counter(ordered_rows) - Counter(rows * 2)
    assert {row[3] for row in ordered_rows[:10]} == {"web", None}
    assert [
        row[:4] for row in build_mix(rows[::-1], 1).documents().collect()
    ] == ordered_rows


def test_exceeding_max_sources_raises(spark):
    with pytest.raises(TooLargeError):
        mix_sources(
            corpus.documents(spark, [(i, "a", "en", str(i)) for i in range(3)]),
            [1],
            max_sources=2,
        )
