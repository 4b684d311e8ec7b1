from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eigenmill.llm import golay, jobs, linking, simhash
from eigenmill.operators.components import connected_components
from tests.llm import corpus
from tests.support import make_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near(fingerprints, distance):
    fingerprints = np.asarray(fingerprints).view(np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance


def random_fingerprints(rng, count):
    return rng.integers(-(2**63), 2**63, count)


def flip_random_bits(rng, fingerprints, n_bits):
    positions = rng.random((len(fingerprints), 64)).argsort(axis=1)[:, :n_bits]
    return fingerprints ^ np.bitwise_or.reduce(1 << positions, axis=1, initial=0)


def has_shared_key(left, right):
    return ((left[:, :, None] == right[:, None, :]) & (left >= 0)[:, :, None]).any(
        axis=(1, 2)
    )


def test_find_near_duplicates_matches_brute_force(spark, corpus_folder):
    docs = corpus.read(corpus_folder)
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    components = corpus.reference_connected_components(
        ids, near(np.array(fingerprints, np.uint64), 4)
    )
    expected = Counter(
        zip(ids, (f"{value:016x}" for value in fingerprints), components)
    )
    assert (
        Counter(map(tuple, jobs.find_near_duplicates(spark, corpus_folder).collect()))
        == expected
    )


def test_long_text_does_not_overflow_shingle_counters():
    text = "a " * 70_000 + "b " * 70_010
    assert simhash.fingerprints(pa.array([text]), 4)[
        0
    ].as_py() % 2**64 == reference_fingerprint("b b b b")


def test_words_within_hamming_distance_two_share_golay_key():
    syndrome_representatives = np.arange(2**11)
    keys = golay.nearby_codeword_indices(syndrome_representatives)
    assert Counter((keys >= 0).sum(axis=1).tolist()) == {1: 277, 6: 1771}
    for mask_a, mask_b in combinations([0, *(1 << bit for bit in range(23))], 2):
        assert has_shared_key(
            keys,
            golay.nearby_codeword_indices(syndrome_representatives ^ mask_a ^ mask_b),
        ).all()


@pytest.mark.parametrize("distance", range(simhash.MAX_DISTANCE + 1))
def test_near_fingerprints_share_bucket_and_unrelated_rarely_collide(distance):
    rng = np.random.default_rng(distance)
    fingerprints = random_fingerprints(rng, 2_000)
    keys = simhash.bucket_keys(fingerprints, distance)
    assert has_shared_key(
        keys,
        simhash.bucket_keys(flip_random_bits(rng, fingerprints, distance), distance),
    ).all()
    assert has_shared_key(keys, np.roll(keys, 1, axis=0)).sum() <= 1


@pytest.mark.parametrize("piece_rows", [16, 1024])
def test_dense_clusters_and_chains_match_brute_force_components(spark, piece_rows):
    rng = np.random.default_rng(piece_rows)
    centre = np.repeat(random_fingerprints(rng, 1), 60)
    chain = [random_fingerprints(rng, 5)]
    for step in range(30):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 10 == 9 else 4))
    nodes = np.unique(
        np.concatenate(
            [
                *chain,
                *(flip_random_bits(rng, centre, n_bits) for n_bits in (2, 4, 5)),
                [0, 15, -1],
            ]
        )
    )

    links = simhash.link_fingerprints(
        make_df(spark, node=nodes).select("node"), 4, piece_rows
    )
    components = dict(connected_components(links).collect())
    assert [
        components.get(node, node) for node in nodes
    ] == corpus.reference_connected_components(nodes, near(nodes, 4))


@pytest.mark.parametrize("crowd, copies", [(0, 2 + 20), (500, 2 + 7), (600, 2)])
def test_skewed_bucket_is_verified_in_bounded_tiles_without_losing_links(
    spark, crowd, copies
):
    verified_rows = spark.sparkContext.accumulator(0)

    def adjacency_matrix(nodes):
        """Link all nodes below `crowd` into a clique, and link each node n to node 599 - n."""
        return (np.maximum.outer(nodes, nodes) < crowd) | (
            np.add.outer(nodes, nodes) == 599
        )

    def verify(table):
        tiles = np.split(table["node"].to_numpy(), linking.tile_bounds(table)[1:-1])
        if max(map(len, tiles)) > 100:
            raise ValueError("a tile is far larger than two pieces")
        verified_rows.add(len(table))
        return np.hstack(
            [nodes[np.argwhere(adjacency_matrix(nodes)).T] for nodes in tiles]
        )

    members = spark.range(600).selectExpr("7L AS bucket", "id AS node")
    links = linking.find_verified_links(
        members, spark.sql("SELECT 7L AS bucket, 600 AS size"), 30, verify
    )
    components = [
        row.component for row in sorted(connected_components(links).collect())
    ]
    assert components == corpus.reference_connected_components(
        range(600), adjacency_matrix(np.arange(600))
    )
    assert verified_rows.value <= 600 * copies


def test_tiles_are_not_split_at_batch_boundaries(monkeypatch):
    monkeypatch.setattr(linking, "_VERIFIED_BYTES", 1)
    batches = [
        pa.record_batch({"tile": tiles}) for tiles in ([1, 1, 2], [2, 2], [2, 3], [4])
    ]
    assert [
        table["tile"].to_pylist()
        for table in linking._iter_complete_tiles(iter(batches))
    ] == [[1, 1], [2] * 4, [3, 4]]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    long_text = corpus.generate_text("original", 3_000)
    rows = [
        (9, long_text + " more"),
        (4, long_text),
        (4, long_text),
        (None, long_text),
        (5, "other"),
        (6, None),
        (7, " "),
        (4, "same id"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(4, long_text), (5, "other"), (6, None), (4, "same id")]
    )
