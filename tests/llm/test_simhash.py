"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from heatledger.llm.simhash import find_near_duplicate_pairs, near_duplicates
from heatledger.session import stash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_components_match_brute_force(corpus, prose):
    base = prose(900)
    texts = [
        base,
        None,
        "",
        " \t",
        "One",
        "one",
        "É b",
        "é b",
        "a\vb\fc d",
        prose(70_000),
    ]
    texts += [f"{base} {prose(extra)}" for extra in range(25)]
    fingerprints = list(map(plain_fingerprint, texts))
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            roots_to_merge = roots[a], roots[b]
            roots = [
                min(roots_to_merge) if root in roots_to_merge else root
                for root in roots
            ]
    expected = [(n, fingerprints[n], roots[n]) for n in [0, *range(len(texts))]]
    actual = near_duplicates(corpus(texts)).collect()
    assert sorted((n, fp % 2**64, root) for n, fp, root in actual) == expected
    assert len(set(roots)) < len(set(fingerprints))


@pytest.mark.parametrize(("distance", "segments"), [(2, 32), (3, 16), (1, 8), (2, 1)])
def test_finds_all_pairs_within_hamming_distance(table, distance, segments):
    rng = random.Random(3)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bit_masks = [1 << bit for bit in (0, 1, 2, 3, 17, 31, 32, 61, 62, 63)]
    fingerprints = sorted(
        {c ^ sum(rng.sample(bit_masks, n % 4)) for c in centers for n in range(40)}
    )
    rows = [(n, fp - 2**64 * (fp >> 63)) for n, fp in enumerate(fingerprints)]
    actual_df = find_near_duplicate_pairs(
        table(rows, "node bigint, fingerprint bigint"), distance, segments
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = {
        (b, a)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    }
    assert set(map(tuple, actual_df.collect())) == expected


def test_empty_input(corpus):
    assert near_duplicates(corpus([])).collect() == []


def test_grid_cells_are_not_broadcast_for_small_input(spark, capsys):
    nodes = stash(
        spark.range(1000).selectExpr("id AS node", "xxhash64(id DIV 2) AS fingerprint")
    )
    pairs = find_near_duplicate_pairs(nodes, 2)
    assert set(map(tuple, pairs.collect())) == {(n + 1, n) for n in range(0, 1000, 2)}
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_document_fingerprints_are_not_broadcast(corpus, capsys):
    components_df = near_duplicates(corpus(["a b c", "x y z", "X Y Z"]))
    actual = sorted((row.doc_id, row.component_id) for row in components_df.collect())
    assert actual == [(0, 0), (0, 0), (1, 1), (2, 1)]
    components_df.explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [fingerprint" in plan
        and "BroadcastHashJoin [fingerprint" not in plan
    )
