"""Tests that injected benchmark items are found at any offset and clean documents aren't flagged."""

import math
import random
from collections import Counter
from itertools import product

import pytest

from heatledger.llm.decontamination import benchmark_matches, contamination

ITEM_SCHEMA = "item_id bigint, text string"


def reference_matches(texts, items, threshold):
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    def sum_weights(shingles):
        return sum(
            1 / (1 + math.log(item_frequency[shingle] or 1)) for shingle in shingles
        )

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        target, scores = get_shingles(item), []
        for start in range(-len(item), len(words)):
            span = get_shingles(words[max(start, 0) : start + len(item)])
            scores.append(
                (
                    round(sum_weights(span & target) / sum_weights(span | target), 9),
                    -start,
                )
            )
        similarity, negated_start = max(scores)
        if similarity >= threshold:
            yield doc_id, item_id, max(-negated_start, 0), pytest.approx(similarity)


@pytest.mark.parametrize("threshold", [0.8, 0.4])
def test_matches_brute_force_reference(corpus, table, prose, threshold):
    # The items and their corrupted copies are synthetic.
    rng, texts = random.Random(3), []
    items = [prose(size).lower().split() for size in (3, 5, 14, 27, 43, 59, 260)]
    items += [items[5][:30] + items[3], items[2] * 3]
    for item, _ in product(items, range(12)):
        words = list(item)
        pos = rng.choice([0, len(item) - 1, rng.randrange(len(item))])
        words[pos : pos + rng.randrange(3)] = ["edit"] * rng.randrange(3)
        prefix, suffix = (
            prose(rng.choice([0, 1, 2, 35])).lower().split() for _ in range(2)
        )
        texts.append(prefix + words + suffix)
    docs = corpus(list(map(" ".join, texts)))
    benchmark = list(enumerate(map(" ".join, items)))
    actual = benchmark_matches(
        docs, table(benchmark, ITEM_SCHEMA), min_similarity=threshold
    ).collect()
    assert sorted(map(tuple, actual)) == list(
        reference_matches(texts, items, threshold)
    )


def test_finds_exact_matches_of_any_length_at_any_offset(corpus, table, prose):
    items = [
        " ".join(f"w{size}x{n}" for n in range(size))
        for size in (1, 4, 13, 14, 19, 59, 300)
    ]
    injected = [(item_id, start) for item_id in range(len(items)) for start in range(5)]
    texts = [
        f"{prose(pos)} {items[n].upper().replace(' ', ', ')} {prose(pos)}"
        for n, pos in injected
    ]
    texts += [f"{prose(30_000)} {items[5]} {items[5]}", None, "", items[5][:150]]
    texts += [" ".join(reversed(items[4].split()))]
    benchmark = table(
        [*enumerate(items), (3, items[3]), (7, None), (8, "?!"), (None, "ka")],
        ITEM_SCHEMA,
    )
    actual = sorted(map(tuple, benchmark_matches(corpus(texts), benchmark).collect()))
    assert actual == [
        (n, *match, 1.0) for n, match in enumerate([*injected, (5, 30_000)])
    ]


def test_finds_all_edited_items_at_threshold(corpus, table):
    item = [f"w{n}" for n in range(59)]
    edited = [[*item[:20], f"new{n}", f"old{n}", *item[22:]] for n in range(60)]
    benchmark = table(
        [(0, " ".join(item)), (1, " ".join(item[:5] + ["else"] * 9))], ITEM_SCHEMA
    )
    rows = benchmark_matches(
        corpus(list(map(" ".join, edited))), benchmark, index_rows=300
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(60))
    item_weight = 54 + 1 / (1 + math.log(2))
    assert [row.similarity for row in rows] == pytest.approx(
        [(item_weight - 6) / (item_weight + 6)] * 60
    )


def test_pruning_keeps_all_matches_meeting_threshold(corpus, table):
    item = [f"w{n}" for n in range(40)]
    edited = [
        [f"new{n}" if i in (n, 2 * n) else item[i] for i in range(40)]
        for n in range(41)
    ]
    docs = corpus(list(map(" ".join, edited)))
    benchmark = table(
        [(0, " ".join(item)), (1, " ".join(item[:30] + ["else"] * 10))], ITEM_SCHEMA
    )
    unpruned = benchmark_matches(docs, benchmark, min_similarity=0).collect()
    threshold = sorted(row.similarity for row in unpruned)[len(unpruned) // 2]
    actual = benchmark_matches(docs, benchmark, min_similarity=threshold).collect()
    assert sorted(actual) == sorted(
        row for row in unpruned if row.similarity >= threshold
    )
    assert 0 < len(actual) < len(unpruned)


def test_handles_empty_benchmark_and_empty_corpus(corpus, table):
    actual = contamination(
        corpus(["some words", None]), table([], ITEM_SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == [(n, False, [], 0.0) for n in (0, 0, 1)]
    assert (
        contamination(corpus([]), table([(1, "an item")], ITEM_SCHEMA)).collect() == []
    )
