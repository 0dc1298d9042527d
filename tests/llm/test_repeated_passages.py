"""Test repeated passage removal against a brute-force count of sliding byte windows."""

import random
from collections import Counter
from itertools import compress, groupby

import pytest

from heatledger.llm.repeated_passages import run_prefix_doubling, remove_repeats


def reference_passage_removal(texts, width):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [text[n : n + width] for n in range(len(text) - width + 1)]
        for text in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc_id, (text, doc_windows) in enumerate(zip(encoded_texts, windows)):
        keep_mask = [True] * len(text)
        for start, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                keep_mask[start : start + width] = [False] * width
        removed_runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        ]
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in removed_runs], bytes(
            compress(text, keep_mask)
        )


@pytest.mark.parametrize(("width", "group_rows"), [(400, 20_000), (13, 2)])
def test_removal_matches_brute_force(corpus, prose, width, group_rows):
    rng = random.Random(width)
    source = prose(900, "ka lo mi stu ven th or")
    long_text = prose(25_000)
    texts = [
        prose(200),
        None,
        "",
        "short",
        "short",
        source,
        long_text,
        long_text[60_000:70_000],
        prose(90) * 2,
    ]
    texts += [
        "\0" * (width + 1),
        "y" * width,
        "ab" * width,
        "é" * width,
        source[:900],
        source[:900],
    ]
    for size in [
        width - 1,
        width,
        width + 1,
        *rng.choices(range(width, 3 * width), k=30),
    ]:
        start = rng.randrange(len(source) - size)
        passage = prose(size, "xu zo wy")[:size]
        texts += [
            f"{prose(3)}<{source[start : start + size]}>{passage}[",
            f"]{passage}",
        ]
    texts += ["".join(rng.choices("01", k=80)) for _ in range(30)]
    expected = list(reference_passage_removal(texts, width))
    actual = remove_repeats(corpus(texts), width, group_rows).collect()
    assert sorted(map(tuple, actual)) == [expected[0], *expected]


def test_prefix_doubling_finds_long_repeats_and_prunes_unique_prefixes(table):
    phrases = [
        (doc_id, 2 * n, 2 * n + 2, letter.encode() * 2)
        for doc_id, text in enumerate(["xabcde", "abcdey", "abcz"])
        for n, letter in enumerate(text)
    ]
    phrases_df = table(
        phrases, "doc_id bigint, start bigint, end bigint, phrase binary"
    )
    rounds = [
        sorted(map(tuple, df.collect())) for df in run_prefix_doubling(phrases_df, 8)
    ]
    assert rounds == [[], [], [(0, 2, 10), (0, 4, 12), (1, 0, 8), (1, 2, 10)]]


def test_empty_input(corpus):
    assert remove_repeats(corpus([])).collect() == []
