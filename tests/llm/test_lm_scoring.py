"""Test scores against reference context tree weighting (CTW) and unigram implementations."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatledger.llm.lm_scoring import context_tree_scores, unigram_scores


def extract_bit_contexts(text, depth):
    """Yield each bit with its context: the byte's earlier bits, then prior bytes, newest first."""
    padded = b"\xfe" * depth + (text or "").encode().lower() + b"\xff"
    for i in range(depth, len(padded)):
        bits = f"{padded[i]:08b}"
        yield from (
            ((bits[:n], *padded[i - depth : i][::-1]), int(bits[n])) for n in range(8)
        )


def reference_scores(texts, train_texts, depth):
    """Compute the log10 probability of each text using the textbook CTW recursion.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(Counter)
    children = defaultdict(set)
    for path, bit in (
        pair for text in train_texts for pair in extract_bit_contexts(text, depth)
    ):
        for size in range(1, depth + 2):
            counts[path[:size]][bit] += 1
            children[path[: size - 1]].add(path[:size])

    @cache
    def ctw_log_prob(node, path=None, bit=None):
        zeros, ones = (counts[node][value] + (value == bit) for value in (0, 1))
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(node) > depth:
            return log_kt
        next_node = path and path[: len(node) + 1]
        log_split = sum(map(ctw_log_prob, children[node] - {next_node}))
        return np.logaddexp(
            log_kt, log_split + (ctw_log_prob(next_node, path, bit) if path else 0)
        ) - math.log(2)

    log_probs_by_text = (
        [
            ctw_log_prob(p[:1], p, b) - ctw_log_prob(p[:1])
            for p, b in extract_bit_contexts(t, depth)
        ]
        for t in texts
    )
    return [sum(log_probs) / math.log(10) for log_probs in log_probs_by_text]


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(4, 50), (2, 1_000_000)])
def test_context_tree_scores_match_reference(corpus, prose, depth, broadcast_keys):
    texts = [prose(40), "語 unseen\0", None, "", "ka lo " * 4000, prose(30), prose(60)]
    scores_df = context_tree_scores(
        corpus(texts), F.expr("doc_id % 2 = 0"), depth, broadcast_keys
    )
    rows = sorted(scores_df.collect())
    expected = reference_scores(texts, [texts[0], *texts[::2]], depth)
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-6)
    assert rows[4].bits_per_byte < rows[5].bits_per_byte < rows[1].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(corpus, prose):
    scores_df = context_tree_scores(
        corpus([prose(200_000), None]), F.lit(None).cast("boolean")
    )
    assert [row.bits_per_byte for row in scores_df.collect()] == pytest.approx([8, 8])


def test_unigram_scores_match_brute_force(corpus, prose):
    texts = [
        prose(300),
        " A\ta\v\fÉ é\xa0b\x1c ",
        None,
        "",
        " \n",
        prose(50),
        prose(200_000),
    ]
    tokens = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token for doc_tokens in [tokens[0], *tokens[::2]] for token in doc_tokens
    )
    total = counts.total()
    rows = sorted(
        unigram_scores(corpus(texts), F.expr("doc_id % 2 = 0"), 200).collect()
    )
    assert len(rows) == len(texts)
    for row, doc_tokens in zip(rows, tokens):
        assert row[1:4] == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
        )
        probabilities = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in doc_tokens
        )
        assert row.base_score == pytest.approx(sum(map(math.log10, probabilities)))


@pytest.mark.parametrize("scores", [context_tree_scores, unigram_scores])
def test_empty_input(corpus, scores):
    assert scores(corpus([]), F.lit(True)).collect() == []
