"""Document likelihood scoring with language models trained on the corpus.

Both models train on all rows where ``training`` is true, including duplicates, and then score each
document once. ASCII letters are lowercased. An end-of-text symbol is appended to every text, so
empty texts also get a score.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm import context_tree
from heatledger.llm.batches import encode_utf8
from heatledger.llm.lookups import MAX_BROADCAST_KEYS, count_keys, sum_values
from heatledger.session import frees_scratch, stash

# Sentinel bytes that never occur in UTF-8: left padding and the end-of-text symbol.
BEFORE_TEXT, END_OF_TEXT = b"\xfe", b"\xff"
# Subtrees rooted at this depth are weighted in parallel. At most 65,535 nodes lie above it.
SUBTREE_DEPTH = 2
GRAMS_PER_GROUP = 20_000


@frees_scratch
def context_tree_scores(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``(doc_id, score, bits_per_byte)`` using context-tree weighting over ``depth`` bytes.

    ``score`` is the log10 probability of the text and its end symbol, which counts as a byte.
    Counts are not updated during scoring. With no training rows, every byte costs eight bits.
    """
    if not SUBTREE_DEPTH <= depth <= 6:
        raise ValueError(f"depth must be from {SUBTREE_DEPTH} to 6 bytes")
    splitter = partial(_byte_ngrams, depth=depth)
    code_lengths = stash(
        _compute_ngram_code_lengths(
            count_keys(docs, training, splitter, "bigint"), depth
        )
    )
    return sum_values(docs, splitter, code_lengths, broadcast_keys).selectExpr(
        "doc_id", "-bits * log10(2) AS score", "bits / n_keys AS bits_per_byte"
    )


@frees_scratch
def unigram_scores(
    docs: DataFrame, training: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score)`` from a unigram model.

    The model uses add-one smoothing and is the baseline for other models. Texts are split on ASCII
    whitespace and get one end token. Out-of-vocabulary words share one extra vocabulary entry.
    """
    counts = count_keys(docs, training, _tokenize, "string")
    totals = counts.selectExpr("zeroifnull(sum(trained))", "count_if(trained > 0)")
    train_tokens, vocab_size = totals.first()
    log_prob = F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1))
    lookup = counts.select(
        "key", "uses", F.signum("trained").alias("known"), log_prob.alias("chance")
    )
    return sum_values(docs, _tokenize, lookup, broadcast_keys).selectExpr(
        "doc_id",
        "n_keys AS n_tokens",
        "CAST(known AS bigint) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "chance AS base_score",
    )


def _compute_ngram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return the code length of each n-gram as ``(key, uses, bits)``.

    The first pass summarizes the subtrees to build the top levels of the tree. The second computes
    code lengths from the subtrees and the top levels together.
    """

    def build_subtree_levels(ngrams: pa.Table) -> list[context_tree.Level]:
        leaf_level = context_tree.build_leaf_level(
            ngrams["key"].to_numpy(), ngrams["trained"].to_numpy(), depth
        )
        return context_tree.build_ancestor_levels(leaf_level, SUBTREE_DEPTH)

    def summarize_subtrees(ngrams: pa.Table) -> pa.Table:
        return pa.table(
            list(build_subtree_levels(ngrams)[-1].for_parents()),
            ["node", "zeros", "ones", "log"],
        )

    n_groups = math.ceil((counts.count() + 1) / GRAMS_PER_GROUP)
    subtree_id = F.shiftright("key", 8) % 256**SUBTREE_DEPTH
    groups = counts.groupBy(F.pmod(F.hash(subtree_id), F.lit(n_groups)))
    summaries = groups.applyInArrow(
        summarize_subtrees, "node bigint, zeros double, ones double, log double"
    )
    parents = summaries.groupBy("node").sum("zeros", "ones", "log").toArrow().columns
    top_levels = context_tree.build_ancestor_levels(
        context_tree.build_weighted_level(SUBTREE_DEPTH - 1, *map(np.asarray, parents)),
        0,
    )

    def compute_code_lengths(ngrams: pa.Table) -> pa.Table:
        bits = context_tree.code_lengths(
            ngrams["key"].to_numpy(), build_subtree_levels(ngrams) + top_levels
        )
        return pa.table({"key": ngrams["key"], "uses": ngrams["uses"], "bits": bits})

    return groups.applyInArrow(
        compute_code_lengths, "key bigint, uses bigint, bits double"
    )


def _byte_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Encode each byte and end symbol, with its ``depth`` preceding bytes, as an integer n-gram."""
    encoded = encode_utf8(pc.ascii_lower(texts))
    stream = b"".join(BEFORE_TEXT * 7 + text + END_OF_TEXT for text in encoded)
    ngrams = (
        np.ndarray(len(stream) - 7, ">i8", stream, strides=1) & 256 ** (depth + 1) - 1
    )
    is_target = np.frombuffer(stream, np.uint8, offset=7) != ord(BEFORE_TEXT)
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return pa.ListArray.from_arrays(offsets, ngrams[is_target])


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words. An appended space yields an empty string that is the end token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
