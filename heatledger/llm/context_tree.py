"""Vectorized context-tree weighting (CTW) over arrays of nodes.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method" (1995). An n-gram is a
context and the next byte, packed into one big-endian integer. Each byte is coded as eight binary
decisions. A node is a context followed by a byte containing a leading 1 and the bits coded so far.
Dropping a node's oldest byte gives its parent.
"""

import math
from typing import NamedTuple

import numpy as np

BYTE_BITS = np.arange(8, 0, -1)


class Level(NamedTuple):
    """The sorted nodes at one depth of the tree.

    ``log_weighted`` is the mixture's log probability of all bits observed at a node. ``trust`` is
    the posterior weight of the node's own estimate, as opposed to its children's.
    """

    depth: int
    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    def for_parents(self) -> tuple[np.ndarray, ...]:
        """Return the arrays that ``build_weighted_level`` needs to build the parent level."""
        return self.nodes % 256**self.depth, self.zeros, self.ones, self.log_weighted


def build_leaf_level(ngrams: np.ndarray, counts: np.ndarray, depth: int) -> Level:
    """Build the deepest level from n-gram counts."""
    nodes, bits = _get_bit_contexts(ngrams)
    ones = bits * counts[:, None]
    return build_weighted_level(
        depth, nodes.ravel(), (counts[:, None] - ones).ravel(), ones.ravel()
    )


def build_weighted_level(
    depth: int,
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    log_children: np.ndarray | None = None,
) -> Level:
    """Sum counts by node and mix each node's Krichevsky-Trofimov estimate with its children's."""
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_idx, zeros)
    ones = np.bincount(node_idx, ones)
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    )
    log_kt -= math.log(math.pi)
    log_split = log_kt if log_children is None else np.bincount(node_idx, log_children)
    log_total = np.logaddexp(log_kt, log_split)
    return Level(
        depth, nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
    )


def build_ancestor_levels(level: Level, min_depth: int) -> list[Level]:
    """Return ``level`` followed by its ancestor levels up to ``min_depth``."""
    levels = [level]
    while levels[-1].depth > min_depth:
        levels.append(
            build_weighted_level(levels[-1].depth - 1, *levels[-1].for_parents())
        )
    return levels


def code_lengths(ngrams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given leaf-to-root ``levels``."""
    nodes, bits = _get_bit_contexts(ngrams)
    mixed_prob = None
    for level in levels:
        node_idx = np.searchsorted(level.nodes, nodes % 256 ** (level.depth + 1))
        zeros = level.zeros[node_idx]
        ones = level.ones[node_idx]
        weight = level.trust[node_idx]
        kt_prob = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        mixed_prob = (
            kt_prob
            if mixed_prob is None
            else weight * kt_prob + (1 - weight) * mixed_prob
        )
    return -np.log2(mixed_prob).sum(axis=1)


def _get_bit_contexts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eight leaf nodes that code each n-gram's last byte, and the bit coded at each."""
    context, byte = np.divmod(ngrams[:, None], 256)
    return context * 256 + (byte + 256 >> BYTE_BITS), byte >> BYTE_BITS - 1 & 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, value_idx = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[value_idx]
