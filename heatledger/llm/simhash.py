"""SimHash near-duplicate detection using a grid range join on per-segment popcounts.

Each fingerprint is split into segments whose popcounts form a point on a grid. Flipping one bit
moves the point one step along one axis, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. Expanding each point to the cells within
half the radius turns the range join into an equi-join on cell ID. Candidate pairs are then verified
against the exact Hamming distance.
"""

from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from heatledger.llm.batches import Columns, map_slices, encode_utf8
from heatledger.llm.corpus import select_doc_texts, exclude_docs
from heatledger.operators.components import connected_components
from heatledger.operators.skew import BUCKETS, SaltedKey
from heatledger.session import frees_scratch, stash

FINGERPRINT_BITS = 64
SEED = 42
SHINGLES_PER_BATCH = 65_536
BY_FINGERPRINT = SaltedKey("fingerprint", "doc_id")


@frees_scratch
def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns ``(doc_id, fingerprint, component_id)`` for every input row, including duplicates.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words have
    fingerprint zero and are clustered like any other. Fingerprints are deduplicated before the pair
    search, and the components are joined back to the documents with a salted join.
    """
    fingerprints = stash(compute_fingerprints(docs, shingle_words))
    node_id = F.min("doc_id").alias("node")
    nodes = stash(
        fingerprints.groupBy("fingerprint").agg(node_id, BY_FINGERPRINT.lanes())
    )
    roots = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, segments)
    )
    components = nodes.join(roots, F.col("node") == F.col("high"), "left").select(
        "fingerprint", BUCKETS, F.coalesce("low", "node").alias("component_id")
    )
    # Force a sort-merge join: these rows are small on disk but large as a broadcast hash table.
    clustered = BY_FINGERPRINT.join(fingerprints.hint("merge"), components, "inner")
    return clustered.select("doc_id", "fingerprint", "component_id")


@frees_scratch
def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest ID in each ``near_duplicates`` component."""
    return exclude_docs(
        docs, near_duplicates(docs, **options).filter("doc_id != component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, taking the strict bitwise majority of the shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], [
            _compute_simhash(text, shingle_words) for text in encode_utf8(batch["text"])
        ]

    return map_slices(
        select_doc_texts(docs), fingerprint_batch, "doc_id bigint, fingerprint bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    ngrams = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_scores = np.zeros(FINGERPRINT_BITS, np.int64)
    shingles = map(b" ".join, ngrams)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(SEED)), SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        bit_scores += 2 * bits.reshape(-1, FINGERPRINT_BITS).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return int.from_bytes(
        np.packbits(bit_scores > 0, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_pairs(
    nodes: DataFrame, max_distance: int, segments: int = 32
) -> DataFrame:
    """Find all ``(high, low)`` pairs of ``(node, fingerprint)`` rows within ``max_distance`` bits.

    The result may contain duplicate pairs. More ``segments`` give a finer grid, with fewer false
    positives per cell but more cells to probe: about ``(2 * segments) ** (max_distance / 2)``.
    """
    if segments not in (1, 2, 4, 8, 16, 32):
        raise ValueError("segments must be a power of two up to 32")
    width = FINGERPRINT_BITS // segments
    strides = [(width + 1) ** axis for axis in range(segments)]
    point = sum(
        _segment_popcount(axis * width, width) * stride
        for axis, stride in enumerate(strides)
    )
    points = nodes.select("node", "fingerprint", point.alias("point"))

    def explode_neighbors(radius: int) -> DataFrame:
        offsets = F.array(
            *(
                F.lit(offset).cast("bigint")
                for offset in _neighbor_cell_offsets(strides, radius)
            )
        )
        exploded = points.withColumn("move", F.explode(offsets))
        return exploded.selectExpr("point + move AS cell", "node", "fingerprint")

    left_radius = max_distance // 2
    right_radius = max_distance - max_distance // 2
    # Force a sort-merge join: Spark uses the pre-explode size estimate and would broadcast.
    candidates = (
        explode_neighbors(left_radius)
        .alias("a")
        .join(explode_neighbors(right_radius).alias("b").hint("merge"), "cell")
    )
    hamming_distance = F.expr("bit_count(a.fingerprint ^ b.fingerprint)")
    verified = candidates.filter(
        F.expr("a.node > b.node") & (hamming_distance <= max_distance)
    )
    return verified.selectExpr("a.node AS high", "b.node AS low")


def _segment_popcount(first_bit: int, width: int) -> Column:
    left_aligned = F.shiftleft("fingerprint", FINGERPRINT_BITS - first_bit - width)
    return F.bit_count(
        F.shiftrightunsigned(left_aligned, FINGERPRINT_BITS - width)
    ).cast("bigint")


def _neighbor_cell_offsets(strides: list[int], radius: int) -> list[int]:
    """Return the ID offsets of all cells within Manhattan distance ``radius``."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    return sorted(offsets)
