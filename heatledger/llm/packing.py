"""Best-two-fit bin packing of document pieces into training sequences.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). The algorithm
depends only on lengths, so the whole corpus is planned from a length histogram whose size is bounded
by the sequence capacity. Each piece is then assigned a slot by its rank among pieces of its length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm.tokens import tokenize_into_pieces
from heatledger.session import stash

SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, lanes: int = 1024
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length, ...)`` rows.

    Pieces in a sequence are contiguous from offset 0. Equal-length pieces are assigned slots in an
    order determined by their ids, and each duplicate row gets its own slot. Ranking within a length
    is spread over ``lanes`` hash buckets. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lanes))
    bucketed = stash(
        pieces.select(
            "length", bucket.alias("lane"), F.struct(*passthrough_cols).alias("row")
        )
    )
    histogram = dict(bucketed.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    slots = bucketed.sparkSession.createDataFrame(
        list(_allocate_slots(histogram, capacity)), SLOTS_SCHEMA
    )
    candidates = _rank_within_length(bucketed).join(F.broadcast(slots), "length")
    return candidates.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048
) -> DataFrame:
    """Pack the output of ``tokenize_into_pieces``, replacing ``ids`` with an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces' binary ``ids`` into ``(sequence_id, ids, doc_ids, offsets)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each pattern of piece lengths and the number of consecutive sequences that use it.

    A sequence is filled greedily with the longest pieces that fit. If it holds more than one, the
    shortest is replaced by the best-fitting pair of unpacked pieces, provided they use more space.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        lengths, replaced = _fill(remaining, capacity), None
        if len(lengths) > 1:
            pair = _find_best_fit_pair(remaining, capacity - sum(lengths[:-1]))
            if sum(pair) > lengths[-1]:
                replaced = lengths.pop()
                remaining[replaced] += 1
                np.subtract.at(remaining, pair, 1)
                lengths += pair
        pattern = Counter(lengths)
        extra_repeats = min(
            int(remaining[size] - (size == replaced)) // n
            for size, n in pattern.items()
        )
        remaining[list(pattern)] -= [extra_repeats * n for n in pattern.values()]
        yield pattern, 1 + extra_repeats


def _fill(remaining: np.ndarray, free_space: int) -> list[int]:
    """Greedily remove the longest pieces that fit from ``remaining`` and return their lengths."""
    lengths: list[int] = []
    while (candidates := np.flatnonzero(remaining[: free_space + 1])).size:
        size = int(candidates[-1])
        count = min(int(remaining[size]), free_space // size)
        lengths += [size] * count
        remaining[size] -= count
        free_space -= size * count
    return lengths


def _find_best_fit_pair(remaining: np.ndarray, gap: int) -> list[int]:
    """Return the two lengths with the largest sum within ``gap``; ties go to the most even pair."""
    sizes = np.flatnonzero(remaining[:gap])
    shorter = sizes[2 * sizes <= gap]
    longer = sizes[np.searchsorted(sizes, gap - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return []
    best = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best]), int(shorter[best])]


def _allocate_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield slot ranges as rows of ``SLOTS_SCHEMA``.

    Each pattern nearly exhausts one length, so ``capacity`` bounds the size of the output.
    """
    ranks, sequence_id = Counter(), 0
    for pattern, repeats in best_two_fit(histogram, capacity):
        offset = 0
        for size, n in pattern.items():
            yield size, ranks[size], ranks[size] + n * repeats, n, sequence_id, offset
            ranks[size] += n * repeats
            offset += n * size
        sequence_id += repeats


def _rank_within_length(bucketed: DataFrame) -> DataFrame:
    """Rank the rows of each length from 0 without putting them all in one window partition."""
    start_rank = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lane").count().withColumn("earlier", start_rank)
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "lane"]).select(
        "length", "row", rank.alias("rank")
    )
