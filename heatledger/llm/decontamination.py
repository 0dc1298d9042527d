"""Finding benchmark items inside documents, in built-in functions only.

A span is a run of as many words as the item has, as far as it lies inside its document. It is held
against the item by the weighted Jaccard similarity of their word shingles; shingles that many items
share weigh less. The result is that of comparing every span with every item.

1. An item is indexed by its heaviest shingles, until the rest weigh too little to reach the
   threshold. Every similar span thus holds an indexed one. See Chaudhuri et al., "A Primitive
   Operator for Similarity Joins in Data Cleaning" (2006).
2. Each shingle of a document is looked up, and a hit proposes a stretch of three times the item's
   length that holds all spans around it. Many hits are chance, so an upper bound of the similarity
   is applied first, within the scan and before any shuffle.
3. One sweep over a stretch gives the similarity of all its spans.
"""

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm.corpus import select_doc_texts, broadcast_if_small, sanitize_text
from heatledger.operators.skew import join_totals
from heatledger.session import frees_scratch, stash

WORD = r"[\p{L}\p{N}\p{M}]+"
# A longer item gets so many hits that sweeping its stretch once is cheaper than bounding each hit.
MAX_BOUNDED_ITEM_LENGTH = 256
# Similarities are rounded to nine places, so a bound leaves this much room below the threshold.
ROUNDING_TOLERANCE = 1e-9


@frees_scratch
def contamination(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """``(doc_id, contaminated, item_ids, similarity)`` for every row, repeated ones included.

    ``item_ids`` lists a document's ``benchmark_matches`` in order, and ``similarity`` is that of
    the best one, or 0 for a clean document.
    """
    found = benchmark_matches(docs, benchmark, **options).groupBy("doc_id")
    leaks = found.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return (
        select_doc_texts(docs)
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(similarity, 0D) AS similarity",
        )
    )


@frees_scratch
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    index_rows: int = 1_000_000,
) -> DataFrame:
    """``(doc_id, item_id, start, similarity)``: the best span for each item found in a document.

    ``benchmark`` has ``(item_id, text)``. Words are runs of letters and digits in lower case, and
    ``start`` counts them from 0; of equally good spans the first is given. An item is found
    whenever a span shares a shingle with it and reaches ``min_similarity``. Texts without words,
    and items without an id, match nothing. Repeated rows count once. The index is broadcast in
    parts of about ``index_rows``, one after another, and the documents are scanned once for each.
    """
    named = benchmark.filter("item_id IS NOT NULL").select(
        "item_id", sanitize_text("text")
    )
    worded = (
        named.select("item_id", _tokenize())
        .distinct()
        .withColumn("length", F.size("words"))
    )
    items = stash(
        worded.filter("length > 0").withColumn("item", F.xxhash64("item_id", "words"))
    )
    texts = select_doc_texts(docs)
    shingle = F.explode(F.array_distinct(_shingles(shingle_words))).alias("shingle")
    held = items.select("item", "item_id", "length", shingle)
    weights = stash(
        held.groupBy("shingle").agg((1 / (1 + F.log(F.count("*")))).alias("weight"))
    )
    by_item = held.join(weights, "shingle").groupBy("item", "item_id")
    wholes = stash(by_item.agg(F.sum("weight").alias("whole")))
    sought = _bounded_items(items.join(wholes, "item"), shingle_words)
    index = stash(_build_prefix_index(held.join(weights, "shingle"), min_similarity))
    parts = [
        stash(_prune_candidate_windows(hits, sought, shingle_words, min_similarity))
        for hits in _find_candidate_windows(texts, index, index_rows)
    ]
    stretches = _attach_window_words(texts, reduce(DataFrame.union, parts))
    compared = _compute_span_overlaps(
        stretches, held.drop("length"), weights, shingle_words
    )
    # Rounding keeps the order of summation from deciding a similarity at the threshold.
    similarity = F.expr("round(shared / (whole + extra), 9)")
    verified = join_totals(compared, wholes, "item", "inner").withColumn(
        "similarity", similarity
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("lead"))).alias("best")
    return (
        verified.filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .selectExpr(
            "doc_id", "item_id", "greatest(-best.lead, 0) AS start", "best.similarity"
        )
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words")


def _shingles(size: Column | int) -> Column:
    """The shingles of ``words`` in order; fewer words than ``size`` are one shingle."""
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return F.transform(
        firsts, lambda first: F.array_join(F.slice("words", first, size), " ")
    )


def _build_prefix_index(weighted: DataFrame, min_similarity: float) -> DataFrame:
    """``(key, size, item, length)``: the shingles of which a similar span must have one.

    The similarity is at most the shared part of the item's weight. Of equally heavy shingles the
    longest come first, since long words are rare in documents.
    """
    item = Window.partitionBy("item")
    lighter = F.sum("weight").over(
        item.orderBy("weight", F.length("shingle"), "shingle")
    )
    words = F.split("shingle", " ")
    return (
        weighted.withColumn("share", lighter / F.sum("weight").over(item))
        .filter(F.col("share") >= min_similarity - ROUNDING_TOLERANCE)
        .select(
            F.xxhash64(words).alias("key"),
            F.size(words).alias("size"),
            "item",
            "length",
        )
    )


def _find_candidate_windows(
    texts: DataFrame, index: DataFrame, index_rows: int
) -> Iterator[DataFrame]:
    """``(doc_id, item, first, length, words)``: the stretch around each indexed shingle of a text.

    Yields a frame for each part of the index. Stretches begin at multiples of the item's length, so
    nearby hits propose the same one. ``words`` are null for items beyond ``LONGEST_BOUNDED``.
    """
    sizes = sorted(row.size for row in index.select("size").distinct().collect()) or [1]
    probes = (
        texts.select("doc_id", _tokenize())
        .withColumn("size", F.explode(F.lit(sizes)))
        .selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - size, 0))) AS place"
        )
        .selectExpr(
            "doc_id", "words", "place", "xxhash64(slice(words, place + 1, size)) AS key"
        )
    )
    parts = max(1, math.ceil(index.count() / index_rows))
    part = F.pmod(F.xxhash64("item", "key"), F.lit(parts))
    words = F.when(
        F.col("length") <= MAX_BOUNDED_ITEM_LENGTH,
        _slice_window(F.col("first"), F.col("length")),
    )
    for number in range(parts):
        hits = probes.join(F.broadcast(index.filter(part == number)), "key")
        placed = hits.withColumn("first", F.expr("place - place % length - length"))
        yield placed.select("doc_id", "item", "first", "length", words.alias("words"))


def _slice_window(first: Column, length: Column) -> Column:
    """The ``words`` of a stretch, as far as it lies inside its document."""
    return F.slice(
        "words", F.greatest(first, F.lit(0)) + 1, 3 * length + F.least(first, F.lit(0))
    )


def _window_shingles(shingle_words: int) -> Column:
    """The shingles of a stretch's spans, which are no longer than its item."""
    return _shingles(F.least("length", F.lit(shingle_words)))


def _bounded_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """``(item, whole, sought)``: the weight and the shingles of items up to ``LONGEST_BOUNDED``."""
    bounded = items.filter(F.col("length") <= MAX_BOUNDED_ITEM_LENGTH)
    sought = bounded.select("item", "whole", _shingles(shingle_words).alias("sought"))
    return broadcast_if_small(
        sought, 16 * F.size("sought") + F.octet_length(F.array_join("sought", ""))
    )


def _prune_candidate_windows(
    hits: DataFrame, sought: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """The distinct stretches in which a span may reach ``min_similarity``; none is left out.

    No shingle weighs more than 1, so the similarity is at most the number of shared shingles over
    the item's ``whole`` weight.
    """
    shared = F.size(F.array_intersect(_window_shingles(shingle_words), "sought"))
    return (
        hits.join(sought, "item", "left")
        .filter(
            F.isnull("whole")
            | (shared / F.col("whole") >= min_similarity - ROUNDING_TOLERANCE)
        )
        .select("doc_id", "item", "first", "length")
        .distinct()
    )


def _attach_window_words(texts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Each stretch once, with its ``words``."""
    listed = stretches.groupBy("doc_id").agg(
        F.expr("collect_set(struct(item, first, length)) own")
    )
    suspects = texts.join(broadcast_if_small(listed, 32 * F.size("own")), "doc_id")
    return (
        suspects.select("doc_id", "own", _tokenize())
        .select("doc_id", "words", F.inline("own"))
        .withColumn("words", _slice_window(F.col("first"), F.col("length")))
        .dropDuplicates(["doc_id", "item", "first"])
    )


def _compute_span_overlaps(
    stretches: DataFrame, held: DataFrame, weights: DataFrame, shingle_words: int
) -> DataFrame:
    """The weight of each span's shingles: those ``shared`` with its item, and the ``extra``.

    As the span slides, a shingle counts from when it enters, or its previous occurrence leaves,
    until it leaves itself. A span that has the shingles of the one before may get no row.
    """
    key = ["doc_id", "item", "first", "length"]
    stretch = Window.partitionBy(*key)
    reached = F.col("place") - F.greatest(F.col("length") - shingle_words, F.lit(0))
    ordered = stretch.orderBy("shingle", "place")
    is_repeat = F.lag("shingle").over(ordered) == F.col("shingle")
    enters = F.greatest(
        "first", reached, F.when(is_repeat, F.lag("place").over(ordered) + 1)
    )
    so_far = stretch.orderBy("start")
    shingles = F.posexplode(_window_shingles(shingle_words)).alias("place", "shingle")
    return (
        stretches.select(*key, shingles)
        .withColumn("place", F.expr("place + greatest(first, 0)"))
        .join(
            broadcast_if_small(weights, 16 + F.octet_length("shingle")),
            "shingle",
            "left",
        )
        .join(
            broadcast_if_small(held, 24 + F.octet_length("shingle")),
            ["item", "shingle"],
            "left",
        )
        .withColumns({"enters": enters, "weight": F.coalesce("weight", F.lit(1.0))})
        .selectExpr(
            "*", "stack(2, enters, weight, place + 1, -weight) AS (start, change)"
        )
        .withColumn("shared", F.sum(F.expr("nvl2(item_id, change, 0)")).over(so_far))
        .withColumn("extra", F.sum(F.expr("nvl2(item_id, 0, change)")).over(so_far))
        .filter("start <= first + 2 * length AND round(shared, 9) > 0")
        .select("doc_id", "item", "start", "shared", "extra")
    )
