"""Remove long repeated passages using distributed prefix doubling on a sparse suffix array.

Ranking a suffix at every byte would shuffle a hundred times the corpus size, so only suffixes that
start at anchors are ranked; see ``repeat_windows``. The result is still byte-exact.

1. Suffixes whose leading bytes have a unique fingerprint cannot repeat and are dropped up front.
2. The rest are ranked by their first phrase. Each round pairs a suffix's rank with the rank at the
   offset where its prefix ends, then sorts and reranks the pairs, doubling the prefix. A suffix is
   finished when its rank is unique, or when its prefix reaches the length threshold and is
   therefore a confirmed repeat.
3. Repeats rarely start or end at an anchor. Windows not covered by a confirmed repeat are compared
   byte by byte with all windows that have the same fingerprint.

Hashes are only used to rule out repeats, so collisions cannot affect the result.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.llm import repeat_windows as windows
from heatledger.llm.batches import Columns, map_slices, encode_utf8
from heatledger.llm.corpus import (
    among,
    select_doc_texts,
    frugal_scratch,
    broadcast_if_small,
)
from heatledger.operators.skew import join_totals
from heatledger.session import frees_scratch, stash

SEGMENT_FIELDS = ("anchor", "start", "end", "fingerprint")
SPAN_FIELDS = ("start", "end")
SPANS_SCHEMA = "doc_id bigint, start bigint, end bigint"
SPAN_ARRAY_TYPE = "array<struct<start bigint, end bigint>>"
SEGMENT_ARRAY_TYPE = (
    "array<struct<anchor bigint, start bigint, end bigint, fingerprint bigint>>"
)


@frees_scratch
def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, group_rows: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` substring that occurs more than once.

    Returns ``(doc_id, n_bytes, spans, kept)`` per input row: the merged removed spans as half-open
    ``(start, end)`` offsets into the UTF-8 text, and the remaining bytes. Matches never cross
    document boundaries, but may overlap or occur within one document. All occurrences are removed.
    Texts shorter than ``min_bytes`` are unchanged. Duplicate rows count as one document, not as a
    second occurrence. Each task compares about ``group_rows`` segments at a time; this setting
    does not affect the result.
    """
    if min_bytes < 12:
        raise ValueError("min_bytes must be at least 12")
    texts = select_doc_texts(docs)
    with frugal_scratch(docs.sparkSession):
        candidates = _find_candidate_documents(texts, min_bytes)
        coverage = _compute_coverage(candidates, min_bytes)
        boundary_spans = _find_boundary_spans(
            candidates, coverage, min_bytes, group_rows
        )
        spans = coverage.selectExpr("doc_id", "inline(runs)").union(boundary_spans)
        spans_by_doc = broadcast_if_small(
            _collect_by_document(spans, "spans", SPAN_FIELDS), 8 * F.size("spans")
        )
    schema = f"doc_id bigint, n_bytes bigint, spans {SPAN_ARRAY_TYPE}, kept binary"
    return map_slices(texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, schema)


@frees_scratch
def _find_candidate_documents(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, text, segments)``, keeping only segments with a non-unique fingerprint."""
    schema = "doc_id bigint, anchor int, start int, end int, fingerprint bigint"
    segments = stash(map_slices(texts, partial(_find_segments, width=width), schema))
    duplicate_fingerprints = segments.groupBy("fingerprint").count().filter("count > 1")
    candidate_segments = join_totals(
        segments, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    segments_by_doc = stash(
        _collect_by_document(candidate_segments, "segments", SEGMENT_FIELDS)
    )
    return stash(
        among(texts, segments_by_doc)
        .dropDuplicates(["doc_id"])
        .join(segments_by_doc, "doc_id")
    )


@frees_scratch
def _compute_coverage(suspects: DataFrame, width: int) -> DataFrame:
    """Return ``(doc_id, runs, doubtful)``: confirmed repeats and the segments they don't cover."""
    phrases = map_slices(
        suspects,
        partial(_extract_phrases, width=width),
        f"{SPANS_SCHEMA}, phrase binary",
    )
    repeats = reduce(DataFrame.union, run_prefix_doubling(phrases, width))
    joined = suspects.drop("text").join(
        _collect_by_document(repeats, "spans", SPAN_FIELDS), "doc_id", "left"
    )
    schema = f"doc_id bigint, runs {SPAN_ARRAY_TYPE}, doubtful {SEGMENT_ARRAY_TYPE}"
    return stash(map_slices(joined, _check_coverage, schema, by="segments"))


def run_prefix_doubling(phrases: DataFrame, width: int) -> Iterator[DataFrame]:
    """Yield each round's repeated prefixes ``(doc_id, start, end)`` of at least ``width`` bytes."""
    ranked = _rerank_prefixes(phrases, ["phrase"])
    meets_min_length = F.col("end") - F.col("start") >= width
    while True:
        yield ranked.filter(meets_min_length).drop("rank")
        if ranked.filter(~meets_min_length).isEmpty():
            return
        next_prefixes = ranked.toDF("doc_id", "end", "next_end", "next_rank")
        pairs = ranked.filter(~meets_min_length).join(next_prefixes, ["doc_id", "end"])
        doubled = pairs.selectExpr(
            "doc_id", "start", "next_end AS end", "rank", "next_rank"
        )
        ranked = _rerank_prefixes(doubled, ["rank", "next_rank"])


@frees_scratch
def _rerank_prefixes(prefixes: DataFrame, key: list[str]) -> DataFrame:
    """Rank prefixes by ``key`` and drop those whose key is unique.

    Keys are deduplicated before the sort so that a hot key does not skew one partition.
    """
    prefixes = stash(prefixes)
    duplicate_keys = prefixes.groupBy(*key).count().filter("count > 1").orderBy(*key)
    ranks = duplicate_keys.select(
        *key, F.monotonically_increasing_id().alias("new_rank")
    )
    return stash(
        prefixes.join(ranks, key).selectExpr("doc_id", *SPAN_FIELDS, "new_rank AS rank")
    )


@frees_scratch
def _find_boundary_spans(
    suspects: DataFrame, proven: DataFrame, width: int, group_rows: int
) -> DataFrame:
    """Find repeated windows in all segments that share a fingerprint with an uncovered segment."""

    def with_contents(segments_by_doc: DataFrame) -> DataFrame:
        schema = f"{SPANS_SCHEMA}, lead bigint, fingerprint bigint, content binary"
        return map_slices(
            suspects.drop("segments").join(segments_by_doc, "doc_id"),
            _extract_segments,
            schema,
        )

    uncovered = proven.selectExpr("doc_id", "doubtful AS segments")
    uncovered_fingerprints = uncovered.select(
        F.explode("segments.fingerprint").alias("fingerprint")
    ).distinct()
    all_segments = suspects.selectExpr("doc_id", "inline(segments)")
    candidate_segments = join_totals(
        all_segments, uncovered_fingerprints, "fingerprint", "left_semi"
    )
    by_content = with_contents(
        _collect_by_document(candidate_segments, "segments", SEGMENT_FIELDS)
    ).groupBy("content")
    # A variant's location is only used when it occurs exactly once.
    location_aggs = (
        F.max(name).alias(name) for name in ("doc_id", "start", "lead", "fingerprint")
    )
    variants = stash(by_content.agg(F.count("*").alias("copies"), *location_aggs))
    exact_duplicates = with_contents(uncovered).join(
        variants.filter("copies > 1"), "content", "left_semi"
    )
    groups = _assign_comparison_groups(variants, width, group_rows).groupBy("group")
    matched_spans = groups.applyInArrow(
        lambda group: _match_windows(group, width), SPANS_SCHEMA
    )
    return stash(exact_duplicates.select("doc_id", *SPAN_FIELDS).union(matched_spans))


def _assign_comparison_groups(
    variants: DataFrame, width: int, group_rows: int
) -> DataFrame:
    """Assign identical windows to one ``group`` by fingerprint, or by window hash for hot keys."""
    n_windows = F.octet_length("content") - width + 1
    fingerprint_counts = variants.groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.sum(n_windows).alias("w")
    )
    hot_keys = broadcast_if_small(fingerprint_counts.filter(F.col("n") > group_rows))
    exploded_windows = (
        variants.join(hot_keys, "fingerprint", "left_semi")
        .withColumn("skip", F.explode(F.sequence(F.lit(0), n_windows - 1)))
        .withColumn("content", F.expr(f"substring(content, skip + 1, {width})"))
        .withColumns({"start": F.expr("start + skip"), "lead": F.expr("lead - skip")})
        .withColumn("fingerprint", F.xxhash64("content"))
    )
    rows = variants.join(hot_keys, "fingerprint", "left_anti").unionByName(
        exploded_windows.drop("skip")
    )
    n_rows = variants.count() + (hot_keys.agg(F.sum("w")).first()[0] or 0)
    parallelism = variants.sparkSession.sparkContext.defaultParallelism
    n_groups = max(8 * parallelism, math.ceil(n_rows / group_rows))
    return rows.withColumn("group", F.pmod("fingerprint", F.lit(n_groups)))


def _collect_by_document(
    rows: DataFrame, output_col: str, fields: tuple[str, ...]
) -> DataFrame:
    return rows.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias(output_col)
    )


def _struct_lists_to_matrices(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each struct list to a matrix with one column per field; null lists give no rows."""
    values = np.column_stack(lists.flatten().flatten()).astype(np.int64)
    return np.split(values, np.cumsum(lists.value_lengths().fill_null(0))[:-1])


def _matrices_to_struct_lists(
    matrices: list[np.ndarray], fields: tuple[str, ...] = SPAN_FIELDS
) -> pa.ListArray:
    """Convert each matrix to a struct list; the inverse of ``_struct_lists_to_matrices``."""
    structs = pa.StructArray.from_arrays(list(np.concatenate(matrices).T), fields)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, matrices)]), structs)


def _repeat_doc_ids(rows: pa.RecordBatch, matrices: list[np.ndarray]) -> np.ndarray:
    return np.repeat(rows["doc_id"], [len(matrix) for matrix in matrices])


def _extract_span_bytes(rows: pa.RecordBatch, spans: list[np.ndarray]) -> list[bytes]:
    return [
        text[start:end]
        for text, doc_spans in zip(encode_utf8(rows["text"]), spans)
        for start, end in doc_spans.tolist()
    ]


def _find_segments(rows: pa.RecordBatch, width: int) -> Columns:
    empty = np.empty((0, len(SEGMENT_FIELDS)), np.int64)
    segments = [
        np.concatenate([empty, *windows.segments(text, width)])
        for text in encode_utf8(rows["text"])
    ]
    return _repeat_doc_ids(rows, segments), *np.concatenate(segments).T


def _extract_phrases(rows: pa.RecordBatch, width: int) -> Columns:
    anchors = (
        doc_segments[:, 0]
        for doc_segments in _struct_lists_to_matrices(rows["segments"])
    )
    spans = [
        np.column_stack(windows.phrase_bounds(doc_anchors, width))
        for doc_anchors in anchors
    ]
    return (
        _repeat_doc_ids(rows, spans),
        *np.concatenate(spans).T,
        _extract_span_bytes(rows, spans),
    )


def _check_coverage(rows: pa.RecordBatch) -> Columns:
    merged_spans = [
        windows.merge_spans(spans) for spans in _struct_lists_to_matrices(rows["spans"])
    ]
    uncovered = [
        doc_segments[~windows.are_covered(doc_segments[:, 1:3], doc_spans)]
        for doc_segments, doc_spans in zip(
            _struct_lists_to_matrices(rows["segments"]), merged_spans
        )
    ]
    return (
        rows["doc_id"],
        _matrices_to_struct_lists(merged_spans),
        _matrices_to_struct_lists(uncovered, SEGMENT_FIELDS),
    )


def _extract_segments(rows: pa.RecordBatch) -> Columns:
    # Deduplicate by start offset, since duplicate input rows repeat their segments.
    segments = [
        matrix[np.unique(matrix[:, 1], return_index=True)[1]]
        for matrix in _struct_lists_to_matrices(rows["segments"])
    ]
    anchor, start, end, fingerprint = np.concatenate(segments).T
    contents = _extract_span_bytes(rows, [matrix[:, 1:3] for matrix in segments])
    return (
        _repeat_doc_ids(rows, segments),
        start,
        end,
        anchor - start,
        fingerprint,
        contents,
    )


def _match_windows(group: pa.Table, width: int) -> pa.Table:
    relative_spans = windows.find_shared_windows(
        group["content"].to_pylist(), group["lead"].to_numpy(), width
    )
    start, end = relative_spans.T + group["start"].to_numpy()
    spans = pa.table({"doc_id": group["doc_id"], "start": start, "end": end})
    return spans.filter((relative_spans[:, 1] > 0) & (group["copies"].to_numpy() == 1))


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    texts = encode_utf8(rows["text"])
    cleaned_texts = []
    merged_spans = [
        windows.merge_spans(spans) for spans in _struct_lists_to_matrices(rows["spans"])
    ]
    for text, doc_spans in zip(texts, merged_spans):
        bounds = [0, *doc_spans.ravel().tolist(), len(text)]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return (
        rows["doc_id"],
        [len(text) for text in texts],
        _matrices_to_struct_lists(merged_spans),
        cleaned_texts,
    )
