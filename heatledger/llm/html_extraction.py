"""Main-text extraction from web pages using per-host wrapper induction.

All pages are used for inference. Pages with the same host and shape are merged map-side, and three
shuffles then merge the partial wrappers: by shape, by bucket of a host's shapes, and by host. No
task holds more than a few wrappers per host, regardless of the host's page count. Each page is then
aligned with its host's wrapper, and Spark aggregates counts of the slot contents.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm import wrappers
from heatledger.llm.batches import Columns, map_batches, map_slices
from heatledger.llm.corpus import join_lookup, sanitize_text
from heatledger.llm.main_slots import TEMPLATE_PAGES, main_text, extract_slot_contents
from heatledger.llm.markup import parse_page
from heatledger.operators.skew import SaltedKey
from heatledger.session import configure, frees_scratch, stash

PARTIAL_WRAPPERS = "host string, part bigint, wrapper string"
SLOT_CONTENTS = (
    "host string, slot int, content binary, page binary, article binary, core boolean"
)
PARTS_PER_HOST = 64
WRAPPERS_PER_BATCH = 256
# Wrappers are large and replicated to every salt bucket of their host, so use few buckets.
BY_HOST = SaltedKey("host", "pmod(hash(page_id, url), 256)")
BY_PATH = SaltedKey("host_path", "part")


@frees_scratch
def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper)`` from ``(page_id, url, html)`` rows; see ``wrappers.from_json``."""
    partials = map_slices(
        _with_hosts(pages), _merge_wrappers_by_shape, PARTIAL_WRAPPERS, by="html"
    )
    partials = _drop_rare_terms(stash(_merge_partial_wrappers(partials, F.col("part"))))
    for merge_key in (F.col("part") % PARTS_PER_HOST, F.col("part") * 0):
        partials = _merge_partial_wrappers(partials, merge_key)
    site_wrappers = stash(partials.drop("part"))
    slot_rows = stash(
        map_slices(
            _with_wrappers(pages, site_wrappers),
            _extract_slot_rows,
            SLOT_CONTENTS,
            by="html",
        )
    )
    with_counts = site_wrappers.join(_slot_counts(slot_rows), "host", "left")
    return map_slices(
        with_counts, _apply_slot_counts, "host string, wrapper string", by="wrapper"
    )


@frees_scratch
def extract_main_text(
    pages: DataFrame, site_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row, including duplicates and rows with a null id.

    The text contains the article's blocks in page order, one per line, with character references
    decoded and whitespace collapsed. It is empty if the page is null or has no article. Wrappers
    are inferred from ``pages`` unless provided. If a page's URL has no host, or its host has no
    wrapper, extraction falls back to the page's own markup.
    """
    resolved_wrappers = (
        infer_wrappers(pages) if site_wrappers is None else site_wrappers
    )
    joined = _with_wrappers(pages, resolved_wrappers)
    return map_slices(
        joined, _extract_articles, "page_id bigint, url string, text string", by="html"
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    configure(pages.sparkSession)
    raw_host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    host = F.nullif(raw_host, F.lit("")).alias("host")
    return pages.select(
        F.col("page_id").cast("bigint"), "url", sanitize_text("html"), host
    )


def _with_wrappers(pages: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    row_bytes = F.octet_length("wrapper")
    return join_lookup(
        _with_hosts(pages), site_wrappers.select("host", "wrapper"), BY_HOST, row_bytes
    )


def _merge_wrappers_by_shape(rows: pa.RecordBatch) -> Columns:
    merged: dict[tuple[str, int], wrappers.Term] = {}
    for host, html in zip(rows["host"].to_pylist(), rows["html"].to_pylist()):
        if host:
            wrapper = wrappers.build_page_wrapper(parse_page(html))
            key = host, wrappers.text_hash(str(wrapper))
            merged[key] = (
                wrappers.generalize(merged[key], wrapper) if key in merged else wrapper
            )
    serialized = [
        wrappers.to_json(merged_wrapper) for merged_wrapper in merged.values()
    ]
    return [host for host, _ in merged], [shape for _, shape in merged], serialized


def _merge_partial_wrappers(partials: DataFrame, merge_key: Column) -> DataFrame:
    """Merge partial wrappers by host and ``merge_key`` in a streaming pass over each partition."""

    def merge_group(group: Iterator[dict]) -> wrappers.Term:
        return reduce(
            wrappers.generalize, (wrappers.from_json(row["wrapper"]) for row in group)
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        merged = (
            (*key, wrappers.to_json(merge_group(group)))
            for key, group in groupby(rows, itemgetter("host", "new_part"))
        )
        return (
            list(zip(*output_rows))
            for output_rows in batched(merged, WRAPPERS_PER_BATCH)
        )

    repartitioned = partials.withColumn("new_part", merge_key).repartition(
        "host", "new_part"
    )
    return map_batches(
        repartitioned.sortWithinPartitions("host", "new_part", "part"),
        merge_partition,
        PARTIAL_WRAPPERS,
    )


def _drop_rare_terms(shape_wrappers: DataFrame) -> DataFrame:
    """Drop terms that appear on too few of a host's pages to be template text or ads."""

    def extract_paths(rows: pa.RecordBatch) -> Columns:
        parsed = list(map(wrappers.from_json, rows["wrapper"].to_pylist()))
        paths = [list(set(wrappers.term_paths(wrapper))) for wrapper in parsed]
        return rows["host"], rows["part"], [wrapper.pages for wrapper in parsed], paths

    def prune_wrappers(rows: pa.RecordBatch) -> Columns:
        serialized = [
            (
                wrappers.to_json(
                    wrappers.prune_wrapper(wrappers.from_json(text), set(rare_paths))
                )
                if rare_paths
                else text
            )
            for text, rare_paths in zip(
                rows["wrapper"].to_pylist(), rows["rare"].to_pylist()
            )
        ]
        return rows["host"], rows["part"], serialized

    schema = "host string, part bigint, pages bigint, paths array<bigint>"
    path_arrays = map_slices(shape_wrappers, extract_paths, schema, by="wrapper")
    paths = path_arrays.selectExpr("host", "part", "pages", "explode(paths) AS path")
    paths = stash(paths.withColumn("host_path", F.xxhash64("host", "path")))
    page_counts = paths.groupBy("host_path").agg(F.sum("pages").alias("total"))
    rare_paths = BY_PATH.join(
        paths, page_counts.filter(F.col("total") < TEMPLATE_PAGES), "inner"
    )
    by_shape = rare_paths.groupBy("host", "part").agg(
        F.collect_list("path").alias("rare")
    )
    with_rare_paths = shape_wrappers.join(by_shape, ["host", "part"], "left")
    return map_slices(with_rare_paths, prune_wrappers, PARTIAL_WRAPPERS, by="wrapper")


def _extract_slot_rows(rows: pa.RecordBatch) -> Columns:
    @lru_cache(maxsize=WRAPPERS_PER_BATCH)
    def load_indexed_wrapper(wrapper_json: str) -> tuple[wrappers.Term, dict[int, int]]:
        site_wrapper = wrappers.from_json(wrapper_json)
        return site_wrapper, {
            id(term): idx for idx, term in enumerate(site_wrapper.walk())
        }

    slot_rows = []
    for host, html, wrapper_json in zip(
        rows["host"].to_pylist(), rows["html"], rows["wrapper"]
    ):
        if wrapper_json.is_valid:
            site_wrapper, slot_indices = load_indexed_wrapper(wrapper_json.as_py())
            contents = extract_slot_contents(
                wrappers.build_page_wrapper(parse_page(html.as_py())), site_wrapper
            )
            slot_rows += [
                (host, slot_indices[id(slot)], *fields) for slot, *fields in contents
            ]
    return list(zip(*slot_rows)) or [[] for _ in SLOT_CONTENTS.split(",")]


def _slot_counts(slot_rows: DataFrame) -> DataFrame:
    """Return ``(host, counts)`` with the ``wrappers.Evidence`` counts for each slot of a host."""
    slot_key = ["host", "slot"]
    page_count = F.expr(
        "IF(min(content) = max(content), 1, count(DISTINCT page)) AS pages"
    )
    by_article = slot_rows.groupBy(*slot_key, "article").agg(page_count)
    is_original = F.expr("max(core) AND min(article) = max(article) AS original")
    by_content = slot_rows.groupBy(*slot_key, "content").agg(is_original)
    counts = F.expr(
        "array(slot, count(content), sum(pages), count_if(original)) AS counts"
    )
    by_slot = by_article.unionByName(by_content, allowMissingColumns=True).groupBy(
        *slot_key
    )
    return (
        by_slot.agg(counts)
        .groupBy("host")
        .agg(F.collect_list("counts").alias("counts"))
    )


def _apply_slot_counts(rows: pa.RecordBatch) -> Columns:
    serialized = []
    for row in rows.to_pylist():
        terms = list(wrappers.from_json(row["wrapper"]).walk())
        for slot, num_contents, num_sources, num_originals in row["counts"] or ():
            terms[slot].evidence = terms[slot].evidence._replace(
                contents=num_contents, sources=num_sources, originals=num_originals
            )
        serialized.append(wrappers.to_json(terms[0]))
    return rows["host"], serialized


def _extract_articles(rows: pa.RecordBatch) -> Columns:
    load_wrapper = lru_cache(maxsize=WRAPPERS_PER_BATCH)(wrappers.from_json)
    texts = []
    for html, wrapper_json in zip(rows["html"].to_pylist(), rows["wrapper"]):
        page = wrappers.build_page_wrapper(parse_page(html))
        texts.append(
            main_text(
                page,
                load_wrapper(wrapper_json.as_py()) if wrapper_json.is_valid else page,
            )
        )
    return rows["page_id"], rows["url"], texts
