"""License detection by sparse TF-IDF cosine similarity to templates, with directory inheritance."""

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.llm.batches import Columns, map_slices
from heatledger.llm.corpus import select_doc_texts
from heatledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from heatledger.operators.skew import SaltedKey, join_totals
from heatledger.session import frees_scratch, stash

UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE = (
    r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*|\.(?:txt|md|rst|lesser))?$"
)
WORD = r"\p{L}+|\d+(?:\.\d+)?"
COMMENT_HEADER = (
    r"\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|(?:#|//|--|;|%)[^\n]*+))*+"
)
PARAGRAPH_BREAK = r"\n[ \t\r#*/;%-]*+\n"
# Similarities are rounded to six decimals, so prefilters lower the threshold by this margin.
ROUNDING_TOLERANCE = 1e-6
BY_PASSAGE = SaltedKey("digest", "doc_id")
BY_DIRECTORY = SaltedKey("directory", "doc_id")


@frees_scratch
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the license of each ``(doc_id, path, text)`` row.

    Each file's lines, paragraphs and comment header are compared with the templates, as is the full
    text of a license file. Matches are ranked by amount of matching text, then by license name. A
    plain "all rights reserved" notice ranks below any license.

    Returns ``(doc_id, path, license, cosine, origin, licensed_by)``. ``origin`` is ``own``,
    ``inherited`` (from the license file in the nearest enclosing directory) or ``none`` (license is
    null). ``licensed_by`` is the id of the file that supplied the license. An unmatched license
    file is ``NOASSERTION`` and still overrides those in parent directories. Rows with null paths do
    not inherit a license, and duplicate rows are preserved.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_license_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(LICENSE_FILE), F.lit(False)
    )
    directory = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    texts = select_doc_texts(
        files, "path", directory.alias("directory"), is_license_file.alias("governs")
    )

    index = stash(_template_vectors(files.sparkSession, templates))
    passages = _filter_similar_passages(
        _extract_candidate_passages(texts, index, min_cosine), index, min_cosine
    )
    matches = _find_best_matches(passages, index, min_cosine)
    fallback_license = F.when(F.col("governs"), UNRECOGNIZED)
    classified = texts.drop("text").join(matches, "doc_id", "left")
    classified = stash(
        classified.withColumn("license", F.coalesce("license", fallback_license))
    )
    return BY_DIRECTORY.join(
        classified, _resolve_directory_licenses(classified), "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above.license) AS license",
        "nvl2(license, cosine, above.cosine) AS cosine",
        "nvl2(license, 'own', nvl2(above, 'inherited', 'none')) AS origin",
        "nvl2(license, doc_id, above.doc_id) AS licensed_by",
    )


def _word_weight_fractions(index: DataFrame) -> Column:
    """Build a map from each word to its fraction of each template's squared weights.

    A passage can only contain a bigram if it contains both words, so each bigram's weight is
    assigned to its rarer word.
    """
    terms = index.collect()
    rarity = {term: (len(term) * idf, term) for term, idf, _ in terms}
    max_template_id = max(
        (posting.template for row in terms for posting in row.postings), default=0
    )
    fractions: dict[str, list[float]] = {}
    for term, _, postings in terms:
        word_fractions = fractions.setdefault(
            max(term.split(), key=rarity.get), [0.0] * (max_template_id + 1)
        )
        for posting in postings:
            word_fractions[posting.template] += posting.weight**2
    return F.from_json(F.lit(json.dumps(fractions)), "map<string, array<double>>")


def _extract_candidate_passages(
    texts: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return ``(doc_id, passage)`` for headers, license files, and candidate lines and paragraphs.

    By the Cauchy-Schwarz inequality, cosine similarity is bounded by the norm of the template's
    weights on the passage's terms, so pruning never drops a passage that reaches ``min_cosine``.
    """
    fractions = _word_weight_fractions(index)

    def add_word_fractions(acc: Column, word: Column) -> Column:
        return F.zip_with(
            acc, fractions[word], lambda total, x: F.coalesce(total + x, x)
        )

    def may_match(text: Column) -> Column:
        known_words = F.array_intersect(_tokenize(text), F.map_keys(fractions))
        sums = F.aggregate(
            known_words, F.array().cast("array<double>"), add_word_fractions
        )
        return F.sqrt(F.array_max(sums)) >= min_cosine - ROUNDING_TOLERANCE

    header_and_license = F.array(
        F.regexp_extract("text", COMMENT_HEADER, 0),
        F.when(F.col("governs"), F.col("text")),
    )
    fragments = F.array_union(F.split("text", "\n"), F.split("text", PARAGRAPH_BREAK))
    candidates = F.when(
        may_match(F.col("text")), F.filter(fragments, may_match)
    ).otherwise(F.array())
    passages = F.array_union(
        candidates, F.filter(header_and_license, lambda passage: passage != "")
    )
    lowercased = texts.withColumn("text", F.lower("text"))
    return lowercased.select("doc_id", F.explode(passages).alias("passage"))


def _filter_similar_passages(
    passages: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Filter passages by ``min_cosine`` during the scan, so the rest are never materialized."""
    term_lookup = {
        tuple(term.split()): (
            idf,
            [(posting.template, posting.weight) for posting in postings],
        )
        for term, idf, postings in index.collect()
    }

    def is_similar(words: list[str]) -> bool:
        counts = Counter([*zip(words), *pairwise(words)])
        dot_products = {}
        squared_norm = sum(
            n * (1 + math.log(count)) ** 2
            for count, n in Counter(counts.values()).items()
        )
        for term in counts.keys() & term_lookup.keys():
            tf, (idf, postings) = 1 + math.log(counts[term]), term_lookup[term]
            squared_norm += tf**2 * (idf**2 - 1)
            for template, weight in postings:
                dot_products[template] = (
                    dot_products.get(template, 0) + tf * idf * weight
                )
        return max(dot_products.values(), default=0) >= (
            min_cosine - ROUNDING_TOLERANCE
        ) * math.sqrt(squared_norm)

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        mask = [is_similar(words.split()) for words in batch["words"].to_pylist()]
        return batch.filter(pa.array(mask, pa.bool_())).columns[:2]

    tokenized = passages.withColumn(
        "words", F.array_join(_tokenize(F.col("passage")), " ")
    )
    return map_slices(
        tokenized, filter_batch, "doc_id bigint, passage string", by="passage"
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def _term_frequencies(passages: DataFrame, *key_cols: str) -> DataFrame:
    """Return ``(*key_cols, term, tf)`` for unigrams and bigrams, with log-scaled frequencies.

    Terms are counted within each row as run lengths of a sorted array, which avoids a shuffle.
    """
    words = _tokenize(F.col("passage")).alias("words")
    bigrams = (
        "array_compact(transform(words, (word, n) -> word || ' ' || get(words, n + 1)))"
    )
    run_starts = "array_compact(transform(terms, (term, n) -> IF(term = get(terms, n - 1), NULL, n)))"
    frequency = "1 + ln(coalesce(get(runs, n + 1), size(terms)) - start)"
    term_rows = (
        f"inline(transform(runs, (start, n) -> struct(terms[start], {frequency})))"
    )
    return (
        passages.select(*key_cols, words)
        .selectExpr(*key_cols, f"sort_array(concat(words, {bigrams})) AS terms")
        .selectExpr("*", f"{run_starts} AS runs")
        .selectExpr(*key_cols, f"{term_rows} AS (term, tf)")
    )


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index ``(term, idf, postings)`` of the L2-normalized template vectors."""
    texts = [
        (name, text)
        for name, variants in templates.items()
        for text in (*variants, f"SPDX-License-Identifier: {name}")
    ]
    rows = [(template_id, *entry) for template_id, entry in enumerate(texts)]
    passages = spark.createDataFrame(
        rows, "template int, license string, passage string"
    )
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(Window.partitionBy("template"))
    )
    return (
        _term_frequencies(passages.coalesce(1), "template", "license")
        .withColumn("idf", 1 + F.log((1 + len(texts)) / (1 + doc_frequency)))
        .withColumn("weight", F.expr("tf * idf") / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "license", "weight")).alias("postings")
        )
    )


def _find_best_matches(
    passages: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each file's best ``(doc_id, license, cosine)``, scoring each distinct passage once."""
    index = F.broadcast(index)
    passages = stash(passages.withColumn("digest", F.unhex(F.sha2("passage", 256))))
    terms = _term_frequencies(passages.select("digest", "passage").distinct(), "digest")
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    tfidf = terms.join(index, "term", "left").withColumn(
        "value", F.expr("tf * coalesce(idf, 1)")
    )
    norms = tfidf.groupBy("digest").agg(F.expr("sqrt(sum(value * value)) AS norm"))
    best_per_passage = (
        tfidf.select("digest", "value", F.inline("postings"))
        .groupBy("digest", "template", "license")
        .agg(F.expr("round(sum(value * weight), 9) AS matched"))
        .join(norms, "digest")
        .withColumn("cosine", F.expr("round(matched / norm, 6)"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("digest")
        .agg(
            F.expr(
                "min_by(struct(license, cosine, matched), struct(-cosine, license)) AS best"
            )
        )
    )
    matches = BY_PASSAGE.join(passages, best_per_passage, "inner").select(
        "doc_id", "best.*"
    )
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("matched"),
        "license",
        -F.col("cosine"),
    )
    best = F.min_by(F.struct("license", "cosine"), sort_key).alias("best")
    return matches.groupBy("doc_id").agg(best).select("doc_id", "best.*")


def _resolve_directory_licenses(classified: DataFrame) -> DataFrame:
    """Return ``(directory, above)`` for each directory with a license file in it or an ancestor.

    ``above`` is the best-matching license file in the nearest such directory.
    """
    best_license_file = F.expr(
        "min_by(struct(license, cosine, doc_id), struct(-zeroifnull(cosine), doc_id))"
    )
    licenses_by_dir = classified.filter("governs").groupBy(
        F.col("directory").alias("ancestor")
    )
    ancestors = (
        classified.select("directory")
        .dropna()
        .distinct()
        .selectExpr(
            "directory",
            "explode(transform(sequence(0, size(directory)), n -> slice(directory, 1, n))) AS ancestor",
        )
    )
    candidates = join_totals(
        ancestors,
        licenses_by_dir.agg(best_license_file.alias("file")),
        "ancestor",
        "inner",
    )
    return candidates.groupBy("directory").agg(
        F.max_by("file", F.size("ancestor")).alias("above")
    )
