"""Named queries that run the corpus operators over a directory of Parquet tables.

The tables are ``documents (doc_id, text, lang)``, ``labels (doc_id, toxic)``,
``benchmark (item_id, text)`` and ``pages (page_id, url, html)``. Queries that train a model reserve
a holdout set for evaluation, selected by a checksum of the document id.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.llm.corpus import read_corpus, read_table
from heatledger.llm.decontamination import contamination
from heatledger.llm.exact_dedup import exact_duplicates
from heatledger.llm.html_extraction import extract_main_text
from heatledger.llm.language_id import identify_languages, build_language_profiles
from heatledger.llm.lm_scoring import context_tree_scores, unigram_scores
from heatledger.llm.packing import build_packing_manifest
from heatledger.llm.repeated_passages import remove_repeats
from heatledger.llm.simhash import near_duplicates
from heatledger.llm.tokens import resolve_tokenizer_path
from heatledger.llm.toxicity import fit_toxicity

EXACT_COPIES_SQL = (
    Path(__file__).with_name("exact_copies.sql").read_text(encoding="utf-8")
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(fold=2, folds=4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence and offset after packing into 2,048-token sequences."""
    return build_packing_manifest(
        read_corpus(spark, data_dir), resolve_tokenizer_path()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return exact_duplicates(read_corpus(spark, data_dir)).drop("n_rows")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate substrings of at least 400 bytes."""
    return remove_repeats(read_corpus(spark, data_dir), min_bytes=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-tree model and a unigram baseline."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(fold=2, folds=7)
    scores = unigram_scores(docs, ~held_out).join(
        context_tree_scores(docs, ~held_out), "doc_id"
    )
    return scores.select("doc_id", held_out, *scores.columns[1:])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles trained on two thirds of the corpus."""
    docs = read_corpus(spark, data_dir)
    held_out = _is_held_out(fold=1, folds=3)
    predictions = identify_languages(
        docs, build_language_profiles(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains."""
    return contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _is_held_out(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds == fold).alias("held_out")
