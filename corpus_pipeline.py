"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Every stage except the last filters rows without
changing their columns. The first stage drops rows with a null id. The second drops duplicate rows
and collapses null and empty texts into one document. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from heatledger.llm.corpus import read_corpus, read_table, exclude_docs
from heatledger.llm.decontamination import benchmark_matches
from heatledger.llm.exact_dedup import drop_exact_duplicates
from heatledger.llm.packing import build_packing_manifest
from heatledger.llm.simhash import drop_near_duplicates
from heatledger.llm.tokens import resolve_tokenizer_path
from heatledger.llm.toxicity import fit_toxicity
from heatledger.session import frees_scratch, stash


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped together.
    If no document has a label, all are kept.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return exclude_docs(docs, model.score(docs).filter("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null text is treated as empty, and duplicate rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the smallest id in each cluster.

    Texts without words form a single cluster, and duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text.

    Texts without words are kept, and duplicate rows are kept or dropped together.
    """
    return exclude_docs(
        docs, benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return build_packing_manifest(docs, resolve_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
