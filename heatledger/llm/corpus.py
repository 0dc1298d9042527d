"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.operators.skew import SaltedKey
from heatledger.session import configure, stash
from heatledger.sources.folders import Folder

BROADCAST_BYTES = 16 * 2**20
BYTES_PER_CORE = 4 * 2**20
LOW_DISK_SPARK_CONF = {
    # Delete shuffle files when each action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to give each core an input split."""
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/{name}.parquet").size() < num_cores * BYTES_PER_CORE
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def sanitize_text(column: str) -> Column:
    """Coerce a column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_doc_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(doc_id, text, *extra_cols)`` from rows with a non-null id, sanitizing the text."""
    configure(docs.sparkSession)
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text"), *extra_cols
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 8) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is within the limit."""
    df = stash(df)
    return F.broadcast(df) if _fits_broadcast(df, row_bytes) else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, salted_key: SaltedKey, row_bytes: Column
) -> DataFrame:
    """Left-join a lookup table with unique keys: a broadcast join if small, else a salted join."""
    lookup = stash(lookup)
    if _fits_broadcast(lookup, row_bytes):
        return df.join(F.broadcast(lookup), salted_key.key, "left")
    return salted_key.join(df, lookup, "left")


def _fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.select(F.sum(F.lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def exclude_docs(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose id is null or in ``excluded_ids``, keeping all columns."""
    return _filter_by_doc_ids(
        docs.filter(F.col("doc_id").isNotNull()), excluded_ids, "left_anti"
    )


def among(docs: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows whose id is in ``included_ids``, keeping all columns."""
    return _filter_by_doc_ids(docs, included_ids, "left_semi")


def _filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(doc_ids.select("doc_id"))
    return docs.join(join_keys, docs["doc_id"] == join_keys["doc_id"], how)


@contextmanager
def frugal_scratch(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to use less disk for jobs with many large intermediates."""
    original_conf = {key: spark.conf.get(key) for key in LOW_DISK_SPARK_CONF}
    try:
        for key, value in LOW_DISK_SPARK_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
