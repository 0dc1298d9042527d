"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Texts are cut into chunks, each distinct chunk gets a verified identifier, and two documents are
equal if their ordered lists of identifiers are. A chunk crosses the network once per task that
holds it, to be verified; after that only identifiers move. Groups are counted before the shuffle
and joined back with a salt, so no task gets all copies of a text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm.corpus import (
    among,
    select_doc_texts,
    broadcast_if_small,
    exclude_docs,
)
from heatledger.operators.skew import SaltedKey
from heatledger.session import frees_scratch, stash

# A chunk ends at the first line break after 512 characters, else at a full stop, else at 8,192.
CHUNK = r"(?s).{512,8191}?\n|.{512,8191}?\.|.{1,8192}"
BY_RECIPE = SaltedKey("recipe", "doc_id")

Digest = Callable[[str], Column]


@frees_scratch
def exact_duplicates(docs: DataFrame, digest: Digest = F.xxhash64) -> DataFrame:
    """Group identical texts; of each group, the document with the largest id stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256, n_rows)`` for every document. Null
    and empty texts form one group. A repeated row is one document, found in ``n_rows`` rows. The
    result does not depend on ``digest``, whose collisions only cost time.
    """
    recipes = stash(chunk_recipes(docs, digest))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        BY_RECIPE.lanes(),
    )
    return BY_RECIPE.join(recipes, groups, "inner").selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
        "n_rows",
    )


@frees_scratch
def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each distinct text, with all its columns."""
    surplus = stash(exact_duplicates(docs).filter("NOT kept OR n_rows > 1"))
    repeated = among(docs, surplus.filter("kept"))
    return exclude_docs(docs, surplus).union(repeated.dropDuplicates(["doc_id"]))


def chunk_recipes(docs: DataFrame, digest: Digest = F.xxhash64) -> DataFrame:
    """``(doc_id, text_sha256, recipe, n_rows)``, where a recipe lists chunk identifiers in order.

    An identifier is the chunk's digest and its number among the different chunks of that digest.
    """
    cut = F.regexp_extract_all("text", F.lit(CHUNK), 0)
    chunks = (
        select_doc_texts(docs)
        .withColumn("text_sha256", F.sha2("text", 256))
        .select(
            "doc_id", "text_sha256", F.posexplode_outer(cut).alias("place", "chunk")
        )
        .withColumn("digest", digest("chunk"))
    )
    variants = broadcast_if_small(
        _resolve_hash_collisions(chunks), F.octet_length("chunk")
    )
    step = F.struct("place", "digest", F.zeroifnull("variant").alias("variant"))
    return (
        chunks.join(variants, "chunk", "left")
        .groupBy("doc_id", "text_sha256")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("place").isNotNull(), step))).alias(
                "recipe"
            ),
            F.count_if(F.zeroifnull("place") == 0).alias("n_rows"),
        )
    )


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Compare chunks by content, and number those that share a digest with a different chunk."""
    contents = chunks.select("digest", "chunk")
    ambiguous = contents.distinct().groupBy("digest").count().filter("count > 1")
    colliding = contents.join(
        broadcast_if_small(ambiguous.select("digest")), "digest"
    ).distinct()
    number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    return colliding.select("chunk", number.alias("variant"))
