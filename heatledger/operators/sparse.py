"""Selective joins where few rows of a large table match, such as a delivery against the store.

A Bloom filter of bounded size is built from the other side's join keys and broadcast. Rows that it
rejects are never shuffled, and the rest go through an exact join. A saturated filter only passes
more false positives to that join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tables with up to this many rows are broadcast directly.
FEW_ROWS = 100_000
# Each key sets a few bits within a single 64-bit word.
BITS_PER_KEY = 3
KEYS_PER_WORD = 8
MOST_WORDS = 2_000_000


def sparse_join(df: DataFrame, other: DataFrame, on: list[str], how: str) -> DataFrame:
    """Perform a ``left``, ``left_semi`` or ``left_anti`` join, shuffling only rows that may match.

    Both DataFrames are read repeatedly, so they should be materialized.
    """
    other_count = other.count()
    if other_count <= FEW_ROWS:
        return df.join(F.broadcast(other), on, how)
    # Cast the join keys, since equal values only hash identically if they have the same type.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in on)
    )
    num_words = min(other_count // KEYS_PER_WORD + 1, MOST_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words
    mask = _bits(key_hash)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_taken")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.col("_taken").bitwiseAND(mask).eqNullSafe(mask)
    joined = probed.filter(may_match).drop("_word", "_taken").join(other, on, how)
    if how == "left_semi":
        return joined
    unmatched = probed.filter(~may_match).drop("_word", "_taken")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _bits(key_hash: Column) -> Column:
    positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    masks = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
