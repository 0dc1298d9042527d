"""Joins, aggregations and window operations that stay parallel under key skew."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.session import checkpoint

BLOCK = "_block"
OFFSET = "_offset"
BUCKET = "_lane"
BUCKETS = "_lanes"
SALT_BUCKETS = 2**12
ID_BUCKETS = 2**16
MAX_PARTITIONS = 2**24
ROWS_PER_PARTITION = 250_000
# Spark automatically broadcasts tables with up to about this many narrow rows.
FEW_PARENTS = 250_000
# Above that threshold, each task holds about this many parents, or their aggregates, in memory.
PARENTS_PER_TASK = 100_000
BUCKETS_PER_TASK = 4
# Sampling fraction for hot key detection. It only affects which task joins a row.
HOT_KEY_SAMPLE = 0.001

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class SaltedKey:
    """A join key salted into ``SALT_BUCKETS`` buckets by hashing the SQL expressions in ``salt``.

    The other side has one row per key, which is replicated only to the buckets containing that
    key. Rare keys therefore add no overhead, hot keys need not be known in advance, and the split
    does not depend on adaptive query execution, which measures skew in compressed bytes.
    """

    key: str
    salt: str

    def lanes(self) -> Column:
        """Return an aggregate that collects a key's non-empty salt buckets as ``BUCKETS``."""
        return F.collect_set(self._lane()).alias(BUCKETS)

    def with_lanes(self, totals: DataFrame, df: DataFrame) -> DataFrame:
        """Filter ``totals`` to the keys present in ``df`` and add each key's ``BUCKETS``."""
        return totals.join(df.groupBy(self.key).agg(self.lanes()), self.key)

    def join(self, df: DataFrame, totals: DataFrame, how: str) -> DataFrame:
        """Perform a salted inner, left, semi or anti join.

        Skips one pass over ``df`` if ``totals`` already has a ``BUCKETS`` column.
        """
        with_buckets = (
            totals if BUCKETS in totals.columns else self.with_lanes(totals, df)
        )
        replicated = with_buckets.withColumn(BUCKET, F.explode(BUCKETS)).drop(BUCKETS)
        return (
            df.withColumn(BUCKET, self._lane())
            .join(replicated, [self.key, BUCKET], how)
            .drop(BUCKET)
        )

    def _lane(self) -> Column:
        return F.expr(f"pmod(hash({self.salt}), {SALT_BUCKETS})")


def join_totals(
    df: DataFrame, totals: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join rows to an aggregate that has one row per key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on
    the join key needs no further shuffle, which would leave all rows of a hot key in one task.
    Coalescing it to more partitions than it has moves no data, but discards its known partitioning.
    """
    return df.join(totals.coalesce(MAX_PARTITIONS), on, how)


def join_parents(
    df: DataFrame,
    parents: DataFrame,
    on: str | list[str],
    how: str = "inner",
    salt: str | None = None,
) -> DataFrame:
    """Join rows to their parents, such as readings to cycles, without holding the rows in memory.

    When ``parents`` is too large to broadcast, Spark would use a sort-merge join, where task memory
    grows with the row count, especially for hot keys. This uses a shuffle hash join instead, with
    ``parents`` as the build side and ``df`` as the streamed side. The parents are counted first.

    The hash table cannot spill. Given a ``salt`` column and a single join key, the task count is
    raised if the session has too few shuffle partitions for the parents, which costs a pass over
    the keys of ``df``. If that pass finds hot keys, the result also has a ``BUCKET`` column.
    """
    parent_count = parents.count()
    if salt and (num_tasks := estimate_task_count(df.sparkSession, parent_count)):
        return _join_with_fixed_partitions(df, parents, on, how, salt, num_tasks)
    return df.join(
        parents.hint("shuffle_hash") if parent_count > FEW_PARENTS else parents, on, how
    )


def estimate_task_count(spark: SparkSession, parents: int) -> int | None:
    """Return the task count for ``parents`` rows, or ``None`` if the shuffle partitions suffice."""
    num_tasks = math.ceil(parents / PARENTS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks if parents > FEW_PARENTS and num_tasks > shuffle_partitions else None
    )


def get_salted_group_key(joined: DataFrame, on: str) -> list[str]:
    """Return the columns for grouping a salted ``join_parents`` result without another shuffle."""
    return [on, BUCKET] if BUCKET in joined.columns else [on]


def aggregate_salted(
    joined: DataFrame,
    parents: DataFrame,
    on: str,
    **agg_specs: tuple[Column, Aggregate],
) -> DataFrame:
    """Aggregate a salted ``join_parents`` result by key, using the same task count as the join.

    Each spec pairs an aggregate with the function that merges its partial results across buckets.
    """
    agg_exprs = (agg_expr.alias(name) for name, (agg_expr, _) in agg_specs.items())
    partials = joined.groupBy(*get_salted_group_key(joined, on)).agg(*agg_exprs)
    if BUCKET not in partials.columns:
        return partials
    merge_exprs = (
        merge_func(name).cast(partials.schema[name].dataType).alias(name)
        for name, (_, merge_func) in agg_specs.items()
    )
    num_tasks = estimate_task_count(parents.sparkSession, parents.count())
    return partials.repartition(num_tasks, on).groupBy(on).agg(*merge_exprs)


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return the ``values`` of each key's last row by ``order``, using map-side aggregation."""
    latest = F.max_by(F.struct(*values), F.struct(*order)).alias("_last")
    return (
        df.groupBy(*key).agg(latest, *aggregates).select("*", "_last.*").drop("_last")
    )


def generate_surrogate_id(
    last_id: int, *key: str, order: Sequence[Column] = ()
) -> Column:
    """Generate a distinct id above ``last_id`` for each row; ``key`` must be unique. Ids have gaps.

    Rows are hashed into buckets with interleaved id ranges and numbered within each bucket by
    ``order``, then by key. This avoids a global sort, and a retried task assigns the same ids.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(ID_BUCKETS))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*order, *key))
        .cast("bigint")
        - 1
    )
    return row_index * ID_BUCKETS + bucket + (last_id + 1)


def assign_ids(
    df: DataFrame, stored: DataFrame, key: list[str], name: str, last_id: int
) -> DataFrame:
    """Add the id column ``name``, reusing stored ids and generating ids only for unmatched rows."""
    joined = df.join(stored.select(*key, name), key, "left")
    new_id = generate_surrogate_id(last_id, *key, order=[F.isnotnull(name)])
    return joined.withColumn(name, F.coalesce(name, new_id))


def repartition_deterministically(df: DataFrame, *key: str) -> DataFrame:
    """Partition and sort materialized rows by unique key, so seeded sampling is reproducible."""
    num_partitions = max(8, df.count() // ROWS_PER_PARTITION)
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def sort_into_blocks(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows into blocks of similar size, adding each row's ``BLOCK`` and ``OFFSET`` in it.

    A hot key spans several blocks. The range boundaries come from sampling, so they are fixed by a
    checkpoint, in which each partition is one block.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    offset = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        ordered.withColumns({BLOCK: F.spark_partition_id(), OFFSET: offset})
    )


def number_rows(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a global row number starting at 1. Only the block sizes are collected to the driver."""
    blocks = sort_into_blocks(df, *order)
    sizes = dict(blocks.groupBy(BLOCK).count().collect())
    starts = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=1
    )
    row_number = F.get(F.lit(list(starts)), BLOCK) + F.col(OFFSET)
    return blocks.withColumn(name, row_number).drop(BLOCK, OFFSET)


def with_preceding_aggregates(
    blocks: DataFrame, key: Sequence[str], **agg_specs: tuple[Aggregate, Column | str]
) -> DataFrame:
    """Add aggregates over each key's preceding rows, without a single window partition per key.

    ``blocks`` comes from ``sort_into_blocks``, sorted by the non-null ``key`` first. Each spec
    pairs ``F.sum``, ``F.min``, ``F.max`` or ``F.last`` with its input. With no preceding rows, a
    sum is 0 and the others are null. Only a block's first key can continue from earlier blocks, so
    the broadcast carry-over has at most one row per block.
    """
    block_window = Window.partitionBy(*key, BLOCK).orderBy(OFFSET)
    key_window = Window.partitionBy(*key).orderBy(BLOCK)
    preceding_frame = (Window.unboundedPreceding, -1)
    carry_over = (
        blocks.groupBy(*key, BLOCK)
        .agg(*(_aggregate_block(*spec).alias(name) for name, spec in agg_specs.items()))
        .select(
            *key,
            BLOCK,
            F.row_number().over(key_window).alias("_turn"),
            *(
                agg_func(name)
                .over(key_window.rowsBetween(*preceding_frame))
                .alias(f"_carried_{name}")
                for name, (agg_func, _) in agg_specs.items()
            ),
        )
        .filter("_turn > 1")
    )
    merge_exprs = {
        name: _merge_aggregates(
            agg_func,
            F.col(f"_carried_{name}"),
            agg_func(value).over(block_window.rowsBetween(*preceding_frame)),
        )
        for name, (agg_func, value) in agg_specs.items()
    }
    joined = blocks.join(F.broadcast(carry_over), [*key, BLOCK], "left")
    return joined.withColumns(merge_exprs).select(*blocks.columns, *agg_specs)


def _join_with_fixed_partitions(
    df: DataFrame, parents: DataFrame, key: str, how: str, salt: str, num_tasks: int
) -> DataFrame:
    """Join with a fixed partition count. Spark won't split these partitions, so salt hot keys."""

    def shuffle_hash_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        build_side = right.repartition(num_tasks, *on).hint("shuffle_hash")
        return left.repartition(num_tasks, *on).join(build_side, on, how)

    hot_keys = _find_hot_keys(df, key, num_tasks)
    if not hot_keys:
        return shuffle_hash_join(df, parents, [key])
    num_buckets = F.when(
        F.col(key).isin(hot_keys), num_tasks * BUCKETS_PER_TASK
    ).otherwise(1)
    replicated = parents.withColumn(
        BUCKET, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return shuffle_hash_join(
        df.withColumn(BUCKET, F.pmod(F.hash(salt), num_buckets)),
        replicated,
        [key, BUCKET],
    )


def _find_hot_keys(df: DataFrame, key: str, num_tasks: int) -> list:
    """Return keys exceeding one task's share of sampled rows; fewer than ``num_tasks`` qualify."""
    counts = df.select(key).sample(HOT_KEY_SAMPLE, seed=1).groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    return [
        value
        for value, _ in counts.filter(F.col("count") * num_tasks > total).collect()
    ]


def _aggregate_block(total: Aggregate, value: Column | str) -> Column:
    return F.max_by(value, OFFSET) if total is F.last else total(value)


def _merge_aggregates(total: Aggregate, carry_over: Column, local: Column) -> Column:
    if total is F.sum:
        return F.zeroifnull(carry_over) + F.zeroifnull(local)
    return {F.min: F.least, F.max: F.greatest, F.last: F.coalesce}[total](
        local, carry_over
    )
