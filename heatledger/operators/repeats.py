"""Lot codes that recur in staged data: duplicates, header history and linked batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.text import trim_to_null
from heatledger.operators.components import connected_components
from heatledger.operators.skew import (
    join_totals,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.operators.staging import strip_text_fields
from heatledger.schemas import INTERVAL, LIMITS, LOT_KEY, MEASURES, Batches
from heatledger.session import checkpoint


def repeated_keys(batches: Batches) -> DataFrame:
    """Count duplicates and conflicts for each lot code that recurs or has duplicate timestamps."""
    lots = _filter_lots_with_code(batches.lots).select(*LOT_KEY, "lote")
    occurrences = lots.groupBy("lote").agg(
        F.count("*").alias("occurrences"), F.count_distinct("batch_id").alias("batches")
    )
    conflict_sql = " OR ".join(
        f"count({name}) NOT IN (0, count(*)) OR min({name}) != max({name})"
        for name in MEASURES
    )
    duplicate_timestamps = (
        batches.readings.filter("fecha_hora IS NOT NULL")
        .join(lots, list(LOT_KEY))
        .groupBy("lote", "fecha_hora")
        .agg(F.count("*").alias("readings"), F.expr(conflict_sql).alias("conflicting"))
        .filter("readings > 1")
        .groupBy("lote")
        .agg(
            F.count("*").alias("repeated_instants"),
            F.sum(F.col("readings") - 1).alias("surplus_readings"),
            F.count_if("conflicting").alias("conflicting_instants"),
        )
    )
    counts = occurrences.join(duplicate_timestamps, "lote", "left").fillna(0)
    return counts.filter("occurrences > 1 OR repeated_instants > 0")


def build_header_history(lots: DataFrame) -> DataFrame:
    """Return each lot code's header versions, including those that upserts would overwrite.

    Consecutive identical headers form one version.
    """
    header = F.struct("producto", "autoclave", *INTERVAL, *LIMITS).alias("header")
    headers = _filter_lots_with_code(strip_text_fields(lots)).select(
        "lote", *LOT_KEY, header
    )
    blocks = sort_into_blocks(headers, "lote", *LOT_KEY)
    with_change_flag = checkpoint(
        with_preceding_aggregates(blocks, ["lote"], previous=(F.last, "header"))
        .withColumn("is_new", F.expr("int(header IS DISTINCT FROM previous)"))
        .drop("previous")
    )
    # Each row belongs to its own version. A row that starts a version also closes the previous one.
    affected_versions = F.expr("sequence(earlier_versions, earlier_versions + is_new)")
    return (
        with_preceding_aggregates(
            with_change_flag, ["lote"], earlier_versions=(F.sum, "is_new")
        )
        .withColumn("version", F.explode(affected_versions))
        .filter("version > 0")
        .withColumn("member", F.expr("version = earlier_versions + is_new"))
        .groupBy("lote", "version")
        .agg(
            F.expr("any_value(header) FILTER (WHERE member AND is_new = 1) AS header"),
            F.min("batch_id").alias("from_batch"),
            F.expr("min(batch_id) FILTER (WHERE NOT member) AS to_batch"),
            F.count_if("member").alias("deliveries"),
        )
        .select("lote", "version", "header.*", "from_batch", "to_batch", "deliveries")
    )


def group_linked_batches(lots: DataFrame) -> DataFrame:
    """Group batches that share lot codes, directly or transitively, and assign a replay order."""
    lot_batches = _filter_lots_with_code(lots).select("lote", "batch_id")
    # An edge from each batch to the lot code's first batch connects them without a pairwise join.
    first_batches = lot_batches.groupBy("lote").agg(F.min("batch_id").alias("low"))
    edges = join_totals(lot_batches, first_batches, "lote", "inner").selectExpr(
        "batch_id AS high", "low"
    )
    members = connected_components(edges).toDF("batch_id", "group_id")
    ranked_members = with_preceding_aggregates(
        sort_into_blocks(members, "group_id", "batch_id"),
        ["group_id"],
        ahead=(F.sum, F.lit(1)),
    )
    batch_groups = (
        lots.select("batch_id")
        .distinct()
        .join(ranked_members, "batch_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "batch_id"))
    )
    return join_totals(
        batch_groups, members.groupBy("group_id").count(), "group_id", "left"
    ).selectExpr(
        "batch_id",
        "group_id",
        "coalesce(count + 1, 1) AS group_size",
        "coalesce(ahead + 2, 1) AS replay_pos",
    )


def _filter_lots_with_code(lots: DataFrame) -> DataFrame:
    return lots.withColumn("lote", trim_to_null("lote_id")).filter("lote IS NOT NULL")
