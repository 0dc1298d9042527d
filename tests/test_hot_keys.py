"""Test that skew handling splits hot keys across tasks without changing results."""

import math
import random

import pytest
from pyspark.sql import functions as F

from heatledger.functions.instants import DAY_US, MINUTE_US
from heatledger.operators import series, skew
from heatledger.operators.components import connected_components
from heatledger.operators.cycles import cycle_totals
from heatledger.operators.neighbors import nearest_neighbors
from heatledger.operators.staging import READINGS_BY_BATCH, validate_batches
from heatledger.plans.statements import statement
from heatledger.schemas import LIMITS
from heatledger.sources.dataset import Dataset
from tests.support.tables import (
    assert_same_rows,
    at_minute,
    collect_rows,
    run_sql,
    write_tables,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 60,000 rows, a third of which have key 0."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )


@pytest.fixture
def large_joins(settings):
    """Disable broadcast joins and lower the AQE size thresholds to simulate large tables."""
    settings(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
        }
    )


@pytest.fixture
def fixed_plans(large_joins, settings):
    """Simulate large joins with adaptive query execution (AQE) disabled."""
    settings({"spark.sql.adaptive.enabled": "false"})


def max_partition_share(df):
    """Return the fraction of all rows in the largest output partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_cycle_totals_uses_skew_join_for_hot_cycle(
    spark, lopsided, large_joins, capsys
):
    readings_df = lopsided.selectExpr(
        "key AS ciclo_id",
        "timestamp_seconds(id) AS fecha_hora",
        "cast(id / 500 AS decimal(7,3)) AS temperatura",
        "1.5 AS presion",
    )
    limits = dict(zip(LIMITS, map(F.lit, [0, 9, 1, 2])))
    cycles_df = spark.range(60_000).toDF("ciclo_id").withColumns(limits)
    assert "skew=true" in get_final_plan(
        cycle_totals(readings_df, cycles_df).filter("readings > 1"), capsys
    )


def test_join_totals_uses_skew_join(lopsided, large_joins, capsys):
    joined_df = skew.join_totals(
        lopsided, lopsided.groupBy("key").count(), "key", "left"
    )
    assert "skew=true" in get_final_plan(joined_df, capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, fixed_plans, how):
    df = spark.range(500).selectExpr(
        "nullif(id % 5, 0) AS key", "nullif(id % 70, 1) AS salt"
    )
    totals_df = spark.range(2, 8).selectExpr("nullif(id, 7) AS key", "id AS total")
    salted_df = skew.SaltedKey("key", "salt").join(df, totals_df, how)
    assert_same_rows(salted_df, collect_rows(df.join(totals_df, "key", how)))


def test_salted_join_balances_skewed_partitions(lopsided, fixed_plans):
    salted_key = skew.SaltedKey("key", "id")
    totals_df = lopsided.groupBy("key").agg(F.count("*"), salted_key.lanes())
    assert max_partition_share(lopsided.join(totals_df, "key")) > 0.33
    assert max_partition_share(salted_key.join(lopsided, totals_df, "inner")) < 0.04


def test_validation_splits_hot_batch_across_partitions(spark, tmp_path, fixed_plans):
    keys = [(0, n) for n in range(3000)] + [(n, 0) for n in range(1, 6000)]
    lots = [
        (*key, "L", "Atún", "RT-1", at_minute(0), at_minute(60), 118, 122, 1, 2)
        for key in keys
    ]
    readings = [(*key, 0, at_minute(1), 120, 1.5) for key in keys[:-1]]
    input_dir = write_tables(tmp_path, batch_lots=lots, batch_readings=readings)
    valid_df = validate_batches(Dataset(spark, input_dir).staged).valid.lots
    assert valid_df.count() == len(readings) and max_partition_share(valid_df) < 0.08


def test_batch_join_splits_hot_lot_readings_across_partitions(
    spark, lopsided, fixed_plans
):
    readings_df = lopsided.selectExpr(
        "key AS batch_id", "0 AS lot_pos", "id AS reading_pos"
    )
    pending_df = READINGS_BY_BATCH.join(
        readings_df, spark.range(1, 9).toDF("batch_id"), "left_anti"
    )
    assert max_partition_share(pending_df) < 0.08


def test_block_sizes_are_balanced_under_skew(lopsided, many_partitions):
    blocks_df = skew.sort_into_blocks(lopsided, "key", "id")
    assert (
        max(size for _, size in blocks_df.groupBy(skew.BLOCK).count().collect())
        < 12_000
    )


def test_running_aggregates_span_block_boundaries(spark, many_partitions):
    rng = random.Random(1)
    groups = {
        key: rng.choices(range(99), k=size) for key, size in enumerate([3, 400, 1, 90])
    }
    rows = [
        (key, position, value)
        for key in groups
        for position, value in enumerate(groups[key])
    ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key int, turn int, value int"
    )
    agg_fns = {"sum": F.sum, "low": F.min, "high": F.max, "previous": F.last}
    result_df = skew.with_preceding_aggregates(
        skew.sort_into_blocks(df, "key", "turn"),
        ["key"],
        **{name: (agg_fn, "value") for name, agg_fn in agg_fns.items()},
    )
    actual = sorted(result_df.drop(skew.BLOCK, skew.OFFSET).collect())
    assert [row[:3] for row in actual] == rows
    for key, position, _, *aggregates in actual:
        preceding = groups[key][:position]
        min_max_last = (
            [min(preceding), max(preceding), preceding[-1]] if preceding else [None] * 3
        )
        assert aggregates == [sum(preceding), *min_max_last]


def test_rows_are_numbered_across_blocks(spark, many_partitions):
    numbered_df = skew.number_rows(spark.range(1000).repartition(3), "n", F.desc("id"))
    assert dict(numbered_df.collect()) == {n: 1000 - n for n in range(1000)}


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    input_dfs = [spark.range(100_000), spark.range(100_000).repartition(3)]
    ids = [
        dict(df.withColumn("n", skew.generate_surrogate_id(70, "id")).collect())
        for df in input_dfs
    ]
    assert ids[0] == ids[1]
    assert len(set(ids[0].values())) == 100_000 and min(ids[0].values()) > 70


@pytest.mark.parametrize("slice_us", [7 * MINUTE_US, 400 * DAY_US])
@pytest.mark.parametrize(
    "name", ["alert_episodes", "time_out_of_range", "cycle_lethality", "sensor_health"]
)
def test_results_are_independent_of_time_slice_width(
    spark, awkward_dir, name, slice_us
):
    dataset = Dataset(spark, awkward_dir)
    input_dfs = (
        [dataset.readings]
        if name == "sensor_health"
        else [dataset.readings, dataset.cycles]
    )
    result_df = getattr(series, name)(*input_dfs, slice_us=slice_us)
    assert_same_rows(result_df, run_sql(awkward_dir, statement(name)), 1e-9)


def test_connected_components_on_path_and_star_graphs(spark, many_partitions):
    path_nodes = random.Random(2).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [(999, leaf) for leaf in range(500, 650)] + [(700, 700)]
    components_df = connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint")
    )
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 500) for n in [*range(501, 650), 999]
    ]
    assert sorted(map(tuple, components_df.collect())) == expected


def test_nearest_neighbors_matches_brute_force_when_dense_cells_are_sharded(spark):
    rng = random.Random(3)
    rows = [(n, float(rng.randrange(25)), float(rng.randrange(25))) for n in range(400)]
    points_df = spark.createDataFrame(rows, "id bigint, x double, y double")
    neighbors_df = nearest_neighbors(
        points_df, points_df, ["x", "y"], 3, points_per_shard=50, most_cells=2
    )
    expected = []
    for n, x, y in rows:
        candidates = sorted(
            (math.sqrt((x - a) ** 2 + (y - b) ** 2), m) for m, a, b in rows if m != n
        )
        expected += [
            (n, rank, m, distance)
            for rank, (distance, m) in enumerate(candidates[:3], start=1)
        ]
    assert sorted(map(tuple, neighbors_df.collect())) == expected
