"""Test that cycles per task stay bounded even when few shuffle partitions are configured."""

import re

import pytest
from pyspark.sql import functions as F

from heatledger.models import profiles
from heatledger.operators import distributions, fleet, skew
from heatledger.operators.cycles import join_cycles
from heatledger.schemas import LIMITS, STORED_NUMBER, StoreTables
from heatledger.sources.dataset import Dataset
from tests.support.tables import assert_same_rows, collect_rows

NUM_CYCLES = 400_000
MAX_ROWS_PER_TASK = 110_000
NUM_HOT_READINGS = 1_500_000


@pytest.fixture(params=[0, NUM_HOT_READINGS], ids=["even", "hot"])
def extra(request):
    """Return the number of extra readings added to cycle 0 to simulate skew."""
    return request.param


@pytest.fixture
def store(spark, settings, extra):
    """Build synthetic tables: one cycle per autoclave, reading 3 degrees above midrange in each fifth."""
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    limits = {
        name: F.lit(n).cast(STORED_NUMBER) for name, n in zip(LIMITS, [118, 122, 1, 2])
    }
    cycles_df = spark.range(NUM_CYCLES).selectExpr(
        "id AS ciclo_id",
        "id AS autoclave_id",
        "timestamp_seconds(0) AS inicio",
        "timestamp_seconds(50) AS fin",
    )
    readings_df = spark.range(5 * NUM_CYCLES + extra).selectExpr(
        f"IF(id < {5 * NUM_CYCLES}, id DIV 5, 0) AS ciclo_id",
        "timestamp_micros(id % 5 * 10000000 + id) AS fecha_hora",
        f"CAST(123 AS {STORED_NUMBER}) AS temperatura",
        f"CAST(1.5 AS {STORED_NUMBER}) AS presion",
    )
    return StoreTables(None, None, cycles_df.withColumns(limits), readings_df)


@pytest.fixture
def compare_layouts(spark, awkward_dir, monkeypatch):
    """Return a check that higher parallelism preserves an operator's output on edge-case data."""

    def assert_output_unchanged(operator):
        store = Dataset(spark, awkward_dir).store
        expected = collect_rows(operator(store))
        for name, value in {
            "FEW_PARENTS": 0,
            "PARENTS_PER_TASK": 2,
            "HOT_KEY_SAMPLE": 1.0,
        }.items():
            monkeypatch.setattr(skew, name, value)
        assert expected and skew.estimate_task_count(
            spark, store.cycles.filter("fin > inicio").count()
        )
        assert_same_rows(operator(store), expected)

    return assert_output_unchanged


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_join_cycles_bounds_partition_size_and_splits_hot_key(store, extra):
    is_hot_key = F.col("ciclo_id") == 0
    by_partition = join_cycles(store.readings, store.cycles).groupBy(
        F.spark_partition_id()
    )
    _, hot_counts, other_counts = zip(
        *by_partition.agg(F.count_if(is_hot_key), F.count_if(~is_hot_key)).collect()
    )
    assert (
        sum(other_counts) == 5 * (NUM_CYCLES - 1)
        and max(other_counts) <= 5 * MAX_ROWS_PER_TASK
    )
    assert sum(hot_counts) == 5 + extra and max(hot_counts) <= 5 + extra / 2


def test_join_cycles_is_independent_of_parallelism(compare_layouts):
    compare_layouts(
        lambda store: join_cycles(store.readings, store.cycles.union(store.cycles))
    )


def test_cycle_profiles_bounds_partition_size(store):
    profiles_df = profiles.cycle_profiles(store.readings, store.cycles)
    sizes = get_partition_sizes(profiles_df)
    assert sum(sizes) == NUM_CYCLES and max(sizes) <= MAX_ROWS_PER_TASK
    assert list(map(tuple, profiles_df.drop("ciclo_id").distinct().collect())) == [
        (*[3.0] * 5, True)
    ]


def test_cycle_profiles_is_independent_of_parallelism(compare_layouts):
    compare_layouts(lambda store: profiles.cycle_profiles(store.readings, store.cycles))


def test_alerted_lot_counts_reuses_join_partitioning_for_sketches(store, extra, capsys):
    counts_df = distributions.alerted_lot_counts(store)
    counts_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(ciclo_id.*?, (\d+)\), ", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and all(
        NUM_CYCLES / int(count) <= MAX_ROWS_PER_TASK for count in partition_counts
    )
    [daily_row] = counts_df.collect()
    assert daily_row.alerts == 5 * NUM_CYCLES + extra
    assert [daily_row.lots_day, daily_row.lots_30d] == pytest.approx(
        [NUM_CYCLES] * 2, rel=0.05
    )


def test_alerted_lot_counts_does_not_double_count_across_partitions(compare_layouts):
    compare_layouts(distributions.alerted_lot_counts)


def test_rolling_alert_rate_bounds_partition_size(store, extra):
    by_partition = fleet.rolling_alert_rate(store).groupBy(F.spark_partition_id())
    _, row_counts, alert_counts = zip(
        *by_partition.agg(F.count("*"), F.sum("alerts_7d")).collect()
    )
    assert sum(row_counts) == NUM_CYCLES and max(row_counts) <= MAX_ROWS_PER_TASK
    assert sum(alert_counts) == 5 * NUM_CYCLES + extra


def test_rolling_alert_rate_is_independent_of_parallelism(compare_layouts):
    compare_layouts(fleet.rolling_alert_rate)
