"""Check that readings scanned per task are bounded, as a wide shuffle holds them all in memory."""

import pytest
from pyspark.sql import functions as F

from heatledger.operators import cycles
from heatledger.operators.skew import join_parents
from heatledger.plans.catalog import named_queries
from heatledger.schemas import LIMITS, STORED_NUMBER

NUM_CYCLES = 100
NUM_READINGS = 3_000_000
MAX_ROWS_PER_TASK = 2_000_000
START = "TIMESTAMP '2026-07-01 00:00:00Z'"


@pytest.fixture(scope="module")
def history_dir(spark, tmp_path_factory):
    """Write synthetic tables for one autoclave, with every reading above the temperature limit."""
    folder = tmp_path_factory.mktemp("history")
    limits = {
        name: F.lit(n).cast(STORED_NUMBER) for name, n in zip(LIMITS, [118, 122, 1, 2])
    }
    spark.range(NUM_CYCLES).selectExpr(
        "id AS ciclo_id",
        "id AS lote_id",
        "0L AS autoclave_id",
        f"{START} AS inicio",
        f"timestampadd(MILLISECOND, {NUM_READINGS}, {START}) AS fin",
    ).withColumns(limits).write.parquet(f"{folder}/ciclo_esterilizacion.parquet")
    spark.range(0, NUM_READINGS, numPartitions=12).selectExpr(
        "id AS lectura_id",
        f"id % {NUM_CYCLES} AS ciclo_id",
        f"timestampadd(MILLISECOND, id, {START}) AS fecha_hora",
        f"CAST(123 + rand(1) AS {STORED_NUMBER}) AS temperatura",
        f"CAST(1 + rand(2) AS {STORED_NUMBER}) AS presion",
    ).write.parquet(f"{folder}/lectura.parquet")
    return str(folder)


@pytest.fixture
def run_in_small_scans(spark, monkeypatch, history_dir):
    """Yield a query runner that asserts all readings reach the join in bounded-size partitions."""
    # Let partition size determine the task count, as when data is large relative to the cluster.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    row_counts = []

    def join_parents_spy(df, *args):
        row_counts.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return join_parents(df, *args)

    def run_query(name):
        rows = named_queries()[name](spark, history_dir).collect()
        assert sum(row_counts) == NUM_READINGS
        assert max(row_counts) <= MAX_ROWS_PER_TASK
        return rows

    monkeypatch.setattr(cycles, "join_parents", join_parents_spy)
    yield run_query
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_predict_lot_rejection_has_bounded_scan_tasks(run_in_small_scans):
    risks = run_in_small_scans("predict_lot_rejection")
    assert sorted(row[:2] for row in risks) == [(i, True) for i in range(NUM_CYCLES)]


def test_unusual_cycles_has_bounded_scan_tasks(run_in_small_scans):
    scores = run_in_small_scans("unusual_cycles")
    assert sorted(row.ciclo_id for row in scores) == list(range(NUM_CYCLES))
    # With the sample covariance, squared Mahalanobis distances sum to n - 1 per dimension.
    assert sum(row.score for row in scores) == pytest.approx(5 * (NUM_CYCLES - 1))


def test_approx_alerted_lot_counts_has_bounded_scan_tasks(run_in_small_scans):
    [row] = run_in_small_scans("approx_alerted_lot_counts")
    assert (row.alerts, row.lots_day, row.lots_30d) == (
        NUM_READINGS,
        NUM_CYCLES,
        NUM_CYCLES,
    )


def test_rolling_alert_rate_has_bounded_scan_tasks(run_in_small_scans):
    [row] = run_in_small_scans("rolling_alert_rate")
    assert (row.readings_7d, row.alerts_7d, row.alert_rate_7d) == (
        NUM_READINGS,
        NUM_READINGS,
        1.0,
    )
