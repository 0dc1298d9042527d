"""Check that readings sorted per task are bounded, regardless of data volume or cycle skew."""

import pytest
from pyspark.sql import functions as F

from heatledger.operators.cycles import join_cycles
from heatledger.schemas import LIMITS

NUM_READINGS = 3_000_000


@pytest.mark.parametrize("cycles", [1, 5000])
def test_join_cycles_bounds_rows_per_task(spark, settings, cycles):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            # Let partition size set the task count, as when data is large relative to the cluster.
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
    )
    readings = spark.range(0, NUM_READINGS, numPartitions=16).selectExpr(
        f"id % {cycles} AS ciclo_id", "rand(1) AS temperatura", "rand(2) AS presion"
    )
    limits = dict(zip(LIMITS, map(F.lit, [0, 0.9, 0, 0.9])))
    joined = join_cycles(
        readings, spark.range(5000).toDF("ciclo_id").withColumns(limits)
    )
    stats = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if("tiene_alerta")
    )
    row_counts = [count for _, count, _ in stats.collect()]
    assert sum(row_counts) == NUM_READINGS and max(row_counts) < 1_000_000
