"""Distributions of the stored readings, computed from mergeable aggregates and sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.instants import cycle_phase_index, utc_day
from heatledger.functions.limits import is_within_cycle, midpoint
from heatledger.functions.numbers import stored_sum
from heatledger.operators.cycles import (
    mean_temperature,
    join_cycles,
    join_cycles_with_salt,
)
from heatledger.operators.skew import get_salted_group_key
from heatledger.schemas import MEASURES, STORED_NUMBER, StoreTables

# The quantile sketch has a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^15 buckets give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def temperature_profile(store: StoreTables) -> DataFrame:
    """Return reading and alert counts and the exact mean and median per product and cycle tenth.

    The median is computed from a histogram. Temperatures have three decimal places, so its size
    is bounded regardless of data volume.
    """
    group_cols = ["producto", "tenth"]
    cycles = store.cycles.filter("fin > inicio").join(store.lots, "lote_id")
    histogram = (
        join_cycles(store.readings, cycles)
        .filter(is_within_cycle())
        .groupBy("producto", cycle_phase_index(10).alias("tenth"), "temperatura")
        .agg(F.count("*").alias("n"), F.count_if("tiene_alerta").alias("alerts"))
    )
    window = Window.partitionBy(*group_cols)
    ranks = {
        "total": F.sum("n").over(window),
        "upto": F.sum("n").over(window.orderBy("temperatura")),
    }
    median_values = F.expr(
        "IF(total BETWEEN 2 * (upto - n) AND 2 * upto, temperatura, NULL)"
    )
    return (
        histogram.withColumns(ranks)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("readings"),
            F.sum("alerts").alias("alerts"),
            F.expr("double(sum(temperatura * n)) / sum(n) AS mean_temperature"),
            F.avg(median_values).cast("double").alias("median_temperature"),
        )
    )


def measurement_quantiles(
    store: StoreTables, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Return approximate percentiles of each product's temperatures and pressures."""
    probabilities = [pct / 100 for pct in percentiles]
    estimates = (
        F.percentile_approx(
            F.col(m).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(m)
        for m in MEASURES
    )
    estimates_by_pct = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        store.readings.join(store.cycles.join(store.lots, "lote_id"), "ciclo_id")
        .groupBy("producto")
        .agg(F.count("*").alias("readings"), *estimates)
        .unpivot(["producto", "readings"], list(MEASURES), "measure", "estimates")
        .select("*", F.explode(estimates_by_pct).alias("pct", "estimate"))
        .select(
            "producto",
            "measure",
            "pct",
            "readings",
            F.col("estimate").cast(STORED_NUMBER),
        )
    )


def alerted_lot_counts(store: StoreTables, days: int = 30) -> DataFrame:
    """Estimate daily and rolling distinct counts of cycles with alerts, for each day with alerts.

    A HyperLogLog sketch counts a cycle once even if it spans several salt buckets, so each join
    task can build a sketch of its own cycles.
    """
    alerts = join_cycles_with_salt(store.readings, store.cycles).filter("tiene_alerta")
    sketches = (
        alerts.groupBy(
            *get_salted_group_key(alerts, "ciclo_id"),
            utc_day("fecha_hora").alias("alert_day"),
        )
        .count()
        .groupBy("alert_day")
        .agg(
            F.sum("count").alias("alerts"),
            F.hll_sketch_agg("ciclo_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("alert_day", "age").alias("day"))
        .agg(
            F.expr("max(alerts) FILTER (WHERE age = 0) AS alerts"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS lots_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"lots_{days}d"),
        )
        .filter("alerts IS NOT NULL")
    )


def heavy_hitter_cycles(readings: DataFrame, k: int = 1000) -> DataFrame:
    """Return the cycles that account for at least ``1 / k`` of all readings.

    Counts are exact, as partial aggregation already cuts the shuffle to a row per cycle and task.
    """
    total_readings = readings.groupBy().count().scalar()
    return (
        readings.groupBy("ciclo_id")
        .agg(F.count("*").alias("estimated_readings"))
        .withColumn("total_readings", total_readings)
        .filter(F.col("estimated_readings") * k >= F.col("total_readings"))
    )


def process_capability(store: StoreTables, min_readings: int = 30) -> DataFrame:
    """Compute the process capability index (Cpk) per machine and temperature band.

    Cpk is the margin from the mean to the nearer limit, divided by three standard deviations.
    """
    group_cols = ["autoclave_id", "temperatura_minima", "temperatura_maxima"]
    stddev = (
        "IF(min(temperatura) = max(temperatura), 0, stddev_samp(double(temperatura)))"
    )
    margin = "least(temperatura_maxima - mean_temperature, mean_temperature - temperatura_minima)"
    return (
        store.readings.join(store.cycles, "ciclo_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("readings"),
            stored_sum("temperatura").alias("temperatura_sum"),
            F.expr(stddev).alias("stddev_temperature"),
        )
        .filter(F.col("readings") >= min_readings)
        .withColumn("mean_temperature", mean_temperature())
        .select(*group_cols, "readings", "mean_temperature", "stddev_temperature")
        .withColumn("cpk", F.expr(f"try_divide({margin}, 3 * stddev_temperature)"))
    )


def pressure_temperature_fit(store: StoreTables, min_readings: int = 30) -> DataFrame:
    """Fit a linear regression of pressure on temperature per machine, both centered at mid-band."""
    midpoints = store.cycles.select(
        "ciclo_id",
        "autoclave_id",
        *(midpoint(name).alias(f"mid_{name}") for name in MEASURES),
    )
    moments = (
        store.readings.join(midpoints, "ciclo_id")
        .selectExpr(
            "autoclave_id",
            "double(temperatura - mid_temperatura) AS x",
            "double(presion - mid_presion) AS y",
        )
        .groupBy("autoclave_id")
        .agg(
            F.count("*").alias("readings"),
            F.expr("min(x) < max(x) AS varies"),
            F.covar_pop("x", "y").alias("covariance"),
            *(F.avg(axis).alias(f"mean_{axis}") for axis in "xy"),
            *(F.var_pop(axis).alias(f"variance_{axis}") for axis in "xy"),
        )
    )
    return moments.filter(
        F.col("varies") & (F.col("readings") >= min_readings)
    ).selectExpr(
        "autoclave_id",
        "readings",
        "covariance / variance_x AS slope",
        "mean_y - slope * mean_x AS intercept",
        "sqrt(greatest(variance_y - slope * covariance, 0)) AS rmse",
    )
