"""Time-series analyses of each cycle's readings.

A cycle that was never closed can contain a large share of all readings, so no window spans all of
a cycle's readings. Each analysis first aggregates within time slices, then merges the partial
results, of which a cycle has only a couple per slice. ``slice_us`` never affects the result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.instants import HOUR_US, MINUTE_US, time_bucket
from heatledger.functions.limits import (
    is_within_cycle,
    out_of_range,
    temperature_deviation,
)
from heatledger.operators.cycles import join_cycles

SLICE_US = HOUR_US
LONG_GAP_US = 15 * MINUTE_US
STUCK_READINGS = 6

# F0 is the equivalent minutes at 121.1 degrees Celsius; lethality rises tenfold per ten degrees.
F0_TEMPERATURE = 121.1
F0_Z_VALUE = 10.0

Values = dict[str, Column]


def lethal_rate() -> Column:
    """Return a reading's lethal rate relative to the F0 reference temperature."""
    return F.pow(
        10.0, (F.col("temperatura").cast("double") - F0_TEMPERATURE) / F0_Z_VALUE
    )


def heat_dose(this: Values, following: Values) -> Values:
    """Compute the F0 dose between two readings from each one's lethal ``rate``."""
    minutes = (following["at"] - this["at"]) / MINUTE_US
    return {
        "f0_minutes": F.when(
            minutes > 0, (this["rate"] / 2 + following["rate"] / 2) * minutes
        )
    }


def cycle_lethality(
    readings: DataFrame, cycles: DataFrame, slice_us: int = SLICE_US
) -> DataFrame:
    """Compute each cycle's F0 by integrating the lethal rate over time (trapezoidal rule)."""
    in_cycle = join_cycles(readings, cycles).filter(is_within_cycle())
    doses = _sum_consecutive_pairs(
        in_cycle, {"rate": lethal_rate()}, heat_dose, slice_us
    )
    return doses.filter("readings >= 2").select("ciclo_id", "readings", "f0_minutes")


def time_out_of_range(
    readings: DataFrame, cycles: DataFrame, slice_us: int = SLICE_US
) -> DataFrame:
    """Compute each cycle's time out of temperature or pressure range, forward-filling readings."""
    states = {
        "covered": F.lit(True),
        "cold": F.expr("temperatura < temperatura_minima"),
        "hot": F.expr("temperatura > temperatura_maxima"),
        "pressure": out_of_range("presion"),
        "alert": F.col("tiene_alerta"),
    }

    def compute_state_durations(this: Values, following: Values) -> Values:
        duration = following["at"] - this["at"]
        return {f"{name}_us": F.when(this[name], duration) for name in states}

    in_cycle = join_cycles(readings, cycles).filter(is_within_cycle())
    durations = _sum_consecutive_pairs(
        in_cycle,
        states | {"end": F.unix_micros("fin")},
        compute_state_durations,
        slice_us,
    )
    last_reading = {name: F.col(f"last_{name}") for name in ("at", *states)}
    tail_durations = compute_state_durations(last_reading, {"at": F.col("last_end")})
    return durations.select(
        "ciclo_id",
        *(
            (F.col(n) + F.zeroifnull(tail)).alias(n)
            for n, tail in tail_durations.items()
        ),
    )


def alert_episodes(
    readings: DataFrame, cycles: DataFrame, slice_us: int = SLICE_US
) -> DataFrame:
    """Return one row per run of consecutive alerts, with its time range and recovery timestamp."""
    has_alert = F.col("tiene_alerta")
    points = join_cycles(readings, cycles).select(
        "ciclo_id",
        time_bucket("fecha_hora", slice_us).alias("slice"),
        F.col("fecha_hora").alias("started"),
        F.when(has_alert, F.col("fecha_hora")).alias("ended"),
        has_alert.cast("int").alias("alerts"),
        F.when(has_alert, temperature_deviation()).alias("max_deviation"),
        F.when(~has_alert, F.col("fecha_hora")).alias("recovered_at"),
    )
    # Only a slice's first and unfinished segments can belong to a longer episode. They are merged
    # in one window partition per cycle, while completed episodes stay partitioned by slice.
    segments = (
        _merge_until_recovery(points)
        .filter("alerts > 0 OR recoveries = 0")
        .withColumn(
            "slice",
            F.expr("IF(recoveries > 0 AND recovered_at IS NOT NULL, slice, NULL)"),
        )
    )
    return (
        _merge_until_recovery(segments).filter("alerts > 0").drop("slice", "recoveries")
    )


def sensor_health(
    readings: DataFrame,
    long_gap_us: int = LONG_GAP_US,
    stuck_readings: int = STUCK_READINGS,
    slice_us: int = SLICE_US,
) -> DataFrame:
    """Return cycles with a long gap between readings or a long run of identical temperatures."""
    stats = compute_cycle_stats(
        readings, {}, lambda previous, this: {}, long_gap_us, slice_us
    )
    return stats.filter(
        (F.col("long_gaps") > 0) | (F.col("longest_flat_run") >= stuck_readings)
    )


def compute_cycle_stats(
    readings: DataFrame,
    values: Values,
    metric_func: Callable[[Values, Values], Values],
    long_gap_us: int = LONG_GAP_US,
    slice_us: int = SLICE_US,
) -> DataFrame:
    """Compute each cycle's gaps, longest constant-temperature run and metric sums in one pass.

    ``metric_func`` receives the ``values`` of the previous reading (null for the first reading)
    and of the current reading.
    """
    slice_window = "OVER (PARTITION BY ciclo_id, slice ORDER BY at)"
    cycle_window = "OVER (PARTITION BY ciclo_id ORDER BY slice)"

    def build_metrics(previous: str, this: str) -> Values:
        return metric_func(
            *(
                {n: F.expr(s.format(n)) for n in ("at", *values)}
                for s in (previous, this)
            )
        )

    slice_metrics = build_metrics(f"lag({{}}) {slice_window}", "{}")
    boundary_metrics = build_metrics(f"lag(last_{{}}) {cycle_window}", "first_{}")
    slice_stats = (
        _repartition_by_slice(
            readings, {"temperatura": F.col("temperatura"), **values}, slice_us
        )
        .withColumns(slice_metrics)
        .selectExpr(
            "*",
            f"row_number() {slice_window} AS turn",
            f"at - lag(at) {slice_window} AS gap",
            f"temperatura IS DISTINCT FROM lag(temperatura) {slice_window} AS changed",
        )
        .selectExpr(
            "*", f"turn - max(IF(changed, turn, NULL)) {slice_window} + 1 AS run"
        )
        .groupBy("ciclo_id", "slice")
        .agg(
            F.count("*").alias("readings"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col("gap") > long_gap_us).alias("long_gaps"),
            F.max("run").alias("longest_run"),
            F.expr("count_if(run = turn) AS first_run"),
            F.max_by("run", "turn").alias("last_run"),
            *(
                F.expr(f"sum({name}) FILTER (WHERE turn > 1) AS {name}")
                for name in slice_metrics
            ),
            *_boundary_aggregates(["at", "temperatura", *values]),
        )
        .withColumns(
            {
                n: F.zeroifnull(n) + F.zeroifnull(metric)
                for n, metric in boundary_metrics.items()
            }
        )
    )
    # ``unbroken_since`` is the number of readings before the run that is active at a slice's end.
    run_offset_sql = (
        "IF(continues AND last_run = readings, NULL, passed + readings - last_run)"
    )
    merged_run_sql = f"passed + first_run - lag(unbroken_since) {cycle_window}"
    merged_stats = (
        slice_stats.selectExpr(
            "*",
            f"first_at - lag(last_at) {cycle_window} AS gap",
            f"first_temperatura <=> lag(last_temperatura) {cycle_window} AS continues",
            f"sum(readings) {cycle_window} - readings AS passed",
        )
        .selectExpr("*", f"max({run_offset_sql}) {cycle_window} AS unbroken_since")
        .selectExpr("*", f"IF(continues, {merged_run_sql}, 0) AS joined_run")
    )
    return merged_stats.groupBy("ciclo_id").agg(
        F.sum("readings").alias("readings"),
        F.max(F.greatest("longest_gap", "gap")).alias("longest_gap_us"),
        (F.sum("long_gaps") + F.count_if(F.col("gap") > long_gap_us)).alias(
            "long_gaps"
        ),
        F.max(F.greatest("longest_run", "joined_run")).alias("longest_flat_run"),
        *(F.sum(name).alias(name) for name in slice_metrics),
    )


def _repartition_by_slice(
    readings: DataFrame, values: Values, slice_us: int
) -> DataFrame:
    """Repartition by cycle and slice, since a join would leave a cycle's readings in one task."""
    return readings.select(
        "ciclo_id",
        time_bucket("fecha_hora", slice_us).alias("slice"),
        F.unix_micros("fecha_hora").alias("at"),
        *(value.alias(name) for name, value in values.items()),
    ).repartition("ciclo_id", "slice")


def _boundary_aggregates(names: list[str]) -> list[Column]:
    agg_funcs = {"first": "min_by", "last": "max_by"}
    return [
        F.expr(f"{func}({n}, at) AS {prefix}_{n}")
        for n in names
        for prefix, func in agg_funcs.items()
    ]


def _sum_consecutive_pairs(
    readings: DataFrame,
    values: Values,
    metric_func: Callable[[Values, Values], Values],
    slice_us: int,
) -> DataFrame:
    """Sum each metric over all pairs of consecutive readings per cycle. Also return the
    ``readings`` count and the last reading's values as ``last_<name>``. ``at`` is the timestamp.
    """
    names = ["at", *values]
    slice_window = Window.partitionBy("ciclo_id", "slice").orderBy("at")
    cycle_window = Window.partitionBy("ciclo_id").orderBy("slice")
    slice_metrics = metric_func(
        {n: F.col(n) for n in names}, {n: F.lead(n).over(slice_window) for n in names}
    )
    boundary_metrics = metric_func(
        {n: F.col(f"last_{n}") for n in names},
        {n: F.lead(f"first_{n}").over(cycle_window) for n in names},
    )
    return (
        _repartition_by_slice(readings, values, slice_us)
        .withColumns(slice_metrics)
        .groupBy("ciclo_id", "slice")
        .agg(
            F.count("*").alias("readings"),
            *(F.sum(n).alias(n) for n in slice_metrics),
            *_boundary_aggregates(names),
        )
        .withColumns(
            {
                n: F.zeroifnull(n) + F.zeroifnull(metric)
                for n, metric in boundary_metrics.items()
            }
        )
        .groupBy("ciclo_id")
        .agg(
            *(F.sum(n).alias(n) for n in ("readings", *slice_metrics)),
            *(F.expr(f"max_by(last_{n}, slice) AS last_{n}") for n in names),
        )
    )


def _merge_until_recovery(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments within a slice, up to and including the next recovery."""
    preceding_window = (
        Window.partitionBy("ciclo_id", "slice")
        .orderBy("started")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_funcs = {
        "started": F.min,
        "ended": F.max,
        "alerts": F.sum,
        "max_deviation": F.max,
        "recovered_at": F.max,
    }
    return (
        segments.withColumn(
            "recoveries", F.count("recovered_at").over(preceding_window)
        )
        .groupBy("ciclo_id", "slice", "recoveries")
        .agg(*(func(name).alias(name) for name, func in agg_funcs.items()))
    )
