"""Interval operations on each machine's cycles.

Comparing all pairs of a machine's cycles would be quadratic, so time is bucketed into cells. Each
cycle uses the largest power-of-two cell width that does not exceed its duration. Regardless of
duration, it then spans at most three cells and reaches a boundary of each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.instants import DAY_US, micros_between, time_bucket
from heatledger.functions.limits import is_within_cycle
from heatledger.functions.numbers import floor_divide
from heatledger.operators.skew import (
    join_totals,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.session import checkpoint, stash

CELL_KEY = ["autoclave_id", "width", "cell"]


def overlapping_cycles(cycles: DataFrame) -> DataFrame:
    """Return pairs of closed cycles on the same machine that overlap for a positive duration."""
    closed_cycles = cycles.filter("fin > inicio").select(
        "autoclave_id", "ciclo_id", "inicio", "fin"
    )
    later_cycles = closed_cycles.toDF(
        "autoclave_id", "later_id", "overlap_start", "later_fin"
    )
    return (
        _explode_cycle_cells(closed_cycles)
        .join(
            _explode_point_cells(later_cycles, "overlap_start", closed_cycles), CELL_KEY
        )
        .filter(
            "(inicio, ciclo_id) < (overlap_start, later_id) AND overlap_start < fin"
        )
        .selectExpr(
            "least(ciclo_id, later_id) AS ciclo_a",
            "greatest(ciclo_id, later_id) AS ciclo_b",
            "autoclave_id",
            "overlap_start",
            "least(fin, later_fin) AS overlap_end",
        )
    )


def reassign_out_of_cycle_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Count the candidate cycles for each out-of-cycle message and propose the latest one.

    Candidates are closed cycles on the same machine that contain the message's timestamp.

    Within a cell, a cycle that starts there contains all later timestamps, and any other cycle
    contains all timestamps up to its end. One sweep in each direction therefore finds the
    candidates without a pairwise join of messages and cycles.
    """
    out_of_cycle = checkpoint(
        messages.join(cycles, "ciclo_id")
        .filter(~is_within_cycle())
        .select("message_id", "ciclo_id", "autoclave_id", "fecha_hora")
        .distinct()
    )
    closed_cycles = cycles.filter("fin >= inicio")
    starts_in_cell = time_bucket("inicio", F.col("width")) == F.col("cell")
    cycle_events = _explode_cycle_cells(closed_cycles).select(
        *CELL_KEY,
        F.when(starts_in_cell, 1).otherwise(-1).alias("direction"),
        F.when(starts_in_cell, F.col("inicio"))
        .otherwise(F.col("fin"))
        .alias("fecha_hora"),
        F.struct("inicio", "ciclo_id").alias("cycle"),
    )
    points = _explode_point_cells(
        out_of_cycle.drop("ciclo_id"), "fecha_hora", closed_cycles
    )
    message_events = points.withColumn("direction", F.explode(F.lit([1, -1])))
    events = cycle_events.unionByName(message_events, allowMissingColumns=True)
    sweep_key = [*CELL_KEY, "direction"]
    position = F.expr("direction * unix_micros(fecha_hora)")
    running_totals = with_preceding_aggregates(
        sort_into_blocks(
            events, *sweep_key, position, F.asc_nulls_first("message_id"), "cycle"
        ),
        sweep_key,
        holding=(F.sum, F.isnotnull("cycle").cast("int")),
        best=(F.max, "cycle"),
    )
    matches = (
        running_totals.filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(
            F.sum("holding").alias("candidates"),
            F.max("best")["ciclo_id"].alias("proposed_ciclo_id"),
        )
    )
    proposals = out_of_cycle.select("message_id", "ciclo_id").join(
        matches, "message_id", "left"
    )
    return proposals.fillna(0, "candidates")


def compute_daily_usage(cycles: DataFrame) -> DataFrame:
    """Compute the time covered by closed cycles per machine and UTC day, counting overlaps once."""
    spans = cycles.filter("fin > inicio").selectExpr(
        "autoclave_id",
        "ciclo_id",
        "unix_micros(inicio) AS start",
        "unix_micros(fin) AS stop",
    )
    day_key = ["autoclave_id", "day"]
    blocks = sort_into_blocks(_split_spans_by_day(spans), *day_key, "start", "ciclo_id")
    non_overlapping_us = F.expr("greatest(stop - greatest(start, reach), 0)")
    return (
        with_preceding_aggregates(blocks, day_key, reach=(F.max, "stop"))
        .groupBy("autoclave_id", F.expr("date_from_unix_date(int(day)) AS day"))
        .agg(F.sum(non_overlapping_us).alias("busy_us"), F.count("*").alias("cycles"))
    )


def find_stale_open_cycles(
    cycles: DataFrame, readings: DataFrame, idle_timeout_us: int = DAY_US
) -> DataFrame:
    """Return open cycles that are idle as of the latest reading or superseded by a later cycle."""
    start_times = cycles.select("autoclave_id", "inicio").distinct()
    next_start_times = with_preceding_aggregates(
        sort_into_blocks(start_times, "autoclave_id", F.desc("inicio")),
        ["autoclave_id"],
        next_inicio=(F.min, "inicio"),
    )
    open_cycles = stash(
        cycles.filter("fin IS NULL")
        .join(next_start_times, ["autoclave_id", "inicio"])
        .select("ciclo_id", "inicio", "next_inicio")
    )
    activity = (
        readings.join(open_cycles, "ciclo_id")
        .groupBy("ciclo_id")
        .agg(
            F.max("fecha_hora").alias("last"),
            F.expr("count_if(fecha_hora >= next_inicio) AS since"),
        )
    )
    max_event_time = readings.agg(F.max("fecha_hora")).scalar()
    last_activity = F.coalesce("last", "inicio")
    return (
        open_cycles.join(activity, "ciclo_id", "left")
        .select(
            "ciclo_id",
            last_activity.alias("last_activity"),
            "next_inicio",
            (micros_between(last_activity, max_event_time) > idle_timeout_us)
            .eqNullSafe(True)
            .alias("silent"),
            F.zeroifnull("since").alias("readings_since_next"),
        )
        .filter("silent OR next_inicio IS NOT NULL")
    )


def _with_cell_width(cycles: DataFrame) -> DataFrame:
    duration_sql = "unix_micros(fin) - unix_micros(inicio)"
    return cycles.withColumn(
        "width", F.expr(f"shiftleft(1L, length(bin({duration_sql})) - 1)")
    )


def _explode_cycle_cells(cycles: DataFrame) -> DataFrame:
    first_cell, last_cell = (
        time_bucket(name, F.col("width")) for name in ("inicio", "fin")
    )
    return _with_cell_width(cycles).withColumn(
        "cell", F.explode(F.sequence(first_cell, last_cell))
    )


def _explode_point_cells(
    points: DataFrame, timestamp_col: str, cycles: DataFrame
) -> DataFrame:
    """Replicate each point once per cell width used by its machine's cycles (at most 63)."""
    widths = _with_cell_width(cycles).select("autoclave_id", "width").distinct()
    points_with_width = join_totals(points, widths, "autoclave_id", "inner")
    return points_with_width.withColumn(
        "cell", time_bucket(timestamp_col, F.col("width"))
    )


def _split_spans_by_day(spans: DataFrame) -> DataFrame:
    """Split half-open microsecond intervals into one row per UTC ``day`` that they overlap."""
    first_day = floor_divide(F.col("start"), DAY_US)
    last_day = floor_divide(F.col("stop") - 1, DAY_US)
    day_start = F.col("day") * DAY_US
    return spans.withColumn(
        "day", F.explode(F.sequence(first_day, last_day))
    ).withColumns(
        {
            "start": F.greatest("start", day_start),
            "stop": F.least("stop", day_start + DAY_US),
        }
    )
