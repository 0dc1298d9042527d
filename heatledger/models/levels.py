"""Temperature levels of products and machines, estimated from the mean of each closed cycle."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.operators.cycles import (
    closed,
    cycle_totals,
    mean_temperature,
    total_offset,
)
from heatledger.operators.skew import (
    join_totals,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.schemas import StoreTables
from heatledger.session import checkpoint

# Prevents floating-point error from excluding a value that lies exactly on a limit.
TOLERANCE = 1e-10
# Fixed-point units per degree. Offsets are summed as scaled integers so that ties are exact.
OFFSET_SCALE = 10**12


def cycle_means(store: StoreTables) -> DataFrame:
    """Return ``producto``, ``autoclave_id`` and mean temperature (``value``) per closed cycle."""
    return (
        cycle_totals(store.readings, closed(store.cycles))
        .join(store.lots, "lote_id")
        .select("producto", "autoclave_id", mean_temperature().alias("value"))
    )


def trimmed_control_limits(
    means: DataFrame, sigmas: float = 3.0, min_cycles: int = 10
) -> DataFrame:
    """Compute each product's control limits by sigma clipping until no outlier cycles remain.

    Each iteration runs one aggregation over the remaining values of the unconverged products.
    """
    half_width = sigmas * F.stddev_pop("value")
    statistics = [
        F.count("*").alias("kept"),
        F.avg("value").alias("center"),
        (F.avg("value") - half_width).alias("lower_limit"),
        (F.avg("value") + half_width).alias("upper_limit"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]
    next_bounds = {
        "floor": F.greatest("lowest", F.col("lower_limit") - TOLERANCE),
        "ceiling": F.least("highest", F.col("upper_limit") + TOLERANCE),
    }
    has_outliers = F.expr("lowest < floor OR highest > ceiling")

    values = checkpoint(means.select("producto", "value"))
    state = values.groupBy("producto").agg(F.count("*").alias("cycles"), *statistics)
    state = state.filter(F.col("cycles") >= min_cycles)
    converged = []
    while True:
        state = checkpoint(state.withColumns(next_bounds))
        converged.append(
            state.filter(~has_outliers).withColumn("rounds", F.lit(len(converged)))
        )
        unconverged = state.filter(has_outliers).select(
            "producto", "cycles", "floor", "ceiling"
        )
        if unconverged.isEmpty():
            break
        state = (
            values.join(unconverged, "producto")
            .filter("value BETWEEN floor AND ceiling")
            .groupBy("producto", "cycles")
            .agg(*statistics)
        )
    return reduce(DataFrame.union, converged).select(
        "producto", "cycles", "kept", "rounds", "center", "lower_limit", "upper_limit"
    )


def autoclave_bias(means: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each machine's temperature bias by backfitting product and machine effects.

    A positive bias means the machine reads high. Every iteration works on one pre-aggregated row
    per machine and product, regardless of the number of cycles.
    """
    totals = checkpoint(
        means.groupBy("autoclave_id", "producto").agg(
            F.count("*").alias("n"), F.sum("value").alias("total")
        )
    )
    mean_residual = F.expr("sum(total - n * effect) / sum(n) AS effect")

    def fit_effects(key: str, df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(mean_residual, F.sum("n").alias("cycles"))

    with_bias = totals.withColumn("effect", F.lit(0.0))
    for _ in range(num_iterations):
        levels = fit_effects("producto", with_bias)
        biases = fit_effects(
            "autoclave_id", join_totals(totals, levels, "producto", "inner")
        )
        with_bias = join_totals(totals, biases, "autoclave_id", "inner")
    return biases.selectExpr("autoclave_id", "cycles", "effect AS bias")


def calibration_shifts(
    store: StoreTables, min_cycles: int = 20, min_segment: int = 5
) -> DataFrame:
    """Find the change point that best splits each machine's cycle offsets into two segments.

    A split's gain is derived from the running sum of the offsets, so all splits are scored at once.
    """
    offset = F.round(total_offset().cast("decimal(21,4)") / F.col("readings"), 12)
    offsets = cycle_totals(store.readings, closed(store.cycles)).select(
        "autoclave_id",
        "inicio",
        "ciclo_id",
        (offset.cast("decimal(17,12)") * OFFSET_SCALE)
        .cast("decimal(17,0)")
        .alias("offset"),
    )
    blocks = sort_into_blocks(offsets, "autoclave_id", "inicio", "ciclo_id")
    machine_totals = (
        blocks.groupBy("autoclave_id")
        .agg(F.count("*").alias("cycles"), F.sum("offset").alias("total"))
        .filter(F.col("cycles") >= min_cycles)
    )
    running_totals = with_preceding_aggregates(
        blocks, ["autoclave_id"], before=(F.sum, F.lit(1)), sum_before=(F.sum, "offset")
    )
    splits = (
        join_totals(running_totals, machine_totals, "autoclave_id", "inner")
        .withColumn("after", F.expr("cycles - before"))
        .filter(F.least("before", "after") >= min_segment)
    )
    scored_split = F.struct(
        F.expr(
            "-pow(double(sum_before * cycles - total * before), 2) / (double(before) * after)"
        ),
        F.col("inicio").alias("shift_at"),
        F.col("ciclo_id").alias("shift_ciclo_id"),
        (F.expr("double(sum_before) / before") / OFFSET_SCALE).alias("mean_before"),
        (F.expr("double(total - sum_before) / after") / OFFSET_SCALE).alias(
            "mean_after"
        ),
    )
    shifts = splits.groupBy("autoclave_id", "cycles").agg(
        F.min(scored_split).alias("best")
    )
    cols = (
        f"best.{name}"
        for name in ("shift_ciclo_id", "shift_at", "mean_before", "mean_after")
    )
    return shifts.select("autoclave_id", "cycles", *cols)
