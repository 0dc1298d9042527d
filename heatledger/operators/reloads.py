"""Process reloads (corrections to stored lots) in load order; each succeeds or fails on its own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_alert, verdict
from heatledger.functions.numbers import to_stored
from heatledger.operators import admission
from heatledger.operators.skew import (
    join_totals,
    number_rows,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.schemas import (
    LIMITS,
    LOT_KEY,
    MEASURES,
    STORED_READING_KEY,
    Batches,
    StoreTables,
)
from heatledger.session import stash

RELOADED = "reloaded"
CYCLE_LIMITS_KEY = ["ciclo_id", *LIMITS]


def validate_reloads(
    valid_lots: DataFrame, store: StoreTables, spans: DataFrame | None
) -> DataFrame:
    """Return lots with a stored cycle, adding a 1-based sequence number (``turn``) and ``outcome``.

    Lots are matched by code, and each is validated as a separate batch.
    """
    existing_lots = admission.locate(valid_lots, store, spans).filter(
        "ciclo_id IS NOT NULL"
    )
    numbered_lots = number_rows(
        stash(existing_lots.withColumn("fits", admission.values_fit())),
        "turn",
        *LOT_KEY,
    )
    rejections = admission.refusals(numbered_lots.withColumn("batch_id", F.col("turn")))
    outcomes = rejections.selectExpr("batch_id AS turn", "outcome")
    return numbered_lots.join(outcomes, "turn", "left").fillna(RELOADED, "outcome")


def compute_reload_verdicts(reloads: Batches, stored_readings: DataFrame) -> DataFrame:
    """Compute the cycle's counts and verdict as of each reload (``turn``).

    To avoid joining every reload to every reading, each reading delta is evaluated once per
    distinct set of limits for its cycle. The counts are running sums of those deltas.
    """
    lots = reloads.lots.withColumns({name: to_stored(F.col(name)) for name in LIMITS})
    limit_sets = lots.groupBy(*CYCLE_LIMITS_KEY).agg(F.max("turn").alias("last_use"))
    deltas = join_totals(
        _compute_reading_deltas(reloads, stored_readings),
        limit_sets,
        "ciclo_id",
        "inner",
    )
    reload_markers = lots.select(*CYCLE_LIMITS_KEY, "turn", F.lit(True).alias("asked"))
    net_deltas = (
        deltas.filter("turn <= last_use")
        .unionByName(reload_markers, allowMissingColumns=True)
        .groupBy(*CYCLE_LIMITS_KEY, "turn")
        .agg(
            F.zeroifnull(F.sum("change")).alias("readings"),
            F.zeroifnull(F.sum(F.when(is_alert(), F.col("change")))).alias("alerts"),
            F.bool_or("asked").alias("asked"),
        )
    )
    running_totals = with_preceding_aggregates(
        sort_into_blocks(stash(net_deltas), *CYCLE_LIMITS_KEY, "turn"),
        CYCLE_LIMITS_KEY,
        earlier_readings=(F.sum, "readings"),
        earlier_alerts=(F.sum, "alerts"),
    )
    counts = running_totals.filter("asked").selectExpr(
        "turn",
        "earlier_readings + readings AS total_lecturas",
        "earlier_alerts + alerts AS lecturas_con_alerta",
    )
    return counts.withColumn("estado", verdict(F.col("lecturas_con_alerta")))


def _compute_reading_deltas(reloads: Batches, stored_readings: DataFrame) -> DataFrame:
    """Compute the net change in reading count per cycle, ``turn`` and measured values.

    ``stored_readings`` provides the baseline at ``turn`` 0.
    """
    reload_keys = reloads.lots.select(*LOT_KEY, "ciclo_id", "turn")
    sort_cols = [*STORED_READING_KEY, "turn", "reading_pos"]
    incoming = reloads.readings.join(reload_keys, list(LOT_KEY)).select(
        *sort_cols, *(to_stored(F.col(name)).alias(name) for name in MEASURES)
    )
    baseline = join_totals(
        stored_readings,
        reload_keys.select("ciclo_id").distinct(),
        "ciclo_id",
        "left_semi",
    )
    versions = stash(
        incoming.union(baseline.selectExpr(*STORED_READING_KEY, "0", "0", *MEASURES))
    )
    with_previous = with_preceding_aggregates(
        sort_into_blocks(versions, *sort_cols),
        STORED_READING_KEY,
        old=(F.last, F.struct(*MEASURES)),
    )
    delta_expr = "stack(2, temperatura, presion, 1, old.temperatura, old.presion, -1)"
    return (
        with_previous.selectExpr(
            "ciclo_id", "turn", f"{delta_expr} AS (temperatura, presion, change)"
        )
        .dropna()
        .groupBy("ciclo_id", "turn", *MEASURES)
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )
