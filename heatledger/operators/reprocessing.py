"""Cycle numbering, so that a re-sterilized lot retains every run and its verdict.

An *entry* is a stored cycle or a lot from a valid staged batch. Entries with the same lot code
belong to one run if their intervals overlap or touch, directly or transitively. Stored entries are
ordered first, followed by staged entries in load order. Numeric values are rounded to match the
store but remain doubles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_alert, verdict
from heatledger.functions.numbers import round_as_written
from heatledger.operators.skew import (
    join_parents,
    join_totals,
    get_latest_per_key,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.schemas import (
    INTERVAL,
    LIMITS,
    LOT_KEY,
    MEASURES,
    READING_KEY,
    StoreTables,
)
from heatledger.session import stash

RUN_KEY = ["lote", "cycle_number"]
OPEN_END_US = 2**63 - 1


def assign_cycle_numbers(store: StoreTables, valid_lots: DataFrame) -> DataFrame:
    """Assign each entry its run's ``cycle_number``, from 1 per lot code in ``inicio`` order.

    An open interval is unbounded. An inverted interval is empty, so it forms a separate run.
    """
    blocks = sort_into_blocks(
        stash(_union_entries(store, valid_lots)), "lote", "inicio", *LOT_KEY
    )
    end_us = F.coalesce(F.unix_micros("fin"), F.lit(OPEN_END_US))
    is_inverted = end_us < F.unix_micros("inicio")
    starts_run = (
        is_inverted | F.isnull("reach") | (F.unix_micros("inicio") > F.col("reach"))
    )
    with_max_end = with_preceding_aggregates(blocks, ["lote"], reach=(F.max, end_us))
    with_run_count = stash(
        with_preceding_aggregates(
            with_max_end, ["lote"], opened=(F.sum, starts_run.cast("int"))
        )
    )
    new_run_number = F.when(starts_run, F.col("opened") + 1)
    with_current_run = with_preceding_aggregates(
        with_run_count, ["lote"], current=(F.max, F.when(~is_inverted, new_run_number))
    )
    return with_current_run.withColumn(
        "cycle_number", F.coalesce(new_run_number, "current")
    )


def _union_entries(store: StoreTables, valid_lots: DataFrame) -> DataFrame:
    stored = store.cycles.join(store.named_lots, "lote_id").drop("lote_id")
    staged = valid_lots.select(
        *LOT_KEY,
        F.col("lote_id").alias("lote"),
        "producto",
        "autoclave",
        *INTERVAL,
        *(round_as_written(F.col(name)).alias(name) for name in LIMITS),
    )
    return staged.unionByName(stored, allowMissingColumns=True)


def aggregate_runs(entries: DataFrame) -> DataFrame:
    """Return one row per run with its merged interval and the header of its latest entry.

    The machine is in ``autoclave_id`` if that entry is stored, or in ``autoclave`` if it is staged.
    """
    return get_latest_per_key(
        entries,
        RUN_KEY,
        LOT_KEY,
        ("producto", "autoclave_id", "autoclave", *LIMITS),
        F.min("inicio").alias("inicio"),
        F.when(F.count("fin") == F.count("*"), F.max("fin")).alias("fin"),
        F.count("*").alias("entries"),
    )


def deduplicate_run_readings(
    entries: DataFrame, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Keep one reading per run and timestamp, choosing by latest entry, then highest position."""
    stored_with_run = join_parents(
        stored, entries.select("ciclo_id", *RUN_KEY), "ciclo_id"
    )
    rounded = staged.withColumns(
        {name: round_as_written(F.col(name)) for name in MEASURES}
    )
    staged_with_run = join_parents(
        rounded, entries.select(*LOT_KEY, *RUN_KEY), list(LOT_KEY)
    )
    all_readings = staged_with_run.unionByName(
        stored_with_run, allowMissingColumns=True
    )
    return get_latest_per_key(
        all_readings, [*RUN_KEY, "fecha_hora"], READING_KEY, MEASURES
    )


def orphans(store: StoreTables) -> DataFrame:
    """Return ``(table_name, id)`` for stored cycles and readings that do not resolve to a lot."""
    matched_cycles = store.cycles.join(store.lots, "lote_id", "left_semi")
    orphan_cycles = store.cycles.join(store.lots, "lote_id", "left_anti")
    orphan_readings = join_parents(
        store.readings, matched_cycles, "ciclo_id", "left_anti"
    )
    return orphan_cycles.selectExpr(
        "'ciclo_esterilizacion' AS table_name", "ciclo_id AS id"
    ).union(orphan_readings.selectExpr("'lectura'", "lectura_id"))


def compute_run_verdicts(cycles: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each run's counts and verdict. With no readings, counts are 0 and verdict is null."""
    reading_counts = (
        join_parents(readings, cycles, RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("readings"), F.count_if(is_alert()).alias("alerts"))
    )
    run_counts = cycles.groupBy("lote").agg(F.max("cycle_number").alias("runs"))
    return (
        join_totals(cycles, run_counts, "lote", "inner")
        .join(reading_counts, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            F.expr("cycle_number = runs AS is_last"),
            "inicio",
            "entries",
            F.zeroifnull("readings").alias("total_lecturas"),
            F.zeroifnull("alerts").alias("lecturas_con_alerta"),
            verdict(F.col("alerts")).alias("estado"),
        )
    )
