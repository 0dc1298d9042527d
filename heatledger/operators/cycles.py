"""Joins of stored readings to their cycles, and the per-cycle aggregates that most analyses use.

The cycles table grows with the data, so it never gets a broadcast hint. Spark broadcasts it while
it is small; otherwise the readings are streamed against each partition of it. The number of tasks
scales with the number of cycles, and a skewed cycle's join is split across tasks and its partial
aggregates are merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import (
    is_alert,
    midpoint,
    temperature_deviation,
    verdict,
)
from heatledger.functions.numbers import stored_sum
from heatledger.operators.skew import BUCKET, join_parents, join_totals
from heatledger.schemas import MEASURES, StoreTables


def join_cycles(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Inner join readings to their cycles and add the ``tiene_alerta`` flag."""
    return join_cycles_with_salt(readings, cycles).drop(BUCKET)


def join_cycles_with_salt(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Join as in ``join_cycles``, keeping the ``BUCKET`` column if skewed cycles were salted."""
    joined = join_parents(readings, cycles, "ciclo_id", "inner", "fecha_hora")
    return joined.withColumn("tiene_alerta", is_alert())


def aggregate_by_cycle(
    readings: DataFrame, cycles: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the cycles that have readings, with aggregates over their ``join_cycles`` rows.

    Cycle columns are passed through as ``any_value`` aggregates, so Spark can prune unused ones.
    """
    cols = (
        F.expr(f"any_value({name}) AS {name}")
        for name in cycles.columns
        if name != "ciclo_id"
    )
    return join_cycles(readings, cycles).groupBy("ciclo_id").agg(*cols, *aggregates)


def cycle_totals(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the cycles that have readings, with their counts, sums, min/max values and verdict."""
    agg_funcs = {"sum": stored_sum, "low": F.min, "high": F.max}
    totals = aggregate_by_cycle(
        readings,
        cycles,
        F.count("*").alias("readings"),
        F.count_if("tiene_alerta").alias("alerts"),
        F.max(F.when(F.col("tiene_alerta"), temperature_deviation())).alias(
            "max_deviation"
        ),
        F.min("fecha_hora").alias("first_reading"),
        F.max("fecha_hora").alias("last_reading"),
        *(
            func(m).alias(f"{m}_{name}")
            for m in MEASURES
            for name, func in agg_funcs.items()
        ),
    )
    return totals.withColumn("estado", verdict(F.col("alerts")))


def closed(cycles: DataFrame) -> DataFrame:
    """Return the cycles that have an end time."""
    return cycles.filter("fin IS NOT NULL")


def mean_temperature() -> Column:
    """Return the unrounded mean temperature from ``temperatura_sum`` and ``readings``."""
    return F.expr("double(temperatura_sum) / readings")


def total_offset() -> Column:
    """Return the exact sum of temperature offsets from mid-band for a ``cycle_totals`` row."""
    return F.col("temperatura_sum") - F.col("readings") * midpoint("temperatura")


def reading_spans(readings: DataFrame, cycles: DataFrame | None = None) -> DataFrame:
    """Return the reading count and time range per cycle, optionally limited to ``cycles``."""
    spans = readings.groupBy("ciclo_id").agg(
        F.count("*").alias("held_readings"),
        F.min("fecha_hora").alias("held_first"),
        F.max("fecha_hora").alias("held_last"),
    )
    return spans if cycles is None else spans.join(cycles, "ciclo_id", "left_semi")


def lookup_stored_lots(
    store: StoreTables, lots: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Look up the ids and reading span of each code (``lote``) in ``lots`` that is already stored.

    Passing the store's precomputed ``spans`` avoids scanning the readings.
    """
    existing = join_totals(
        store.named_lots, lots.select("lote").distinct(), "lote", "left_semi"
    )
    cycles = existing.join(store.cycles, "lote_id", "left").select(
        "lote_id", "lote", "ciclo_id"
    )
    spans = reading_spans(store.readings, cycles) if spans is None else spans
    return cycles.join(spans, "ciclo_id", "left").withColumnRenamed(
        "lote_id", "stored_id"
    )


def enrich_cycles(store: StoreTables) -> DataFrame:
    """Return cycles that have a lot, with ``lote``, ``producto`` and, if known, ``autoclave``."""
    return store.cycles.join(store.named_lots, "lote_id").join(
        store.named_autoclaves, "autoclave_id", "left"
    )
