"""Store-level reports: lots with alerts, monthly autoclave metrics and verdicts by product."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.instants import format_month, month_start, utc_day
from heatledger.functions.limits import (
    is_alert,
    temperature_deviation,
    verdict,
    verdict_counts,
)
from heatledger.functions.numbers import exact_ratio, percentage, stored_sum
from heatledger.operators.cycles import (
    closed,
    cycle_totals,
    aggregate_by_cycle,
    join_cycles,
)
from heatledger.operators.skew import (
    join_totals,
    number_rows,
    sort_into_blocks,
    estimate_task_count,
    with_preceding_aggregates,
)
from heatledger.schemas import INTERVAL, LIMITS, MEASURES, STORED_NUMBER, StoreTables
from heatledger.session import stash

MARGINS = tuple(Decimal(text) for text in ("-1.0", "-0.5", "0.0", "0.5", "1.0"))


def enrich_readings(store: StoreTables) -> DataFrame:
    """Inner-join readings to their cycle, lot and autoclave, adding codes and the alert flag."""
    return join_cycles(store.readings, _with_codes(store.cycles, store)).select(
        "lectura_id",
        "lote",
        "producto",
        "autoclave",
        "fecha_hora",
        *MEASURES,
        "tiene_alerta",
        temperature_deviation().alias("desviacion_temperatura"),
    )


def readings_in_range(
    store: StoreTables, autoclave_code: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one autoclave's readings in the half-open range ``[start, end)``, ranked by time."""
    autoclave = store.autoclaves.filter(F.col("codigo") == autoclave_code)
    cycles = stash(
        store.cycles.join(autoclave, "autoclave_id", "left_semi").select("ciclo_id")
    )
    readings = (
        store.readings.filter(
            (F.col("fecha_hora") >= start) & (F.col("fecha_hora") < end)
        )
        .join(cycles, "ciclo_id", "left_semi")
        .select("lectura_id", "ciclo_id", "fecha_hora", *MEASURES)
    )
    numbered = number_rows(readings, "row_pos", "fecha_hora", "lectura_id")
    ties = (
        numbered.groupBy("fecha_hora")
        .agg(F.min("row_pos").alias("shared_pos"), F.count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    return join_totals(numbered, ties, "fecha_hora", "left").select(
        *readings.columns, F.coalesce("shared_pos", "row_pos").alias("time_rank")
    )


def alerted_lots(store: StoreTables) -> DataFrame:
    """Return the alert count and maximum temperature deviation for each lot with alerts."""
    alerts = (
        join_cycles(store.readings, store.cycles)
        .filter("tiene_alerta")
        .groupBy("ciclo_id", "lote_id", "autoclave_id")
        .agg(
            F.count("*").alias("cantidad_alertas"),
            F.max(temperature_deviation()).alias("mayor_desviacion_temperatura"),
        )
    )
    return _with_codes(alerts, store).select(
        "lote", "autoclave", "cantidad_alertas", "mayor_desviacion_temperatura"
    )


def rank_alerted_lots(lots: DataFrame) -> DataFrame:
    """Add ``row_pos`` to ``alerted_lots``, ordered by descending alert count, then lot code."""
    return number_rows(lots, "row_pos", F.desc("cantidad_alertas"), "lote")


def worst_lots(lots: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top N ``alerted_lots`` per autoclave by alert count.

    Spark also applies the limit before the shuffle.
    """
    rank_window = Window.partitionBy("autoclave").orderBy(
        F.desc("cantidad_alertas"), "lote"
    )
    return lots.select(
        "autoclave",
        F.row_number().over(rank_window).alias("place"),
        "lote",
        "cantidad_alertas",
        "mayor_desviacion_temperatura",
    ).filter(F.col("place") <= top_n)


def cycle_metrics(store: StoreTables, zone: str = "UTC") -> DataFrame:
    """Return the autoclave, start month and additive totals for each cycle with readings."""
    return cycle_totals(store.readings, store.cycles).select(
        "ciclo_id",
        "autoclave_id",
        month_start("inicio", zone).alias("mes"),
        "readings",
        "alerts",
        "temperatura_sum",
        "last_reading",
    )


def monthly_metrics(cycles: DataFrame, autoclaves: DataFrame) -> DataFrame:
    """Aggregate ``cycle_metrics`` by autoclave and month. The mean weights all readings equally."""
    mean_temperature = exact_ratio(F.sum("temperatura_sum"), F.sum("readings"), 3).cast(
        STORED_NUMBER
    )
    approved_pct = percentage(F.count_if(F.col("alerts") == 0), F.count("*"))
    monthly = cycles.groupBy("autoclave_id", "mes").agg(
        F.count("*").alias("lotes_procesados"),
        mean_temperature.alias("temperatura_promedio"),
        F.sum("alerts").alias("lecturas_fuera_rango"),
        approved_pct.alias("porcentaje_lotes_aprobados"),
    )
    return autoclaves.join(monthly, "autoclave_id").drop("autoclave_id")


def stored_lot_reports(store: StoreTables) -> DataFrame:
    """Return each cycle's verdict and exact decimal statistics over all its stored readings."""
    totals = cycle_totals(store.readings, store.cycles.select("ciclo_id", *LIMITS))
    reading_count = F.col("readings")
    alert_count = F.col("alerts")
    statistics = []
    for name in MEASURES:
        mean = exact_ratio(F.col(f"{name}_sum"), reading_count, 3).cast(STORED_NUMBER)
        statistics += [
            mean.alias(f"{name}_promedio"),
            F.col(f"{name}_low").alias(f"{name}_minima"),
            F.col(f"{name}_high").alias(f"{name}_maxima"),
        ]
    return (
        store.cycles.select("ciclo_id", "lote_id")
        .join(totals, "ciclo_id", "left")
        .join(store.named_lots, "lote_id", "left")
        .select(
            "ciclo_id",
            "lote",
            "estado",
            F.zeroifnull(reading_count).alias("total_lecturas"),
            F.zeroifnull(alert_count).alias("lecturas_con_alerta"),
            *statistics,
            percentage(reading_count - alert_count, reading_count).alias(
                "porcentaje_cumplimiento"
            ),
        )
    )


def reading_sums() -> list[Column]:
    """Return aggregates for reconciling stored readings: row count and each measure's exact sum."""
    sums = (stored_sum(name).alias(f"suma_{name}") for name in MEASURES)
    return [F.count("*").alias("cantidad_lecturas"), *sums]


def control_totals(store: StoreTables) -> DataFrame:
    """Return every cycle with its codes and reading totals, for reconciling a load or a copy."""
    last_reading = F.max("fecha_hora").alias("last_reading")
    totals = store.readings.groupBy("ciclo_id").agg(*reading_sums(), last_reading)
    header_cols = ["ciclo_id", "lote", "producto", "autoclave", *INTERVAL, *LIMITS]
    return (
        store.cycles.join(totals, "ciclo_id", "left")
        .join(store.named_lots, "lote_id", "left")
        .join(store.named_autoclaves, "autoclave_id", "left")
        .select(*header_cols, *totals.drop("ciclo_id").columns)
        .fillna(0)
    )


def verdict_rollup(store: StoreTables) -> DataFrame:
    """Count lots by verdict per product and month, with subtotals; ``*`` means all values."""
    level = F.get(F.lit(["product_month", "product", "month", "total"]), "summed")
    cube = (
        cycle_totals(store.readings, store.cycles)
        .join(store.lots, "lote_id")
        .select("producto", format_month(month_start("inicio")).alias("mes"), "estado")
        .cube("producto", "mes")
        .agg(*verdict_counts(), F.grouping_id().cast("int").alias("summed"))
    )
    return cube.fillna("*").select(level.alias("level"), "*").drop("summed")


def limit_sensitivity(
    store: StoreTables, margins: Sequence[Decimal] = MARGINS
) -> DataFrame:
    """Count verdicts per product with temperature limits widened by each margin, in one scan."""

    def widen_limits(margin: Decimal) -> dict:
        limits = {name: F.col(name) for name in LIMITS}
        limits["temperatura_minima"] -= margin
        limits["temperatura_maxima"] += margin
        return limits

    alert_counts = F.array(
        *(F.count_if(is_alert(lot=widen_limits(margin))) for margin in margins)
    )
    alerts_by_margin = F.map_from_arrays(F.lit(list(margins)), "counts")
    return (
        aggregate_by_cycle(store.readings, store.cycles, alert_counts.alias("counts"))
        .join(store.lots, "lote_id")
        .select("producto", F.explode(alerts_by_margin).alias("margin", "alerts"))
        .withColumn("estado", verdict(F.col("alerts")))
        .groupBy("producto", "margin")
        .agg(*verdict_counts())
        .drop("total_lotes")
    )


def autoclave_status(store: StoreTables) -> DataFrame:
    """Return each autoclave's latest verdict and current and longest streaks of unapproved lots."""
    cycles = cycle_totals(store.readings, store.cycles).selectExpr(
        "autoclave_id", "inicio", "ciclo_id", "alerts", "int(alerts = 0) AS approved"
    )
    running_totals = with_preceding_aggregates(
        sort_into_blocks(cycles, "autoclave_id", "inicio", "ciclo_id"),
        ["autoclave_id"],
        turn=(F.sum, F.lit(1)),
        approvals=(F.sum, "approved"),
    )
    # Gaps and islands: each approved cycle starts a group, whose unapproved cycles form a streak.
    streaks = running_totals.groupBy(
        "autoclave_id", F.expr("approvals + approved")
    ).agg(
        F.count_if(F.col("approved") == 0).alias("streak"),
        F.max("turn").alias("last_turn"),
        *(F.max_by(name, "turn").alias(name) for name in ("ciclo_id", "alerts")),
    )
    autoclave_stats = streaks.groupBy("autoclave_id").agg(
        (F.max("last_turn") + 1).alias("cycles"),
        F.max_by("ciclo_id", "last_turn").alias("last_ciclo_id"),
        verdict(F.max_by("alerts", "last_turn")).alias("last_estado"),
        F.max_by("streak", "last_turn").alias("current_streak"),
        F.max("streak").alias("longest_streak"),
    )
    return (
        store.autoclaves.join(autoclave_stats, "autoclave_id", "left")
        .fillna(0, ["cycles", "current_streak", "longest_streak"])
        .drop("autoclave_id")
    )


def rolling_alert_rate(store: StoreTables, days: int = 7) -> DataFrame:
    """Compute the alert rate over trailing calendar days, per autoclave and day with readings."""
    daily = (
        join_cycles(store.readings, store.cycles)
        .groupBy("autoclave_id", utc_day("fecha_hora").alias("day"))
        .agg(F.count("*").alias("readings"), F.count_if("tiene_alerta").alias("alerts"))
    )
    # The window sorts all daily rows in a partition, and their number grows with the cycle count.
    if num_partitions := estimate_task_count(daily.sparkSession, store.cycles.count()):
        daily = daily.repartition(num_partitions, "autoclave_id")
    window = (
        Window.partitionBy("autoclave_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    readings = F.sum("readings").over(window)
    alerts = F.sum("alerts").over(window)
    rolling_metrics = {
        "readings": readings,
        "alerts": alerts,
        "alert_rate": alerts / readings,
    }
    return daily.withColumns(
        {f"{name}_{days}d": value for name, value in rolling_metrics.items()}
    )


def audit_sample(
    store: StoreTables, per_stratum: int = 20, seed: str = "audit"
) -> DataFrame:
    """Return a stratified sample of up to ``per_stratum`` closed cycles per month and verdict.

    Ordering by a seeded hash makes the sample deterministic.
    """
    strata_cols = ["mes", "estado"]
    cycles = cycle_totals(store.readings, closed(store.cycles)).select(
        "ciclo_id", month_start("inicio").alias("mes"), "estado"
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), "ciclo_id"), "ciclo_id"
    )
    sampled_cycles = cycles.withColumn(
        "draw", F.row_number().over(sample_window)
    ).filter(f"draw <= {per_stratum}")
    stratum_sizes = cycles.groupBy(*strata_cols).agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    sample = sampled_cycles.join(stratum_sizes, strata_cols).select(
        *cycles.columns, "stratum_size"
    )
    return sample.withColumn("weight", weight)


def _with_codes(df: DataFrame, store: StoreTables) -> DataFrame:
    return df.join(store.named_lots, "lote_id").join(
        store.named_autoclaves, "autoclave_id"
    )
