"""Read-only previews of how loading staged batches would change the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_span_outside_cycle, is_alert, verdict
from heatledger.functions.numbers import is_finite, round_as_written
from heatledger.functions.rules import all_of, first_failed_rule
from heatledger.functions.text import trim_to_null, strip_text
from heatledger.operators.cycles import (
    enrich_cycles,
    lookup_stored_lots,
    aggregate_by_cycle,
)
from heatledger.operators.skew import (
    join_totals,
    get_latest_per_key,
    sort_into_blocks,
    with_preceding_aggregates,
)
from heatledger.operators.staging import normalize_for_store
from heatledger.schemas import (
    INTERVAL,
    LIMITS,
    LOT_KEY,
    MEASURES,
    STORED_READING_KEY,
    Batches,
    StoreTables,
)
from heatledger.session import stash

CHANGE_KINDS = ("new", "changed", "same")


def lookup_cycles_by_code(codes: DataFrame, store: StoreTables) -> DataFrame:
    """Look up the stored cycle for each distinct code in ``lote_id``. The input may be large."""
    distinct_codes = codes.select(trim_to_null("lote_id").alias("lote")).distinct()
    return (
        store.named_lots.join(distinct_codes, "lote", "left_semi")
        .join(store.cycles, "lote_id")
        .select("lote", "ciclo_id", "autoclave_id", *INTERVAL)
    )


def preview_load(valid_batches: Batches, store: StoreTables) -> DataFrame:
    """Count the new, changed and unchanged lots and readings in each valid batch."""
    header = F.struct("producto", "autoclave", *INTERVAL, *LIMITS)
    measures = F.struct(*MEASURES)
    change_kind = first_failed_rule(
        {"new": F.isnull("held"), "same": F.expr("held = sent")}, "changed"
    )

    def count_by_change_kind(df: DataFrame, prefix: str) -> DataFrame:
        counts = (
            F.count_if(F.col("kind") == k).alias(f"{prefix}_{k}") for k in CHANGE_KINDS
        )
        return df.groupBy("batch_id").agg(*counts)

    incoming = normalize_for_store(valid_batches)
    incoming_lots = incoming.lots.select(
        *LOT_KEY, F.col("lote_id").alias("lote"), header.alias("sent")
    )
    stored_lots = enrich_cycles(store).select("lote", "ciclo_id", header.alias("held"))
    lots = stash(
        incoming_lots.join(stored_lots, "lote", "left").select(
            *LOT_KEY, "ciclo_id", change_kind.alias("kind")
        )
    )
    reloaded_cycle_ids = lots.select("ciclo_id").distinct()
    stored_readings = join_totals(
        store.readings, reloaded_cycle_ids, "ciclo_id", "left_semi"
    ).select(*STORED_READING_KEY, measures.alias("held"))
    readings = (
        incoming.readings.withColumn("sent", measures)
        .join(lots.select(*LOT_KEY, "ciclo_id"), list(LOT_KEY))
        .join(stored_readings, list(STORED_READING_KEY), "left")
        .withColumn("kind", change_kind)
    )
    return count_by_change_kind(lots, "lots").join(
        count_by_change_kind(readings, "readings"), "batch_id"
    )


def find_interval_conflicts(lots: DataFrame, store: StoreTables) -> DataFrame:
    """Find staged lots whose interval excludes stored readings, counting those before and after.

    Joining lots to readings could fan out when a frequently resent lot has a very long cycle.
    Instead, both are sorted into one timeline per cycle and a running count is taken at each bound.
    """
    staged_lots = lots.select(*LOT_KEY, strip_text("lote_id").alias("lote"), *INTERVAL)
    matched_lots = staged_lots.join(lookup_stored_lots(store, staged_lots), "lote")
    conflicts = stash(
        matched_lots.filter(
            is_span_outside_cycle(F.col("held_first"), F.col("held_last"))
        )
    )
    # On equal timestamps, the start bound sorts before the reading and the end bound after it.
    bounds = conflicts.selectExpr(
        "*", "stack(2, inicio, -1, fin, 1) AS (fecha_hora, side)"
    )
    cycle_ids = conflicts.select("ciclo_id").distinct()
    readings = join_totals(store.readings, cycle_ids, "ciclo_id", "left_semi")
    timeline = bounds.filter("fecha_hora IS NOT NULL").unionByName(
        readings.selectExpr(*STORED_READING_KEY, "0 AS side"), allowMissingColumns=True
    )
    running_counts = with_preceding_aggregates(
        sort_into_blocks(timeline, *STORED_READING_KEY, "side", *LOT_KEY),
        ["ciclo_id"],
        passed=(F.sum, F.expr("int(side = 0)")),
    )
    return (
        running_counts.filter("side != 0")
        .groupBy(*LOT_KEY, "lote")
        .agg(
            F.expr("sum(IF(side < 0, passed, 0)) AS readings_before"),
            F.expr("sum(IF(side > 0, held_readings - passed, 0)) AS readings_after"),
            F.min("held_first").alias("first_reading"),
            F.max("held_last").alias("last_reading"),
        )
    )


def find_alert_count_mismatches(valid_batches: Batches) -> DataFrame:
    """Find lots whose alert count changes after rounding values and deduplicating by timestamp."""
    rounded_cols = {name: F.col(f"rounded_{name}") for name in (*MEASURES, *LIMITS)}

    def with_rounded_columns(df: DataFrame, col_names: tuple[str, ...]) -> DataFrame:
        return df.withColumns(
            {f"rounded_{n}": round_as_written(F.col(n)) for n in col_names}
        )

    alert_counts = (
        with_rounded_columns(valid_batches.readings, MEASURES)
        .join(with_rounded_columns(valid_batches.lots, LIMITS), list(LOT_KEY))
        .groupBy(*LOT_KEY, "lote_id", "fecha_hora")
        .agg(
            F.count_if(is_alert()).alias("alerts"),
            F.max_by(is_alert(rounded_cols, rounded_cols), "reading_pos").alias(
                "stays_alert"
            ),
        )
        .groupBy(*LOT_KEY, "lote_id")
        .agg(
            F.sum("alerts").alias("report_alerts"),
            F.count_if("stays_alert").alias("store_alerts"),
        )
    )
    return alert_counts.filter("report_alerts != store_alerts").withColumns(
        {
            f"{source}_estado": verdict(F.col(f"{source}_alerts"))
            for source in ("report", "store")
        }
    )


def find_verdict_changes(lots: DataFrame, store: StoreTables) -> DataFrame:
    """Find lots whose stored readings yield a different verdict under the latest staged limits."""
    proposed_limits = lots.filter(
        all_of(is_finite(F.col(name)) for name in LIMITS)
    ).select(
        *LOT_KEY,
        strip_text("lote_id").alias("lote"),
        F.struct(*(round_as_written(F.col(name)).alias(name) for name in LIMITS)).alias(
            "proposed"
        ),
    )
    cycles = (
        get_latest_per_key(proposed_limits, ["lote"], LOT_KEY, ["batch_id", "proposed"])
        .join(store.named_lots, "lote")
        .join(store.cycles, "lote_id")
    )
    alert_counts = aggregate_by_cycle(
        store.readings.select(*STORED_READING_KEY, *MEASURES),
        cycles.drop("lote", "producto"),
        F.count_if("tiene_alerta").alias("alerts_before"),
        F.count_if(is_alert(lot=F.col("proposed"))).alias("alerts_after"),
    )
    return (
        alert_counts.join(store.named_lots, "lote_id")
        .select(
            "lote",
            "batch_id",
            "alerts_before",
            "alerts_after",
            verdict(F.col("alerts_before")).alias("estado_before"),
            verdict(F.col("alerts_after")).alias("estado_after"),
        )
        .filter("estado_before != estado_after")
    )
