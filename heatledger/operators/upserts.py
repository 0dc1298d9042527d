"""Per-table upserts of staged rows, keyed by business code.

Unlike a load, these upserts validate each row independently: an invalid row is rejected and the
rest of its batch is still merged. Use them when senders accept partial loads. Each takes and
returns its table in the ``key_by_business_code`` schema, so upserts can be chained. To merge into
the store itself, with surrogate ids, see ``jobs/upserting.py``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_span_outside_cycle
from heatledger.functions.rules import first_failed_rule
from heatledger.operators.cycles import enrich_cycles, lookup_stored_lots
from heatledger.operators.skew import join_totals, get_latest_per_key
from heatledger.operators.staging import normalize_for_store, first_store_violation
from heatledger.schemas import (
    INTERVAL,
    LIMITS,
    LOT_KEY,
    MEASURES,
    READING_FIELDS,
    READING_KEY,
    Batches,
    StoreTables,
)

CYCLE_VALUES = ["autoclave", *INTERVAL, *LIMITS]
STORED_SPAN = ("held_first", "held_last")


@dataclass(frozen=True)
class UpsertResult:
    """The full ``merged`` table with each row's ``action``, and rejected rows in ``set_aside``."""

    merged: DataFrame
    set_aside: DataFrame


def key_by_business_code(store: StoreTables) -> StoreTables:
    """Key the store's tables by business code, dropping cycles and readings that have no lot."""
    cycles = store.cycles.join(store.named_lots, "lote_id")
    return StoreTables(
        store.autoclaves.selectExpr("codigo", "autoclave_id AS stored_id"),
        store.lots.selectExpr("codigo", "producto", "lote_id AS stored_id"),
        enrich_cycles(store).select("lote", *CYCLE_VALUES),
        store.readings.join(cycles, "ciclo_id").select("lote", *READING_FIELDS),
    )


def upsert_autoclaves(staged: Batches, target: DataFrame) -> UpsertResult:
    """Insert autoclave codes that are not yet in the target table."""
    valid, rejected = _split_valid_invalid(
        normalize_for_store(staged).lots, first_store_violation(["autoclave"])
    )
    new_codes = (
        valid.selectExpr("autoclave AS codigo")
        .distinct()
        .join(target, "codigo", "left_anti")
    )
    merged = target.withColumn("action", F.lit("kept")).unionByName(
        new_codes.withColumn("action", F.lit("inserted")), allowMissingColumns=True
    )
    return UpsertResult(merged, rejected)


def upsert_lots(staged: Batches, target: DataFrame) -> UpsertResult:
    """Upsert lots by code, keeping the latest product for each."""
    valid, rejected = _split_valid_invalid(
        normalize_for_store(staged).lots, first_store_violation(["lote_id", "producto"])
    )
    latest = get_latest_per_key(
        valid.withColumnRenamed("lote_id", "codigo"), ["codigo"], LOT_KEY, ["producto"]
    )
    return UpsertResult(_merge(target, latest, ["codigo"]), rejected)


def header_violation(fields: Sequence[str]) -> Column:
    """Return a staged lot's first cycle header violation, or null. Requires ``STORED_SPAN``."""
    interval_rules = {
        "required (fin)": F.isnull("fin"),
        "interval_conflict": is_span_outside_cycle(*map(F.col, STORED_SPAN)),
    }
    return F.coalesce(first_store_violation(fields), first_failed_rule(interval_rules))


def upsert_cycles(
    staged: Batches, target: DataFrame, store: StoreTables
) -> UpsertResult:
    """Upsert each lot's cycle from the latest valid header that covers its stored readings."""
    lots = normalize_for_store(staged).lots.withColumn("lote", F.col("lote_id"))
    lots_with_span = lots.join(
        lookup_stored_lots(store, lots).select("lote", *STORED_SPAN), "lote", "left"
    )
    valid, rejected = _split_valid_invalid(
        lots_with_span, header_violation(["lote_id", *CYCLE_VALUES])
    )
    latest = get_latest_per_key(valid, ["lote"], LOT_KEY, CYCLE_VALUES)
    return UpsertResult(_merge(target, latest, ["lote"], compare=False), rejected)


def upsert_readings(staged: Batches, target: DataFrame) -> UpsertResult:
    """Upsert readings by lot code and timestamp, keeping the latest values. No rows are deleted."""
    key = ["lote", "fecha_hora"]
    incoming = normalize_for_store(staged)
    is_outside_cycle = ~F.expr("fecha_hora BETWEEN inicio AND fin").eqNullSafe(True)
    valid, rejected = _split_valid_invalid(
        incoming.readings.join(
            incoming.lots.select(*LOT_KEY, "lote_id", *INTERVAL), list(LOT_KEY), "left"
        ),
        F.coalesce(
            first_store_violation(["lote_id", *READING_FIELDS]),
            F.when(is_outside_cycle, "outside_cycle"),
        ),
    )
    latest = get_latest_per_key(
        valid.withColumnRenamed("lote_id", "lote"), key, READING_KEY, MEASURES
    )
    lot_codes = incoming.lots.selectExpr("lote_id AS lote").distinct()
    affected, unaffected = (
        join_totals(target, lot_codes, "lote", how)
        for how in ("left_semi", "left_anti")
    )
    merged = _merge(affected, latest, key).unionByName(
        unaffected.withColumn("action", F.lit("kept"))
    )
    return UpsertResult(merged, rejected)


def _split_valid_invalid(
    df: DataFrame, violation: Column
) -> tuple[DataFrame, DataFrame]:
    validated = df.withColumn("reason", violation)
    return validated.filter("reason IS NULL"), validated.filter("reason IS NOT NULL")


def _merge(
    target: DataFrame, source: DataFrame, key: list[str], compare: bool = True
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key`` and label each row with its ``action``.

    If ``compare`` is false, a matched row is marked as replaced even if its values are unchanged.
    """
    value_cols = [name for name in source.columns if name not in key]
    existing = target.withColumn("held", F.struct(*value_cols)).drop(*value_cols)
    is_changed = F.col("sent") != F.col("held")
    when_matched = (
        {"updated": is_changed} if compare else {"replaced": F.isnotnull("sent")}
    )
    action = first_failed_rule({"inserted": F.isnull("held"), **when_matched}, "kept")
    return (
        existing.join(
            source.select(*key, F.struct(*value_cols).alias("sent")), key, "full"
        )
        .withColumns({name: F.coalesce("sent", "held")[name] for name in value_cols})
        .select(*target.columns, action.alias("action"))
    )
