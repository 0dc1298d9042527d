"""Best-effort upserts of staged rows into the store, one table at a time.

Unlike a load, this validates each row independently. Each step is one commit that also overwrites
``set_aside_<table>`` with the invalid rows and their ``reason``. Existing rows keep their ids, new
rows get new ids, and every step is idempotent. A step can run on its own, in which case rows whose
parent rows are not yet stored are also quarantined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.rules import Rules, first_failed_rule
from heatledger.operators import normalize, upserts
from heatledger.operators.cycles import lookup_stored_lots
from heatledger.operators.skew import get_latest_per_key, assign_ids
from heatledger.operators.staging import normalize_for_store, first_store_violation
from heatledger.schemas import (
    INTERVAL,
    LIMITS,
    LOT_FIELDS,
    LOT_KEY,
    MEASURES,
    READING_FIELDS,
    READING_KEY,
    STORED_READING_KEY,
    Batches,
)
from heatledger.session import frees_scratch, stash
from heatledger.sources.store import Store


@frees_scratch
def upsert_all(store: Store, staged: Batches) -> None:
    """Upsert all four tables, parent tables first."""
    table_upserts = TableUpserts(store, staged)
    for step in (
        table_upserts.autoclaves,
        table_upserts.lots,
        table_upserts.cycles,
        table_upserts.readings,
    ):
        step()


class TableUpserts:
    """Per-table upsert steps for staged rows, keeping the last valid row per code or timestamp."""

    def __init__(self, store: Store, staged: Batches):
        incoming = normalize_for_store(staged)
        lots_df = incoming.lots.withColumn("lote", F.col("lote_id"))
        stored_spans_df = lookup_stored_lots(store.tables, lots_df, store.spans).select(
            "lote", *upserts.STORED_SPAN
        )
        validated_df = lots_df.join(stored_spans_df, "lote", "left").withColumn(
            "reason", upserts.header_violation(LOT_FIELDS)
        )
        self._store = store
        self._readings = incoming.readings
        self._lots = stash(validated_df.drop("lote_id", *upserts.STORED_SPAN))

    def autoclaves(self) -> None:
        """Insert new autoclave codes."""
        valid_df = self._lots.filter("reason IS NULL")
        existing_df = self._store.read("autoclave")
        new_df = normalize.new_autoclaves(
            valid_df, existing_df, self._store.last_ids()["autoclave_id"]
        )
        self._commit("autoclave", new_df, self._lots)

    def lots(self) -> None:
        """Insert new lot codes and update each lot's product."""
        valid_df = self._lots.filter("reason IS NULL").withColumnRenamed(
            "lote", "codigo"
        )
        latest_df = get_latest_per_key(valid_df, ["codigo"], LOT_KEY, ["producto"])
        upsert_df = self._with_ids(
            latest_df, self._store.read("lote"), ["codigo"], "lote_id"
        )
        self._commit("lote", upsert_df, self._lots)

    def cycles(self) -> None:
        """Upsert each lot's cycle with its autoclave, interval and limits."""
        tables = self._store.tables
        joined_df = self._lots.join(
            tables.named_lots.drop("producto"), "lote", "left"
        ).join(tables.named_autoclaves, "autoclave", "left")
        rules = {
            "unknown_lot": F.isnull("lote_id"),
            "unknown_autoclave": F.isnull("autoclave_id"),
        }
        validated_df = _apply_validation_rules(joined_df, rules)
        value_cols = ["autoclave_id", *INTERVAL, *LIMITS]
        latest_df = get_latest_per_key(
            validated_df.filter("reason IS NULL"), ["lote_id"], LOT_KEY, value_cols
        )
        upsert_df = self._with_ids(latest_df, tables.cycles, ["lote_id"], "ciclo_id")
        self._commit("ciclo_esterilizacion", upsert_df, validated_df)

    def readings(self) -> None:
        """Upsert readings that belong to a valid lot and fall within its stored cycle.

        Processed lots are recorded in ``upserted_lots`` and skipped on later runs. Otherwise a
        rerun could restore an older value, because the new readings invalidate some of those lots.
        """
        tables = self._store.tables
        processed_df = self._store.read("upserted_lots")
        cycles_df = tables.cycles.join(tables.named_lots, "lote_id").select(
            "lote", "ciclo_id", *INTERVAL
        )
        lots_df, readings_df = (
            df.join(processed_df, list(LOT_KEY), "left_anti")
            for df in (self._lots, self._readings)
        )
        valid_lots_df = (
            lots_df.filter("reason IS NULL")
            .select(*LOT_KEY, "lote")
            .join(cycles_df, "lote", "left")
        )
        joined_df = readings_df.join(valid_lots_df, list(LOT_KEY), "left")
        rules = {
            "unusable_lot": F.isnull("lote"),
            "unknown_cycle": F.isnull("ciclo_id"),
            "outside_cycle": F.expr("fecha_hora < inicio OR fecha_hora > fin"),
        }
        field_checked_df = joined_df.withColumn(
            "reason", first_store_violation(READING_FIELDS)
        )
        validated_df = stash(_apply_validation_rules(field_checked_df, rules))
        valid_df = validated_df.filter("reason IS NULL")
        key_cols = list(STORED_READING_KEY)
        latest_df = get_latest_per_key(
            valid_df, key_cols, READING_KEY, [*MEASURES, "batch_id"]
        )
        upsert_df = self._with_ids(
            latest_df, self._store.matching("lectura", valid_df), key_cols, "lectura_id"
        )
        self._commit(
            "lectura",
            upsert_df,
            validated_df,
            upserted_lots=valid_lots_df.filter("ciclo_id IS NOT NULL"),
        )

    def _with_ids(
        self,
        incoming_df: DataFrame,
        existing_df: DataFrame,
        key_cols: list[str],
        id_col: str,
    ) -> DataFrame:
        return assign_ids(
            incoming_df, existing_df, key_cols, id_col, self._store.last_ids()[id_col]
        )

    def _commit(
        self,
        table: str,
        upsert_df: DataFrame,
        validated_df: DataFrame,
        **appends: DataFrame,
    ) -> None:
        quarantine = {f"set_aside_{table}": validated_df.filter("reason IS NOT NULL")}
        self._store.merge({table: stash(upsert_df)}, append=appends, replace=quarantine)


def _apply_validation_rules(df: DataFrame, rules: Rules) -> DataFrame:
    return df.withColumn("reason", F.coalesce("reason", first_failed_rule(rules)))
