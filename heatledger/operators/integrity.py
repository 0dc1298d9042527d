"""Store constraint checks: key uniqueness, referential integrity and change request validation."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import (
    is_within_cycle,
    lot_validation_rules,
    reading_validation_rules,
)
from heatledger.functions.nested import alias_columns
from heatledger.functions.rules import Rules, all_failed_rules, first_failed_rule
from heatledger.operators.cycles import reading_spans
from heatledger.operators.skew import join_parents
from heatledger.schemas import (
    AUTOCLAVE_CODE_LENGTH,
    INTERVAL,
    LOT_CODE_LENGTH,
    STORED_READING_KEY,
    StoreTables,
)
from heatledger.session import stash

UNIQUE_KEYS = {
    "autoclave": ("codigo",),
    "lote": ("codigo",),
    "ciclo_esterilizacion": ("lote_id",),
    "lectura": STORED_READING_KEY,
}
OPERATIONS = ("delete", "rekey")


@dataclass(frozen=True)
class RestoreResult:
    """Rows that satisfy every constraint, and quarantined rows with their ``broken_constraint``."""

    kept: StoreTables
    quarantined: StoreTables


def check_unique_keys(store: StoreTables) -> DataFrame:
    """Return one row per duplicate primary or unique key value, with its lowest and highest id.

    Keys containing a null never count as duplicates. Composite key values are joined with a slash,
    and timestamps are given in Unix microseconds.
    """

    def find_duplicates(
        table_name: str, df: DataFrame, key_kind: str, key_cols: tuple[str, ...]
    ) -> DataFrame:
        key_parts = (
            F.unix_micros(name) if name == "fecha_hora" else name for name in key_cols
        )
        aggregates = {
            "occurrences": F.count("*"),
            "lowest_id": F.min(df.columns[0]),
            "highest_id": F.max(df.columns[0]),
        }
        labels = {"table_name": F.lit(table_name), "key_kind": F.lit(key_kind)}
        duplicates = (
            df.dropna(subset=key_cols)
            .groupBy(*key_cols)
            .agg(*alias_columns(aggregates))
            .filter("occurrences > 1")
        )
        return duplicates.select(
            *alias_columns(labels),
            F.concat_ws("/", *key_parts).alias("key_value"),
            *aggregates
        )

    checks = (
        find_duplicates(table_name, df, key_kind, key_cols)
        for table_name, df in store.by_name().items()
        for key_kind, key_cols in (
            ("primary", (df.columns[0],)),
            ("unique", UNIQUE_KEYS[table_name]),
        )
    )
    return reduce(DataFrame.union, checks)


def find_broken_links(store: StoreTables) -> DataFrame:
    """Return one row per referential integrity violation, with the referenced parent id.

    Covers orphaned cycles, orphaned readings and readings outside their cycle's interval.
    """
    cycles = (
        _with_parent_flags(store.cycles, store.lots, store.autoclaves)
        .withColumn("rule", F.explode(all_failed_rules(_orphan_cycle_rules())))
        .selectExpr(
            "rule",
            "ciclo_id AS row_id",
            "IF(rule = 'cycle_without_lot', lote_id, autoclave_id) AS parent_id",
        )
    )
    rules = {
        "reading_without_cycle": F.isnull("inicio"),
        "reading_outside_cycle": ~is_within_cycle(),
    }
    readings = _with_interval(store.readings, store.cycles).select(
        first_failed_rule(rules).alias("rule"), "lectura_id", "ciclo_id"
    )
    return cycles.union(readings.filter("rule IS NOT NULL"))


def restore_integrity(store: StoreTables) -> RestoreResult:
    """Quarantine rows that violate a constraint, cascading to their dependent rows."""

    def flag_violations(df: DataFrame, table: DataFrame, rules: Rules) -> DataFrame:
        return df.select(
            *table.columns, first_failed_rule(rules).alias("broken_constraint")
        )

    def filter_valid(df: DataFrame) -> DataFrame:
        return df.filter("broken_constraint IS NULL").drop("broken_constraint")

    autoclaves = flag_violations(
        store.autoclaves, store.autoclaves, _code_rules(AUTOCLAVE_CODE_LENGTH)
    )
    lots = flag_violations(
        store.lots,
        store.lots,
        _code_rules(LOT_CODE_LENGTH) | {"blank_product": _is_blank("producto")},
    )
    cycles = stash(
        flag_violations(
            _with_parent_flags(
                store.cycles, filter_valid(lots), filter_valid(autoclaves)
            ),
            store.cycles,
            _orphan_cycle_rules() | lot_validation_rules(),
        )
    )
    readings = flag_violations(
        _with_interval(store.readings, filter_valid(cycles)),
        store.readings,
        {"reading_without_cycle": F.isnull("inicio")} | reading_validation_rules(),
    )
    tables = (autoclaves, lots, cycles, readings)
    return RestoreResult(
        StoreTables(*map(filter_valid, tables)),
        StoreTables(*(df.filter("broken_constraint IS NOT NULL") for df in tables)),
    )


def check_change_requests(requests: DataFrame, store: StoreTables) -> DataFrame:
    """Validate delete and rekey requests, blocking those whose target is still referenced."""

    def count_dependents(
        parents: DataFrame, children: DataFrame, join_key: str
    ) -> DataFrame:
        counts = parents.join(children.groupBy(join_key).count(), join_key, "left")
        return counts.select("codigo", F.zeroifnull("count").alias("dependents"))

    entities = {
        "autoclave": count_dependents(store.autoclaves, store.cycles, "autoclave_id"),
        "lote": count_dependents(store.lots, store.cycles, "lote_id"),
        "ciclo_esterilizacion": count_dependents(
            store.cycles.join(store.lots, "lote_id"), store.readings, "ciclo_id"
        ),
    }
    targets = reduce(
        DataFrame.union,
        (df.withColumn("entity", F.lit(name)) for name, df in entities.items()),
    )
    is_valid_request = F.col("entity").isin(*entities) & F.col("operation").isin(
        *OPERATIONS
    )
    rules = {
        "bad_request": ~is_valid_request.eqNullSafe(True),
        "not_found": F.isnull("dependents"),
        "blocked": F.col("dependents") > 0,
    }
    return requests.join(targets, ["entity", "codigo"], "left").select(
        "request_id",
        first_failed_rule(rules, "allowed").alias("outcome"),
        F.when(is_valid_request, F.col("dependents")).alias("dependents"),
    )


def find_lots_to_purge(requests: DataFrame, store: StoreTables) -> DataFrame:
    """Return the lots targeted by delete requests, with their cycle and reading count."""
    delete_requests = (
        requests.filter("entity = 'lote' AND operation = 'delete'")
        .groupBy(F.col("codigo").alias("lote"))
        .agg(F.min("request_id").alias("request_id"))
    )
    lots_to_purge = delete_requests.join(store.named_lots, "lote").join(
        store.cycles, "lote_id", "left"
    )
    return (
        lots_to_purge.join(
            reading_spans(store.readings, lots_to_purge), "ciclo_id", "left"
        )
        .withColumn("readings_removed", F.zeroifnull("held_readings"))
        .select("lote", "request_id", "lote_id", "ciclo_id", "readings_removed")
    )


def _is_blank(col_name: str) -> Column:
    return F.trim(col_name) == ""


def _code_rules(max_length: int) -> Rules:
    return {
        "blank_code": _is_blank("codigo"),
        "code_too_long": F.length("codigo") > max_length,
    }


def _orphan_cycle_rules() -> Rules:
    return {
        "cycle_without_lot": F.isnull("has_lot"),
        "cycle_without_autoclave": F.isnull("has_autoclave"),
    }


def _with_parent_flags(
    cycles: DataFrame, lots: DataFrame, autoclaves: DataFrame
) -> DataFrame:
    return cycles.join(
        lots.selectExpr("lote_id", "true AS has_lot"), "lote_id", "left"
    ).join(
        autoclaves.selectExpr("autoclave_id", "true AS has_autoclave"),
        "autoclave_id",
        "left",
    )


def _with_interval(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    return join_parents(
        readings, cycles.select("ciclo_id", *INTERVAL), "ciclo_id", "left"
    )
