"""Validation of batches staged as flat tables, where any value may be null or non-finite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import (
    is_span_outside_cycle,
    lot_validation_rules,
    classify_reading,
    reading_validation_rules,
)
from heatledger.functions.numbers import finite_or_null, is_finite, to_stored
from heatledger.functions.rules import (
    Rules,
    all_failed_rules,
    all_of,
    first_failed_rule,
)
from heatledger.functions.text import strip_text
from heatledger.operators.skew import SaltedKey
from heatledger.schemas import (
    AUTOCLAVE_CODE_LENGTH,
    INTERVAL,
    LIMITS,
    LOT_CODE_LENGTH,
    LOT_FIELDS,
    LOT_KEY,
    MEASURES,
    READING_FIELDS,
    READING_KEY,
    TEXTS,
    Batches,
)
from heatledger.session import stash

# Adjacent rows share a salt bucket, so only large batches span multiple buckets.
LOTS_BY_BATCH = SaltedKey("batch_id", "lot_pos DIV 32")
READINGS_BY_BATCH = SaltedKey("batch_id", "lot_pos DIV 32, reading_pos DIV 1024")


@dataclass(frozen=True)
class ValidatedBatches:
    """The valid batches, plus the ``batch_id``, ``outcome`` and ``reason`` of each rejected batch.

    Valid lots have stripped text fields and include their readings' ``first_reading``,
    ``last_reading``, ``first_pos``, ``last_pos`` and maximum absolute value, ``peak_value``. The
    readings are not filtered, since every consumer joins them to these lots.
    """

    valid: Batches
    rejected: DataFrame


def strip_text_fields(lots: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from the lots' three text columns."""
    return lots.withColumns({name: strip_text(name) for name in TEXTS})


def validate_batches(batches: Batches) -> ValidatedBatches:
    """Reject every batch with an invalid value, an unmatched row or a business rule violation.

    Readings are aggregated to one row per lot before any shuffle.
    """
    is_valid_reading = all_of(
        [F.isnotnull("fecha_hora"), *(is_finite(F.col(name)) for name in MEASURES)]
    )
    reading_stats = batches.readings.groupBy(*LOT_KEY).agg(
        F.bool_and(is_valid_reading.eqNullSafe(True)).alias("usable"),
        F.min("fecha_hora").alias("first_reading"),
        F.max("fecha_hora").alias("last_reading"),
        F.min("reading_pos").alias("first_pos"),
        F.max("reading_pos").alias("last_pos"),
        F.min("presion").alias("lowest_pressure"),
        F.max(F.greatest(*map(F.abs, MEASURES))).alias("peak_value"),
    )
    rules = {
        "no_lot": F.isnull("has_lot"),
        **_flatten_rules(_value_rules(LOT_FIELDS)),
        "no_readings": F.isnull("usable"),
        "unusable_reading": ~F.col("usable"),
        **lot_validation_rules(),
        "negative_pressure": F.col("lowest_pressure") < 0,
        "outside_cycle": is_span_outside_cycle(
            F.col("first_reading"), F.col("last_reading")
        ),
    }
    lots = stash(
        strip_text_fields(batches.lots)
        .withColumn("has_lot", F.lit(True))
        .join(reading_stats, list(LOT_KEY), "full")
        .withColumn("fault", first_failed_rule(rules))
        .drop("has_lot", "usable", "lowest_pressure")
    )
    rejected = (
        lots.filter("fault IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            F.lit("invalid").alias("outcome"),
            F.expr("min_by(concat('lotes.', lot_pos, ': ', fault), lot_pos)").alias(
                "reason"
            ),
        )
    )
    violation_counts = lots.groupBy("batch_id").agg(
        F.count("fault").alias("faults"), LOTS_BY_BATCH.lanes()
    )
    valid_lots = LOTS_BY_BATCH.join(
        lots.drop("fault"), violation_counts.filter("faults > 0"), "left_anti"
    )
    return ValidatedBatches(Batches(valid_lots, batches.readings), rejected)


def find_value_errors(batches: Batches) -> DataFrame:
    """Return one row per null, blank or non-finite value or unmatched lot, with its dotted path."""
    lot_path = F.expr("concat('lotes.', lot_pos)")
    reading_path = F.expr("concat('lotes.', lot_pos, '.lecturas.', reading_pos)")

    def with_path(violations: DataFrame, parent: Column) -> DataFrame:
        return violations.select(
            "batch_id", F.concat_ws(".", parent, "field").alias("path"), "rule"
        )

    unmatched = (
        batches.lots.select(*LOT_KEY, F.lit("no_readings").alias("rule"))
        .union(batches.readings.select(*LOT_KEY, F.lit("no_lot")).distinct())
        .groupBy(*LOT_KEY)
        .agg(F.count("*").alias("sides"), F.max("rule").alias("rule"))
        .filter("sides = 1")
        .withColumn("field", F.expr("IF(rule = 'no_readings', 'lecturas', NULL)"))
    )
    reading_violations = _explode_field_violations(
        batches.readings, _value_rules(READING_FIELDS)
    )
    return (
        with_path(
            _explode_field_violations(
                strip_text_fields(batches.lots), _value_rules(LOT_FIELDS)
            ),
            lot_path,
        )
        .union(with_path(reading_violations, reading_path))
        .union(with_path(unmatched, lot_path))
    )


def find_domain_violations(batches: Batches) -> DataFrame:
    """Return one row per business rule violated by a lot or reading.

    Null and non-finite values do not count as violations.
    """

    def explode_violations(df: DataFrame, rules: Rules) -> DataFrame:
        return df.select(*READING_KEY, F.explode(all_failed_rules(rules)).alias("rule"))

    lots = batches.lots.withColumns(
        {name: finite_or_null(F.col(name)) for name in LIMITS}
    )
    readings = batches.readings.withColumn(
        "presion", finite_or_null(F.col("presion"))
    ).join(lots.select(*LOT_KEY, *INTERVAL), list(LOT_KEY))
    return explode_violations(
        _with_sentinel_reading_pos(lots), lot_validation_rules()
    ).union(explode_violations(readings, reading_validation_rules()))


def classify_readings(batches: Batches) -> DataFrame:
    """Classify each reading that has a lot. The class is null if a value or limit is invalid."""
    all_finite = all_of(is_finite(F.col(name)) for name in (*MEASURES, *LIMITS))
    return batches.readings.join(batches.lots, list(LOT_KEY)).select(
        *READING_KEY, F.when(all_finite, classify_reading()).alias("clasificacion")
    )


def normalize_for_store(batches: Batches) -> Batches:
    """Strip text fields and round numeric fields to match the store. Each unrounded value is kept
    in ``<name>_sent``; the rounded value is null if it does not fit the store's type.
    """

    def round_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
        originals = {f"{name}_sent": F.col(name) for name in names}
        return df.withColumns(
            originals | {name: to_stored(F.col(name)) for name in names}
        )

    return Batches(
        round_columns(strip_text_fields(batches.lots), LIMITS),
        round_columns(batches.readings, MEASURES),
    )


def store_rules(fields: Sequence[str]) -> dict[str, Rules]:
    """Return the store's type and row constraints for each field of ``normalize_for_store`` rows."""
    max_lengths = {"lote_id": LOT_CODE_LENGTH, "autoclave": AUTOCLAVE_CODE_LENGTH}

    def build_field_rules(name: str) -> Rules:
        value = F.col(name)
        if name == "fin":
            return {"wrong_order": value <= F.col("inicio")}
        if name in TEXTS:
            length_rule = (
                {"too_long": F.length(value) > max_lengths[name]}
                if name in max_lengths
                else {}
            )
            return {"required": value.isNull() | (value == ""), **length_rule}
        if name not in (*LIMITS, *MEASURES):
            return {"required": value.isNull()}
        rules = {"required": F.isnull(f"{name}_sent"), "out_of_range": value.isNull()}
        if name in ("presion", "presion_minima"):
            rules["negative"] = value < 0
        if name.endswith("_maxima"):
            rules["wrong_order"] = value < F.col(name.replace("_maxima", "_minima"))
        return rules

    return {name: build_field_rules(name) for name in fields}


def first_store_violation(fields: Sequence[str]) -> Column:
    """Return the first of ``store_rules`` that a row violates, formatted as ``rule (field)``."""
    return first_failed_rule(_flatten_rules(store_rules(fields)))


def find_store_violations(batches: Batches) -> DataFrame:
    """Return one row per staged value that the store would reject, checking rows independently."""
    normalized = normalize_for_store(batches)
    lot_violations = _explode_field_violations(
        _with_sentinel_reading_pos(normalized.lots), store_rules(LOT_FIELDS)
    )
    reading_violations = _explode_field_violations(
        normalized.readings, store_rules(READING_FIELDS)
    )
    columns = [*READING_KEY, "field", "rule"]
    return lot_violations.select(columns).union(reading_violations.select(columns))


def _value_rules(fields: Sequence[str]) -> dict[str, Rules]:
    rules = {name: {"null_value": F.isnull(name)} for name in fields}
    for name in fields:
        if name in TEXTS:
            rules[name]["blank"] = F.col(name) == ""
        elif name in (*LIMITS, *MEASURES):
            rules[name]["not_finite"] = ~is_finite(F.col(name))
    return rules


def _flatten_rules(rules: dict[str, Rules]) -> Rules:
    return {
        f"{rule} ({name})": condition
        for name in rules
        for rule, condition in rules[name].items()
    }


def _explode_field_violations(df: DataFrame, rules: dict[str, Rules]) -> DataFrame:
    """Return one row per invalid ``field`` with its first failed ``rule``.

    Valid rows are filtered out first, so they are never exploded.
    """
    failed_rules = [first_failed_rule(field_rules) for field_rules in rules.values()]
    failed_rule_by_field = F.map_from_arrays(F.lit(list(rules)), F.array(*failed_rules))
    return (
        df.filter(F.coalesce(*failed_rules).isNotNull())
        .select("*", F.explode(failed_rule_by_field).alias("field", "rule"))
        .filter("rule IS NOT NULL")
    )


def _with_sentinel_reading_pos(lots: DataFrame) -> DataFrame:
    return lots.withColumn("reading_pos", F.lit(-1).cast("bigint"))
