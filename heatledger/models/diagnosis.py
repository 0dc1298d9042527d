"""Root cause analysis of rejected lots, scoring each cause by the share of alerts it explains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.instants import micros_between, month_start
from heatledger.functions.limits import REJECTED, midpoint, out_of_range
from heatledger.functions.rules import Rules, all_of, any_of
from heatledger.models.risk import EARLY_WINDOW_US, STEAM_BAR_PER_DEGREE
from heatledger.operators.cycles import cycle_totals, mean_temperature, join_cycles
from heatledger.operators.skew import join_totals
from heatledger.schemas import LIMITS, MEASURES, StoreTables
from heatledger.session import checkpoint

# A band is considered tight below this fraction of the product's average band width.
TIGHT_BAND_RATIO = 0.85
# A machine is considered biased when its other cycles in the month average at least this many
# degrees from the band midpoint.
OFFSET_THRESHOLD = 0.5


def diagnose_rejections(store: StoreTables) -> DataFrame:
    """Return one row per rejected lot and cause that explains any of its alerts, ranked by score.

    Causes may overlap, so scores need not sum to one. They are heuristics, not confirmed causes.
    """
    rejected_cycles = _enrich_rejected_cycles(store)
    rules = _cause_rules()
    rules["unexplained"] = ~any_of(rules.values())
    # Control is unstable if at least a quarter of the temperature alerts fall on each side.
    unstable_alert_count = F.expr(
        "IF(4 * least(cold, hot) >= cold + hot, cold + hot, 0)"
    )
    alert_counts = (
        join_cycles(store.readings, rejected_cycles)
        .filter("tiene_alerta")
        .groupBy("ciclo_id", "lote", "autoclave")
        .agg(
            F.count("*").alias("alerts"),
            F.expr("count_if(temperatura < temperatura_minima) AS cold"),
            F.expr("count_if(temperatura > temperatura_maxima) AS hot"),
            *(F.count_if(condition).alias(cause) for cause, condition in rules.items()),
        )
        .withColumn("unstable_control", unstable_alert_count)
    )
    causes = (
        F.struct((-F.col(cause)).alias("shortfall"), F.lit(cause).alias("cause"))
        for cause in (*rules, "unstable_control")
    )
    return (
        alert_counts.select("*", F.posexplode(F.sort_array(F.array(*causes))))
        .selectExpr(
            "ciclo_id",
            "lote",
            "autoclave",
            "pos + 1 AS place",
            "col.cause",
            "-col.shortfall AS explained_alerts",
            "alerts",
            "explained_alerts / alerts AS score",
        )
        .filter("explained_alerts > 0")
    )


def _enrich_rejected_cycles(store: StoreTables) -> DataFrame:
    """Return rejected cycles with their product's average band widths and machine's offset."""
    cycles = checkpoint(
        cycle_totals(store.readings, store.cycles)
        .join(store.named_lots, "lote_id")
        .select(
            *(
                "ciclo_id",
                "lote",
                "producto",
                "autoclave_id",
                "inicio",
                "estado",
                *LIMITS,
            ),
            month_start("inicio").alias("mes"),
            (mean_temperature() - midpoint("temperatura")).alias("offset"),
        )
    )
    product_bands = cycles.groupBy("producto").agg(
        *(
            F.expr(f"double(avg({m}_maxima - {m}_minima)) AS usual_{m}_band")
            for m in MEASURES
        )
    )
    monthly_totals = cycles.groupBy("autoclave_id", "mes").agg(
        F.sum("offset").alias("offsets"), F.count("*").alias("cycles")
    )
    rejected_cycles = cycles.filter(F.col("estado") == REJECTED)
    with_bands = join_totals(rejected_cycles, product_bands, "producto", "inner")
    leave_one_out_mean = F.expr("zeroifnull(try_divide(offsets - offset, cycles - 1))")
    return (
        join_totals(with_bands, monthly_totals, ["autoclave_id", "mes"], "inner")
        .withColumn("machine_offset", leave_one_out_mean)
        .join(store.named_autoclaves, "autoclave_id", "left")
    )


def _cause_rules() -> Rules:
    """Map each cause to the condition under which it explains an out-of-range reading."""
    offset = {name: (F.col(name) - midpoint(name)).cast("double") for name in MEASURES}
    band = {name: F.expr(f"{name}_maxima - {name}_minima") for name in MEASURES}
    avg_band = {name: F.col(f"usual_{name}_band") for name in MEASURES}
    is_cold = F.expr("temperatura < temperatura_minima")
    is_hot = F.expr("temperatura > temperatura_maxima")
    is_early = micros_between("inicio", "fecha_hora") <= EARLY_WINDOW_US
    machine_offset = F.col("machine_offset")

    # In saturated steam, a real temperature change comes with a matching pressure change.
    pressure_ratio = F.try_divide(
        offset["presion"], STEAM_BAR_PER_DEGREE * offset["temperatura"]
    )
    pressure_matches = (pressure_ratio >= 0.25).eqNullSafe(True)
    is_gauge_failure = (F.col("presion") == 0) & out_of_range("presion")
    too_tight = (
        out_of_range(m) & (band[m] < TIGHT_BAND_RATIO * avg_band[m]) for m in MEASURES
    )
    in_wider_band = (
        2 * F.abs(offset[m]) <= F.greatest(avg_band[m], band[m]) for m in MEASURES
    )
    return {
        "limits_too_tight": any_of(too_tight) & all_of(in_wider_band),
        "machine_wear": (is_cold | is_hot)
        & (F.abs(machine_offset) >= OFFSET_THRESHOLD)
        & (2 * F.abs(offset["temperatura"] - machine_offset) <= band["temperatura"]),
        "faulty_probe": ((is_cold | is_hot) & ~pressure_matches) | is_gauge_failure,
        "steam_leak": F.expr("presion < presion_minima") & ~is_cold & ~is_gauge_failure,
        "pressure_surge": F.expr("presion > presion_maxima") & ~is_hot,
        "slow_heating": is_cold & pressure_matches & is_early,
        "heat_loss": is_cold & pressure_matches & ~is_early,
        "overheating": is_hot & pressure_matches,
    }
