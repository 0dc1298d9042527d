"""Release checks for approved lots. Verdicts only count alerts, so incomplete data can pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import APPROVED, is_within_cycle, verdict
from heatledger.functions.rules import all_failed_rules
from heatledger.operators import series
from heatledger.operators.cycles import closed, join_cycles
from heatledger.operators.skew import join_parents
from heatledger.schemas import StoreTables

# Customary minimum lethality (F0) for low-acid canned food, in minutes at 121.1 degrees Celsius.
MINIMUM_F0 = 3.0


def release_holds(
    store: StoreTables, minimum_f0: float = MINIMUM_F0, slice_us: int = series.SLICE_US
) -> DataFrame:
    """Return one row per closed, approved lot and failed release check, named in ``reason``."""

    def compute_step_metrics(
        previous: series.Values, current: series.Values
    ) -> series.Values:
        return series.heat_dose(previous, current) | {
            "alerts": current["alert"].cast("int")
        }

    values = {
        "rate": F.when(is_within_cycle(), series.lethal_rate()),
        "alert": F.col("tiene_alerta"),
    }
    readings = join_cycles(store.readings, closed(store.cycles))
    hold_rules = {
        "low_heat_dose": F.col("f0_minutes") < minimum_f0,
        "logger_gap": F.col("long_gaps") > 0,
        "stuck_probe": F.col("longest_flat_run") >= series.STUCK_READINGS,
    }
    cycle_stats = series.compute_cycle_stats(
        readings, values, compute_step_metrics, slice_us=slice_us
    )
    approved = cycle_stats.filter(verdict(F.col("alerts")) == APPROVED)
    cycles = join_parents(approved, store.cycles, "ciclo_id")
    return (
        join_parents(cycles, store.named_lots, "lote_id")
        .withColumn("reason", F.explode(all_failed_rules(hold_rules)))
        .select("ciclo_id", "lote", "reason", "readings", "f0_minutes")
    )
