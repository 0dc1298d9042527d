"""Business rules for lot validation, reading alerts and lot verdicts.

Each function reads the fields it needs from ``lot`` and ``reading``. Both default to the columns
of the current row; pass struct columns to apply the same rule inside an array.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatledger.functions.rules import Rules

# Labels for reading classes and lot verdicts.
NORMAL = "NORMAL"
TEMPERATURE_ALERT = "ALERTA_TEMPERATURA"
PRESSURE_ALERT = "ALERTA_PRESION"
MULTIPLE_ALERT = "ALERTA_MULTIPLE"
APPROVED = "APROBADO"
OBSERVED = "OBSERVADO"
REJECTED = "RECHAZADO"

REJECTION_ALERT_THRESHOLD = 3
VERDICT_COUNTS = {
    "lotes_aprobados": APPROVED,
    "lotes_observados": OBSERVED,
    "lotes_rechazados": REJECTED,
}


class _CurrentRow:
    def __getitem__(self, name: str) -> Column:
        return F.col(name)


ROW = _CurrentRow()
Fields = Column | dict[str, Column] | _CurrentRow


def lot_validation_rules(lot: Fields = ROW) -> Rules:
    """Return the lot header validation rules. Equal limits and negative temperatures are valid."""
    return {
        "cycle_interval": lot["fin"] <= lot["inicio"],
        "temperature_limits": lot["temperatura_minima"] > lot["temperatura_maxima"],
        "pressure_limits": lot["presion_minima"] > lot["presion_maxima"],
        "negative_limit": F.least(lot["presion_minima"], lot["presion_maxima"]) < 0,
    }


def reading_validation_rules(reading: Fields = ROW, lot: Fields = ROW) -> Rules:
    """Return the reading validation rules. A violation is an error rather than an alert."""
    return {
        "negative_pressure": reading["presion"] < 0,
        "outside_cycle": is_span_outside_cycle(
            reading["fecha_hora"], reading["fecha_hora"], lot
        ),
    }


def is_span_outside_cycle(start: Column, end: Column, lot: Fields = ROW) -> Column:
    """Check whether a span extends past the cycle's inclusive interval, ignoring null bounds."""
    return ((start < lot["inicio"]) | (end > lot["fin"])).eqNullSafe(True)


def is_within_cycle() -> Column:
    """Check whether the reading is in its cycle's interval. Open cycles have no upper bound."""
    return ~is_span_outside_cycle(F.col("fecha_hora"), F.col("fecha_hora"))


def out_of_range(measure: str, reading: Fields = ROW, lot: Fields = ROW) -> Column:
    """Check whether ``measure`` (``temperatura`` or ``presion``) violates its inclusive limits."""
    return ~reading[measure].between(lot[f"{measure}_minima"], lot[f"{measure}_maxima"])


def is_alert(reading: Fields = ROW, lot: Fields = ROW) -> Column:
    """Check whether temperature or pressure is out of range."""
    return out_of_range("temperatura", reading, lot) | out_of_range(
        "presion", reading, lot
    )


def classify_reading(reading: Fields = ROW, lot: Fields = ROW) -> Column:
    """Assign the reading a single label based on which measures are out of range."""
    labels = F.lit([NORMAL, TEMPERATURE_ALERT, PRESSURE_ALERT, MULTIPLE_ALERT])
    temperature_flag = out_of_range("temperatura", reading, lot).cast("int")
    pressure_flag = out_of_range("presion", reading, lot).cast("int")
    return F.get(labels, temperature_flag + 2 * pressure_flag)


def temperature_deviation() -> Column:
    """Return how far a stored temperature is outside its limits, or zero if within them."""
    above = "temperatura - temperatura_maxima"
    below = "temperatura_minima - temperatura"
    return F.expr(f"greatest({above}, {below}, 0.000)").cast("decimal(8,3)")


def midpoint(measure: str) -> Column:
    """Return the exact midpoint of a measure's stored limits."""
    return F.expr(f"({measure}_minima + {measure}_maxima) * 0.5")


def verdict(alerts: Column) -> Column:
    """Return the verdict for an alert count, or null if the count is null."""
    return (
        F.when(alerts >= REJECTION_ALERT_THRESHOLD, REJECTED)
        .when(alerts > 0, OBSERVED)
        .when(alerts == 0, APPROVED)
    )


def verdict_counts() -> list[Column]:
    """Return aggregate expressions that count lots in total and by ``estado``."""
    return [
        F.count("*").alias("total_lotes"),
        *(
            F.count_if(F.col("estado") == label).alias(name)
            for name, label in VERDICT_COUNTS.items()
        ),
    ]
