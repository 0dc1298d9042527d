"""Batch processing of requests to close open cycles, equivalent to applying them sequentially."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_span_outside_cycle
from heatledger.functions.rules import first_failed_rule
from heatledger.operators.cycles import cycle_totals
from heatledger.operators.skew import join_totals
from heatledger.session import checkpoint, stash

CLOSED = "closed"


def evaluate_close_requests(
    requests: DataFrame, cycles: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return each request with its ``outcome``, and its cycle's ``final_fin``, counts and verdict.

    A rejected request has no effect, so each request can be validated independently. The valid
    request with the lowest id closes the cycle, and all later ones are marked ``already_closed``.
    """
    requested = stash(
        cycles.join(requests.select("ciclo_id").distinct(), "ciclo_id", "left_semi")
    )
    totals = cycle_totals(readings, requested.filter("fin IS NULL")).select(
        "ciclo_id", "readings", "alerts", "estado", "first_reading", "last_reading"
    )
    intervals = requested.selectExpr("ciclo_id", "inicio", "fin AS stored_fin")
    cycle_state = intervals.join(totals, "ciclo_id", "left")
    rules = {
        "unknown_cycle": F.isnull("inicio"),
        "already_closed": F.isnotnull("stored_fin"),
        "invalid_end": F.expr("fin IS NULL OR fin <= inicio"),
        "readings_outside": is_span_outside_cycle(
            F.col("first_reading"), F.col("last_reading")
        ),
    }
    validated = checkpoint(
        join_totals(requests, cycle_state, "ciclo_id", "left").withColumn(
            "outcome", first_failed_rule(rules, CLOSED)
        )
    )
    first_valid_requests = (
        validated.filter(F.col("outcome") == CLOSED)
        .groupBy("ciclo_id")
        .agg(
            F.min("request_id").alias("winner"),
            F.min_by("fin", "request_id").alias("new_fin"),
        )
    )
    return join_totals(validated, first_valid_requests, "ciclo_id", "left").selectExpr(
        "request_id",
        "ciclo_id",
        "IF(request_id > winner, 'already_closed', outcome) AS outcome",
        "inicio",
        "coalesce(stored_fin, new_fin) AS final_fin",
        "fin",
        "zeroifnull(readings) AS total_lecturas",
        "zeroifnull(alerts) AS lecturas_con_alerta",
        "estado",
    )


def apply_closings(cycles: DataFrame, closings: DataFrame) -> DataFrame:
    """Return all cycles, setting ``fin`` on the open ones that have a row in ``closings``."""
    end_times = closings.selectExpr("ciclo_id", "fin AS new_fin")
    updated = cycles.join(end_times, "ciclo_id", "left").withColumn(
        "fin", F.coalesce("fin", "new_fin")
    )
    return updated.select(cycles.columns)
