"""Sessionize sensor alerts into incidents and detect readings after a cycle's requested end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.functions.instants import (
    HOUR_US,
    MINUTE_US,
    micros_between,
    time_bucket,
)
from heatledger.operators.skew import (
    join_totals,
    sort_into_blocks,
    with_preceding_aggregates,
)

INCIDENT_GAP_US = 10 * MINUTE_US
GRACE_US = HOUR_US

# Incidents are stored as one partial aggregate per cycle, so cycles can be counted after a merge.
PIECE_SCHEMA = (
    "autoclave_id bigint, first_alert timestamp, last_alert timestamp, "
    "ciclo_id bigint, alerts bigint"
)


def merge_alerts_into_incidents(
    partials: DataFrame, alerts: DataFrame, gap_us: int = INCIDENT_GAP_US
) -> DataFrame:
    """Add alerts to each autoclave's incidents, merging those at most ``gap_us`` apart.

    Partial aggregates that start in the same ``gap_us``-wide time bucket always belong to the same
    incident, so each autoclave's window processes one row per bucket regardless of alert volume.
    """
    new_partials = alerts.selectExpr(
        "autoclave_id",
        "fecha_hora AS first_alert",
        "fecha_hora AS last_alert",
        "ciclo_id",
        "1 AS alerts",
    )
    bucketed = partials.unionByName(new_partials).withColumn(
        "slot", time_bucket("first_alert", gap_us)
    )
    autoclave_window = Window.partitionBy("autoclave_id").orderBy("slot")
    previous_end = F.max("last").over(
        autoclave_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    incident_window = Window.partitionBy("autoclave_id", "incident")
    bounds = (
        bucketed.groupBy("autoclave_id", "slot")
        .agg(F.min("first_alert").alias("first"), F.max("last_alert").alias("last"))
        .withColumn("opens", micros_between(previous_end, "first") > gap_us)
        .withColumn("incident", F.count_if("opens").over(autoclave_window))
        .select(
            "autoclave_id",
            "slot",
            F.min("first").over(incident_window).alias("first_alert"),
            F.max("last").over(incident_window).alias("last_alert"),
        )
    )
    alert_counts = bucketed.drop("first_alert", "last_alert")
    return (
        join_totals(alert_counts, bounds, ["autoclave_id", "slot"], "inner")
        .groupBy("autoclave_id", "first_alert", "last_alert", "ciclo_id")
        .agg(F.sum("alerts").alias("alerts"))
    )


def aggregate_incidents(partials: DataFrame) -> DataFrame:
    """Return one row per incident, with its alert and cycle counts."""
    return partials.groupBy("autoclave_id", "first_alert", "last_alert").agg(
        F.sum("alerts").alias("alerts"), F.count("*").alias("cycles")
    )


def closing_events(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union batch or streaming requests and messages, adding a time bucket column, ``slot``.

    Each bucket is one grace period wide.
    """
    request_events = requests.selectExpr("'request'", "request_id", "ciclo_id", "fin")
    message_events = messages.selectExpr(
        "'message'", "message_id", "ciclo_id", "fecha_hora"
    )
    events = (
        request_events.union(message_events)
        .toDF("kind", "id", "ciclo_id", "instant")
        .dropna()
    )
    return events.withColumn(
        "slot", F.timestamp_micros(time_bucket("instant", GRACE_US) * GRACE_US)
    )


def explode_slot_shifts(events: DataFrame, *shifts: int) -> DataFrame:
    """Replicate each event per ``shift``, offsetting its ``slot`` by that many buckets."""
    shifted_slot = F.timestamp_micros(F.unix_micros("slot") + F.col("shift") * GRACE_US)
    return events.withColumn("shift", F.explode(F.lit(list(shifts)))).withColumn(
        "slot", shifted_slot
    )


def find_affected_requests(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Return the requests in ``closing_events`` whose matches may be affected by new events."""
    affected_slots = (
        explode_slot_shifts(new_events, 0, -1).select("ciclo_id", "slot").distinct()
    )
    return join_totals(
        events.filter("kind = 'request'"),
        affected_slots,
        affected_slots.columns,
        "left_semi",
    )


def find_readings_after_close(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return requests followed by messages within the grace period. ``events`` must be distinct.

    A request matches messages after its offset in its own time bucket, and up to that offset in
    the next bucket. Running aggregates, backward over the first bucket and forward over the second,
    therefore avoid a range join of requests to messages. Skewed buckets are split into blocks.
    """
    request_slots = requests.select("ciclo_id", "slot").distinct()
    messages = explode_slot_shifts(events.filter("kind = 'message'"), 0, -1)
    combined = join_totals(
        messages, request_slots, request_slots.columns, "left_semi"
    ).unionByName(requests.withColumn("shift", F.explode(F.lit([0, -1]))))
    offset_us = F.pmod(F.unix_micros("instant"), F.lit(GRACE_US))
    is_backward = F.col("shift") == 0
    is_message = F.col("kind") == "message"
    partition_cols = ["ciclo_id", "slot", "shift"]
    sort_key = F.when(is_backward, -offset_us).otherwise(offset_us)
    tiebreaker = is_message == is_backward
    reading_time = F.when(is_message, F.col("instant"))
    running_totals = with_preceding_aggregates(
        sort_into_blocks(combined, *partition_cols, sort_key, tiebreaker, "id"),
        partition_cols,
        messages=(F.sum, is_message.cast("int")),
        first_reading=(F.min, reading_time),
        last_reading=(F.max, reading_time),
    )
    return (
        running_totals.filter("kind = 'request' AND messages > 0")
        .groupBy(F.col("id").alias("request_id"), "ciclo_id", "slot")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_reading").alias("first_reading"),
            F.max("last_reading").alias("last_reading"),
        )
    )
