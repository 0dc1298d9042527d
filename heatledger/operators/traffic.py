"""Sensor feed aggregations. Results from separate deliveries can be merged incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.instants import HOUR_US, micros_between, utc_day
from heatledger.functions.limits import is_alert
from heatledger.functions.numbers import stored_sum
from heatledger.operators.cycles import mean_temperature
from heatledger.operators.feed import filter_accepted_messages, is_incomplete
from heatledger.operators.skew import Aggregate
from heatledger.schemas import MEASURES

LATE_AFTER_US = HOUR_US


def enrich_accepted_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return deduplicated accepted messages with their autoclave id and an ``alert`` flag."""
    columns = [
        "message_id",
        "autoclave_id",
        "fecha_hora",
        *MEASURES,
        is_alert().alias("alert"),
    ]
    return filter_accepted_messages(messages.drop("sent_at").distinct(), cycles).select(
        columns
    )


def aggregate_sliding_windows(messages: DataFrame) -> DataFrame:
    """Aggregate enriched messages per autoclave over one-hour windows sliding every 30 minutes."""
    return (
        messages.withColumn("window", F.window("fecha_hora", "1 hour", "30 minutes"))
        .groupBy("autoclave_id", F.col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("alert").alias("alerts"),
            F.min("temperatura").alias("min_temperature"),
            F.max("temperatura").alias("max_temperature"),
            F.max("presion").alias("max_pressure"),
            stored_sum("temperatura").alias("temperatura_sum"),
        )
    )


def merge_window_totals(new_totals: DataFrame, existing_totals: DataFrame) -> DataFrame:
    """Merge ``aggregate_sliding_windows`` output into existing totals and recompute the means."""
    return (
        new_totals.union(existing_totals.select(new_totals.columns))
        .groupBy("autoclave_id", "window_start")
        .agg(
            *_aggregate_columns(F.sum, "readings", "alerts"),
            *_aggregate_columns(F.min, "min_temperature"),
            *_aggregate_columns(F.max, "max_temperature", "max_pressure"),
            F.sum("temperatura_sum").cast("decimal(20,3)").alias("temperatura_sum"),
        )
        .withColumn("mean_temperature", mean_temperature())
    )


def compute_message_delays(messages: DataFrame) -> DataFrame:
    """Return one row per message with its send ``day``, ``delay`` and number of ``copies``."""
    return messages.groupBy(
        "message_id",
        utc_day("sent_at").alias("day"),
        is_incomplete().alias("has_null"),
        micros_between("fecha_hora", "sent_at").alias("delay"),
    ).agg(F.count("*").alias("copies"))


def aggregate_daily_delays(delays: DataFrame, seen_ids: DataFrame) -> DataFrame:
    """Aggregate message delays per day. All copies of an id in ``seen_ids`` are redeliveries."""
    is_new, delay = F.isnull("known"), F.col("delay")
    return (
        delays.join(
            seen_ids.selectExpr("message_id", "true AS known"), "message_id", "left"
        )
        .groupBy("day")
        .agg(
            F.count_if(is_new).alias("messages"),
            (F.sum("copies") - F.count_if(is_new)).alias("redeliveries"),
            F.count_if(is_new & F.col("has_null")).alias("incomplete"),
            F.count_if(is_new & (delay < 0)).alias("ahead"),
            F.count_if(is_new & (delay > LATE_AFTER_US)).alias("late"),
            F.max(delay).alias("max_delay_us"),
        )
    )


def merge_daily_counts(new_counts: DataFrame, existing_counts: DataFrame) -> DataFrame:
    """Merge ``aggregate_daily_delays`` output into the existing daily counts."""
    sums = _aggregate_columns(
        F.sum, "messages", "redeliveries", "incomplete", "ahead", "late"
    )
    return (
        new_counts.unionByName(existing_counts)
        .groupBy("day")
        .agg(*sums, *_aggregate_columns(F.max, "max_delay_us"))
    )


def _aggregate_columns(agg_func: Aggregate, *columns: str) -> list[Column]:
    return [agg_func(name).alias(name) for name in columns]
