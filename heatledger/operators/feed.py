"""Validation and deduplication of feed messages, each carrying one reading for a stored cycle.

For each cycle and timestamp, the message with the highest id takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.limits import is_alert, classify_reading
from heatledger.functions.rules import any_of, first_failed_rule
from heatledger.operators.sparse import sparse_join
from heatledger.schemas import MEASURES, STORED_READING_KEY
from heatledger.session import stash


def is_incomplete() -> Column:
    """Return whether a message has a null cycle id, timestamp or measurement."""
    return any_of(map(F.isnull, (*STORED_READING_KEY, *MEASURES)))


def filter_accepted_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the valid messages joined to their cycles, including redelivered duplicates."""
    return messages.join(cycles, "ciclo_id").filter(_rejection_reason().isNull())


def refused_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the distinct messages that fail validation, with the rejection ``reason``."""
    validated = (
        messages.distinct()
        .join(cycles, "ciclo_id", "left")
        .withColumn("reason", _rejection_reason())
    )
    return validated.filter("reason IS NOT NULL").select(*messages.columns, "reason")


def get_alert_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the distinct accepted out-of-range messages, with their machine and classification."""
    alerts = filter_accepted_messages(
        messages.drop("sent_at").distinct(), cycles
    ).filter(is_alert())
    columns = ["message_id", "ciclo_id", "autoclave_id", "fecha_hora", *MEASURES]
    return alerts.select(*columns, classify_reading().alias("clasificacion"))


def get_latest_accepted_messages(messages: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the accepted message with the highest id per cycle and timestamp, joined to its cycle.

    Well-formed messages for the same reading are all accepted or all rejected, so they are
    deduplicated before the join with cycles.
    """
    well_formed = messages.filter(~is_incomplete() & (F.col("presion") >= 0))
    return filter_accepted_messages(get_latest_values(well_formed), cycles)


def get_latest_values(versions: DataFrame) -> DataFrame:
    """Return the highest message id and its values per cycle and timestamp; nulls rank lowest."""
    sort_key = F.coalesce("message_id", F.lit(-(2**63)))
    return versions.groupBy(*STORED_READING_KEY).agg(
        *(F.max_by(name, sort_key).alias(name) for name in MEASURES),
        F.max("message_id").alias("message_id"),
    )


def compute_reading_changes(
    latest_messages: DataFrame, current_readings: DataFrame
) -> DataFrame:
    """Return the messages to upsert, each with the row it replaces in ``previous``.

    ``latest_messages`` comes from ``get_latest_accepted_messages``. ``current_readings`` holds
    readings with the ``message_id`` that last wrote them, if any. Messages already applied or
    superseded are skipped, so the upsert is idempotent and independent of delivery order.
    """
    previous = stash(current_readings).select(
        *STORED_READING_KEY, F.struct("*").alias("previous")
    )
    return sparse_join(
        latest_messages, previous, list(STORED_READING_KEY), "left"
    ).filter("previous.message_id IS NULL OR message_id > previous.message_id")


def _rejection_reason() -> Column:
    rules = {
        "incomplete": is_incomplete(),
        "unknown_cycle": F.isnull("inicio"),
        "before_start": F.expr("fecha_hora < inicio"),
        "after_end": F.expr("fecha_hora > fin"),
        "negative_pressure": F.expr("presion < 0"),
    }
    return first_failed_rule(rules)
