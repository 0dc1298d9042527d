"""Streaming queries that monitor the sensor feed.

Messages may arrive weeks late and none may be dropped, so no watermark could ever evict data from
Spark's state store. Stateful operators also disable adaptive query execution, which leaves skew
from a hot cycle or a burst of duplicates in one task. The monitors therefore keep their state in
tables partitioned by day or id. Each micro-batch is reduced first, reads only the affected
partitions, and commits state and output atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heatledger.functions.instants import micros_between, utc_day
from heatledger.operators import feed, incidents, traffic
from heatledger.session import stash
from heatledger.sources.table_set import (
    CommitMetadata,
    Table,
    TableSet,
    by_day,
    by_id_range,
)
from heatledger.streaming.runner import commit_each_batch

_INCIDENT_KEY = ("autoclave_id", "first_alert")
_MESSAGE_LAYOUT = Table(key=("message_id",), partitioning=by_id_range("message_id"))
LAYOUTS = {
    "alerts": _MESSAGE_LAYOUT,
    "bundled_alerts": _MESSAGE_LAYOUT,
    "windowed_messages": _MESSAGE_LAYOUT,
    "timed_messages": _MESSAGE_LAYOUT,
    "windows": Table(
        key=("autoclave_id", "window_start"), partitioning=by_day("window_start")
    ),
    "feed_days": Table(key=("day",)),
    "incidents": Table(key=_INCIDENT_KEY, partitioning=by_day("last_alert")),
    "incident_cycles": Table(
        incidents.PIECE_SCHEMA, (*_INCIDENT_KEY, "ciclo_id"), by_day("last_alert")
    ),
    "closing_events": Table(
        key=("ciclo_id", "slot", "kind", "id"), partitioning=by_day("slot")
    ),
    "warnings": Table(key=("request_id",), partitioning=by_day("slot")),
}


def open_monitor_tables(spark: SparkSession, root: str | None) -> TableSet:
    """Open the monitors' state and output tables. Concurrent monitors need separate roots."""
    return TableSet(spark, root, LAYOUTS)


def raise_alerts(
    messages: DataFrame, tables: TableSet, cycles: DataFrame
) -> DataStreamWriter:
    """Append one classified row per out-of-range message to ``alerts``."""

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        alerts = _filter_new_rows(
            tables, "alerts", feed.get_alert_messages(batch, cycles)
        )
        tables.commit(append={"alerts": alerts}, notes=metadata)

    return commit_each_batch(messages, tables, "alerts", process_batch)


def track_machine_windows(
    messages: DataFrame, tables: TableSet, cycles: DataFrame
) -> DataStreamWriter:
    """Maintain ``windows``: per-machine aggregates over one-hour windows sliding by 30 minutes."""

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        new_messages = _filter_new_rows(
            tables, "windowed_messages", traffic.enrich_accepted_messages(batch, cycles)
        )
        deltas = stash(traffic.aggregate_sliding_windows(new_messages))
        windows = stash(
            traffic.merge_window_totals(deltas, tables.matching("windows", deltas))
        )
        processed_ids = {"windowed_messages": new_messages.select("message_id")}
        tables.commit(append=processed_ids, upsert={"windows": windows}, notes=metadata)

    return commit_each_batch(messages, tables, "windows", process_batch)


def track_feed_delays(messages: DataFrame, tables: TableSet) -> DataStreamWriter:
    """Maintain ``feed_days``: duplicate, incomplete, early and late message counts by send date."""

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        delays = stash(traffic.compute_message_delays(batch))
        processed_ids = tables.matching("timed_messages", delays)
        deltas = traffic.aggregate_daily_delays(delays, processed_ids)
        totals = stash(
            traffic.merge_daily_counts(deltas, tables.matching("feed_days", deltas))
        )
        new_ids = delays.select("message_id").join(
            processed_ids, "message_id", "left_anti"
        )
        tables.commit(
            append={"timed_messages": new_ids},
            upsert={"feed_days": totals},
            notes=metadata,
        )

    return commit_each_batch(messages, tables, "feed_days", process_batch)


def sessionize_alerts(
    messages: DataFrame, tables: TableSet, cycles: DataFrame
) -> DataStreamWriter:
    """Maintain ``incidents``: per-machine alert sessions, split by gaps of over ten minutes.

    A late alert can merge two incidents. Incidents are partitioned by last alert, so the rebuilt
    days span from one gap before each new alert to one gap plus the longest duration after it.
    """

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        alerts = _filter_new_rows(
            tables, "bundled_alerts", feed.get_alert_messages(batch, cycles)
        )
        max_duration_us = tables.notes.get("longest_incident_us", 0)
        first_day, last_day = (
            utc_day(F.timestamp_micros(F.unix_micros("fecha_hora") + offset_us))
            for offset_us in (
                -incidents.INCIDENT_GAP_US,
                incidents.INCIDENT_GAP_US + max_duration_us,
            )
        )
        affected_days = alerts.select(
            F.explode(F.sequence(first_day, last_day))
        ).distinct()
        partitions = [str(day) for (day,) in affected_days.collect()]
        incident_cycles = stash(
            incidents.merge_alerts_into_incidents(
                tables.read("incident_cycles", partitions), alerts
            )
        )
        batch_max_us = (
            incident_cycles.agg(
                F.max(micros_between("first_alert", "last_alert"))
            ).first()[0]
            or 0
        )
        rebuilt = {
            "incident_cycles": incident_cycles,
            "incidents": incidents.aggregate_incidents(incident_cycles),
        }
        tables.commit(
            detach=dict.fromkeys(rebuilt, partitions),
            append=rebuilt | {"bundled_alerts": alerts},
            notes={
                **metadata,
                "longest_incident_us": max(max_duration_us, batch_max_us),
            },
        )

    return commit_each_batch(messages, tables, "incidents", process_batch)


def warn_after_close(
    requests: DataFrame, messages: DataFrame, tables: TableSet
) -> DataStreamWriter:
    """Maintain ``warnings``: close requests whose cycle sent readings in the hour after its end.

    Either stream may arrive first, so both are stored and requests near new events are rechecked.
    """

    def process_batch(batch: DataFrame, metadata: CommitMetadata) -> None:
        new_events = _filter_new_rows(tables, "closing_events", batch.distinct())
        events = new_events
        if tables.has("closing_events"):
            partitions = tables.partitions_of(
                "closing_events", incidents.explode_slot_shifts(new_events, -1, 1)
            )
            events = new_events.unionByName(tables.read("closing_events", partitions))
        affected_requests = stash(incidents.find_affected_requests(events, new_events))
        warnings = stash(incidents.find_readings_after_close(affected_requests, events))
        tables.commit(
            append={"closing_events": new_events},
            upsert={"warnings": warnings},
            notes=metadata,
        )

    return commit_each_batch(
        incidents.closing_events(requests, messages), tables, "warnings", process_batch
    )


def _filter_new_rows(tables: TableSet, name: str, deduplicated: DataFrame) -> DataFrame:
    """Materialize and return the rows whose key is not yet in the table."""
    df = stash(deduplicated)
    if not tables.has(name):
        return df
    new_rows = df.join(tables.matching(name, df), list(LAYOUTS[name].key), "left_anti")
    return stash(new_rows.select(df.columns))
