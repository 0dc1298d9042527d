"""Queries that merge staged batches and feed deliveries into a working copy of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.instants import format_month, month_start
from heatledger.jobs.corrections import number_cycles, reload_lots
from heatledger.jobs.feed import LiveMetrics, merge_delivery
from heatledger.jobs.upserting import upsert_all
from heatledger.operators import feed, fleet, reprocessing, upserts
from heatledger.operators.cycles import enrich_cycles
from heatledger.operators.sparse import sparse_join
from heatledger.schemas import INTERVAL, MEASURES, READING_FIELDS
from heatledger.session import frees_scratch
from heatledger.sources.dataset import Dataset
from heatledger.sources.store import ID_COLUMNS, PLANT_ZONE, Store
from heatledger.sources.table_set import publish

FEED_DELIVERIES = 3


def reload_stored_lots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_month: str = "2026-02",
) -> DataFrame:
    """Reload corrected lots one by one into a store with an archive; return each new verdict."""
    dataset = Dataset(spark, data_dir)
    live = Store(spark, output_dir and f"{output_dir}/live", dataset.store)
    archive = Store(spark, output_dir and f"{output_dir}/archive")
    return reload_lots(live, archive, dataset.staged, cutoff_month)


def migrate_to_reprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number each lot's cycles so that a reprocessed lot retains every run and its verdict."""
    dataset = Dataset(spark, data_dir)
    migrated = number_cycles(dataset.store, dataset.staged, output_dir)
    return reprocessing.compute_run_verdicts(
        migrated.read("cycles"), migrated.read("readings")
    )


def upsert_autoclaves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new staged autoclave codes into the autoclave table."""
    dataset = Dataset(spark, data_dir)
    target = upserts.key_by_business_code(dataset.store).autoclaves
    return _write_and_read_merged(
        upserts.upsert_autoclaves(dataset.staged, target), output_dir
    )


def upsert_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staged lots by code, keeping the latest product for each."""
    dataset = Dataset(spark, data_dir)
    target = upserts.key_by_business_code(dataset.store).lots
    return _write_and_read_merged(
        upserts.upsert_lots(dataset.staged, target), output_dir
    )


def upsert_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each lot's cycle from the latest valid header that covers its stored readings."""
    dataset = Dataset(spark, data_dir)
    target = upserts.key_by_business_code(dataset.store).cycles
    return _write_and_read_merged(
        upserts.upsert_cycles(dataset.staged, target, dataset.store), output_dir
    )


def upsert_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert readings by lot code and timestamp, keeping the latest values. No rows are deleted."""
    dataset = Dataset(spark, data_dir)
    target = upserts.key_by_business_code(dataset.store).readings
    return _write_and_read_merged(
        upserts.upsert_readings(dataset.staged, target), output_dir
    )


def upsert_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all valid staged rows into the store and return its readings with their ids."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.store)
    upsert_all(store, dataset.staged)
    return store.tables.readings.join(enrich_cycles(store.tables), "ciclo_id").select(
        "lote",
        *READING_FIELDS,
        "producto",
        "autoclave",
        *INTERVAL,
        *reversed(ID_COLUMNS),
    )


def refused_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed messages that the store must reject, notably those outside their cycle."""
    dataset = Dataset(spark, data_dir)
    rejected = feed.refused_messages(dataset.table("reading_feed"), dataset.cycles)
    return rejected.select("message_id", "ciclo_id", "fecha_hora", "reason")


def _write_and_read_merged(
    result: upserts.UpsertResult, output_dir: str | None
) -> DataFrame:
    spark = result.merged.sparkSession
    tables = publish(
        spark, output_dir, merged=result.merged, set_aside=result.set_aside
    )
    return tables.read("merged")
