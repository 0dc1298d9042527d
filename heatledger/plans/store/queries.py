"""Queries that audit the store, or maintain a working copy of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.instants import format_month, month_start
from heatledger.jobs import maintenance
from heatledger.operators import fleet, integrity
from heatledger.session import frees_scratch
from heatledger.sources.database import Database
from heatledger.sources.dataset import Dataset
from heatledger.sources.store import PLANT_ZONE, Store


def audit_store_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned cycles and readings, and readings outside their cycle's interval."""
    return integrity.find_broken_links(Dataset(spark, data_dir).store)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and business keys, since file storage cannot enforce uniqueness."""
    return integrity.check_unique_keys(Dataset(spark, data_dir).store)


def restricted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested deletes and id updates are blocked by foreign key references."""
    dataset = Dataset(spark, data_dir)
    return integrity.check_change_requests(
        dataset.table("change_requests"), dataset.store
    )


@frees_scratch
def close_cycles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close each requested open cycle once, unless a reading would fall outside its interval."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.store)
    outcomes = maintenance.close_cycles(store, dataset.table("close_requests"))
    return outcomes.select("request_id", "ciclo_id", "outcome", "inicio", "final_fin")


@frees_scratch
def purge_lots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested lots, cascading to their cycles and readings."""
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir, dataset.store)
    return maintenance.purge_lots(store, dataset.table("change_requests")).drop(
        "lote_id"
    )


@frees_scratch
def restore_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the store to satisfy all constraints, and count retained and quarantined rows."""
    return maintenance.restore_store(
        Dataset(spark, data_dir).store, Store(spark, output_dir)
    )


def partition_readings_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition readings by month in the plant's time zone and summarize each written partition."""
    store = Store(spark, output_dir)
    store.fill({"lectura": Dataset(spark, data_dir).readings})
    count, *sums = fleet.reading_sums()
    return (
        _read_readings_with_month(store)
        .groupBy("mes")
        .agg(
            count,
            F.count_distinct("ciclo_id").alias("cycles"),
            F.min("fecha_hora").alias("first_reading"),
            F.max("fecha_hora").alias("last_reading"),
            *sums,
        )
        .withColumn("mes", format_month("mes"))
    )


def archive_old_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_month: str = "2026-02",
) -> DataFrame:
    """Archive the months before the cutoff and return totals per month, cycle and storage tier."""
    live = Store(
        spark, output_dir and f"{output_dir}/live", Dataset(spark, data_dir).store
    )
    archive = Store(spark, output_dir and f"{output_dir}/archive")
    maintenance.archive_months(live, archive, cutoff_month)
    return (
        _read_readings_with_month(live)
        .withColumn("tier", F.lit("live"))
        .union(_read_readings_with_month(archive).withColumn("tier", F.lit("archive")))
        .groupBy("mes", "ciclo_id", "tier")
        .agg(*fleet.reading_sums())
        .withColumn("mes", format_month("mes"))
    )


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store to the configured database and return control totals of the copy."""
    database = Database.configured(spark)
    database.export_tables(Dataset(spark, data_dir).store)
    return fleet.control_totals(database.import_tables(spark))


def _read_readings_with_month(store: Store) -> DataFrame:
    return store.read("lectura").withColumn(
        "mes", month_start("fecha_hora", PLANT_ZONE)
    )
