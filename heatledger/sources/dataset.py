"""Input tables, read from a store or from a folder of ``<table>.parquet`` files or subfolders."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatledger.schemas import SCHEMAS, STORE_TABLES, Batches, StoreTables
from heatledger.session import configure
from heatledger.sources.store import Store


class Dataset:
    """Reads input tables with their declared schemas, without schema inference."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        self._published = Store(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read a table by name. A missing table raises only when a query evaluates its rows."""
        if self._published.has(name):
            return self._published.read(name).to(StructType.fromDDL(SCHEMAS[name]))
        if self._published.folder.exists(f"{name}.parquet"):
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        error = F.raise_error(F.lit(f"there is no table {name} in {self.folder}"))
        return self.spark.range(1).select(
            F.inline(error.cast(f"array<struct<{SCHEMAS[name]}>>"))
        )

    @property
    def files(self) -> DataFrame:
        """The archive of JSON files."""
        return repartition_files(self.table("batch_files"))

    @property
    def staged(self) -> Batches:
        """The batches staged in tabular form."""
        return Batches(self.table("batch_lots"), self.table("batch_readings"))

    @property
    def store(self) -> StoreTables:
        """The four exported store tables."""
        return StoreTables(*(self.table(name) for name in STORE_TABLES))

    def store_between(self, start: datetime, end: datetime) -> StoreTables:
        """Return the tables for a time-range query, pruning months if the source is a store."""
        if not self._published.has("lectura"):
            return self.store
        return replace(
            self.store, readings=self._published.readings_between(start, end)
        )

    @property
    def cycles(self) -> DataFrame:
        """The stored cycles."""
        return self.table("ciclo_esterilizacion")

    @property
    def readings(self) -> DataFrame:
        """The stored readings."""
        return self.table("lectura")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition if the scan has fewer splits than cores, since parsing dominates the cost."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files.repartition(cores, "batch_id")
        if files.rdd.getNumPartitions() < cores
        else files
    )
