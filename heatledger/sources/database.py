"""Bulk export and import of the store tables over JDBC."""

import os
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heatledger.schemas import SCHEMAS, STORE_TABLES, StoreTables
from heatledger.session import run_concurrently, is_local, scratch_folder
from heatledger.sources.store import ID_COLUMNS

URL_SETTING = "spark.heatledger.jdbc.url"
URL_VARIABLE = "HEATLEDGER_JDBC_URL"
CREDENTIAL_VARIABLES = {
    "user": "HEATLEDGER_JDBC_USER",
    "password": "HEATLEDGER_JDBC_PASSWORD",
}
JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and credentials are excluded from ``repr``.

    ``connections`` limits the concurrent tasks per table. Table names are prefixed with
    ``prefix`` so that an export can't accidentally overwrite another application's tables.
    """

    url: str = field(repr=False)
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    prefix: str = "heatledger_"

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the Spark session or the environment.

        A local session falls back to a new embedded Derby database. It runs inside the Spark
        process and opens no port, so remote executors could not reach it.
        """
        url = spark.conf.get(URL_SETTING, None) or os.environ.get(URL_VARIABLE)
        if url:
            env_vars = CREDENTIAL_VARIABLES.items()
            return cls(
                url,
                {key: os.environ[name] for key, name in env_vars if name in os.environ},
            )
        location = urlsplit(scratch_folder(spark, "database"))
        if not is_local(spark) or location.scheme != "file":
            raise RuntimeError(
                f"Set {URL_SETTING} or {URL_VARIABLE} to the database's address."
            )
        java_system = spark.sparkContext._jvm.System
        java_system.setProperty("derby.stream.error.file", f"{location.path}.log")
        return cls(f"jdbc:derby:{location.path};create=true", connections=2)

    def export_tables(self, tables: StoreTables) -> None:
        """Overwrite the four tables, creating them if needed. Orphan rows are exported too."""
        targets = {self.prefix + name: df for name, df in tables.by_name().items()}
        for name, df in targets.items():
            self._write(name, df.limit(0), "overwrite")
        load_tasks = (partial(self._fill, name, df) for name, df in targets.items())
        run_concurrently(tables.readings.sparkSession, *load_tasks)

    def import_tables(self, spark: SparkSession) -> StoreTables:
        """Read the four tables, parallelizing each read by id range."""
        return StoreTables(
            *(self._read(spark, *table) for table in zip(STORE_TABLES, ID_COLUMNS))
        )

    def _fill(self, name: str, df: DataFrame) -> None:
        """Load a table and check its row count: a task lost after its commit inserts duplicates."""
        expected_count = df.count()
        for attempt in range(MAX_LOAD_ATTEMPTS):
            self._write(name, df, "overwrite" if attempt else "append")
            count_df = self._load(
                df.sparkSession, query=f"SELECT COUNT(*) AS n FROM {name}"
            )
            if count_df.first()[0] == expected_count:
                return
        raise RuntimeError(
            f"the table {name} does not hold the {expected_count} exported rows"
        )

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").mode(mode).options(
            url=self.url,
            dbtable=name,
            truncate=True,
            batchsize=JDBC_BATCH_SIZE,
            numPartitions=self.connections,
            **self.credentials,
        ).save()

    def _read(self, spark: SparkSession, name: str, id_column: str) -> DataFrame:
        table = self.prefix + name
        bounds_sql = f'SELECT MIN("{id_column}") AS lowest, MAX("{id_column}") AS highest FROM {table}'
        min_id, max_id = self._load(spark, query=bounds_sql).first()
        df = self._load(
            spark,
            dbtable=table,
            fetchsize=JDBC_BATCH_SIZE,
            partitionColumn=id_column,
            lowerBound=min_id or 0,
            upperBound=(max_id or 0) + self.connections,
            numPartitions=self.connections,
        )
        return df.to(StructType.fromDDL(SCHEMAS[name]))

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return spark.read.format("jdbc").load(
            url=self.url, **self.credentials, **options
        )
