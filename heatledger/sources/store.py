"""The writable store: machines, lots, cycles and readings, plus ingestion audit tables."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.functions.instants import month_start
from heatledger.operators.cycles import reading_spans
from heatledger.operators.sparse import sparse_join
from heatledger.schemas import SCHEMAS, STORE_TABLES, STORED_READING_KEY, StoreTables
from heatledger.session import run_concurrently, stash
from heatledger.sources.table_set import (
    Frames,
    CommitMetadata,
    Table,
    TableSet,
    by_id_range,
    by_month,
)

# Readings are partitioned by calendar month in the plant's time zone.
PLANT_ZONE = "-05:00"
SPANS_TABLE = "reading_spans"

LAYOUTS = {
    "autoclave": Table(SCHEMAS["autoclave"], ("autoclave_id",)),
    "lote": Table(SCHEMAS["lote"], ("lote_id",), by_id_range("lote_id")),
    "ciclo_esterilizacion": Table(
        SCHEMAS["ciclo_esterilizacion"], ("ciclo_id",), by_id_range("ciclo_id")
    ),
    # batch_id or message_id identifies the batch or feed message that last updated the reading.
    "lectura": Table(
        f"{SCHEMAS['lectura']}, batch_id bigint, message_id bigint",
        STORED_READING_KEY,
        by_month("fecha_hora", PLANT_ZONE),
    ),
    # First and last reading timestamps per cycle, including archived readings.
    SPANS_TABLE: Table(
        "ciclo_id bigint, held_first timestamp, held_last timestamp",
        ("ciclo_id",),
        by_id_range("ciclo_id"),
    ),
    "load_log": Table(
        "source string, batch_id bigint, outcome string, reason string, "
        "new_lots bigint, new_readings bigint"
    ),
    "upserted_lots": Table("batch_id bigint, lot_pos bigint"),
    "refused_messages": Table(
        f"{SCHEMAS['reading_feed']}, reason string",
        ("message_id",),
        by_month("sent_at"),
    ),
}
ID_COLUMNS = ("autoclave_id", "lote_id", "ciclo_id", "lectura_id")


class Store(TableSet):
    """A store under ``root``. It starts empty or from ``seed``, whose files are never modified."""

    def __init__(
        self, spark: SparkSession, root: str | None, seed: StoreTables | None = None
    ):
        super().__init__(spark, root, LAYOUTS, seed.by_name() if seed else None)

    @property
    def tables(self) -> StoreTables:
        """A snapshot of the four tables; later commits don't affect these DataFrames."""
        return StoreTables(*(self.read(name) for name in STORE_TABLES))

    @property
    def spans(self) -> DataFrame | None:
        """The time span of each cycle's readings, or ``None`` until readings first change."""
        return self.read(SPANS_TABLE) if self.has(SPANS_TABLE) else None

    def create(self, *names: str) -> None:
        """Create the named tables (all four by default) if they don't exist yet."""
        missing = {
            name: self.read(name)
            for name in names or STORE_TABLES
            if not self.has(name)
        }
        if missing:
            self.commit(replace=missing)

    def fill(self, tables: Frames) -> None:
        """Overwrite tables with rows that already have ids assigned."""
        spans = (
            {SPANS_TABLE: reading_spans(tables["lectura"])}
            if "lectura" in tables
            else {}
        )
        self.commit(replace={**tables, **spans}, notes={"last_ids": None})

    def detach_months(self, months: list[str]) -> None:
        """Detach months of readings. Their ids stay reserved; cycle intervals must cover them."""
        self.last_ids()
        spans = (
            {}
            if self.has(SPANS_TABLE)
            else {SPANS_TABLE: reading_spans(self.read("lectura"))}
        )
        self.commit(detach={"lectura": months}, replace=spans)

    def readings_between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the readings in ``[start, end)``, pruning all other month partitions."""
        month_bounds = (
            month_start(F.lit(bound), PLANT_ZONE)
            for bound in (start, end - timedelta.resolution)
        )
        readings = (
            self.scan("lectura")
            .filter(F.col("month").between(*month_bounds))
            .drop("month")
        )
        return readings.filter(
            (F.col("fecha_hora") >= start) & (F.col("fecha_hora") < end)
        )

    def last_ids(self) -> dict[str, int]:
        """Return the high-water mark of each id column.

        Orphaned foreign keys count too, so a new parent can't accidentally match orphan rows.
        """
        if not self.notes.get("last_ids"):
            self.notes["last_ids"] = _get_max_ids(self.tables.by_name())
        return self.notes["last_ids"]

    def merge(
        self,
        upsert: Frames,
        append: Frames | None = None,
        replace: Frames | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert materialized rows, which may have new ids, and extend the reading spans.

        Only partitions with updated rows are rewritten; the others are appended to.
        """
        upsert, append, last_ids = dict(upsert), dict(append or {}), self.last_ids()
        existing_tables = [
            name for name in STORE_TABLES if name in upsert and self.has(name)
        ]
        upsert_max_ids, spans, *changed_partitions = run_concurrently(
            self.spark,
            lambda: _get_max_ids(
                {name: upsert[name] for name in STORE_TABLES if name in upsert}
            ),
            lambda: (
                {SPANS_TABLE: self._widened_spans(upsert["lectura"])}
                if "lectura" in upsert
                else {}
            ),
            *(
                partial(self._changed_partitions, name, upsert[name])
                for name in existing_tables
            ),
        )
        detach = dict(zip(existing_tables, changed_partitions))
        for name, partitions in detach.items():
            append[name] = self._merged(name, upsert.pop(name), partitions)
        seeded_tables = [name for name in self._seed if name in upsert]
        initial_writes = {
            name: self._merged(name, upsert.pop(name)) for name in seeded_tables
        }
        replace = {**(replace or {}), **initial_writes}
        max_ids = {
            column: max(last, upsert_max_ids[column])
            for column, last in last_ids.items()
        }
        notes = {**(notes or {}), "last_ids": max_ids}
        self.commit(
            upsert=upsert | spans,
            append=append,
            detach=detach,
            replace=replace,
            notes=notes,
        )

    def _replacements(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows that update a stored row, i.e. those whose id is not new."""
        id_column = ID_COLUMNS[STORE_TABLES.index(name)]
        return df.filter(F.col(id_column) <= self.last_ids()[id_column])

    def _changed_partitions(self, name: str, df: DataFrame) -> list[str]:
        return self.partitions_of(name, self._replacements(name, df))

    def _merged(
        self, name: str, df: DataFrame, partitions: list[str] | None = None
    ) -> DataFrame:
        existing = self.read(name, partitions)
        join_keys = list(LAYOUTS[name].key)
        unchanged = sparse_join(
            existing, self._replacements(name, df), join_keys, "left_anti"
        )
        return unchanged.unionByName(self._conform(name, df))

    def _widened_spans(self, readings: DataFrame) -> DataFrame:
        """Return updated spans for the readings' cycles, or for all cycles if none are stored."""
        keys = readings.select(*STORED_READING_KEY)
        if not self.has(SPANS_TABLE):
            return reading_spans(
                keys.union(self.read("lectura").select(*STORED_READING_KEY))
            )
        existing_spans = self.matching(SPANS_TABLE, keys, ["ciclo_id"])
        endpoints = existing_spans.select(
            "ciclo_id", F.explode(F.array("held_first", "held_last"))
        )
        return stash(reading_spans(keys.union(endpoints)))


def _get_max_ids(tables: Frames) -> dict[str, int]:
    ids = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.select([c for c in ID_COLUMNS if c in df.columns])
            for df in tables.values()
        ),
    )
    max_ids = (
        ids.selectExpr(*(f"max({c}) AS {c}" for c in ids.columns)).first().asDict()
    )
    return {column: max_ids.get(column) or 0 for column in ID_COLUMNS}
