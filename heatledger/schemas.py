"""The data model. Field names are in Spanish to match what producers and consumers exchange."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

TEXTS = ("lote_id", "producto", "autoclave")
INTERVAL = ("inicio", "fin")
LIMITS = (
    "temperatura_minima",
    "temperatura_maxima",
    "presion_minima",
    "presion_maxima",
)
MEASURES = ("temperatura", "presion")
LOT_FIELDS = (*TEXTS, *INTERVAL, *LIMITS)
READING_FIELDS = ("fecha_hora", *MEASURES)

# Lot codes are not unique within a batch, so incoming rows are keyed by position.
LOT_KEY = ("batch_id", "lot_pos")
READING_KEY = (*LOT_KEY, "reading_pos")
STORED_READING_KEY = ("ciclo_id", "fecha_hora")

# Length and precision limits of the store's columns.
LOT_CODE_LENGTH = 50
AUTOCLAVE_CODE_LENGTH = 30
STORED_NUMBER = "decimal(7,3)"


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "batch_files": "batch_id bigint, file_path string, received_at timestamp, body string",
    "batch_lots": (
        f"{_columns_ddl(LOT_KEY, 'bigint')}, {_columns_ddl(TEXTS, 'string')}, "
        f"{_columns_ddl(INTERVAL, 'timestamp')}, {_columns_ddl(LIMITS, 'double')}"
    ),
    "batch_readings": (
        f"{_columns_ddl(READING_KEY, 'bigint')}, fecha_hora timestamp, {_columns_ddl(MEASURES, 'double')}"
    ),
    "autoclave": "autoclave_id bigint, codigo string",
    "lote": "lote_id bigint, codigo string, producto string",
    "ciclo_esterilizacion": (
        "ciclo_id bigint, lote_id bigint, autoclave_id bigint, "
        f"{_columns_ddl(INTERVAL, 'timestamp')}, {_columns_ddl(LIMITS, STORED_NUMBER)}"
    ),
    "lectura": (
        "lectura_id bigint, ciclo_id bigint, fecha_hora timestamp, "
        f"{_columns_ddl(MEASURES, STORED_NUMBER)}"
    ),
    "reading_feed": (
        "message_id bigint, ciclo_id bigint, fecha_hora timestamp, "
        f"{_columns_ddl(MEASURES, STORED_NUMBER)}, sent_at timestamp"
    ),
    "close_requests": "request_id bigint, ciclo_id bigint, fin timestamp, sent_at timestamp",
    "change_requests": "request_id bigint, entity string, operation string, codigo string",
}

STORE_TABLES = ("autoclave", "lote", "ciclo_esterilizacion", "lectura")


@dataclass(frozen=True)
class Batches:
    """Incoming lots, keyed by ``LOT_KEY``, and their readings, keyed by ``READING_KEY``."""

    lots: DataFrame
    readings: DataFrame


@dataclass(frozen=True)
class StoreTables:
    """The four normalized tables. Classes, verdicts and averages are derived, never stored."""

    autoclaves: DataFrame
    lots: DataFrame
    cycles: DataFrame
    readings: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name, parent tables first."""
        return dict(
            zip(STORE_TABLES, (self.autoclaves, self.lots, self.cycles, self.readings))
        )

    @property
    def named_lots(self) -> DataFrame:
        """The lots table with ``codigo`` renamed to ``lote`` for joins."""
        return self.lots.withColumnRenamed("codigo", "lote")

    @property
    def named_autoclaves(self) -> DataFrame:
        """The autoclaves table with ``codigo`` renamed to ``autoclave`` for joins."""
        return self.autoclaves.withColumnRenamed("codigo", "autoclave")
