"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded record batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatledger.session import shared_folder
from heatledger.sources.folders import Folder

SLICE_SIZE = 2**20
MAX_COUNT_BUFFER_BYTES = 16 * 2**20
# Lower Spark's 64 MiB default, since every task holds several times the batch size off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000
PACKAGE_ARCHIVE_NAME = "heatledger-tasks.zip"

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_package(df.sparkSession)
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to each slice of the DataFrame produced by ``slice_batches``."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, by)), schema
    )


def count_by_key(
    df: DataFrame,
    count_func: Callable[[pa.RecordBatch], Columns],
    key_schema: str,
    count_schema: str,
) -> DataFrame:
    """Sum the per-slice counts from ``count_func`` by key, pre-aggregating within each task."""
    schema = f"{key_schema}, {count_schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    key_cols = StructType.fromDDL(key_schema).names
    count_cols = StructType.fromDDL(count_schema).names

    def sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches, arrow_schema).group_by(
            key_cols, use_threads=False
        )
        sums = grouped.aggregate([(name, "sum") for name in count_cols])
        return sums.rename_columns(arrow_schema.names).to_batches()

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch_slice in slice_batches(batches):
            buffer.append(
                pa.record_batch(list(count_func(batch_slice)), schema=arrow_schema)
            )
            if sum(batch.nbytes for batch in buffer) > MAX_COUNT_BUFFER_BYTES:
                buffer = sum_by_key(buffer)
                if sum(batch.nbytes for batch in buffer) > MAX_COUNT_BUFFER_BYTES // 2:
                    yield from (batch.columns for batch in buffer)
                    buffer = []
        yield from (batch.columns for batch in sum_by_key(buffer))

    partial_counts_df = map_batches(df, aggregate_partition, schema)
    return (
        partial_counts_df.groupBy(*key_cols).sum(*count_cols).toDF(*arrow_schema.names)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``SLICE_SIZE`` bytes or elements in ``by``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(length_func(batch[by]).to_numpy()) // SLICE_SIZE
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened list array."""
    return np.repeat(
        np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it even if only the driver has it."""
    package_dir = Path(__file__).parents[1]
    folder = Folder(spark, shared_folder(spark))
    if package_dir.is_dir() and not folder.exists(PACKAGE_ARCHIVE_NAME):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_path in package_dir.rglob("*.py"):
                zip_info = zipfile.ZipInfo(
                    source_path.relative_to(package_dir.parent).as_posix()
                )
                archive.writestr(zip_info, source_path.read_bytes())
        folder.publish(PACKAGE_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{PACKAGE_ARCHIVE_NAME}")
