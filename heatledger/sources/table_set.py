"""Versioned tables under one folder, with atomic multi-table commits.

Plain files have no transactions, and overwriting them in place exposes partial writes. A commit
therefore writes regular Spark output to new subfolders and then publishes a small JSON manifest
listing the active folders. Until the manifest appears, readers see the previous version, which a
failed job leaves intact. Files are never deleted; ``unused_folders`` lists what can be removed.
Only one writer at a time is supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heatledger.functions.instants import month_start, utc_day
from heatledger.operators.skew import join_totals
from heatledger.operators.sparse import sparse_join
from heatledger.session import run_concurrently, configure, scratch_folder
from heatledger.sources.folders import Folder

VERSIONS_DIR = "_versions"
UNPARTITIONED = ""
# An append compacts a partition into one folder once it has accumulated this many.
MOST_FOLDERS = 100

Frames = Mapping[str, DataFrame]
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Partitioning:
    """A partition spec for ``name=value`` folders. A key must never move between partitions."""

    name: str
    value: Callable[[], Column]


@dataclass(frozen=True)
class Table:
    """A table's layout. If ``schema`` is omitted, it is taken from the first write."""

    schema: str | None = None
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    format: str = "parquet"


def by_month(timestamp_column: str, zone: str = "UTC") -> Partitioning:
    """Partition by a timestamp column's calendar month, using its first day as the value."""
    return Partitioning("month", lambda: month_start(timestamp_column, zone))


def by_day(timestamp_column: str) -> Partitioning:
    """Partition by a timestamp column's UTC day."""
    return Partitioning("day", lambda: utc_day(timestamp_column))


def by_id_range(id_column: str) -> Partitioning:
    """Assign ranges of 2^28 ids round-robin to up to 256 partitions, so inserts touch few."""
    return Partitioning("id_range", lambda: F.shiftright(id_column, 28).bitwiseAND(255))


class TableSet:
    """A snapshot of the tables under ``root``, as of opening or this instance's last commit.

    ``root=None`` uses a new scratch folder. ``seed`` supplies a table's content until its first
    write. That write includes the seed data, which avoids an upfront copy.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        layouts: Mapping[str, Table] | None = None,
        seed: Frames | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, root or scratch_folder(spark, "tables"))
        self._layouts = dict(layouts or {})
        self._seed = dict(seed or {})
        manifests = [
            name for name in self.folder.names(VERSIONS_DIR) if name.endswith(".json")
        ]
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "notes": {}}
        if manifests:
            self._state = json.loads(
                self.folder.read_text(f"{VERSIONS_DIR}/{manifests[-1]}")
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values committed with the data, such as a stream's position."""
        return self._state["notes"]

    def has(self, name: str) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return name in self._state["tables"]

    def partitions(self, name: str) -> dict[str, list[str]]:
        """Return each partition's folders, relative to the root."""
        return dict(self._state["tables"][name]["partitions"]) if self.has(name) else {}

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions without listing the others' files."""
        layout = self._layout(name)
        if not self.has(name) and name in self._seed:
            seed = self._conform(name, self._seed[name])
            if partitions is None or layout.partitioning is None:
                return seed
            return seed.filter(layout.partitioning.value().isin(list(partitions)))
        paths = [
            f"{self.folder.path}/{folder}"
            for partition, folders in self.partitions(name).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]
        schema = self._schema(name)
        if schema is None:
            raise KeyError(f"no table {name!r} under {self.folder.path}")
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_columns).limit(0)
        return self.spark.read.schema(schema).format(layout.format).load(paths)

    def scan(self, name: str) -> DataFrame:
        """Read a table with its partition column, so filters on it enable partition pruning."""
        folders = [
            folder for paths in self.partitions(name).values() for folder in paths
        ]
        if not folders:
            partitioning = self._layout(name).partitioning
            return self.read(name).withColumn(partitioning.name, partitioning.value())
        # Each write adds a non-partition folder between the table root and its partitions.
        options = {
            "basePath": f"{self.folder.path}/{name}",
            "ignoreInvalidPartitionPaths": True,
        }
        reader = self.spark.read.schema(self._schema(name)).options(**options)
        return reader.parquet(*(f"{self.folder.path}/{folder}" for folder in folders))

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the table partitions that the rows of ``df`` map to."""
        partitioning = self._layout(name).partitioning
        if partitioning is None:
            return [UNPARTITIONED]
        return [
            str(row[0]) for row in df.select(partitioning.value()).distinct().collect()
        ]

    def matching(
        self, name: str, df: DataFrame, on: list[str] | None = None
    ) -> DataFrame:
        """Semi-join a table with ``df`` on the table's key, or on the ``on`` columns if given.

        Only the partitions that ``df`` maps to are scanned. If the table doesn't exist yet, the
        result is empty and has the declared schema, falling back to the schema of ``df``.
        """
        if not self.has(name) and name not in self._seed:
            return self._conform(name, df).limit(0)
        candidates = self.read(name, self.partitions_of(name, df))
        if on is None:
            return sparse_join(
                candidates, df, list(self._layout(name).key), "left_semi"
            )
        return join_totals(candidates, df.select(on).distinct(), on, "left_semi")

    def commit(
        self,
        *,
        replace: Frames | None = None,
        upsert: Frames | None = None,
        delete: Frames | None = None,
        append: Frames | None = None,
        detach: Mapping[str, Collection[str]] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Write the changes concurrently, then publish them atomically as a new version.

        ``replace`` overwrites whole tables. ``upsert`` updates or inserts rows by key, and
        ``delete`` removes rows that match on the given DataFrame's columns. Both rewrite only the
        affected partitions and read their input repeatedly, so it should be materialized.
        ``append`` adds rows after ``detach`` has removed the listed partitions from a table.
        """
        detach = detach or {}
        write_tasks = {
            name: partial(self._append, name, None, detach[name]) for name in detach
        }
        for name, df in (append or {}).items():
            write_tasks[name] = partial(self._append, name, df, detach.get(name, ()))
        for name, df in (replace or {}).items():
            write_tasks[name] = partial(self._rewrite, name, df, self.partitions(name))
        for name, df in (upsert or {}).items():
            write_tasks[name] = partial(self._upsert, name, df)
        for name, df in (delete or {}).items():
            write_tasks[name] = partial(self._delete, name, df)
        table_entries = dict(
            zip(write_tasks, run_concurrently(self.spark, *write_tasks.values()))
        )
        state = {
            "version": self.version + 1,
            "tables": self._state["tables"] | table_entries,
            "notes": self.notes | dict(notes or {}),
        }
        self.folder.publish(
            f"{VERSIONS_DIR}/{state['version']:010d}.json", json.dumps(state).encode()
        )
        self._state = state

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, to clean up while no job is writing."""
        unused = []
        for name in self._state["tables"]:
            active = {
                folder
                for folders in self.partitions(name).values()
                for folder in folders
            }
            for write_folder in {
                f"{name}/{entry}" for entry in self.folder.names(name)
            } - active:
                folders = set(self._partition_folders(write_folder).values())
                unused += folders - active if folders & active else [write_folder]
        return sorted(f"{self.folder.path}/{folder}" for folder in unused)

    def _layout(self, name: str) -> Table:
        return self._layouts.get(name, Table())

    def _schema(self, name: str) -> StructType | None:
        if self.has(name):
            return StructType.fromJson(self._state["tables"][name]["schema"])
        schema_ddl = self._layout(name).schema
        return StructType.fromDDL(schema_ddl) if schema_ddl else None

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        """Align ``df`` with the declared schema, if any, filling missing columns with null."""
        schema_ddl = self._layout(name).schema
        return df.to(StructType.fromDDL(schema_ddl)) if schema_ddl else df

    def _append(
        self, name: str, df: DataFrame | None, detached: Collection[str]
    ) -> dict:
        if name in self._seed and not self.has(name):
            raise ValueError(
                f"write the table {name!r} before appending to it or detaching"
            )
        folders = self.partitions(name)
        to_compact = [
            p for p in folders if len(folders[p]) >= MOST_FOLDERS and p not in detached
        ]
        if df is None or not to_compact:
            return self._rewrite(name, df, detached)
        combined = self._conform(name, df).unionByName(self.read(name, to_compact))
        return self._rewrite(name, combined, [*detached, *to_compact])

    def _upsert(self, name: str, df: DataFrame) -> dict:
        if not self.has(name) and name not in self._seed:
            return self._rewrite(name, df, ())
        partitions = self.partitions_of(name, df) if self.has(name) else None
        if partitions == []:
            return self._state["tables"][name]
        unchanged = self.read(name, partitions).join(
            df, list(self._layout(name).key), "left_anti"
        )
        return self._rewrite(
            name, self._conform(name, df).unionByName(unchanged), partitions or ()
        )

    def _delete(self, name: str, keys: DataFrame) -> dict:
        to_delete = self.read(name).join(keys, keys.columns, "left_semi")
        partitions = self.partitions_of(name, to_delete) if self.has(name) else None
        if partitions == []:
            return self._state["tables"][name]
        existing = self.read(name, partitions)
        remaining = existing.join(keys, keys.columns, "left_anti").select(
            existing.columns
        )
        return self._rewrite(name, remaining, partitions or ())

    def _rewrite(
        self, name: str, df: DataFrame | None, dropped: Collection[str]
    ) -> dict:
        """Remove the ``dropped`` partitions, write ``df`` and return the new manifest entry."""
        partitions = {
            p: folders
            for p, folders in self.partitions(name).items()
            if p not in dropped
        }
        if df is None:
            return {"schema": self._schema(name).jsonValue(), "partitions": partitions}
        df = self._conform(name, df)
        for partition, folder in self._write(name, df).items():
            partitions[partition] = [*partitions.get(partition, []), folder]
        return {"schema": df.schema.jsonValue(), "partitions": partitions}

    def _write(self, name: str, df: DataFrame) -> dict[str, str]:
        layout = self._layout(name)
        target = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if layout.partitioning:
            partition_column = layout.partitioning.name
            # Range partitioning splits large partitions across tasks and gives files disjoint keys.
            writer = (
                df.withColumn(partition_column, layout.partitioning.value())
                .repartitionByRange(partition_column, *layout.key)
                .sortWithinPartitions(partition_column, *layout.key)
                .write.partitionBy(partition_column)
            )
        writer.format(layout.format).save(f"{self.folder.path}/{target}")
        return (
            self._partition_folders(target)
            if layout.partitioning
            else {UNPARTITIONED: target}
        )

    def _partition_folders(self, write_folder: str) -> dict[str, str]:
        entries = [entry for entry in self.folder.names(write_folder) if "=" in entry]
        return {entry.partition("=")[2]: f"{write_folder}/{entry}" for entry in entries}


def publish(spark: SparkSession, root: str | None, **tables: DataFrame) -> TableSet:
    """Write a job's result tables in one commit, replacing those from an earlier run."""
    results = TableSet(spark, root)
    results.commit(replace=tables)
    return results
