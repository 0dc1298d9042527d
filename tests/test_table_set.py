"""Check that TableSet commits are atomic and rewrite only the affected partitions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heatledger.sources.table_set import Partitioning, Table, TableSet

BY_TENS = Partitioning("tens", lambda: F.expr("string(id div 10)"))
LAYOUTS = {"items": Table("id bigint, label string", ("id",), BY_TENS)}


@pytest.fixture
def tables(spark, tmp_path):
    table_set = TableSet(spark, str(tmp_path / "año 1"), LAYOUTS)
    table_set.commit(
        replace={"items": items(spark, range(30), "old")}, notes={"step": 1}
    )
    return table_set


def items(spark, ids, label):
    return (
        spark.range(100)
        .filter(F.col("id").isin(*ids))
        .withColumn("label", F.lit(label))
    )


def reopen_tables(tables):
    return TableSet(tables.spark, tables.folder.path, LAYOUTS)


def labels(tables):
    return dict(reopen_tables(tables).read("items").collect())


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    empty_tables = TableSet(spark, str(tmp_path), LAYOUTS)
    assert empty_tables.read("items").dtypes == [("id", "bigint"), ("label", "string")]
    assert empty_tables.read("items").isEmpty()
    with pytest.raises(KeyError):
        empty_tables.read("undeclared")


def test_upsert_rewrites_only_affected_partitions(spark, tables):
    before = tables.partitions("items")
    tables.commit(upsert={"items": items(spark, [12, 45], "new")})
    after = tables.partitions("items")
    assert {name for name in after if after[name] != before.get(name)} == {"1", "4"}
    assert labels(tables) == dict.fromkeys(range(30), "old") | {12: "new", 45: "new"}
    assert tables.unused_folders() == [f"{tables.folder.path}/{before['1'][0]}"]


def test_delete_can_empty_a_partition(spark, tables):
    before = tables.partitions("items")
    tables.commit(delete={"items": spark.range(11)})
    assert labels(tables) == dict.fromkeys(range(11, 30), "old")
    assert tables.partitions("items")["2"] == before["2"]


def test_repeated_appends_trigger_compaction(spark, tables, monkeypatch):
    monkeypatch.setattr("heatledger.sources.table_set.MOST_FOLDERS", 2)
    for item_id in range(40, 45):
        tables.commit(append={"items": items(spark, [item_id], "new")})
        assert len(tables.partitions("items")["4"]) <= 2
    assert sorted(row.id for row in tables.read("items").collect()) == [
        *range(30),
        *range(40, 45),
    ]


def test_read_scans_only_requested_partition(tables):
    files = tables.read("items", ["1"]).inputFiles()
    assert files and all(Path(file).parent.name == "tens=1" for file in files)


def test_failed_commit_leaves_all_tables_unchanged(spark, tables):
    failing = spark.range(3).select(
        F.raise_error(F.lit("made-up failure")).cast("int").alias("n")
    )
    changes = {"items": items(spark, [1], "new"), "other": failing}
    with pytest.raises(Exception, match="made-up failure"):
        tables.commit(replace=changes, notes={"step": 2})
    assert labels(tables) == dict.fromkeys(range(30), "old")
    assert reopen_tables(tables).notes == tables.notes == {"step": 1}


def test_reads_have_snapshot_isolation(spark, tables):
    snapshot = tables.read("items")
    tables.commit(replace={"items": items(spark, [1], "new")})
    assert snapshot.count() == 30


def test_concurrent_writer_is_rejected(spark, tables):
    second_writer = reopen_tables(tables)
    tables.commit(append={"items": items(spark, [50], "first")})
    with pytest.raises(FileExistsError):
        second_writer.commit(append={"items": items(spark, [60], "second")})
    assert set(labels(tables)) == {*range(30), 50}


def test_first_write_includes_seed_data(spark, tmp_path):
    seeded = TableSet(
        spark, str(tmp_path), LAYOUTS, {"items": items(spark, [1, 25], "seed")}
    )
    seeded.commit(upsert={"items": items(spark, [1], "new")})
    assert labels(seeded) == {1: "new", 25: "seed"}
