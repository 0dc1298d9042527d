"""Check that an incoming batch shuffles only the stored rows it affects."""

import re

import pytest
from pyspark.sql import functions as F

from heatledger.jobs.feed import LiveVerdicts
from heatledger.operators import feed, skew, sparse
from heatledger.operators.cycles import reading_spans
from heatledger.schemas import StoreTables
from heatledger.session import stash
from heatledger.sources.store import Store
from tests.support.tables import assert_same_rows, collect_rows

NUM_STORED_ROWS = 20_000


@pytest.fixture(autouse=True)
def large_deliveries(settings, monkeypatch):
    """Treat even a small incoming batch as too large to broadcast."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sparse, "FEW_ROWS", 0)


@pytest.fixture(scope="module")
def readings(spark):
    df = spark.range(NUM_STORED_ROWS).selectExpr(
        "id AS lectura_id",
        "id DIV 100 AS ciclo_id",
        "timestamp_seconds(id) AS fecha_hora",
        "CAST(120 AS decimal(7,3)) AS temperatura",
        "CAST(1 AS decimal(7,3)) AS presion",
        "id AS message_id",
    )
    return stash(df)


@pytest.fixture
def delivery(readings):
    return readings.filter("lectura_id % 100 = 0").withColumn("presion", F.lit(2))


@pytest.fixture
def store(spark, readings):
    empty = Store(spark, None).tables
    return Store(
        spark, None, StoreTables(empty.autoclaves, empty.lots, empty.cycles, readings)
    )


@pytest.fixture
def assert_sparse(capsys):
    """Return a helper that asserts a DataFrame has the expected count and shuffles few rows."""

    def check(df, expected_count):
        assert len(df.collect()) == expected_count
        df.explain("formatted")
        row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        assert 0 < sum(map(float, row_counts)) < NUM_STORED_ROWS / 5

    return check


@pytest.mark.parametrize("words", [1, 1000])
@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, words):
    monkeypatch.setattr(sparse, "MOST_WORDS", words)
    left = spark.range(900).selectExpr(
        "id", "nullif(id % 300, 5) AS a", "string(id % 2) AS b"
    )
    right = spark.range(150).selectExpr(
        "int(nullif(id % 100, 7)) AS a", "'1' AS b", "id AS value"
    )
    actual = sparse.sparse_join(left, right, [*"ab"], how)
    expected = left.join(right, [*"ab"], how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, collect_rows(expected))


def test_matching_stored_rows_avoids_full_shuffle(store, delivery, assert_sparse):
    assert_sparse(store.matching("lectura", delivery), 200)


def test_merge_replaces_stored_rows_without_full_shuffle(
    store, delivery, assert_sparse, monkeypatch
):
    written, write = {}, store._write
    monkeypatch.setattr(
        store, "_write", lambda name, df: write(name, written.setdefault(name, df))
    )
    store.merge({"lectura": delivery})
    assert_sparse(written["lectura"], NUM_STORED_ROWS)
    assert store.read("lectura").filter("presion = 2").count() == 200


def test_reading_spans_are_aggregated_before_shuffle(spark, readings, assert_sparse):
    assert_sparse(reading_spans(readings, spark.range(50).toDF("ciclo_id")), 50)


def test_live_verdicts_reading_lookup_avoids_full_shuffle(
    spark, store, delivery, assert_sparse
):
    assert_sparse(
        LiveVerdicts(spark, None, store.tables)._current_readings(delivery), 200
    )


def test_assign_ids_preserves_and_generates_ids_in_one_join(spark, capsys):
    keys_df = spark.range(3000).toDF("key")
    stored_df = spark.range(0, 3000, 2).selectExpr("id AS key", "id")
    actual = skew.assign_ids(keys_df, stored_df, ["key"], "id", 3000)
    actual.explain()
    assert capsys.readouterr().out.count("Join") == 1
    new_df = keys_df.filter("key % 2 = 1").withColumn(
        "id", skew.generate_surrogate_id(3000, "key")
    )
    assert sorted(actual.collect()) == sorted(stored_df.union(new_df).collect())


def test_new_readings_bypass_join_with_previous_readings(
    readings, delivery, assert_sparse
):
    assert_sparse(
        feed.compute_reading_changes(readings, delivery), NUM_STORED_ROWS - 200
    )
