"""Tests for job outputs, failure recovery and idempotency."""

import json
import re

import pytest

from heatledger.jobs import maintenance
from heatledger.jobs.upserting import TableUpserts
from heatledger.operators import fleet, integrity, upserts
from heatledger.plans.fleet.queries import autoclave_readings_in_range
from heatledger.plans.loads.queries import upsert_into_store
from heatledger.plans.staged.queries import quarantine_staged_batches
from heatledger.plans.statements import statement
from heatledger.plans.store.queries import check_unique_keys
from heatledger.schemas import STORE_TABLES
from heatledger.sources.database import URL_VARIABLE, Database
from heatledger.sources.dataset import Dataset
from heatledger.sources.folders import Folder
from heatledger.sources.store import ID_COLUMNS, Store
from heatledger.sources.table_set import TableSet
from tests.support.tables import (
    assert_same_rows,
    at_minute,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

HEADER = ("L1", "Atún", "RT-1", at_minute(0), at_minute(60), 118, 122, 1, 2)
ORPHAN_FILTER = "rule IN ('cycle_without_lot', 'reading_without_cycle')"


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def store(spark, data, tmp_path):
    return Store(spark, str(tmp_path / "store"), data.store)


def fail_before_publish(monkeypatch, tables):
    original_publish = Folder.publish

    def failing_publish(folder, name, text):
        if folder.path == tables.folder.path:
            raise OSError("made-up stop")
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish", failing_publish)


@pytest.mark.parametrize("table", ["autoclaves", "lots", "cycles", "readings"])
def test_upsert_is_idempotent(data, table):
    upsert = getattr(upserts, f"upsert_{table}")
    extra_args = [data.store] if table == "cycles" else []
    result = upsert(
        data.staged,
        getattr(upserts.key_by_business_code(data.store), table),
        *extra_args,
    )
    first_df = result.merged.drop("action").checkpoint()
    second_df = upsert(data.staged, first_df, *extra_args).merged.checkpoint()
    assert_same_rows(second_df.drop("action"), collect_rows(first_df))
    assert second_df.filter("action IN ('inserted', 'updated')").isEmpty()
    assert result.set_aside.first().reason


def test_upsert_into_store_persists_rows_and_preserves_ids(spark, data, tmp_path):
    merged = upsert_into_store(spark, data.folder, str(tmp_path))
    assert_same_rows(
        merged.drop(*ID_COLUMNS), run_sql(data.folder, statement("upserted_store"))
    )
    assert check_unique_keys(spark, str(tmp_path)).isEmpty()
    tables = Dataset(spark, str(tmp_path)).store
    before = collect_rows(integrity.find_broken_links(data.store).filter(ORPHAN_FILTER))
    assert_same_rows(integrity.find_broken_links(tables).filter(ORPHAN_FILTER), before)
    assert data.readings.join(
        tables.readings, data.readings.columns[:3], "left_anti"
    ).isEmpty()
    assert_same_rows(
        upsert_into_store(spark, data.folder, str(tmp_path)), collect_rows(merged)
    )


def test_upsert_rejects_rows_with_missing_parents(spark, data):
    empty_store = Store(spark, None)
    TableUpserts(empty_store, data.staged).cycles()
    assert empty_store.tables.cycles.isEmpty()
    assert (
        empty_store.read("set_aside_ciclo_esterilizacion").count()
        == data.staged.lots.count()
    )


def test_every_staged_row_is_quarantined_or_clean(spark, awkward_dir, tmp_path):
    faults = quarantine_staged_batches(spark, awkward_dir, str(tmp_path))
    invalid_ids = {row["batch_id"] for row in collect_rows(faults)}
    output_tables = TableSet(spark, str(tmp_path))
    for name in ("lots", "readings"):
        rows = read_rows(awkward_dir, f"batch_{name}")
        for prefix, is_quarantined in (("quarantined", True), ("clean", False)):
            expected = [
                row
                for row in rows
                if (row["batch_id"] in invalid_ids) == is_quarantined
            ]
            assert_same_rows(output_tables.read(f"{prefix}_{name}"), expected)


def test_close_cycles_updates_only_end_times_and_is_idempotent(data, store):
    requests = data.table("close_requests")
    maintenance.close_cycles(store, requests)
    end_times = {
        row["ciclo_id"]: row["fin"] for row in collect_rows(store.read("closings"))
    }
    before = collect_rows(data.cycles)
    expected = [
        row | {"fin": end_times.get(row["ciclo_id"], row["fin"])} for row in before
    ]
    assert end_times
    assert_same_rows(store.tables.cycles, expected)
    assert (
        maintenance.close_cycles(store, requests).filter("outcome = 'closed'").isEmpty()
    )


def test_purge_creates_no_orphans_and_is_idempotent(data, store):
    purged = collect_rows(maintenance.purge_lots(store, data.table("change_requests")))
    for name, id_col in zip(STORE_TABLES[1:], ("lote_id", "ciclo_id", "ciclo_id")):
        purged_ids = {row[id_col] for row in purged}
        expected = [
            row
            for row in collect_rows(data.table(name))
            if row[id_col] not in purged_ids
        ]
        assert_same_rows(store.read(name).select(data.table(name).columns), expected)
    violations_before = integrity.find_broken_links(data.store)
    assert (
        integrity.find_broken_links(store.tables).subtract(violations_before).isEmpty()
    )
    assert maintenance.purge_lots(store, data.table("change_requests")).isEmpty()


def test_restored_store_satisfies_all_constraints(spark, data):
    restored = Store(spark, None)
    maintenance.restore_store(data.store, restored)
    assert integrity.find_broken_links(restored.tables).isEmpty()
    second_report = collect_rows(
        maintenance.restore_store(restored.tables, Store(spark, None))
    )
    assert [row["rows_quarantined"] for row in second_report] == [0] * 4


def test_reports_all_duplicate_keys(spark, awkward_dir, tmp_path):
    def with_duplicates(name):
        rows = [tuple(row.values()) for row in read_rows(awkward_dir, name)]
        return [*rows, *rows[:3], (-1, *rows[0][1:]), *[(None, None, *rows[0][2:])] * 2]

    folder = write_tables(
        tmp_path, **{name: with_duplicates(name) for name in STORE_TABLES}
    )
    expected = run_sql(folder, statement("repeated_store_keys"))
    assert len(expected) == 24
    assert_same_rows(check_unique_keys(spark, folder), expected)


def test_input_tables_have_unique_keys(spark, data_dir):
    assert check_unique_keys(spark, data_dir).isEmpty()


def test_archiving_recovers_from_failure_between_commits(
    spark, data, store, monkeypatch
):
    archive = Store(spark, None)
    store.create("lectura")
    before = store.partitions("lectura")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        fail_before_publish(patch, store)
        maintenance.archive_months(store, archive, "2026-02")
    assert maintenance.archive_months(store, archive, "2026-02") == ["2026-01-01"]
    assert store.partitions("lectura") == {
        m: f for m, f in before.items() if m != "2026-01-01"
    }
    all_readings = store.read("lectura").union(archive.read("lectura"))
    assert_same_rows(
        all_readings.select(data.readings.columns), collect_rows(data.readings)
    )


def test_time_range_query_prunes_month_partitions(spark, data, store, tmp_path, capsys):
    store.create()
    start, end = at_minute(500), at_minute(900)
    # Corrupt the other months' files so that any attempt to read them fails.
    for file in tmp_path.glob("store/lectura/*/month=????-?[!7]-01/*.parquet"):
        file.write_bytes(b"unreadable")
    range_df = store.readings_between(start, end)
    range_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2026-07-01", capsys.readouterr().out
    )
    expected = [
        row for row in collect_rows(data.readings) if start <= row["fecha_hora"] < end
    ]
    assert_same_rows(range_df.select(data.readings.columns), expected)

    code = data.store.autoclaves.first().codigo
    query_df = autoclave_readings_in_range(
        spark, store.folder.path, code, str(start), str(end)
    )
    assert_same_rows(
        query_df, collect_rows(fleet.readings_in_range(data.store, code, start, end))
    )


def test_database_export_is_idempotent(spark, data):
    database = Database.configured(spark)
    database.export_tables(data.store)
    database.export_tables(data.store)
    for name, df in database.import_tables(spark).by_name().items():
        assert_same_rows(df, read_rows(data.folder, name))


def test_jdbc_config_is_read_from_env_and_omitted_from_repr(spark, monkeypatch):
    # The URL and password are dummy values for this test.
    monkeypatch.setenv(URL_VARIABLE, "jdbc:postgresql://db.invalid/plant")
    monkeypatch.setenv("HEATLEDGER_JDBC_PASSWORD", "made-up")
    database = Database.configured(spark)
    assert "db.invalid" in database.url and database.credentials == {
        "password": "made-up"
    }
    assert "made-up" not in repr(database) and "db.invalid" not in repr(database)
