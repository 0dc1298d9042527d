"""Test lot reloads and cycle numbering against a sequential reference implementation."""

from collections import defaultdict
from datetime import UTC, datetime

from heatledger.jobs.corrections import reload_lots
from heatledger.jobs.maintenance import archive_months
from heatledger.plans.loads.queries import migrate_to_reprocessing, reload_stored_lots
from heatledger.schemas import LIMITS, MEASURES
from heatledger.sources.dataset import Dataset
from heatledger.sources.store import Store
from heatledger.sources.table_set import TableSet
from tests.support import plain
from tests.support.tables import (
    assert_same_rows,
    at_minute,
    read_rows,
    collect_rows,
    write_tables,
)

CUTOFF = datetime.fromisoformat("2026-02-01T00:00:00-05:00")
OPEN_END = datetime.max.replace(tzinfo=UTC)
DEFAULT_LIMITS = (118, 122, 1, 2)


def load_valid_lots(data_dir):
    """Yield ``(key, lot, entry)`` per lot in valid batches; ``entry`` has rounded limits and readings."""
    for batch in plain.validate_staged_batches(data_dir):
        for position, lot in enumerate(batch.lots if batch.status == "ok" else []):
            header = lot | {name: plain.stored(lot[name]) for name in LIMITS}
            rounded = [
                row | {m: plain.stored(row[m]) for m in MEASURES}
                for row in lot["lecturas"]
            ]
            key = {"batch_id": batch.batch_id, "lot_pos": position}
            yield key, lot, {
                "header": header,
                "readings": {r["fecha_hora"]: r for r in rounded},
            }


def build_verdict_row(header, readings):
    lot = header | {
        "lecturas": [row | {"fecha_hora": ts} for ts, row in readings.items()]
    }
    return {
        "total_lecturas": len(readings),
        "lecturas_con_alerta": len(plain.find_alerts(lot)),
        "estado": plain.verdict_of(lot) if readings else None,
    }


def test_reloads_match_sequential_replay(spark, data_dir, tmp_path):
    store = plain.ReferenceStore(data_dir)
    expected = []
    for key, lot, _ in load_valid_lots(data_dir):
        code = lot["lote_id"]
        if store.lots.get(code, {}).get("header"):
            single_lot_store = plain.ReferenceStore()
            single_lot_store.lots["lot"] = store.lots[code]
            outcome = single_lot_store.load(
                plain.Batch(0, "ok", [lot | {"lote_id": "lot"}])
            )["outcome"]
            store.lots[code] = single_lot_store.lots["lot"]
            reloaded_row = {"outcome": "reloaded"} | build_verdict_row(
                **store.lots[code]
            )
            rejected_row = dict.fromkeys(reloaded_row) | {"outcome": outcome}
            expected.append(
                key
                | {"lote": code}
                | (reloaded_row if outcome == "loaded" else rejected_row)
            )
    assert {"reloaded", "interval_conflict"} <= {row["outcome"] for row in expected}
    assert_same_rows(reload_stored_lots(spark, data_dir, str(tmp_path)), expected)

    live, archive = (
        Store(spark, f"{tmp_path}/{tier}").tables for tier in ("live", "archive")
    )
    live_rows = collect_rows(live.readings)
    archived_rows = collect_rows(archive.readings)
    assert (
        max(r["fecha_hora"] for r in archived_rows)
        < CUTOFF
        <= min(r["fecha_hora"] for r in live_rows)
    )
    keys_by_id = {
        row["lectura_id"]: (row["ciclo_id"], row["fecha_hora"])
        for row in live_rows + archived_rows
    }
    assert len(set(keys_by_id.values())) == len(live_rows + archived_rows)
    for row in read_rows(data_dir, "lectura"):
        assert keys_by_id[row["lectura_id"]] == (row["ciclo_id"], row["fecha_hora"])
    readings_by_cycle = defaultdict(dict)
    for row in live_rows + archived_rows:
        readings_by_cycle[row["ciclo_id"]][row["fecha_hora"]] = [
            row[m] for m in MEASURES
        ]
    for cycle in collect_rows(live.cycles.join(live.named_lots, "lote_id")):
        lot = store.lots[cycle["lote"]]
        assert all(
            cycle[name] == lot["header"][name] for name in ("producto", "fin", *LIMITS)
        )
        expected_readings = {
            ts: [row[m] for m in MEASURES] for ts, row in lot["readings"].items()
        }
        assert readings_by_cycle[cycle["ciclo_id"]] == expected_readings


def test_reload_reads_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    days = [datetime(2026, month, 9, tzinfo=UTC) for month in (1, 2, 3, 4)]
    input_dir = write_tables(
        tmp_path / "tables",
        autoclave=[(1, "RT-1")],
        lote=[(n, f"L{n}", "Atún") for n in range(4)],
        ciclo_esterilizacion=[
            (n, n, 1, day, None, *DEFAULT_LIMITS) for n, day in enumerate(days)
        ],
        lectura=[(n, n, day, 120, 1.5) for n, day in enumerate(days)],
        batch_lots=[
            (1, n, "L0", "Atún", "M" * (30 + n), *days[:2], *DEFAULT_LIMITS)
            for n in (0, 1)
        ],
        batch_readings=[(1, n, 0, days[0], 125 + n, 1.5) for n in (0, 1)],
    )
    dataset = Dataset(spark, input_dir)
    live = Store(spark, f"{tmp_path}/live", dataset.store)
    archive = Store(spark, f"{tmp_path}/old")
    archive_months(live, archive, "2026-03")
    # Corrupt the other monthly partitions so that reading any of them fails the test.
    for path in tmp_path.glob("*/lectura/*/month=2026-0[234]-01/*.parquet"):
        path.write_bytes(b"made up")
    expected = [
        (1, 0, "L0", "reloaded", 1, 1, "OBSERVADO"),
        (1, 1, "L0", "does_not_fit", None, None, None),
    ]
    partition_snapshots = []
    for _ in range(2):
        outcomes_df = reload_lots(live, archive, dataset.staged, "2026-03")
        assert sorted(map(tuple, outcomes_df.collect())) == expected
        partition_snapshots.append(
            [tier.partitions("lectura") for tier in (live, archive)]
        )
    assert partition_snapshots[0] == partition_snapshots[1]
    (reading,) = archive.read("lectura", ["2026-01-01"]).collect()
    assert (reading.lectura_id, reading.temperatura) == (0, 125)


def plain_runs(entries):
    """Group a lot code's entries into runs of overlapping intervals, ordered by start time."""

    def overlaps(i, j):
        headers = entries[i]["header"], entries[j]["header"]
        return max(h["inicio"] for h in headers) <= min(
            h["fin"] or OPEN_END for h in headers
        )

    runs = []
    for i in range(len(entries)):
        overlapping_runs = [run for run in runs if any(overlaps(i, j) for j in run)]
        runs = [run for run in runs if run not in overlapping_runs] + [
            sorted(sum(overlapping_runs, [i]))
        ]
    sorted_runs = sorted(
        (min(entries[i]["header"]["inicio"] for i in run), run) for run in runs
    )
    return [(start, [entries[i] for i in run]) for start, run in sorted_runs]


def test_cycle_numbering_matches_brute_force(spark, data_dir):
    stored_lots = plain.ReferenceStore(data_dir).lots
    entries = defaultdict(
        list, {code: [lot] for code, lot in stored_lots.items() if lot["header"]}
    )
    for _, lot, entry in load_valid_lots(data_dir):
        entries[lot["lote_id"]].append(entry)
    expected = []
    for code, runs in zip(entries, map(plain_runs, entries.values())):
        for cycle_number, (start, run) in enumerate(runs, start=1):
            readings = {
                ts: row for entry in run for ts, row in entry["readings"].items()
            }
            expected.append(
                {
                    "lote": code,
                    "cycle_number": cycle_number,
                    "is_last": cycle_number == len(runs),
                }
                | {"inicio": start, "entries": len(run)}
                | build_verdict_row(run[-1]["header"], readings)
            )
    assert_same_rows(migrate_to_reprocessing(spark, data_dir), expected)


def test_merges_touching_intervals_and_keeps_inverted_intervals_separate(
    spark, tmp_path
):
    intervals = [
        (at_minute(start), at_minute(end))
        for start, end in [(0, 60), (60, 90), (91, 99)]
    ]
    input_dir = write_tables(
        tmp_path / "tables",
        lote=[(1, "L", "Atún")],
        ciclo_esterilizacion=[
            (n, n, 1, at_minute(30), at_minute(20), *DEFAULT_LIMITS) for n in (1, 2)
        ],
        lectura=[(n, n, at_minute(30), 120, 1.5) for n in (2, 3)],
        batch_lots=[
            (n, 0, "L", "Atún", "RT-1", *interval, *DEFAULT_LIMITS)
            for n, interval in enumerate(intervals)
        ],
        batch_readings=[
            (n, 0, 0, at_minute(minute), 1e6, 1.5)
            for n, minute in enumerate([60, 60, 95, 0])
        ],
    )
    for _ in range(2):
        runs = migrate_to_reprocessing(spark, input_dir, f"{tmp_path}/out").collect()
        actual = sorted(
            (run.cycle_number, run.entries, run.lecturas_con_alerta) for run in runs
        )
        assert actual == [(1, 2, 1), (2, 1, 0), (3, 1, 1)]
    output_tables = TableSet(spark, f"{tmp_path}/out")
    assert [
        row.batch_id for row in output_tables.read("invalid_batches").collect()
    ] == [3]
    orphans = sorted(map(tuple, output_tables.read("orphans").collect()))
    assert orphans == [("ciclo_esterilizacion", 2), ("lectura", 2), ("lectura", 3)]
