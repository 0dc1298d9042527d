"""Generate small tables full of edge cases. All data, including corrupted files, is synthetic.

Timestamps are coarse-grained and values come from short lists, so ties, boundary values and
conflicts are common. Keys are skewed: one machine, cycle, batch and lot code each account for
about a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from heatledger.schemas import INTERVAL, LIMITS, LOT_FIELDS, MEASURES, READING_FIELDS
from tests.support.tables import at_minute, write_tables

# Keep small datasets in multiple partitions so that keys span blocks as they do at scale.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

MACHINES = ["RT-000001", "RT-2", "rt-2", "RT-Ñ", "M" * 30, "M" * 31, "  "]
PRODUCTS = [
    "Atún",
    "Atu\N{COMBINING ACUTE ACCENT}n",
    "*",
    'Caballa "NaN" \\ 🥫',
    "x" * 5000,
]
TEMPERATURES = [119.0, 119.0, 119.0, 120.5, 118.0, 122.0, 117.9, 122.001, 123.5, 116.0]
PRESSURES = [1.5, 1.5, 1.5, 1.5, 1.4, 1.0, 2.0, 0.0, 2.001]
ROUNDING_EDGE_CASES = {
    "temperatura": [122.0004, 122.0005, 117.9995],
    "presion": [2.0035, 1.5075, 0.0005],
}
INVALID_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    9999.9996,
    -0.0004,
    -3.0,
    500.0,
    1e15,
]
ZONES = [timezone(timedelta(minutes=offset)) for offset in (0, -300, 330, -30, 1380)]
NUM_CYCLES = 150
MICROSECOND = timedelta(microseconds=1)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    store = _store(rng)
    lots, readings = _generate_staged_rows(rng, store)
    files = [
        (
            file_id,
            f"nave {file_id % 3}/envío.json",
            at_minute(rng.randrange(4000)),
            body,
        )
        for file_id, body in enumerate(_generate_file_bodies(rng, store), start=1)
    ]
    return write_tables(
        output_dir,
        **store,
        **_generate_messages(rng, store),
        batch_lots=lots,
        batch_readings=readings,
        batch_files=files,
    )


def _store(rng: random.Random) -> dict[str, list]:
    lots = [
        (n, f"L{n}", rng.choice(PRODUCTS + PRODUCTS[:1] * 3))
        for n in range(1, NUM_CYCLES + 9)
    ]
    lots[20:23] = [(21, "C" * 51, "Atún"), (22, "   ", "Atún"), (23, "\t", "  ")]
    cycles = [(1, 1, 1, at_minute(0), None, 118, 122, 1, 2)]
    minutes_by_cycle = {1: sorted(rng.sample(range(3000), 500)) + [-50_000, -250_000]}
    for cycle_id in range(2, NUM_CYCLES + 1):
        start = rng.choice([0, 0, 0, -215_000]) + 30 * rng.randrange(-20, 40)
        duration = rng.choice([60] * 8 + [30, 90, 4000, 0.5, 0, -30, None, None, None])
        limits = rng.choice(
            [(118, 122, 1, 2)] * 9 + [(119, 119, 1, 2), (122, 118, -1, 2)]
        )
        end = None if duration is None else at_minute(start + duration)
        lot_id = cycle_id if cycle_id % 17 else NUM_CYCLES + 8 + cycle_id // 17
        machine_id = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 6, 8])
        cycles.append((cycle_id, lot_id, machine_id, at_minute(start), end, *limits))
        time_grid = range(
            start - 4 * (cycle_id % 9 == 0), start + 61 + 4 * (cycle_id % 11 == 0), 4
        )
        minutes_by_cycle[cycle_id] = sorted(
            rng.sample(time_grid, rng.choice([0, 1, 2, 6, 12, 14, 16]))
        )
    minutes_by_cycle[NUM_CYCLES + 1] = [0, 30]
    readings = []
    for cycle_id, minutes in minutes_by_cycle.items():
        is_nominal, temperature = cycle_id % 3 == 0, 119.0
        for minute in minutes:
            if rng.random() < 0.4:
                temperature = rng.choice(
                    TEMPERATURES[:6] if is_nominal else TEMPERATURES
                )
            pressure = 1.5 if is_nominal else rng.choice(PRESSURES * 4 + [-0.5])
            readings.append([0, cycle_id, at_minute(minute), temperature, pressure])
    rng.shuffle(readings)
    return {
        "autoclave": list(enumerate(MACHINES, start=1)),
        "lote": lots,
        "ciclo_esterilizacion": cycles,
        "lectura": [(3 * position, *row[1:]) for position, row in enumerate(readings)],
    }


def _generate_messages(rng: random.Random, store: dict[str, list]) -> dict[str, list]:
    def inject_nulls(row: tuple) -> list:
        return [None if rng.random() < 0.02 else value for value in row]

    def sample_cycle_and_time() -> tuple[int, datetime]:
        jitter = rng.choice([0] * 8 + [1, -1]) * MICROSECOND
        if rng.random() < 0.33:
            return 1, at_minute(5 * rng.randrange(200)) + jitter
        cycle = rng.choice(store["ciclo_esterilizacion"])
        event_time = cycle[3] + timedelta(minutes=4 * rng.randrange(-2, 22)) + jitter
        return cycle[0] + 999 * (rng.random() < 0.03), event_time

    feed = []
    for message_id in range(900):
        cycle_id, event_time = sample_cycle_and_time()
        values = (
            cycle_id,
            event_time,
            rng.choice(TEMPERATURES),
            rng.choice([*PRESSURES, -0.001]),
        )
        sent_at = event_time + timedelta(
            minutes=rng.choice([0, 0, 1, -1, 60, 61, 30_000])
        )
        feed += [(message_id, *inject_nulls(values), sent_at)] * rng.choice(
            [1] * 8 + [2, 3]
        )
    rng.shuffle(feed)
    entities = ["autoclave", "lote", "lote", "ciclo_esterilizacion", "Lote"]
    codes = [*MACHINES, " L5", "nobody", *(lot[1] for lot in store["lote"][::6])]
    changes = [
        (
            rng.choice(entities),
            rng.choice(["delete", "rekey", "drop"]),
            rng.choice(codes),
        )
        for _ in range(200)
    ]
    close_requests = [
        (n, *inject_nulls(sample_cycle_and_time()), at_minute(n)) for n in range(400)
    ]
    return {
        "reading_feed": feed,
        "close_requests": close_requests,
        "change_requests": [
            (n, *inject_nulls(change)) for n, change in enumerate(changes)
        ],
    }


def _generate_valid_lot(
    rng: random.Random, store: dict[str, list], code: str | None = None
) -> dict:
    """Generate a lot that passes validation but may conflict with stored data or other lots."""
    start = at_minute(0)
    if code is None:
        cycle = rng.choice(store["ciclo_esterilizacion"])
        code = rng.choice(
            ["HOT", f"L{cycle[1]}", f"N{rng.randrange(25)}"] * 12 + ["C" * 51]
        )
        start = cycle[3] if code.startswith("L") else start
    first_step, last_step = rng.choice([(0, 15)] * 4 + [(-1, 17), (0, 8), (6, 15)])
    step = timedelta(minutes=4)
    header = (
        rng.choice([code] * 6 + [f"\N{NO-BREAK SPACE}{code}\t", code.lower()]),
        rng.choice([*PRODUCTS[:4], "Atún", "Atún", " Atún\N{IDEOGRAPHIC SPACE}"]),
        rng.choice([*MACHINES[:5], *MACHINES[:1] * 5, "NEW-1", " NEW-2"]),
        start + first_step * step,
        start + last_step * step,
        *rng.choice(
            [(118.0, 122.0, 1.0, 2.0)] * 4 + [(116.0005, 123.4996, 0.0, 2.0035)]
        ),
    )
    readings = [
        {
            "fecha_hora": start + rng.randint(first_step, last_step) * step,
            "temperatura": rng.choice(
                TEMPERATURES + ROUNDING_EDGE_CASES["temperatura"]
            ),
            "presion": rng.choice(PRESSURES + ROUNDING_EDGE_CASES["presion"]),
        }
        for _ in range(rng.choice([1, 1, 2, 4, 8]))
    ]
    if rng.random() < 0.2:
        readings[0]["fecha_hora"] = header[3] + rng.choice([1, 250_000]) * MICROSECOND
    return dict(zip(LOT_FIELDS, header)) | {"lecturas": readings}


def _corrupt_lot(rng: random.Random, lot: dict) -> None:
    target = rng.choice([lot, rng.choice(lot["lecturas"])])
    field = rng.choice([name for name in target if name != "lecturas"])
    if field in (*LIMITS, *MEASURES):
        target[field] = rng.choice(INVALID_NUMBERS)
    elif field in (*INTERVAL, "fecha_hora"):
        target[field] = rng.choice(
            [None, lot["inicio"], at_minute(-300_000), at_minute(9000)]
        )
    else:
        target[field] = rng.choice([None, "", " \N{EM SPACE}\n", "Ñ" * 31, "Ñ" * 50])


def _generate_batch(rng: random.Random, store: dict[str, list]) -> list[dict]:
    lots = [_generate_valid_lot(rng, store) for _ in range(rng.choice([1, 1, 2, 2, 3]))]
    while rng.random() < 0.3:
        _corrupt_lot(rng, rng.choice(lots))
    return lots


def _generate_staged_rows(
    rng: random.Random, store: dict[str, list]
) -> tuple[list, list]:
    batches = [_generate_batch(rng, store) for _ in range(160)]
    batches[50] = [_generate_valid_lot(rng, store, f"B{n}") for n in range(140)]
    lots, readings = [], []
    for batch_id, batch in enumerate(batches + batches[10:20], start=100):
        for lot_pos, lot in enumerate(batch):
            key = {"batch_id": batch_id, "lot_pos": lot_pos}
            omitted_part = (
                rng.choice([None] * 60 + ["lot", "readings"])
                if len(batch) < 9
                else None
            )
            if omitted_part != "lot":
                lots.append(key | lot)
            if omitted_part != "readings":
                readings += [
                    key | {"reading_pos": n} | r for n, r in enumerate(lot["lecturas"])
                ]
    rng.shuffle(lots)
    rng.shuffle(readings)
    return lots, readings


def _randomize_value_formats(rng: random.Random, value):
    """Recursively shuffle keys and encode timestamps and numbers in random supported formats."""
    if isinstance(value, dict):
        keys = rng.sample(list(value), len(value))
        return {key: _randomize_value_formats(rng, value[key]) for key in keys}
    if isinstance(value, list):
        return [_randomize_value_formats(rng, item) for item in value]
    if isinstance(value, datetime):
        if not value.microsecond and rng.random() < 0.2:
            return int(value.timestamp()) * rng.choice([1, 1.0, 1000])
        text = value.astimezone(rng.choice(ZONES)).isoformat()
        return text.replace("+00:00", rng.choice(["Z", "+00:00", "-00:00"]))
    return (
        json.dumps(value) if isinstance(value, float) and rng.random() < 0.1 else value
    )


def _inject_format_errors(rng: random.Random, root: dict) -> None:
    invalid_values = [
        None,
        True,
        7,
        1e300,
        "",
        "1,5",
        "1.5d",
        "0x1p3",
        "1e999",
        "1782856800",
        [],
        [3],
        {},
    ]
    invalid_values += [
        "2026-07-01T00:00:00",
        "2026-02-30T00:00:00Z",
        "2026-07-01T24:00:00Z",
        "2026-07-01",
    ]
    lot = rng.choice(root["lotes"])
    targets = [root, lot, lot, lot, *lot["lecturas"][:2] * 2]
    for target in rng.sample(targets, rng.choice([1, 1, 4])):
        field = rng.choice(
            [*target, *target, "zeta", "Lotes", "alfa", *READING_FIELDS[:1]]
        )
        target[field] = rng.choice(invalid_values)
        if rng.random() < 0.2:
            del target[field]


def _generate_file_bodies(
    rng: random.Random, store: dict[str, list]
) -> list[str | None]:
    bodies = []
    for _ in range(260):
        root = {"lotes": _randomize_value_formats(rng, _generate_batch(rng, store))}
        if rng.random() < 0.3:
            _inject_format_errors(rng, root)
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        bodies.append(json.dumps(root, **json_options))
    valid = json.dumps(
        {"lotes": _randomize_value_formats(rng, [_generate_valid_lot(rng, store, "G")])}
    )
    corrupted = [
        valid[:-1],
        valid + "x",
        valid + valid,
        valid + "]",
        f"{valid},1]",
        valid[:-1] + ",}",
    ]
    corrupted += [
        "\N{BYTE ORDER MARK}" + valid,
        valid.replace('"', "'"),
        valid + "\N{NO-BREAK SPACE}",
    ]
    edge_cases = [
        None,
        "",
        " \r\n",
        "null",
        "NaN",
        "-NaN",
        "[1NaN]",
        "-Infinity",
        '"lotes"',
        "[]",
        "{}",
    ]
    edge_cases += [
        "01",
        "1,2",
        '{"z": 1, "lotes": [], "a": NaN, "z": 2}',
        '{"lotes": [[], "{}", null]}',
    ]
    duplicate_keys = ['{"lotes": 3, ' + valid[1:], valid[:-1] + ', "lotes": 3}']
    return [
        *bodies,
        f"\r\n\t {valid} \n",
        *corrupted,
        *edge_cases,
        *duplicate_keys,
        *bodies[:12],
        None,
        "",
    ]
