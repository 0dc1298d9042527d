"""Pure-Python reference implementation of the jobs, processing files and batches sequentially."""

import json
import math
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from heatledger.schemas import INTERVAL, LIMITS, MEASURES, TEXTS
from tests.support.tables import read_rows

READING_SCHEMA = {"fecha_hora": datetime} | dict.fromkeys(MEASURES, float)
LOT_SCHEMA = {
    **dict.fromkeys(TEXTS, str),
    **dict.fromkeys(INTERVAL, datetime),
    **dict.fromkeys(LIMITS, float),
    "lecturas": [READING_SCHEMA],
}
ALERT_CLASSES = {
    ("temperatura",): "ALERTA_TEMPERATURA",
    ("presion",): "ALERTA_PRESION",
    ("temperatura", "presion"): "ALERTA_MULTIPLE",
}
VERDICT_BY_ALERTS = ["APROBADO", "OBSERVADO", "OBSERVADO", "RECHAZADO"]


@dataclass
class Batch:
    """Validation result for a file or staged batch. ``lots`` is set if it matches the schema."""

    batch_id: int
    status: str
    lots: list[dict] = field(default_factory=list)
    faults: list[tuple] = field(default_factory=list)


def validate_files(data_dir: str) -> list[Batch]:
    files = sorted(read_rows(data_dir, "batch_files"), key=lambda row: row["batch_id"])
    return [validate_file(row["batch_id"], row["body"]) for row in files]


def validate_file(batch_id: int, body: str | None) -> Batch:
    if body is None:
        return Batch(batch_id, "missing")
    try:
        document = json.loads(body)
    except ValueError:
        return Batch(batch_id, "malformed")
    return _validate_document(batch_id, document)


def validate_staged_batches(data_dir: str) -> list[Batch]:
    """Rebuild each staged batch as a nested document and validate it."""
    batches = {}

    def get_or_create_lot(row: dict) -> dict:
        lots = batches.setdefault(row.pop("batch_id"), {})
        return lots.setdefault(row.pop("lot_pos"), {"lecturas": []})

    for row in read_rows(data_dir, "batch_lots"):
        get_or_create_lot(row).update(row)
    for row in sorted(
        read_rows(data_dir, "batch_readings"), key=lambda r: r.pop("reading_pos")
    ):
        get_or_create_lot(row)["lecturas"].append(row)
    return [
        _validate_document(
            batch_id, {"lotes": [lots[position] for position in sorted(lots)]}
        )
        for batch_id, lots in sorted(batches.items())
    ]


def _validate_document(batch_id: int, document) -> Batch:
    errors = []
    parsed = _parse_with_schema(document, {"lotes": [LOT_SCHEMA]}, [], errors)
    if errors:
        return Batch(batch_id, "format_error", faults=errors)
    errors = list(_find_domain_violations(parsed["lotes"]))
    return Batch(batch_id, "domain_error" if errors else "ok", parsed["lotes"], errors)


def _parse_with_schema(value, schema, path: list, errors: list):
    def record_error(rule: str, *subpath: str) -> None:
        errors.append((".".join(map(str, [*path, *subpath])), rule))

    if isinstance(schema, type):
        try:
            return {str: _parse_text, float: _parse_number, datetime: _parse_timestamp}[
                schema
            ](value)
        except ValueError as error:
            return record_error(str(error))
    if type(value) is not type(schema):
        return record_error("wrong_type")
    if isinstance(schema, list):
        items = [
            _parse_with_schema(item, schema[0], [*path, i], errors)
            for i, item in enumerate(value)
        ]
        return items or record_error("empty_list")
    parsed = {}
    for key in schema | value:
        if key in schema and key in value:
            parsed[key] = _parse_with_schema(
                value[key], schema[key], [*path, key], errors
            )
        else:
            record_error("missing" if key in schema else "unknown_field", key)
    return parsed


def _require(condition, rule: str) -> None:
    if not condition:
        raise ValueError(rule)


def _parse_text(value) -> str:
    _require(type(value) is str, "wrong_type")
    _require(value.strip(), "blank")
    return value.strip()


def _parse_number(value) -> float:
    _require(type(value) in (str, int, float), "wrong_type")
    number_pattern = r"NaN|-?Infinity|-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?"
    _require(
        type(value) is not str or re.fullmatch(number_pattern, value), "bad_number"
    )
    _require(math.isfinite(float(value)), "not_finite")
    return float(value)


def _parse_timestamp(value) -> datetime:
    _require(type(value) in (str, int, float, datetime), "wrong_type")
    try:
        if type(value) is str:
            value = datetime.fromisoformat(value)
        elif type(value) is not datetime:
            unit = "milliseconds" if abs(value) > 2e10 else "seconds"
            value = datetime(1970, 1, 1, tzinfo=UTC) + timedelta(**{unit: value})
    except (ValueError, OverflowError):
        raise ValueError("bad_time") from None
    _require(value.tzinfo, "bad_time")
    return value


def _find_domain_violations(lots: list[dict]):
    for position, lot in enumerate(lots):
        t_min, t_max, p_min, p_max = (lot[name] for name in LIMITS)
        passed = {
            (None, "cycle_interval"): lot["inicio"] < lot["fin"],
            (None, "temperature_limits"): t_min <= t_max,
            (None, "pressure_limits"): p_min <= p_max,
            (None, "negative_limit"): min(p_min, p_max) >= 0,
        }
        for reading_number, reading in enumerate(lot["lecturas"], start=1):
            passed[reading_number, "negative_pressure"] = reading["presion"] >= 0
            passed[reading_number, "outside_cycle"] = _interval_contains(
                lot, reading["fecha_hora"]
            )
        yield from (
            (position, lot["lote_id"], *check) for check in passed if not passed[check]
        )


def _interval_contains(lot: dict, timestamp: datetime) -> bool:
    return lot["inicio"] <= timestamp <= lot["fin"]


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def find_alerts(lot: dict) -> list[dict]:
    alerts = []
    for reading in lot["lecturas"]:
        out_of_range = [
            m
            for m in MEASURES
            if not lot[f"{m}_minima"] <= reading[m] <= lot[f"{m}_maxima"]
        ]
        if out_of_range:
            values = {measure: round(reading[measure], 3) for measure in MEASURES}
            timestamp = format_timestamp(reading["fecha_hora"])
            alert_class = ALERT_CLASSES[tuple(out_of_range)]
            alerts.append(
                {"fecha_hora": timestamp, **values, "clasificacion": alert_class}
            )
    return alerts


def verdict_of(lot: dict) -> str:
    return VERDICT_BY_ALERTS[min(len(find_alerts(lot)), 3)]


def summarize_lot(lot: dict) -> dict:
    num_readings = len(lot["lecturas"])
    num_alerts = len(find_alerts(lot))
    summary = {
        "total_lecturas": num_readings,
        "lecturas_normales": num_readings - num_alerts,
        "lecturas_con_alerta": num_alerts,
    }
    for measure in MEASURES:
        values = [reading[measure] for reading in lot["lecturas"]]
        mean = float(sum(map(Fraction, values))) / num_readings
        for name, value in (
            ("promedio", mean),
            ("minima", min(values)),
            ("maxima", max(values)),
        ):
            summary[f"{measure}_{name}"] = round(value, 3)
    return summary | {
        "porcentaje_cumplimiento": round(
            100 * (num_readings - num_alerts) / num_readings, 2
        )
    }


def count_verdicts(lots: list[dict]) -> dict:
    verdicts = Counter(map(verdict_of, lots))
    counts = {f"lotes_{label.lower()}s": verdicts[label] for label in VERDICT_BY_ALERTS}
    return {"total_lotes": len(lots), **counts}


def build_report_rows(batch: Batch) -> list[dict]:
    sorted_lots = sorted(enumerate(batch.lots), key=lambda item: item[1]["inicio"])
    return [
        {"batch_id": batch.batch_id, "lot_pos": lot_pos, "report_pos": report_pos}
        | {name: lot[name] for name in (*TEXTS, *INTERVAL)}
        | {"estado": verdict_of(lot), **summarize_lot(lot)}
        for report_pos, (lot_pos, lot) in enumerate(sorted_lots)
    ]


def stored(value: float) -> Decimal:
    return Decimal(repr(max(-1e9, min(value, 1e9)))).quantize(
        Decimal("0.001"), ROUND_HALF_UP
    )


class ReferenceStore:
    """Lots keyed by code, each with a ``header`` (if it has a cycle) and ``readings`` by timestamp."""

    def __init__(self, data_dir: str | None = None):
        self.lots: dict[str, dict] = {}
        if data_dir is None:
            return
        autoclave_codes = {
            row["autoclave_id"]: row["codigo"]
            for row in read_rows(data_dir, "autoclave")
        }
        cycles_by_lot = {
            row["lote_id"]: row for row in read_rows(data_dir, "ciclo_esterilizacion")
        }
        readings_by_cycle = {}
        for row in read_rows(data_dir, "lectura"):
            readings_by_cycle.setdefault(row["ciclo_id"], {})[row["fecha_hora"]] = row
        for lot in read_rows(data_dir, "lote"):
            cycle = cycles_by_lot.get(lot["lote_id"])
            record = self.lots[lot["codigo"]] = {"header": None, "readings": {}}
            if cycle:
                record["header"] = (
                    lot
                    | cycle
                    | {"autoclave": autoclave_codes.get(cycle["autoclave_id"])}
                )
                record["readings"] = readings_by_cycle.get(cycle["ciclo_id"], {})

    def load(self, batch: Batch) -> dict:
        outcome, upserts = self._try(batch) if batch.status == "ok" else ("invalid", {})
        existing_lots = {code: self.lots[code] for code in upserts if code in self.lots}
        self.lots |= upserts
        reading_counts = [
            sum(len(lot["readings"]) for lot in lots.values())
            for lots in (upserts, existing_lots)
        ]
        return {
            "batch_id": batch.batch_id,
            "outcome": outcome,
            "new_lots": len(upserts) - len(existing_lots),
            "new_readings": reading_counts[0] - reading_counts[1],
        }

    def _try(self, batch: Batch) -> tuple[str, dict]:
        if not all(map(self._fits, batch.lots)):
            return "does_not_fit", {}
        upserts = {}
        lineage = {"batch_id": batch.batch_id}
        for lot in batch.lots:
            code = lot["lote_id"]
            existing_readings = (
                upserts.get(code) or self.lots.get(code) or {"readings": {}}
            )["readings"]
            if not all(
                _interval_contains(lot, timestamp) for timestamp in existing_readings
            ):
                return "interval_conflict", {}
            incoming_readings = {
                row["fecha_hora"]: {m: stored(row[m]) for m in MEASURES} | lineage
                for row in lot["lecturas"]
            }
            header = lot | {name: stored(lot[name]) for name in LIMITS}
            upserts[code] = {
                "header": header,
                "readings": existing_readings | incoming_readings,
            }
        return "loaded", upserts

    @staticmethod
    def _fits(lot: dict) -> bool:
        numbers = [lot[n] for n in LIMITS] + [
            r[m] for r in lot["lecturas"] for m in MEASURES
        ]
        fits_precision = all(abs(stored(number)) < 10_000 for number in numbers)
        return (
            fits_precision and len(lot["lote_id"]) <= 50 and len(lot["autoclave"]) <= 30
        )
