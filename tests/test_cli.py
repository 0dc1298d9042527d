"""Test the command-line interface against local directories."""

import json
import shutil
from pathlib import Path

import pytest

from heatledger.cli import main
from heatledger.sources.store import Store
from heatledger.sources.table_set import TableSet

pytestmark = pytest.mark.usefixtures("spark")


def make_batch_json(**overrides) -> str:
    lot = {
        "lote_id": " CAB-0412 ",
        "producto": "Caballa en salmuera añeja",
        "autoclave": "RT-7",
        "inicio": "2026-04-12T08:00:00+02:00",
        "fin": "2026-04-12T07:10:00Z",
        "temperatura_minima": 117,
        "temperatura_maxima": 121.5,
        "presion_minima": 1.25,
        "presion_maxima": 2,
        "lecturas": [
            {
                "fecha_hora": "2026-04-12T09:10:00+02:00",
                "temperatura": 121.5004,
                "presion": 2.0035,
            },
            {
                "fecha_hora": "2026-04-12T06:00:00Z",
                "temperatura": "117",
                "presion": 1.25,
            },
        ],
    }
    return json.dumps({"lotes": [lot | overrides]})


def test_invalid_files_set_exit_code_without_blocking_valid_files(
    spark, tmp_path, capsys
):
    # The invalid files are synthetic test data.
    files = {
        "a/good.json": make_batch_json().encode(),
        "b/empty.json": b"",
        "b/latin.json": '{"lotes": "año"}'.encode("latin-1"),
        "c inverted.json": make_batch_json(presion_minima=3).encode(),
        "d.json": make_batch_json(autoclave="M" * 31).encode(),
        "notes.txt": b"not an input",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    command = ["report", str(tmp_path / "in"), "--output"]
    assert main([*command, str(tmp_path / "checked")]) == 2
    assert (
        main([*command, str(tmp_path / "out"), "--store", str(tmp_path / "store")]) == 3
    )

    rejected_df = TableSet(spark, str(tmp_path / "out")).read("rejected")
    outcomes = dict(rejected_df.select("batch_id", "outcome").collect())
    assert outcomes == {
        2: "malformed",
        3: "malformed",
        4: "domain_error",
        5: "does_not_fit",
    }
    assert [path.name for path in (tmp_path / "out/reports").rglob("*.json")] == [
        "good.json"
    ]
    readings_df = Store(spark, str(tmp_path / "store")).tables.readings
    assert sorted(str(row.presion) for row in readings_df.collect()) == [
        "1.250",
        "2.004",
    ]
    capsys.readouterr()
    assert main(["query", "alerted_lots", str(tmp_path / "store")]) == 0
    assert "CAB-0412" in capsys.readouterr().out


def test_missing_input_and_unwritable_output(tmp_path):
    input_path = tmp_path / "in.json"
    assert main(["report", str(input_path), "--output", str(tmp_path / "out")]) == 2
    input_path.write_text(make_batch_json())
    assert (
        main(["report", str(input_path), "--output", str(input_path / "below a file")])
        == 3
    )


def test_query_requires_only_tables_it_reads(awkward_dir, tmp_path):
    for name in ("ciclo_esterilizacion", "lectura"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", tmp_path)
    assert main(["query", "rolling_alert_rate", str(tmp_path)]) == 0
    with pytest.raises(Exception, match="there is no table lote"):
        main(["query", "verdict_rollup", str(tmp_path)])


def test_named_query_accepts_parameters(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "worst_lots_per_autoclave", awkward_dir]
    assert main([*command, "places=2", "--save", str(tmp_path / "rows")]) == 0
    assert {
        row.place for row in spark.read.parquet(str(tmp_path / "rows")).collect()
    } == {1, 2}
    assert main([*command, "plaecs=2"]) == 2
    assert main(["list"]) == 0
    assert "worst_lots_per_autoclave [places=5]" in capsys.readouterr().out
