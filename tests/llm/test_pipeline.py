"""Test that the packed output reflects every stage's filtering. Toxic examples are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from heatledger.operators.components import connected_components
from heatledger.session import shared_folder, stash
from heatledger.sources.folders import Folder

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = " ".join(f"question{n}" for n in range(20))


@pytest.fixture
def side_tables(tmp_path):
    """Return a directory of tables with one usable benchmark item and no usable labels."""
    tables = {
        "labels": {"doc_id": [None, 0, 99], "toxic": [1, None, 1]},
        "benchmark": {
            "item_id": [1, 1, 2, None],
            "text": [BENCHMARK_ITEM, BENCHMARK_ITEM, None, "first"],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("toxicity", [0, 0, 1, 2, 3, 4, 5]),
        ("exact_dedup", [0, 2, 3, 5]),
        ("simhash_near_dedup", [0, 0, 1, 4]),
        ("benchmark_decontamination", [0, 0, 1, 2, 3]),
    ],
)
def test_filter_leaves_retained_edge_case_rows_unchanged(
    spark, corpus, prose, side_tables, name, kept
):
    long_text = f"{prose(30_000)} {BENCHMARK_ITEM}"
    docs = corpus(["the first text", None, "", " \n", long_text, long_text])
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    result = stash(STAGES[name](spark, docs, side_tables))
    assert result.dtypes == docs.dtypes
    assert result.orderBy("doc_id").collect() == [rows_by_id[doc_id] for doc_id in kept]


def test_near_dedup_pair_search_avoids_broadcast(
    spark, corpus, side_tables, monkeypatch, capsys
):
    def explain_and_find_components(pairs):
        pairs.explain()
        return connected_components(pairs)

    monkeypatch.setattr(
        "heatledger.llm.simhash.connected_components", explain_and_find_components
    )
    deduped_df = STAGES["simhash_near_dedup"](
        spark, corpus(["a b c", "x y z", "X Y Z"]), side_tables
    )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 0, 1]


def test_packs_duplicate_null_and_empty_documents(spark, corpus, side_tables):
    pieces = STAGES["best_fit_packing"](
        spark, corpus(["a", None, ""]), side_tables
    ).collect()
    assert sorted((row.doc_id, row.length) for row in pieces) == [
        (0, 2),
        (0, 2),
        (1, 1),
        (2, 1),
    ]
    assert sorted(row.offset for row in pieces) == [0, 2, 4, 5]


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, corpus, side_tables, name):
    assert stash(STAGES[name](spark, corpus([]), side_tables)).collect() == []


def test_pipeline_applies_all_filters_end_to_end(spark, tmp_path, prose):
    benchmark_item = prose(30)
    long_text = prose(20_000)
    texts = [
        prose(30 + n % 23) + " you stupid idiot" * (n % 4 == 0) for n in range(200)
    ]
    texts += [
        texts[1],
        long_text,
        f"{long_text} ka",
        f"{prose(9)} {benchmark_item} {prose(9)}",
        None,
        "",
    ]
    ids = [*range(len(texts)), 2, None]
    tables = {
        "documents": {"doc_id": ids, "text": [*texts, texts[2], "no id"], "kept": ids},
        "labels": {
            "doc_id": range(160),
            "toxic": [int(n % 4 == 0) for n in range(160)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_item]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    scratch_dir = Folder(spark, shared_folder(spark))
    names_before = set(scratch_dir.names())

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [n for n in range(2, 200) if n % 4] + [200, 201, 205]
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == expected
    assert all(row.offset + row.length <= 2048 for row in pieces)
    assert (
        sum(
            name.startswith("stash") for name in set(scratch_dir.names()) - names_before
        )
        == 1
    )
