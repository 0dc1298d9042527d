"""Tests for exact deduplication based on chunk hashes."""

import duckdb
import pytest
from pyspark.sql import functions as F

from heatledger.llm.exact_dedup import (
    chunk_recipes,
    drop_exact_duplicates,
    exact_duplicates,
)
from heatledger.llm.queries import EXACT_COPIES_SQL, exact_copies
from tests.support.tables import assert_same_rows


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        result = connection.sql(EXACT_COPIES_SQL)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize("digest", [F.xxhash64, F.length])
def test_groups_only_identical_texts_despite_hash_collisions(corpus, prose, digest):
    a = "a" * 600 + "\n"
    b = "b" * 600 + "\n"
    long_text = prose(60_000) + "x🙂" * 9000
    texts = [
        a + b,
        b + a,
        a + b,
        a + a,
        a,
        None,
        "",
        " ",
        "Ab",
        "ab",
        long_text,
        long_text + ".",
        long_text,
    ]
    actual = exact_duplicates(corpus(texts), digest).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    groups = [
        [n for n, other in enumerate(texts) if (other or "") == (t or "")]
        for t in texts
    ]
    expected = [(n, max(ids), len(ids), n == max(ids)) for n, ids in enumerate(groups)]
    assert sorted(map(tuple, actual.collect())) == expected


def test_insertion_changes_only_the_containing_chunk(corpus, prose):
    text = "".join(f"{prose(150)}\n" for _ in range(8))
    rows = sorted(chunk_recipes(corpus([text, "new " + text])).collect())
    assert [a == b for a, b in zip(rows[0].recipe, rows[1].recipe)] == [False] + [
        True
    ] * 7


def test_removes_duplicates_and_preserves_columns(corpus):
    docs = corpus(["repeated row", "copy", "copy", None, ""])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 4]


def test_handles_empty_corpus(corpus):
    assert exact_duplicates(corpus([])).collect() == []
