"""A hot key with a third of all rows is spread across partitions, even with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from heatledger.llm.exact_dedup import exact_duplicates
from heatledger.llm.html_extraction import extract_main_text
from heatledger.llm.licenses import scan_licenses
from heatledger.llm.simhash import near_duplicates

NUM_ROWS = 900
GROUP_NAMES = ["hot" if n % 3 == 0 else f"rare{n}" for n in range(NUM_ROWS)]


@pytest.fixture(autouse=True)
def large_joins(settings, monkeypatch):
    """Disable broadcast joins and AQE so that small tables are joined like large ones."""
    monkeypatch.setattr("heatledger.llm.corpus.BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def assert_balanced_and_collect(df, column):
    """Assert that no partition is skewed, then return the column's values ordered by ID."""
    rows = sorted(df.select(df.columns[0], column, F.spark_partition_id()).collect())
    _, values, partition_ids = zip(*rows)
    assert max(map(partition_ids.count, set(partition_ids))) < NUM_ROWS / 8
    return list(values)


def test_exact_dedup_handles_text_skew(table):
    docs = table(list(enumerate(GROUP_NAMES)), "doc_id bigint, text string")
    assert assert_balanced_and_collect(exact_duplicates(docs), "group_size") == list(
        map(GROUP_NAMES.count, GROUP_NAMES)
    )


def test_near_dedup_handles_fingerprint_skew(table):
    docs = table(list(enumerate(GROUP_NAMES)), "doc_id bigint, text string")
    assert assert_balanced_and_collect(near_duplicates(docs), "component_id") == list(
        map(GROUP_NAMES.index, GROUP_NAMES)
    )


def test_html_extraction_handles_host_skew(table):
    texts = [f"Story number {n}." for n in range(NUM_ROWS)]
    rows = [
        (n, f"http://{GROUP_NAMES[n]}.example/{n}", f"<p>{texts[n]}</p>")
        for n in range(NUM_ROWS)
    ]
    pages = table(rows, "page_id bigint, url string, html string")
    assert assert_balanced_and_collect(extract_main_text(pages), "text") == texts


def test_license_scan_handles_directory_skew(table):
    rows = [(n, f"{GROUP_NAMES[n]}/{n}.txt", "") for n in range(1, NUM_ROWS)]
    rows.append((0, "hot/LICENSE", "SPDX-License-Identifier: MIT"))
    files = table(rows, "doc_id bigint, path string, text string")
    expected = ["MIT" if name == "hot" else None for name in GROUP_NAMES]
    assert assert_balanced_and_collect(scan_licenses(files), "license") == expected
