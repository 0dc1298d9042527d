"""Test license detection and inheritance from the nearest license file, using synthetic files."""

import math
from collections import Counter
from itertools import pairwise, product
from textwrap import fill

import pytest

from heatledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from heatledger.llm.licenses import UNRECOGNIZED, scan_licenses

FILE_SCHEMA = "doc_id bigint, path string, text string"


def header(license_id, prefix):
    notice = fill(
        TEMPLATES[license_id][0], 60, initial_indent=prefix, subsequent_indent=prefix
    )
    return f"{prefix}Copyright 2031 Example Ltd. All rights reserved.\n{prefix}\n{notice}\n"


def test_own_and_inherited_licenses(table, prose):
    files = [
        ("a/LICENSE", header("MIT", ""), ("MIT", "own", 0)),
        ("a/src/deep/x.py", "print(1)", ("MIT", "inherited", 0)),
        (
            "a/src/y.py",
            header("Apache-2.0", "# ") + "import os",
            ("Apache-2.0", "own", 2),
        ),
        ("a/vendor/COPYING.txt", header("GPL-2.0", ""), ("GPL-2.0", "own", 3)),
        ("./a//vendor/z/n.c", None, ("GPL-2.0", "inherited", 3)),
        ("a/vendor/LICENSE-same", header("GPL-2.0", ""), ("GPL-2.0", "own", 5)),
        ("a/b.c", header("BSD-3-Clause", "// ") + "int n;", ("BSD-3-Clause", "own", 6)),
        ("a/c.c", header("BSD-2-Clause", "// ") + "int n;", ("BSD-2-Clause", "own", 7)),
        ("a/odd/licence.md", "Ask us first.", (UNRECOGNIZED, "own", 8)),
        ("a/odd/license.py", "", (UNRECOGNIZED, "inherited", 8)),
        (
            "ab/x.txt",
            "The driving license was released under a bridge.",
            (None, "none", None),
        ),
        (
            None,
            prose(50_000) + "\nLicensed under CC BY-NC 4.0.",
            ("CC-BY-NC-4.0", "own", 11),
        ),
        (None, None, (None, "none", None)),
        ("", "All rights reserved.", (ALL_RIGHTS_RESERVED, "own", 13)),
        (
            "s.rs",
            "// SPDX-License-Identifier: MPL-2.0\nfn f() {}",
            ("MPL-2.0", "own", 14),
        ),
    ]
    rows = [(n, path, text) for n, (path, text, _) in enumerate(files)]
    actual = sorted(
        scan_licenses(
            table([rows[0], *rows, (None, "LICENSE", "")], FILE_SCHEMA)
        ).collect()
    )
    expected = [expected_row for *_, expected_row in [files[0], *files]]
    assert [(row.license, row.origin, row.licensed_by) for row in actual] == expected


def test_cosine_similarity_matches_brute_force(table):
    def compute_tf(text):
        counts = Counter([*text.split(), *pairwise(text.split())])
        return {term: 1 + math.log(count) for term, count in counts.items()}

    templates = {"x": ["free license to use use"], "y": ["no license to sell"]}
    texts = [variants[0] for variants in templates.values()] + [
        f"spdx license identifier {n}" for n in "xy"
    ]
    doc_frequencies = Counter(term for text in texts for term in compute_tf(text))
    idf = {
        term: 1 + math.log(5 / (1 + count)) for term, count in doc_frequencies.items()
    }
    notice = "a free license to use"
    a, b = (
        {t: tf * idf.get(t, 1) for t, tf in compute_tf(s).items()}
        for s in (notice, texts[0])
    )
    cosine = (
        sum(a[t] * b.get(t, 0) for t in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    (row,) = scan_licenses(table([(1, "f", notice)], FILE_SCHEMA), templates).collect()
    assert (row.license, row.cosine) == ("x", pytest.approx(cosine, abs=1e-6))


def test_detects_license_from_name_only(table):
    files = [
        ("LICENSE", header("MIT", ""), ("MIT", "own")),
        (
            "a.md",
            "A photo of a kettle\nCC BY-NC 4.0\nTaken at noon",
            ("CC-BY-NC-4.0", "own"),
        ),
        (
            "b/LICENSE",
            "Creative Commons Attribution 4.0 International",
            ("CC-BY-4.0", "own"),
        ),
        ("b/c.txt", "", ("CC-BY-4.0", "inherited")),
    ]
    rows = [(n, path, text) for n, (path, text, _) in enumerate(files)]
    actual = sorted(scan_licenses(table(rows, FILE_SCHEMA)).collect())
    assert [(row.license, row.origin) for row in actual] == [
        expected for *_, expected in files
    ]


def test_prefilter_keeps_all_lines_that_reach_similarity_threshold(table):
    texts = [text.split() for variants in TEMPLATES.values() for text in variants]
    lines = {
        " ".join(t[i : i + n]) for t in texts for i in range(len(t)) for n in (2, 4, 25)
    }
    # License files are always scored, so submit each line as one too for an unfiltered baseline.
    cases = enumerate(product(sorted(lines), ("plain/{}", "{}/LICENSE")))
    rows = [(n, path.format(n), line) for n, (line, path) in cases]
    cosines = [
        row.cosine for row in sorted(scan_licenses(table(rows, FILE_SCHEMA)).collect())
    ]
    assert cosines[::2] == cosines[1::2]
    assert 0 < cosines.count(None) < len(cosines)


def test_empty_input(table):
    assert scan_licenses(table([], FILE_SCHEMA)).collect() == []
