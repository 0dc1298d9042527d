"""Test language predictions against a reference out-of-place distance and held-out labels."""

from collections import Counter
from itertools import groupby

import pytest

from heatledger.llm.language_id import identify_languages, build_language_profiles
from heatledger.llm.queries import document_languages
from tests.support.tables import read_rows

DOC_SCHEMA = "doc_id bigint, text string, lang string"
PROFILE_SIZE = 40


def reference_profile(texts):
    runs = (groupby((text or "").lower(), str.isalpha) for text in texts)
    words = [
        f" {''.join(run)} "
        for text_runs in runs
        for is_word, run in text_runs
        if is_word
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    ranked = sorted(
        set(counts) - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:PROFILE_SIZE])}


def reference_prediction(text, profiles):
    doc_profile = reference_profile([text])
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(profile[g] - rank) if g in profile else PROFILE_SIZE
                for g, rank in doc_profile.items()
            ),
            language,
        )
        for language, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (PROFILE_SIZE * len(doc_profile)))


def test_predictions_match_brute_force(table, prose):
    tied_text = prose(80, "ch ü sch en")
    labelled = [
        (prose(200), "aa"),
        (tied_text, "cc"),
        (tied_text, "bb"),
        (prose(90, "да нет ми"), "ru"),
    ]
    unlabelled = [
        None,
        "",
        "12 !?",
        "語",
        "Üsch",
        prose(40_000),
        prose(4, "да ми"),
        prose(9),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([*labelled, (None, "aa"), *zip(unlabelled, [None] * 9)])
    ]
    docs = table([*rows, rows[-1], (None, "no id", "zz")], DOC_SCHEMA)
    profiles = {language: reference_profile([text]) for text, language in labelled}
    actual = identify_languages(
        docs, build_language_profiles(docs, PROFILE_SIZE), PROFILE_SIZE
    ).collect()
    expected = [
        (n, *reference_prediction(text, profiles)) for n, text, _ in [*rows, rows[-1]]
    ]
    assert sorted(map(tuple, actual)) == expected


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = document_languages(spark, sample_dir).filter("held_out").collect()
    assert sum(row.lang_pred == ground_truth[row.doc_id] for row in rows) > 0.98 * len(
        rows
    )


def test_empty_input_and_empty_profiles(table):
    empty_df = table([], DOC_SCHEMA)
    profiles = build_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert identify_languages(
        table([(1, "a", None)], DOC_SCHEMA), profiles
    ).first() == (1, "und", 0.0)
