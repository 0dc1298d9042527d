"""Test the toxicity classifier's components and held-out accuracy. Toxic examples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from heatledger.llm import boosting
from heatledger.llm.queries import toxicity_scores
from heatledger.llm.toxicity import fit_toxicity
from heatledger.llm.toxicity_features import FEATURES, Lexicon, extract_dense_features
from tests.support.tables import read_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_features_capture_obfuscation_second_person_and_capitalization():
    texts = pa.array(["YOU 1d10t!!", "idiot said the grakkel", "", "you"])
    lexicon = Lexicon(pa.array(["grak*"]), np.array([[0.9]]))
    features = dict(
        zip(
            FEATURES,
            extract_dense_features(texts, lexicon, np.zeros(4, int)).T.tolist(),
        )
    )
    assert features["insult_density"] == [0.5, 0.25, 0, 0]
    assert features["sure_count"] == [0, 1, 0, 0]
    assert features["second_person_proximity"] == [1, 0, 0, 0]
    assert features["obfuscation_rate"] == [0.5, 0, 0, 0]
    assert features["capital_rate"] == [3 / 11, 0, 0, 0]
    assert features["punctuation_rate"] == [2 / 11, 0, 0, 0]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = boosting.fit_boosted_trees(
        features[:2000], labels[:2000], rounds=40, depth=3
    )
    assert (
        np.mean((boosting.predict_proba(trees, features[2000:]) > 0.5) == labels[2000:])
        > 0.97
    )


def test_isotonic_regression_pools_adjacent_violators():
    curve = boosting.fit_isotonic_regression(
        np.array([1.0, 2, 3, 3, 4, 6]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert curve.tolist() == [[1, 3, 6], [0, 0.5, 1]]


def test_learns_unknown_insults_from_bounded_sample(corpus, table, prose):
    toxic_flags = [n % 4 == 0 for n in range(500)]
    texts = [
        f"{prose(30)} {f'grak{prose(1)} ' * 2 * is_toxic}{prose(9 - 2 * is_toxic)}"
        for is_toxic in toxic_flags
    ]
    labels = [
        *enumerate(map(int, toxic_flags[:400])),
        (0, 0),
        (1, None),
        (None, 1),
        (500, 0),
        (999, 1),
    ]
    docs = corpus([*texts, None, "", prose(100_000)])
    rows = (
        fit_toxicity(docs, table(labels, LABEL_SCHEMA), max_rows=300)
        .score(docs)
        .collect()
    )
    assert len(rows) == 504 and all(0 <= row.score <= 1 for row in rows)
    assert [row.predicted for row in sorted(rows)[401:]] == [
        *toxic_flags[400:],
        0,
        0,
        0,
    ]


def test_learns_shared_word_prefix_from_two_texts(corpus, table, prose):
    texts = [
        "grakel grakon graku",
        "grakish grakest graky",
        *(prose(30) for _ in range(10)),
    ]
    labels = table([(n, int(n < 2)) for n in range(12)], LABEL_SCHEMA)
    lexicon = fit_toxicity(corpus(texts), labels).lexicon
    weights = dict(zip(lexicon.terms.to_pylist(), lexicon.weights[:, -1]))
    assert weights.keys() == {"gra*", "grak*"} and weights["grak*"] > 0.5


def test_auc_on_held_out_documents(spark, sample_dir):
    ground_truth = {
        row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")
    }
    rows = toxicity_scores(spark, sample_dir).filter("held_out").collect()
    clean_scores, toxic_scores = (
        [r.score for r in rows if ground_truth.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(np.greater.outer(toxic_scores, clean_scores)) > 0.8


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_and_empty_input(corpus, table, labels):
    docs = corpus(["a", None])
    model = fit_toxicity(docs, table(labels, LABEL_SCHEMA))
    assert [row.score for row in model.score(docs).collect()] == pytest.approx(
        [model.base_rate] * 3, abs=0.01
    )
    assert model.score(corpus([])).collect() == []
