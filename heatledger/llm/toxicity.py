"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Part of the lexicon is learned from the labels. To prevent target leakage from terms that only
memorize a training text, each fold's features are computed with out-of-fold lexicon weights,
learned from the other folds.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm import boosting
from heatledger.llm.batches import Columns, count_by_key, map_slices
from heatledger.llm.corpus import select_doc_texts
from heatledger.llm.toxicity_features import (
    WEIGHT_TIERS,
    Lexicon,
    extract_dense_features,
    split_words,
)
from heatledger.session import frees_scratch, stash

FOLDS = 5
FULL_LEXICON_INDEX = FOLDS
# A text adds one vote to a term per distinct spelling that matches it, up to this cap.
MAX_VOTES = 4
# Weight of the uncalibrated probability, used to break ties between equal calibrated scores.
TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. Scores every text as ``base_rate`` unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: list[boosting.Tree] | None = None
    calibration: np.ndarray | None = None

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` per row, including duplicates and empty texts.

        ``predicted`` is 1 (toxic) if the score is at least ``threshold``.
        """
        scored = map_slices(
            select_doc_texts(docs), self._score_rows, "doc_id bigint, score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def _score_rows(self, rows: pa.RecordBatch) -> Columns:
        if self.trees is None:
            return rows["doc_id"], np.full(len(rows), self.base_rate)
        features = extract_dense_features(
            rows["text"], self.lexicon, np.full(len(rows), FULL_LEXICON_INDEX)
        )
        raw_scores = boosting.predict_proba(self.trees, features)
        return (
            rows["doc_id"],
            (1 - TIE_BREAK) * np.interp(raw_scores, *self.calibration)
            + TIE_BREAK * raw_scores,
        )


@frees_scratch
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_terms: int = 20_000,
    rounds: int = 60,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model to ``labels (doc_id, toxic)``, sampling at most ``max_rows`` documents by hash.

    Null labels are ignored, and a document with multiple labels is toxic if any is positive.
    Calibration is fitted on out-of-fold predictions.
    """
    sample = stash(_build_training_sample(docs, labels, max_rows))
    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return ToxicityModel(base_rate)
    lexicon = _learn_lexicon(sample, base_rate, max_terms)
    features, targets, fold_ids = _collect_training_examples(sample, lexicon)
    oof_scores = np.zeros(len(targets))
    for is_holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
        trees = boosting.fit_boosted_trees(
            features[~is_holdout], targets[~is_holdout], rounds, depth
        )
        oof_scores[is_holdout] = boosting.predict_proba(trees, features[is_holdout])
    trees = boosting.fit_boosted_trees(features, targets, rounds, depth)
    return ToxicityModel(
        base_rate, lexicon, trees, boosting.fit_isotonic_regression(oof_scores, targets)
    )


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, dropping exact and near duplicates by MinHash signature and label."""
    texts = select_doc_texts(docs)
    labels_by_doc = labels.filter("toxic IS NOT NULL").groupBy("doc_id")
    doc_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(texts, "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    hashes = F.expr("transform(split(text, ' '), word -> xxhash64(word))")
    signature = F.slice(F.sort_array(F.array_distinct(hashes)), 1, 4)
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(signature, "label")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select(
            "first.*",
            "label",
            F.pmod(F.hash("first.doc_id"), F.lit(FOLDS)).alias("fold"),
        )
    )


def _learn_lexicon(sample: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn the terms most predictive of toxicity, with out-of-fold and full-sample weights."""
    count_schema = ", ".join(
        f"clean_{fold} bigint, toxic_{fold} bigint" for fold in range(FOLDS)
    )
    counts = count_by_key(sample, _count_votes, "term string", count_schema)

    def sum_votes(class_name: str, holdout_fold: int) -> Column:
        return sum(
            F.col(f"{class_name}_{fold}")
            for fold in range(FOLDS)
            if fold != holdout_fold
        )

    def compute_weight(votes: Column) -> Column:
        return (_wilson_lower_bound(votes.toxic, votes.clean) - base_rate) / (
            1 - base_rate
        )

    vote_structs = (
        F.struct(
            sum_votes("toxic", holdout_fold).alias("toxic"),
            sum_votes("clean", holdout_fold).alias("clean"),
        )
        for holdout_fold in range(FULL_LEXICON_INDEX + 1)
    )
    weighted_terms = counts.filter(sum_votes("toxic", FULL_LEXICON_INDEX) > 1).select(
        "term", F.transform(F.array(*vote_structs), compute_weight).alias("weights")
    )
    max_weight = F.array_max("weights")
    threshold = min(WEIGHT_TIERS.values())
    top_terms = (
        weighted_terms.filter(max_weight >= threshold)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    weights = np.array([row.weights for row in top_terms]).reshape(
        -1, FULL_LEXICON_INDEX + 1
    )
    return Lexicon(
        pa.array([row.term for row in top_terms], pa.string()),
        weights * (weights >= threshold),
    )


def _count_votes(rows: pa.RecordBatch) -> Columns:
    """Count each term's votes by fold and label."""
    words = split_words(rows["text"])
    term_arrays = words.terms()
    terms = pa.concat_arrays(term_arrays).dictionary_encode()
    codes = terms.indices.to_numpy().astype(np.int64).reshape(len(term_arrays), -1)
    # A short word yields the same stem at several lengths; count it only once.
    is_distinct = np.diff(codes, axis=0, prepend=-1) != 0
    form_row_keys, _ = np.unique(
        words.code.astype(np.int64) * len(rows) + words.row, return_counts=True
    )
    form_idx, form_row_idx = np.divmod(form_row_keys, len(rows))
    term_row_keys = (codes[:, form_idx] * len(rows) + form_row_idx)[
        is_distinct[:, form_idx]
    ]
    unique_keys, votes = np.unique(term_row_keys, return_counts=True)
    term_idx, row_idx = np.divmod(unique_keys, len(rows))
    fold_label_idx = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy()
    counts = np.zeros((2 * FOLDS, len(terms.dictionary)), np.int64)
    np.add.at(counts, (fold_label_idx[row_idx], term_idx), np.minimum(votes, MAX_VOTES))
    return terms.dictionary, *counts


def _wilson_lower_bound(
    positives: Column, negatives: Column, z: float = 1.96
) -> Column:
    """Return the lower bound of the Wilson score interval for the positive rate."""
    margin = z * F.sqrt(
        F.zeroifnull(F.try_divide(positives * negatives, positives + negatives))
        + z * z / 4
    )
    return (positives + z * z / 2 - margin) / (positives + negatives + z * z)


def _collect_training_examples(
    sample: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, ...]:
    """Collect the sample's features, labels and folds to the driver, sorted by ``doc_id``."""

    def featurize_batch(rows: pa.RecordBatch) -> Columns:
        features = extract_dense_features(
            rows["text"], lexicon, rows["fold"].to_numpy()
        )
        return rows["doc_id"], rows["label"], rows["fold"], features.tolist()

    schema = "doc_id bigint, label int, fold int, features array<double>"
    table = map_slices(sample, featurize_batch, schema).toArrow().sort_by("doc_id")
    features, targets, fold_ids = (
        table[name].to_numpy() for name in ("features", "label", "fold")
    )
    return np.stack(features), targets, fold_ids
