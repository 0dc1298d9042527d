"""Language identification using rank-order profiles of character n-grams.

See Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most frequent
lowercased n-grams of one to three characters, with each run of non-letters replaced by a space. The
predicted language is the one with the smallest out-of-place distance to the document's profile.
"""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.llm.batches import Columns, count_by_key, map_slices
from heatledger.llm.corpus import select_doc_texts

UNDETERMINED = "und"
# An n-gram is stored as bit-packed code points; three fit in a signed 64-bit integer.
CODE_BITS = 21
SPACE = ord(" ")
MAX_PROFILE_ROWS = 2_000_000


class _ProfileIndex(NamedTuple):
    """All profile entries, sorted by n-gram."""

    languages: np.ndarray
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray


def build_language_profiles(docs: DataFrame, profile_size: int = 1000) -> DataFrame:
    """Return ``(lang, gram, rank)`` for the ``profile_size`` most frequent n-grams per language.

    Ranks start at 0, and ties go to the shorter n-gram, then to lower code points. Rows with a null
    language are ignored, and duplicate rows are each counted.
    """
    labeled_docs = select_doc_texts(docs, "lang").filter("lang IS NOT NULL")
    counts = count_by_key(
        labeled_docs, _count_ngrams, "lang string, gram bigint", "uses bigint"
    )
    row_num = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    top_ngrams = counts.withColumn("place", row_num).filter(
        F.col("place") <= profile_size
    )
    return top_ngrams.selectExpr("lang", "gram", "place - 1 AS rank")


def identify_languages(
    docs: DataFrame, profiles: DataFrame, profile_size: int = 1000
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, including duplicates.

    The distance sums the rank differences of a text's ``profile_size`` most frequent n-grams, with
    a penalty of ``profile_size`` for each one missing from a profile. The score is
    ``1 - distance / max_distance``. Ties go to the language that sorts first. If a text has no
    letters or there are no profiles, the result is ``und`` with score 0.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        _collect_profile_index(profiles.filter(F.col("rank") < profile_size))
    )

    def predict_batch(rows: pa.RecordBatch) -> Columns:
        predictions = (
            _predict_language(text, index.value, profile_size)
            for text in rows["text"].to_pylist()
        )
        return rows["doc_id"], *zip(*predictions)

    return map_slices(
        select_doc_texts(docs),
        predict_batch,
        "doc_id bigint, lang_pred string, score double",
    )


def _collect_profile_index(profiles: DataFrame) -> _ProfileIndex:
    entries = profiles.limit(MAX_PROFILE_ROWS + 1).toArrow().sort_by("gram")
    if len(entries) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"all profiles together may hold {MAX_PROFILE_ROWS} n-grams at most"
        )
    languages, lang_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return _ProfileIndex(
        languages, entries["gram"].to_numpy(), lang_idx, entries["rank"].to_numpy()
    )


def _predict_language(
    text: str, index: _ProfileIndex, profile_size: int
) -> tuple[str, float]:
    if not (index.gram.size and any(map(str.isalpha, text))):
        return UNDETERMINED, 0.0
    ngrams, counts = np.unique(_extract_ngrams(text), return_counts=True)
    doc_profile = ngrams[np.argsort(-counts, kind="stable")[:profile_size]]
    starts = np.searchsorted(index.gram, doc_profile)
    num_matches = np.searchsorted(index.gram, doc_profile, "right") - starts
    doc_rank = np.repeat(np.arange(len(doc_profile)), num_matches)
    entry_idx = (
        np.arange(len(doc_rank))
        + (starts - np.cumsum(num_matches) + num_matches)[doc_rank]
    )
    match_scores = profile_size - np.abs(index.rank[entry_idx] - doc_rank)
    scores = np.bincount(index.language[entry_idx], match_scores, len(index.languages))
    return index.languages[scores.argmax()], scores.max() / (
        profile_size * len(doc_profile)
    )


def _count_ngrams(rows: pa.RecordBatch) -> Columns:
    languages, ngrams, counts = [], [], []
    by_language = (
        pa.table(rows).group_by("lang", use_threads=False).aggregate([("text", "list")])
    )
    for language, texts in zip(
        by_language["lang"], by_language["text_list"].to_pylist()
    ):
        lang_ngrams, lang_counts = np.unique(
            np.concatenate(list(map(_extract_ngrams, texts))), return_counts=True
        )
        languages.append(pa.repeat(language, len(lang_ngrams)))
        ngrams.append(lang_ngrams)
        counts.append(lang_counts)
    return pa.concat_arrays(languages), np.concatenate(ngrams), np.concatenate(counts)


def _extract_ngrams(text: str) -> np.ndarray:
    """Return the character n-grams of every word, padding each word with a space on both sides."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_word_char = _word_character_mask()[code_points]
    keep_mask = is_word_char | np.concatenate(([True], is_word_char[:-1]))
    unigrams = np.where(is_word_char, code_points, SPACE)[keep_mask].astype(np.int64)
    bigrams = unigrams[:-1] << CODE_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << CODE_BITS | unigrams[2:]
    return np.concatenate(
        (unigrams[unigrams != SPACE], bigrams, trigrams[unigrams[1:-1] != SPACE])
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask over all code points that is true for letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array([category[0] in "LM" for category in categories])
