"""Vectorized extraction of dense features for toxicity classification."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heatledger.llm.batches import parent_row_indices

# Seed lists of abusive English words. Other words and languages are learned from the labels.
WORD_LISTS = {
    "insult": "dumb fool idiot idiots imbecile jerk loser losers moron morons stupid ugly".split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn fuck fucking shit".split(),
    "threat": "choke destroy die hang hate hurt kill murder punch shoot stab".split(),
}
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u tu toi vous votre du dich dir dein euch tú usted vosotros"
).split()
# Maps leetspeak digits and symbols back to letters, and removes separators between letters.
DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-#")
OBFUSCATION_PATTERN = r"\pL[0-9@$!*._#-]+\pL|^[013457]\pL\pL"
STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…"
STEM_LENGTHS = range(3, 8)
PROXIMITY_WINDOW = 4
# Minimum weight a learned term needs to count in each confidence tier.
WEIGHT_TIERS = {"suspect": 0.25, "likely": 0.5, "sure": 0.75}

FEATURES = (
    "log_words",
    *(f"{name}_density" for name in (*WORD_LISTS, *WEIGHT_TIERS)),
    *(f"{name}_count" for name in WEIGHT_TIERS),
    "strongest_term",
    "term_evidence",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)


class Lexicon(NamedTuple):
    """Learned terms, with one weight column per holdout fold and one for the full sample."""

    terms: pa.Array
    weights: np.ndarray


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``row`` indexes each word's text and ``code`` indexes ``forms``."""

    row: np.ndarray
    code: np.ndarray
    forms: pa.Array
    disguised: np.ndarray

    def terms(self) -> list[pa.Array]:
        """Return the normalized forms and their prefix stems, which end in an asterisk."""
        stems = (pc.utf8_replace_slice(self.forms, n, 2**31, "*") for n in STEM_LENGTHS)
        return [self.forms, *stems]

    def among(self, word_list: list[str]) -> np.ndarray:
        """Return a mask of the words that appear in ``word_list``."""
        return np.asarray(pc.is_in(self.forms, pa.array(word_list)))[self.code]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, then lowercase, strip outer punctuation and deobfuscate each word."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    forms = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(forms, OBFUSCATION_PATTERN)
    deobfuscated = [
        form.translate(DEOBFUSCATION_TABLE)
        for form in forms.filter(is_obfuscated).to_pylist()
    ]
    forms = pc.replace_with_mask(
        forms, is_obfuscated, pa.array(deobfuscated, forms.type)
    )
    codes = encoded.indices.to_numpy()
    is_word = pc.binary_length(forms).to_numpy()[codes] > 0
    return TokenizedTexts(
        parent_row_indices(token_lists)[is_word],
        codes[is_word],
        forms,
        np.asarray(is_obfuscated, bool),
    )


def extract_dense_features(
    texts: pa.Array, lexicon: Lexicon, weight_columns: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using that text's lexicon weight column."""
    words = split_words(texts)

    def sum_by_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(words.row, values, len(texts))

    n_words = np.maximum(sum_by_text(), 1)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    weights = _term_weights(words, lexicon, weight_columns)
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, words.row, weights)
    seed_masks = [words.among(word_list) for word_list in WORD_LISTS.values()]
    tier_masks = [weights >= threshold for threshold in WEIGHT_TIERS.values()]
    is_second_person = words.among(SECOND_PERSON)
    is_abusive = np.any([*seed_masks, weights >= WEIGHT_TIERS["likely"]], axis=0)
    char_counts = (
        pc.count_substring_regex(texts, pattern)
        for pattern in (r"\p{Lu}", r"[\pP\pS]", "[!?]")
    )
    return np.column_stack(
        [
            np.log(n_words),
            *(sum_by_text(mask) / n_words for mask in (*seed_masks, *tier_masks)),
            *(sum_by_text(mask) for mask in tier_masks),
            max_weights,
            sum_by_text(weights**3) / np.sqrt(n_words),
            sum_by_text(is_second_person) / n_words,
            sum_by_text(is_abusive * _proximity(words.row, is_second_person))
            / np.maximum(sum_by_text(is_abusive), 1),
            *(count.to_numpy() / n_chars for count in char_counts),
            sum_by_text(words.disguised[words.code]) / n_words,
        ]
    )


def _term_weights(
    words: TokenizedTexts, lexicon: Lexicon, weight_columns: np.ndarray
) -> np.ndarray:
    """Return each word's maximum lexicon weight across its normalized form and stems."""
    weights = np.zeros((len(words.forms), lexicon.weights.shape[1]))
    for terms in words.terms():
        term_idx = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
        in_lexicon = term_idx >= 0
        weights[in_lexicon] = np.maximum(
            weights[in_lexicon], lexicon.weights[term_idx[in_lexicon]]
        )
    return weights[words.code, weight_columns[words.row]]


def _proximity(row_idx: np.ndarray, is_target: np.ndarray) -> np.ndarray:
    """Return each word's inverse distance to the nearest target in its text; 0 if out of range."""
    scores = np.zeros(len(row_idx))
    target_idx = np.flatnonzero(is_target)
    for distance in range(PROXIMITY_WINDOW, 0, -1):
        for neighbors in (target_idx - distance, target_idx + distance):
            in_bounds = (neighbors >= 0) & (neighbors < len(row_idx))
            scores[
                neighbors[in_bounds][
                    row_idx[neighbors[in_bounds]] == row_idx[target_idx[in_bounds]]
                ]
            ] = (1 / distance)
    return scores
