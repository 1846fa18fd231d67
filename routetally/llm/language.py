"""Identify languages with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language has a codeword, and each bit has a linear classifier over character n-grams. The predicted language is
the one whose codeword minimizes the loss on the classifier margins, with each bit weighted by its reliability for that
language (loss-weighted decoding; Escalera et al., TPAMI 2010). Codewords are far apart in Hamming distance, so decoding
tolerates some bit errors.
"""

import math
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from routetally.llm.arrays import reduce_lists
from routetally.llm.tables import sample_by_id, materialize_compressed, join_texts
from routetally.llm.text_columns import with_text_columns
from routetally.llm.texts import (
    Characters,
    Words,
    as_strings,
    to_lowercase,
    iter_text_blocks,
)
from routetally.storage import passing_scratch
from routetally.validation import OptionError

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Character n-grams up to this length, including word boundaries, map to 2**16 features by a 32-bit multiplicative hash.
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_HASH_FACTOR = 0x9E3779B1

# Interpolation weight for smoothing each language's n-gram frequencies towards the mean across languages.
_SMOOTHING = 0.01

# Use an exhaustive code (one bit per binary split) up to this many languages, otherwise the best of some random codes.
_EXHAUSTIVE_LANGUAGES, _RANDOM_CODES = 6, 200

_RIDGE, _NEWTON_STEPS = 0.1, 25


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model. ``codewords`` (-1 or 1) and ``reliability`` have a row per language, ``weights`` one per feature."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    reliability: np.ndarray

    def identify(self, docs: DataFrame, min_gap: float = 0.1) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score``, and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two probabilities differ by less than ``min_gap``. Ties are ambiguous and
        resolve to the first language by name. Predictions use the full text and no other column. Null texts, texts
        without letters, and all texts if the model has no languages get ``und`` with score 0 and are ambiguous. Input
        columns are preserved unless replaced by an output column of the same name. Empty input returns no rows.
        """
        fields = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
        return with_text_columns(docs, partial(self._identify_block, min_gap), fields)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities using each codeword's weighted logistic loss."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the mean loss is on the scale of one classifier's.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _identify_block(self, min_gap: float, texts: pa.Array) -> dict:
        margins, has_letters = _mean_weights(self.weights, texts)
        # Prepend two zero-probability placeholders so that the top two classes always exist.
        labels = pa.array([UNDETERMINED, UNDETERMINED, *self.languages])
        probabilities = np.pad(
            self.decode(margins + self.biases) * has_letters[:, None], [(0, 0), (2, 0)]
        )
        second_best, best = np.sort(probabilities)[:, -2:].T
        ambiguous = (best - second_best < min_gap) | (best == second_best)
        return {
            "lang_pred": labels.take(probabilities.argmax(axis=1)),
            "score": best,
            "ambiguous": ambiguous,
        }


def fit_language_identifier(
    docs: DataFrame, max_examples: int = 20_000
) -> LanguageIdentifier:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are counted over all such rows. Each bit's weights are a linear combination of the languages' log
    frequencies, fitted by logistic regression on a sample of at most ``max_examples`` rows.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(isnotnull("lang"))
    with passing_scratch():
        languages, profiles, centroids = _build_language_profiles(labelled)
        features, labels = _sample_training_data(
            labelled, languages, profiles, max_examples
        )
    # Add each language's centroid as an extra example so that every language appears in the sample.
    features = np.vstack([features, centroids])
    labels = np.append(labels, np.arange(len(languages)))
    inputs = np.column_stack([features, np.ones(len(labels))])

    codewords = make_codewords(len(languages))
    coefficients = np.zeros((inputs.shape[1], codewords.shape[1]))
    for bit, targets in enumerate(codewords[labels].T):
        coefficients[:, bit] = _fit_logistic_regression(inputs, targets)
    n_correct = np.ones(codewords.shape)
    np.add.at(n_correct, labels, codewords[labels] * (inputs @ coefficients) > 0)
    weights = (profiles @ coefficients[:-1]).astype(np.float32)
    return LanguageIdentifier(
        languages,
        codewords,
        weights,
        coefficients[-1],
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def filter_by_language(
    docs: DataFrame, model: LanguageIdentifier, languages: Collection[str] | None = None
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is unambiguous and in ``languages``, if given."""
    unambiguous = model.identify(docs.select(struct("*").alias("row"), "text")).filter(
        ~col("ambiguous")
    )
    return (
        unambiguous
        if languages is None
        else unambiguous.filter(col("lang_pred").isin(*languages))
    ).select("row.*")


def make_codewords(n_languages: int) -> np.ndarray:
    if n_languages <= _EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODES))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def _extract_features(texts: pa.Array) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """Return the words, the vocabulary's character offsets, and the hashed n-gram at each position for each length."""
    words = Words.of_letters(to_lowercase(texts))
    vocab_chars = Characters(as_strings(words.vocabulary))
    ngrams = []
    hashes = np.zeros_like(vocab_chars.letters)
    in_word = True
    for lag in range(_MAX_NGRAM_LENGTH):
        letters = np.roll(vocab_chars.letters, lag) * in_word
        hashes = (hashes + letters + np.uint32(1)) * np.uint32(_HASH_FACTOR)
        ngrams.append(hashes >> np.uint32(32 - _FEATURE_BITS))
        in_word = letters > 0 if lag else True
    return words, vocab_chars.offsets, ngrams


def _mean_weights(
    weights: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each ``weights`` column over each text's n-grams, and a mask of texts that have n-grams."""
    words, offsets, ngrams = _extract_features(texts)
    counts = _MAX_NGRAM_LENGTH * reduce_lists(
        np.diff(offsets).take(words.numbers), words.offsets
    )
    sums = np.zeros((len(texts), weights.shape[1]))
    for column, feature_weights in enumerate(np.ascontiguousarray(weights.T)):
        word_weights = reduce_lists(
            sum(feature_weights.take(feature_ids) for feature_ids in ngrams), offsets
        ).astype(float)
        sums[:, column] = reduce_lists(word_weights.take(words.numbers), words.offsets)
    return sums / np.maximum(counts, 1)[:, None], counts > 0


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {}
    for block in iter_text_blocks(batches):
        for language in block["lang"].unique().to_pylist():
            words, offsets, ngrams = _extract_features(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            occurrences = np.repeat(words.counts(), np.diff(offsets))
            block_counts = sum(
                np.bincount(feature_ids, occurrences, 1 << _FEATURE_BITS)
                for feature_ids in ngrams
            )
            counts[language] = counts.get(language, 0) + block_counts.astype(np.int64)
    for language, feature_counts in counts.items():
        seen_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen_ids)),
                "feature": seen_ids,
                "count": feature_counts[seen_ids],
            }
        )


def _build_language_profiles(
    labelled: DataFrame,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the languages, their profiles and their centroids.

    A profile holds each feature's log frequency relative to the mean across languages. A centroid holds the mean of
    each profile over one language's n-grams.
    """
    schema = "lang string, feature long, count long"
    partial_counts = labelled.select("text", "lang").mapInArrow(_count_features, schema)
    totals = materialize_compressed(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count")),
        "grams",
    )
    languages = sorted(
        row.lang
        for row in totals.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise OptionError(f"the column lang has more than {MAX_LANGUAGES} values")
    table = totals.toArrow()
    counts = np.zeros((1 << _FEATURE_BITS, len(languages)))
    counts[table["feature"].to_numpy(), _encode_labels(table["lang"], languages)] = (
        table["count"].to_numpy()
    )
    frequencies = counts / counts.sum(axis=0)
    average = frequencies.sum(axis=1, keepdims=True) / max(len(languages), 1)
    ratios = np.divide(
        frequencies, average, out=np.ones_like(counts), where=average > 0
    )
    profiles = np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)
    return languages, profiles.astype(np.float32), frequencies.T @ profiles


def _sample_training_data(
    labelled: DataFrame, languages: list[str], profiles: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features (mean profiles) and encoded language labels of the sampled texts that contain letters."""

    def featurize(texts: pa.Array) -> dict:
        means, has_letters = _mean_weights(profiles, texts)
        return {"evidence": means.tolist(), "usable": has_letters}

    sampled_ids = materialize_compressed(
        sample_by_id(labelled.select("doc_id", "lang"), max_examples).distinct(),
        "drawn",
    )
    featurized = with_text_columns(
        join_texts(labelled, sampled_ids),
        featurize,
        {"evidence": "array<double>", "usable": "boolean"},
    )
    valid_examples = featurized.filter(
        col("usable") & col("lang").isin(languages)
    ).select("doc_id", "lang", "evidence")
    table = sample_by_id(valid_examples, max_examples).toArrow()
    features = (
        pc.list_flatten(table["evidence"])
        .to_numpy()
        .reshape(len(table), len(languages))
    )
    return features, _encode_labels(table["lang"], languages)


def _encode_labels(labels: pa.ChunkedArray, languages: list[str]) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages, pa.string())).to_numpy()


def _fit_logistic_regression(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    coefficients = np.zeros(inputs.shape[1])
    ridge = _RIDGE * np.eye(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, targets * (inputs @ coefficients)))
        hessian = (inputs.T * (error_probs * (1 - error_probs))) @ inputs + ridge
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (targets * error_probs) - ridge @ coefficients
        )
    return coefficients
