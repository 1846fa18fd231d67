"""Restore words obfuscated by leetspeak, spacing or repetition, using a noisy channel model.

Each character in a suspicious span has a few candidates: itself, a lookalike letter, or deletion. These form a
lattice. The Viterbi algorithm finds the most likely path under the channel costs and a character language model
trained on the corpus, so ``1d10t`` is decoded to a word while ``b2b`` and ``wow!`` are left unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from routetally.llm.arrays import distinct
from routetally.llm.texts import (
    Characters,
    Words,
    as_strings,
    to_lowercase,
    iter_text_blocks,
)
from routetally.validation import validate_integer

# Common symbol-to-letter substitutions, and filler characters commonly inserted between letters.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
FILLERS = " .-_*~/"
MASK, MASKED = "*", "aeiou"

# Channel costs, as negative natural logs: keeping a symbol, replacing it with a letter, the extra cost of deleting
# a filler, the first repetition of a character, and each further repetition.
_SIGN_COST = 2.0
_LOOKALIKE_COST = 3.0
_FILLER_COST = 0.5
_REPEAT_COST = 4.0
_RUN_COST = 0.1

# An n-gram packs five 12-bit letters into one integer, with 0 as the word boundary. Higher code points wrap and collide.
_ORDER, _BITS = 5, 12
_SYMBOL_MASK = (1 << _BITS) - 1
_HISTORY_MASK = (1 << _BITS * (_ORDER - 1)) - 1
_UNSEEN_LETTER_COST = 4.0

_MAX_CACHED_SPANS = 100_000


@dataclass(frozen=True)
class CharacterNgramCounts:
    """Counts of each letter or end-of-word marker, given up to four preceding letters of the same word."""

    grams: np.ndarray
    counts: np.ndarray


def count_character_ngrams(
    docs: DataFrame, max_grams: int = 200_000
) -> CharacterNgramCounts:
    """Count character n-grams in the ``text`` column and keep the ``max_grams`` most frequent for the model."""
    partial_counts = docs.select("text").mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    top_ngrams = (
        totals.orderBy(desc("count"), "gram")
        .limit(validate_integer("max_grams", max_grams))
        .toArrow()
    )
    return CharacterNgramCounts(
        top_ngrams["gram"].to_numpy(), top_ngrams["count"].to_numpy()
    )


class CharacterModel:
    """Character n-gram language model with Witten-Bell interpolation."""

    def __init__(self, counted: CharacterNgramCounts):
        self._orders = []
        lower_order_ngrams = np.zeros(1, np.int64)
        lower_order_probs = np.exp([-_UNSEEN_LETTER_COST])
        for order in range(1, _ORDER + 1):
            mask = (1 << _BITS * order) - 1
            ngrams, counts = _sum_ngram_counts(counted.grams & mask, counted.counts)
            histories, history_indices, type_counts = np.unique(
                ngrams >> _BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(history_indices, counts) + type_counts
            backoff_probs = lower_order_probs[
                np.searchsorted(lower_order_ngrams, ngrams & mask >> _BITS)
            ]
            probs = (counts + type_counts[history_indices] * backoff_probs) / totals[
                history_indices
            ]
            self._orders.insert(
                0,
                (
                    mask,
                    _negative_log_probs(ngrams, probs),
                    _negative_log_probs(histories, type_counts / totals),
                ),
            )
            lower_order_ngrams = ngrams
            lower_order_probs = probs

    def cost(self, ngram: int) -> float:
        """Return the negative log probability of an n-gram's last symbol given its history."""
        cost = 0.0
        for mask, ngram_costs, backoff_costs in self._orders:
            ngram &= mask
            if ngram in ngram_costs:
                return cost + ngram_costs[ngram]
            cost += backoff_costs.get(ngram >> _BITS, 0.0)
        return cost + _UNSEEN_LETTER_COST


class Deobfuscator:
    """Deobfuscates batches of texts, caching decoded spans."""

    def __init__(self, counted: CharacterNgramCounts):
        self._cost = CharacterModel(counted).cost
        self._decoded = lru_cache(_MAX_CACHED_SPANS)(self.decode)

    def __call__(self, texts: pa.Array) -> list[str]:
        """Lowercase the texts and decode every suspicious span. Nulls become empty strings."""
        lowered = to_lowercase(texts)
        characters = Characters(lowered)
        starts, stops = self._suspect_stretches(characters)
        rows = np.searchsorted(characters.offsets, starts, side="right") - 1
        parts = [[] for _ in lowered]
        cursors = [0] * len(lowered)
        for row, start, stop in np.stack(
            [rows, *([starts, stops] - characters.offsets[rows])], axis=1
        ).tolist():
            parts[row] += lowered[row][cursors[row] : start], self._decoded(
                lowered[row][start:stop]
            )
            cursors[row] = stop
        return [
            "".join(row_parts) + text[cursor:]
            for row_parts, text, cursor in zip(parts, lowered, cursors, strict=True)
        ]

    def decode(self, span: str) -> str:
        """Return the Viterbi decoding of a span. Each state encodes the last four letters of the current word."""
        best_paths = {0: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for history, (cost, path) in best_paths.items():
                for output_char, channel_cost in candidates:
                    state, model_cost = self.step(history, output_char)
                    total_cost = cost + channel_cost + model_cost
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (path, output_char)
            best_paths = next_paths
        _, path = best_paths[
            min(
                best_paths,
                key=lambda history: best_paths[history][0] + self.step(history, " ")[1],
            )
        ]
        reversed_chars = []
        while path:
            path, output_char = path
            reversed_chars.append(output_char)
        return "".join(reversed(reversed_chars))

    def step(self, history: int, output_char: str) -> tuple[int, float]:
        """Return the next state and the language model cost of emitting ``output_char``, which may be empty."""
        if output_char.isalpha():
            ngram = history << _BITS | ord(output_char) % _SYMBOL_MASK + 1
            return ngram & _HISTORY_MASK, self._cost(ngram)
        return (
            (0, self._cost(history << _BITS))
            if output_char and history
            else (history, 0.0)
        )

    def _suspect_stretches(
        self, characters: Characters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of possibly obfuscated words. Spaced-out letters count as one word."""
        letters = characters.letters
        is_letter = characters.letters > 0
        is_lookalike = characters.among(LOOKALIKES)
        is_space = characters.among(" \t\n\v\f\r")
        is_letter_like = is_letter | is_lookalike
        is_isolated = (
            is_letter_like & ~np.roll(is_letter_like, 1) & ~np.roll(is_letter, -1)
        )
        is_gap = (
            (characters.codes == ord(" "))
            & np.roll(is_isolated, 1)
            & np.roll(is_isolated, -1)
        )
        is_spaced_out = is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2))
        is_repeat = is_letter & (letters == np.roll(letters, 1))
        is_suspicious = (
            is_spaced_out
            | is_lookalike & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
            | characters.among(FILLERS)
            & ~is_space
            & np.roll(is_letter, -1)
            & ~np.roll(is_space, 1)
            | is_repeat & np.roll(is_repeat, 1)
        )
        is_suspicious[self._surprising(letters, np.flatnonzero(is_repeat))] = True
        boundaries = np.append(-1, np.flatnonzero(is_space & ~is_spaced_out))
        word_indices = distinct(
            np.searchsorted(boundaries, np.flatnonzero(is_suspicious))
        )
        return boundaries[word_indices - 1] + 1, boundaries[word_indices]

    def _surprising(
        self, letters: np.ndarray, repeat_positions: np.ndarray
    ) -> np.ndarray:
        """Return the repeat positions where the surprisal of the letter or the next symbol exceeds the repeat cost."""
        ngrams, inverse = np.unique(
            _extract_ngrams(letters, np.append(repeat_positions, repeat_positions + 1)),
            return_inverse=True,
        )
        costs = np.fromiter(map(self._cost, ngrams.tolist()), float, len(ngrams))[
            inverse
        ].reshape(2, -1)
        return repeat_positions[costs.max(axis=0) > _REPEAT_COST]


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate ``(output, channel cost)`` pairs for each character of a span."""
    for prev_char, char, next_char in zip(
        f"\n{span}", span, f"{span[1:]}\n", strict=False
    ):
        is_repeat = char == prev_char
        if char.isalpha():
            candidates = [(char, 0.0)]
        else:
            is_mask = char == MASK and prev_char.isalpha() and next_char.isalpha()
            candidates = [(char, _RUN_COST if is_repeat else _SIGN_COST)]
            candidates += [
                (letter, _LOOKALIKE_COST)
                for letter in (MASKED if is_mask else LOOKALIKES.get(char, ""))
            ]
        if char in FILLERS:
            candidates.append(("", candidates[0][1] + _FILLER_COST))
        elif is_repeat:
            candidates.append(
                ("", 2 * _RUN_COST if char == next_char else _REPEAT_COST)
            )
        yield candidates


def _extract_ngrams(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the packed n-grams ending at ``positions``, each truncated at the start of its word."""
    ngrams = np.zeros(len(positions), np.int64)
    in_word = np.ones(len(positions), bool)
    for lag in range(_ORDER):
        codes = letters.take(positions - lag, mode="wrap")
        present = in_word & (codes > 0)
        ngrams |= ((codes % _SYMBOL_MASK + 1) * present).astype(np.int64) << _BITS * lag
        in_word = present if lag else in_word
    return ngrams


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for block in iter_text_blocks([batch]):
            words = Words.of_letters(to_lowercase(block["text"]))
            vocab_chars = Characters(as_strings(words.vocabulary))
            block_ngrams = _extract_ngrams(
                vocab_chars.letters, np.arange(len(vocab_chars.letters))
            )
            block_counts = np.repeat(words.counts(), np.diff(vocab_chars.offsets))
            ngrams, counts = _sum_ngram_counts(
                np.append(ngrams, block_ngrams), np.append(counts, block_counts)
            )
        yield pa.record_batch({"gram": ngrams, "count": counts})


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique n-grams and the total count of each."""
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    order = np.argsort(unique_ngrams)
    return (
        unique_ngrams[order],
        np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)[order],
    )


def _negative_log_probs(keys: np.ndarray, probs: np.ndarray) -> dict[int, float]:
    return dict(zip(keys.tolist(), (-np.log(probs)).tolist(), strict=True))
