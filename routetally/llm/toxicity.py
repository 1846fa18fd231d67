"""Score texts for toxicity after undoing their disguises.

The restored text is scored by a noisy OR over its terms: each, with its own learned probability, is enough to make the
text toxic. So one insult counts as much in a book as in a sentence, and words that merely stand near insults are
explained away and get no weight. Terms are words and word stems, and each has a second weight for texts that dwell on
it, which tells abuse from the occasional harmless use of a word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, isnotnull, log, struct

from routetally.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from routetally.llm.deobfuscation import (
    CharacterNgramCounts,
    Deobfuscator,
    count_character_ngrams,
)
from routetally.llm.tables import sample_by_id, materialize_compressed, join_texts
from routetally.llm.text_columns import with_text_columns
from routetally.llm.texts import Words, as_strings, iter_text_blocks
from routetally.storage import passing_scratch
from routetally.validation import validate_integer

# A word also counts as its first so many letters followed by a star, which covers its inflections.
_STEM_LENGTHS = (5, 7)

# A text dwells on a term that it has more than once and in this share of its words. A plus sign marks that.
_DWELLING_SHARE, _DWELLING = 0.005, "+"

# A term whose log odds against chance are this high is fitted as if one more harmless text had it; weaker ones, more.
_REFERENCE_LOG_ODDS = 8.0

# No term is taken as certain, so that insults which so far came only beside others still earn a weight.
_MAX_WEIGHT = 2.0
_SWEEPS, _NEWTON_STEPS = 12, 30

_RESTORED_FIELDS = {"restored": "string"}


@dataclass(frozen=True)
class ToxicityModel:
    """A text is toxic with probability ``1 - exp(-(leak + the weights of its different terms))``."""

    characters: CharacterNgramCounts
    weights: dict[str, float]
    leak: float

    def score(self, docs: DataFrame, with_restored: bool = False) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and, if asked for, the ``restored`` lower-case text.

        Only the text counts, all of it. Null and empty texts get the score of a text without telling terms. Every row,
        repeated or not, keeps its columns, but for those that the new ones replace. No rows give no rows.
        """
        fields = {"score": "double", "predicted": "int"} | (
            _RESTORED_FIELDS if with_restored else {}
        )
        return with_text_columns(docs, _Scorer(self).score, fields)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 8_192,
) -> ToxicityModel:
    """Count characters over all ``docs``, and learn terms from a sample of the ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled documents are drawn, and the ``max_terms`` terms that are most clearly tied to
    the toxic ones are candidates for a weight. Null labels and labels without a document are ignored, an id with
    conflicting labels is toxic, and equal examples count once. Without examples of both kinds nothing is toxic.
    """
    untrained = ToxicityModel(count_character_ngrams(docs), {}, 0.0)
    verdicts = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean").alias("toxic"))
    )
    with passing_scratch():
        drawn = materialize_compressed(
            sample_by_id(
                verdicts.join(docs.select("doc_id"), "doc_id", "semi"), max_examples
            ),
            "drawn",
        )
        restored = with_text_columns(
            join_texts(docs, drawn), _Scorer(untrained).restore, _RESTORED_FIELDS
        )
        examples = materialize_compressed(
            restored.select(col("restored").alias("text"), "toxic").distinct(),
            "examples",
        )
        (base_rate,) = examples.agg(avg(col("toxic").cast("int"))).first()
        if base_rate in (None, 0, 1):
            return untrained
        evidence = _select_candidate_terms(
            examples, base_rate, validate_integer("max_terms", max_terms)
        )
        holdings = examples.mapInArrow(
            partial(_extract_term_features, list(evidence)),
            "terms array<int>, toxic boolean",
        )
        weights, leak = _fit_noisy_or(
            holdings.groupBy("terms", "toxic").count().toArrow(),
            list(evidence.values()),
        )
    telling = {
        term: weight for term, weight in zip(evidence, weights, strict=True) if weight
    }
    return ToxicityModel(untrained.characters, telling, leak)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, unchanged, that the model does not predict to be toxic."""
    return (
        model.score(docs.select(struct("*").alias("row"), "text"))
        .filter("predicted = 0")
        .select("row.*")
    )


class _Scorer:
    """A model at work in one task."""

    def __init__(self, model: ToxicityModel):
        self._model = model

    @cached_property
    def _restorer(self) -> Deobfuscator:
        return Deobfuscator(self._model.characters)

    def restore(self, texts: pa.Array) -> dict:
        return {"restored": self._restorer(texts)}

    def score(self, texts: pa.Array) -> dict:
        restored = self._restorer(texts)
        rows, terms = _match_terms(restored, list(self._model.weights))
        weights = np.array(list(self._model.weights.values()))
        scores = 1 - np.exp(
            -self._model.leak - np.bincount(rows, weights[terms], len(texts))
        )
        return {
            "score": scores,
            "predicted": (scores >= 0.5).astype(np.int32),
            "restored": restored,
        }


def _expand_with_stems(vocabulary: pa.Array) -> pa.Array:
    """All words, then all their stems of each length, with nulls for words that are too short."""
    letters = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(letters, length),
            pc.utf8_replace_slice(vocabulary, length, 1 << 30, "*"),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([vocabulary, *stems])


def _find_term_occurrences(
    words: Words, numbers: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term number and whether the text dwells on it, given a number or null for all of :func:`_terms_of`."""
    by_word = numbers.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1)
    telling = np.flatnonzero((by_word >= 0).any(axis=0).take(words.numbers))
    terms = by_word.take(words.numbers.take(telling), axis=1)
    pairs, times = np.unique(
        (parent_indices(words.offsets).take(telling) << 32 | terms)[terms >= 0],
        return_counts=True,
    )
    rows = pairs >> 32
    return (
        rows,
        pairs & (1 << 32) - 1,
        (times > 1) & (times >= _DWELLING_SHARE * np.diff(words.offsets)[rows]),
    )


def _match_terms(texts: list[str], listed: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number, in order, with the number of each listed term that it has."""
    words = Words.of_letters(texts)
    places = {term: place for place, term in enumerate(listed)}
    bare = sorted({term.removesuffix(_DWELLING) for term in listed})
    rows, terms, dwelling = _find_term_occurrences(
        words,
        pc.index_in(_expand_with_stems(words.vocabulary), pa.array(bare, pa.string())),
    )
    numbers = np.array(
        [places.get(term + mark, -1) for term in bare for mark in ("", _DWELLING)], int
    ).reshape(-1, 2)
    found = np.column_stack(
        [numbers[terms, 0], np.where(dwelling, numbers[terms, 1], -1)]
    ).ravel()
    return np.repeat(rows, 2)[found >= 0], found[found >= 0]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.of_letters(as_strings(block["text"]))
        encoded = _expand_with_stems(words.vocabulary).dictionary_encode()
        rows, terms, dwelling = _find_term_occurrences(words, encoded.indices)
        toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        for mark, chosen in (("", slice(None)), (_DWELLING, dwelling)):
            texts = np.bincount(terms[chosen])
            seen = np.flatnonzero(texts)
            names = pc.binary_join_element_wise(encoded.dictionary.take(seen), mark, "")
            in_toxic = np.bincount(terms[chosen], toxic[chosen]).astype(np.int64)
            yield pa.record_batch(
                {"term": names, "texts": texts[seen], "toxic": in_toxic[seen]}
            )


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Terms of several toxic examples, and mostly of those, with the log odds against that being chance; best first."""
    counts = examples.mapInArrow(_count_terms, "term string, texts long, toxic long")
    totals = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    rate = col("toxic") / col("texts")
    telling = totals.filter((col("toxic") > 1) & (rate > max(0.5, base_rate)))
    weighed = telling.select(
        "term", (col("toxic") * log(rate / base_rate)).alias("evidence")
    )
    return dict(weighed.orderBy(desc("evidence"), "term").limit(max_terms).collect())


def _extract_term_features(
    listed: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows, terms = _match_terms(as_strings(block["text"]), listed)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        yield pa.record_batch(
            {
                "terms": to_list_array(terms.astype(np.int32), offsets),
                "toxic": block["toxic"],
            }
        )


def _fit_noisy_or(
    holdings: pa.Table, evidence: list[float]
) -> tuple[list[float], float]:
    """The likeliest weights and leak, by coordinate ascent. The likelihood is concave, and most weights stay at 0."""
    terms = pc.list_flatten(holdings["terms"]).to_numpy()
    rows = parent_indices(
        lengths_to_offsets(pc.list_value_length(holdings["terms"]).to_numpy())
    )
    holders = np.split(
        rows[np.argsort(terms)],
        lengths_to_offsets(np.bincount(terms, minlength=len(evidence)))[1:],
    )
    # The leak is the weight of a last term, which every text has.
    holders[-1] = np.arange(len(holdings))
    examples = holdings["count"].to_numpy()
    toxic = holdings["toxic"].to_numpy()
    doubts = np.append((_REFERENCE_LOG_ODDS / np.array(evidence)) ** 2, 0)
    harmless = [examples[own][~toxic[own]].sum() for own in holders] + doubts
    holders = [own[toxic[own]] for own in holders]

    weights = np.zeros(len(holders))
    totals = np.full(len(holdings), 1e-6)
    for _ in range(_SWEEPS):
        for term, own in enumerate(holders):
            others = totals[own] - weights[term]
            weights[term] = _optimize_term_weight(others, examples[own], harmless[term])
            totals[own] = others + weights[term]
    *by_term, leak = weights.round(6).tolist()
    return by_term, leak


def _optimize_term_weight(
    others: np.ndarray, toxic: np.ndarray, harmless: float
) -> float:
    """Where the gain on a term's ``toxic`` examples, given the ``others``' weights, meets the loss on harmless ones."""
    weight = 0.0
    for _ in range(_NEWTON_STEPS):
        odds = np.exp(-others - weight) / -np.expm1(-others - weight)
        excess = toxic @ odds - harmless
        if excess <= 1e-9 * harmless or weight >= _MAX_WEIGHT:
            break
        weight += excess / (toxic @ (odds * (1 + odds)))
    return min(weight, _MAX_WEIGHT)
