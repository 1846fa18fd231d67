"""A sharded BM25 inverted index over tokenized documents, with corpus statistics shared across shards."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from routetally.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from routetally.llm.texts import slice_texts

# Terms are hashed to this many bits, which caps the statistics at 4 MB for any corpus.
TERM_BITS = 20

# Tasks emit their counts in this many bands (term hash ranges), one row per band instead of one per term.
_NUM_BANDS = 64
_BAND_SCHEMA = "band long, texts binary"

# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class Analyzer:
    """Groups token ids into words. ``word_ends`` flags the token ids that end a word."""

    word_ends: np.ndarray

    def terms(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes and their per-document offsets. Each document must have at least one token."""
        ids = ids.astype(np.intp)
        is_word_end = self.word_ends.take(ids, mode="clip")
        is_word_end[offsets[1:] - 1] = True
        end_positions = np.flatnonzero(is_word_end)
        token_hashes = splitmix64(np.arange(len(self.word_ends))).take(ids, mode="clip")
        word_hashes = np.cumsum(token_hashes, out=token_hashes).take(end_positions)
        word_hashes[1:] -= word_hashes[:-1]
        word_hashes >>= np.uint64(64 - TERM_BITS)
        return word_hashes.view(np.int64), np.searchsorted(end_positions, offsets)

    def postings(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return document indices, terms and term frequencies, sorted by document and term."""
        terms, term_offsets = self.terms(ids, offsets)
        doc_term_keys, term_freqs = np.unique(
            parent_indices(term_offsets) << TERM_BITS | terms, return_counts=True
        )
        return (
            doc_term_keys >> TERM_BITS,
            doc_term_keys & (1 << TERM_BITS) - 1,
            term_freqs,
        )


@dataclass(frozen=True)
class Statistics:
    """Corpus statistics: inverse document frequency per term and mean document length in tokens."""

    analyzer: Analyzer
    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, docs: DataFrame, analyzer: Analyzer) -> "Statistics":
        """Compute statistics from a materialized table with the ``ids`` and ``length`` of each document."""
        num_docs, mean_length = docs.agg(count("*"), avg("length")).first()
        partial_counts = docs.select("ids").mapInArrow(
            partial(_count_terms, analyzer), _BAND_SCHEMA
        )
        doc_freqs = _sum_term_counts(
            partial_counts.repartition("band")
            .mapInArrow(_merge_bands, _BAND_SCHEMA)
            .toArrow()
            .to_batches()
        )
        return cls(
            analyzer,
            np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
                np.float32
            ),
            mean_length or 1.0,
        )


class ShardIndex:
    """Inverted index over one shard. Any indexed document can be used as a query against the others."""

    def __init__(self, statistics: Statistics, ids: np.ndarray, offsets: np.ndarray):
        self.size = len(offsets) - 1
        doc_indices, terms, term_freqs = statistics.analyzer.postings(ids, offsets)
        length_norms = _K1 * (1 - _B + _B * np.diff(offsets) / statistics.mean_length)
        weights = (
            statistics.idf.take(terms)
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norms.take(doc_indices))
        )

        term_order = np.sort(terms << 32 | np.arange(len(terms))) & (1 << 32) - 1
        self._texts = doc_indices.take(term_order)
        self._weights = weights.take(term_order)
        self._list_lengths = np.bincount(terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)

        # Skip terms that occur in only one document of this shard, since they would waste a query slot.
        is_shared = self._list_lengths.take(terms) > 1
        self._query_terms = terms[is_shared]
        self._query_weights = weights[is_shared]
        self._query_offsets = lengths_to_offsets(
            np.bincount(doc_indices[is_shared], minlength=self.size)
        )

    def scores(self, doc_index: int, query_terms: int) -> np.ndarray:
        """Return each document's BM25 score for the ``query_terms`` highest-weighted terms of document ``doc_index``."""
        doc_slice = slice(*self._query_offsets[doc_index : doc_index + 2])
        query = self._query_terms[doc_slice].take(
            np.argsort(-self._query_weights[doc_slice], kind="stable")[:query_terms]
        )
        posting_indices = concat_ranges(
            self._list_starts.take(query), self._list_lengths.take(query)
        )
        return np.bincount(
            self._texts.take(posting_indices),
            self._weights.take(posting_indices),
            self.size,
        ).astype(float, copy=False)


def _count_terms(
    analyzer: Analyzer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << TERM_BITS, np.int64)
    for batch in batches:
        for row_slice in slice_texts(batch["ids"]):
            _, terms, _ = analyzer.postings(
                *from_binary_array(batch["ids"][row_slice], "<u4")
            )
            np.add.at(doc_freqs, terms, 1)
    yield _counts_to_bands(doc_freqs)


def _merge_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield _counts_to_bands(_sum_term_counts(batches))


def _counts_to_bands(doc_freqs: np.ndarray) -> pa.RecordBatch:
    """Serialize document frequencies as one row per band, omitting all-zero bands."""
    bands = doc_freqs.astype("<i8", copy=False).reshape(_NUM_BANDS, -1)
    nonzero_bands = np.flatnonzero(bands.any(axis=1))
    return pa.record_batch(
        {
            "band": nonzero_bands,
            "texts": pa.array(
                [bands[band].tobytes() for band in nonzero_bands], pa.binary()
            ),
        }
    )


def _sum_term_counts(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    """Sum the partial counts of all bands into one total per term."""
    bands = np.zeros(1 << TERM_BITS, np.int64).reshape(_NUM_BANDS, -1)
    for batch in batches:
        for band, packed_counts in zip(
            batch["band"].to_pylist(), batch["texts"], strict=True
        ):
            bands[band] += np.frombuffer(packed_counts.as_buffer(), "<i8")
    return bands.ravel()
