"""Executor-side computation of shingle sets and their parity sketches.

Each shingle hash is XORed into one word of the sketch, selected by the hash itself. Shingles common to two sets cancel
out, so the Hamming distance between their sketches (the number of differing words) is at most the size of the sets'
symmetric difference. This holds for any word width: the join matches on 64-bit words, which rarely collide, and large
candidate groups are filtered using 1-bit words, which the CPU can compare 64 at a time.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from routetally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
)
from routetally.llm.texts import Words, hash_strings

# Maximum set size in each band. Wider bands would need longer sketches, and narrower ones more sketches per set.
_BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(60)).astype(np.int64))

# Extra sketch words beyond what the pigeonhole principle requires, so that a set can skip high-frequency words.
_SPARE_SHARE, _SPARE_WORDS = 0.2, 3


@dataclass(frozen=True)
class Sets:
    """A batch of sorted sets of 64-bit hashes."""

    members: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> "Sets":
        """Build each text's set of distinct ``width``-word shingles, after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, and a text with no words yields an empty set.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that a short text forms one shingle without including words from the next text.
        starts = lengths_to_offsets(word_counts + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = hash_strings(
            words.vocabulary
        ).take(words.numbers)
        ngram_hashes = np.zeros(starts[-1], np.uint64)
        for position, factor in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
            ngram_hashes += padded[position : position + len(ngram_hashes)] * factor

        sizes = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
        shingles = splitmix64(ngram_hashes.take(concat_ranges(starts[:-1], sizes)))
        offsets = lengths_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(shingles[is_first], lengths_to_offsets(is_first)[offsets])

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Sets":
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        return to_list_array(self.members.view(np.int64), self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.members.take(concat_ranges(self.offsets[indices], sizes)),
            lengths_to_offsets(sizes),
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit hash of each set."""
        bounds = pairwise(self.offsets.tolist())
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.members[start:stop])
                for start, stop in bounds
            ],
            pa.binary(),
        )

    def word_sketches(self, lengths: np.ndarray) -> np.ndarray:
        """Return the concatenated sketches of all sets, with ``lengths[i]`` 64-bit words for set ``i``."""
        starts = lengths_to_offsets(lengths)
        sizes = self.sizes
        word_idx = (self.members >> np.uint64(33)).view(np.int64) * np.repeat(
            lengths, sizes
        ) >> 31
        # The sets are sorted, so members that map to the same word are contiguous.
        word_offsets = lengths_to_offsets(
            np.bincount(word_idx + np.repeat(starts[:-1], sizes), minlength=starts[-1])
        )
        prefix_xor = np.bitwise_xor.accumulate(
            np.append(np.uint64(0), self.members)
        ).take(word_offsets)
        return prefix_xor[1:] ^ prefix_xor[:-1]

    def bit_sketches(self, n_bits: int) -> np.ndarray:
        """Return each set's ``n_bits``-bit sketch as a row of 64-bit integers. ``n_bits`` must be a multiple of 64."""
        bit_idx = self.members % np.uint64(n_bits)
        sketches = np.zeros((len(self.offsets) - 1, n_bits // 64), np.uint64)
        flat_idx = parent_indices(self.offsets) * (n_bits // 64) + (
            bit_idx >> np.uint64(6)
        ).view(np.int64)
        np.bitwise_xor.at(
            sketches.reshape(-1), flat_idx, np.uint64(1) << (bit_idx & np.uint64(63))
        )
        return sketches


@dataclass(frozen=True)
class JaccardBounds:
    """Size bounds, distance bounds and sketch lengths derived from a Jaccard threshold using exact arithmetic.

    Two similar sets are joined in the size band of the smaller set. Within that band their sketches have the same
    length, which exceeds the maximum Hamming distance between them.
    """

    threshold: Fraction

    def similar(self, overlap, size_sum):
        """Return whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
        return self.threshold.denominator * overlap >= self.threshold.numerator * (
            size_sum - overlap
        )

    def distance(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the size of the smaller one."""
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def pair_distance(self, size_sum: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the sum of their sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return size_sum * ratio.numerator // ratio.denominator

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's size bands, from that of its smallest possible match to its own, and the list offsets."""
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, max_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, [min_match_size, sizes]
        )
        counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        return concat_ranges(min_band, counts), lengths_to_offsets(counts)

    def band_distance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between the sketches of a set and any match in the given band."""
        return self.distance(np.minimum(sizes, _BAND_UPPER_BOUNDS[bands]))

    def keys(self, sets: Sets, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return join keys that combine each sketch word with its band and position, and the list offsets."""
        lengths = (
            self.distance(_BAND_UPPER_BOUNDS[bands]) * (1 + _SPARE_SHARE)
        ).astype(np.int64) + _SPARE_WORDS
        keys = sets.word_sketches(lengths) ^ splitmix64(
            concat_ranges(bands << 40, lengths)
        )
        return keys.view(np.int64), lengths_to_offsets(lengths)
