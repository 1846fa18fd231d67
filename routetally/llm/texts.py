"""Executor-side text utilities: size-bounded batching, word splitting and character classification."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from routetally.llm.arrays import lengths_to_offsets, slice_by_size

# Approximate bytes of text that a task processes at a time. A longer text gets its own block and is never split.
BLOCK_BYTES = 1 << 21


def slice_texts(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks, bounding the byte size of the ``text`` column in each."""
    for batch in batches:
        for rows in slice_texts(batch["text"], max_bytes):
            yield batch[rows]


def as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts, mapping nulls to empty strings and invalid UTF-8 to the replacement character."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def to_lowercase(texts: pa.Array) -> list[str]:
    return [text.lower() for text in as_strings(texts)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``numbers`` indexes into ``vocabulary``, so each distinct word is processed once."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
        )

    @classmethod
    def of_letters(cls, texts: Sequence[str]) -> "Words":
        """Extract words as runs of consecutive Unicode letters, in any script."""
        characters = Characters(texts)
        normalized = (
            np.maximum(characters.letters, ord(" ")).tobytes().decode("utf-32-le")
        )
        bounds = pairwise(characters.offsets.tolist())
        return cls.between_spaces(
            pa.array([normalized[start:stop] for start, stop in bounds], pa.string())
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each word in the vocabulary."""
        return np.bincount(self.numbers, minlength=len(self.vocabulary))


class Characters:
    """Texts as a flat array of code points, with a newline after each text. ``letters`` masks non-letters with 0."""

    def __init__(self, texts: Sequence[str]):
        self.offsets = lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        self.codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self._alphabet = np.arange(self.codes.max(initial=0) + 1, dtype="<u4")
        self.letters = (
            self._alphabet * np.strings.isalpha(self._alphabet.view("<U1"))
        ).take(self.codes)

    def among(self, characters: Iterable[str]) -> np.ndarray:
        """Return a boolean mask of the positions that match any of ``characters``."""
        return np.isin(
            self._alphabet, [ord(character) for character in characters]
        ).take(self.codes)
