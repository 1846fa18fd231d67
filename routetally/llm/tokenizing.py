"""Encode documents as token ids using a ``tokenizers`` library vocabulary file."""

import json
import os
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from routetally.llm.arrays import take_lists, lengths_to_offsets
from routetally.llm.texts import Words, as_strings

# Maximum number of word pieces whose token ids an encoder caches (about 40 MB).
_REMEMBERED_PIECES = 1_000_000

# Most words consist of these letters, optionally followed by these punctuation characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_SIGNS = '.,;:!?)"#$%&*'

# Probe text covering all of the above, plus each kind of whitespace next to letters, digits and punctuation.
_PROBE = f" It's\tOne 12 3,\r\n (a)  b.\x0b\x0c- {_LETTERS}{_SIGNS} "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The content is serialized with the job, so only the submitting machine needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Tokenizes batches of texts without adding special tokens.

    Tokenizers that mark word ends, strip whitespace, lowercase, and split letters from punctuation encode a word piece
    independently of its context. If a probe confirms this, each distinct piece is tokenized once, and letter-only
    pieces go directly to the tokenizer's model. This fast path is many times faster and produces the same ids.
    """

    def __init__(self, definition: str, specials_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._pieces = pa.array([], pa.string())
        self._ids = np.zeros(0, "<u4")
        self._starts = np.zeros(1, np.int64)
        self._by_word = self._passes_probe()

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat little-endian uint32 ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = (
            self._by_words(Words.between_spaces(texts))
            if self._by_word
            else self._by_texts(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _passes_probe(self) -> bool:
        if not (
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
            and self._tokenizer.pre_tokenizer
        ):
            return False
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._model_letters = {
            ord(letter): "".join(part for part, _ in pre_tokenize(letter))
            for letter in _LETTERS
        }
        return self._by_words(Words.between_spaces(pa.array([_PROBE])))[
            0
        ].tolist() == self._encode(_PROBE)

    def _by_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = _flatten(map(self._encode, as_strings(texts)))
        return ids, lengths_to_offsets(lengths)

    def _by_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        piece_ids, piece_offsets = self._of_pieces(_pieces(words.vocabulary))
        ids, offsets = take_lists(piece_ids, piece_offsets[::2], words.numbers)
        return ids, offsets[words.offsets]

    def _of_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        requested = pieces.dictionary_encode()
        # Look up the cached pieces in the requested ones, so the hash table is built on the much smaller side.
        match_indices = pc.index_in(self._pieces, requested.dictionary)
        cache_indices = np.full(len(requested.dictionary), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = requested.dictionary.take(cache_misses)
        new_ids, new_offsets = self._encode_pieces(new_pieces)
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._starts, len(self._ids) + new_offsets[1:]])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])[:_REMEMBERED_PIECES]
        self._ids, self._starts = (
            ids[: offsets[len(self._pieces)]],
            offsets[: len(self._pieces) + 1],
        )
        return take_lists(
            ids, offsets, cache_indices.take(requested.indices.to_numpy())
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_alpha = (
            pc.binary_length(pc.utf8_ltrim(pieces, _LETTERS.lower())).to_numpy() == 0
        )
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        alpha_encoded = self._encode_letters(
            pieces.take(alpha_indices).to_numpy(zero_copy_only=False)
        )
        other_encoded = _flatten(
            map(self._encode, as_strings(pieces.take(other_indices)))
        )
        ids, lengths = map(
            np.concatenate, zip(alpha_encoded, other_encoded, strict=True)
        )
        return take_lists(
            ids,
            lengths_to_offsets(lengths),
            np.argsort(np.concatenate([alpha_indices, other_indices])),
        )

    def _encode_letters(self, pieces: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        tokenize = self._tokenizer.model.tokenize
        char_map = self._model_letters
        preserves_ascii = ascii_lowercase.translate(char_map) == ascii_lowercase
        ids, offsets = [], [0]
        for piece in pieces:
            for token in tokenize(
                piece
                if preserves_ascii and piece.isascii()
                else piece.translate(char_map)
            ):
                ids.append(token.id)
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.diff(offsets)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return an encoder shared by successive tasks on one Python worker, so they can reuse its cache."""
    return Encoder(definition)


def word_ends(definition: str) -> np.ndarray:
    """Return a mask of the token ids that end a word. Without an end-of-word suffix, every token counts as a word."""
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    is_word_end = np.ones(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if not token.endswith(suffix)
        ]
    ] = False
    return is_word_end


def _pieces(words: pa.Array) -> pa.Array:
    """Split each word into (lowercase letters, trailing punctuation), or (word, "") if it has any other form."""
    letters = pc.ascii_rtrim(words, _SIGNS)
    punctuation = pc.utf8_ltrim(words, _LETTERS)
    is_simple = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    pieces = pa.concat_arrays(
        [
            pc.if_else(is_simple, pc.utf8_lower(letters), words),
            pc.if_else(is_simple, punctuation, ""),
        ]
    )
    return pieces.take(np.arange(len(pieces)).reshape(2, -1).T.ravel())


def _flatten(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for sequence in sequences:
        ids += sequence
        lengths.append(len(sequence))
    return np.array(ids, "<u4"), np.array(lengths, np.int64)
