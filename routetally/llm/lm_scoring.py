"""Score texts with a hidden Markov language model trained on the corpus using the Baum-Welch algorithm.

Each state emits a symbol, and each symbol emits a token. The most frequent tokens have dedicated symbols. The rest are
bucketed into shared symbols by prefix and suffix, with probability ``(count + 1) / (sum(count + 1) + 1)`` within the
bucket, which reserves one pseudocount for unseen tokens. The HMM's tables therefore have a fixed size without
truncating the vocabulary: it remains a DataFrame, and counts for tokens not held in task memory come from a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    log10,
    monotonically_increasing_id,
)

from routetally.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    reduce_lists,
)
from routetally.llm.hmm import HiddenMarkovModel
from routetally.llm.tables import skew_join, materialize_compressed
from routetally.llm.texts import BLOCK_BYTES, Words, hash_strings, iter_text_blocks
from routetally.storage import release_materialized
from routetally.validation import OptionError, validate_integer

# End-of-sequence token appended to each text. It cannot collide with a word.
END_TOKEN = " "

# Tokens without a dedicated symbol are hashed into this many buckets by their first and last bytes.
_SHAPES, _FIRST_BYTES, _LAST_BYTES = 4096, 3, 1

# Use larger blocks than elsewhere to amortize the fixed per-block cost of the token lookup.
_BLOCK_BYTES = 4 * BLOCK_BYTES


@dataclass(frozen=True)
class _FrequentTokens:
    """The top tokens and their counts, by descending frequency. The first ``own_symbols`` have dedicated symbols."""

    tokens: pa.Array
    counts: np.ndarray
    own_symbols: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens outside this table get a count of 0."""
        ranks = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        symbols = np.where(
            ranks < self.own_symbols, _SHAPES + ranks, _hash_token_shapes(tokens)
        )
        return symbols.astype("<u2"), np.append(self.counts, 0).take(ranks)


@dataclass(frozen=True)
class MarkovLanguageModel:
    """HMM language model. ``vocabulary`` is a materialized table of every training ``token`` and its ``count``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: _FrequentTokens
    symbol_shares: np.ndarray
    states: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 5,
        own_symbols: int = 2_048,
        tokens_in_memory: int = 200_000,
        seed: int = 0,
    ) -> "MarkovLanguageModel":
        """Fit the model on every ``text``, split on ASCII whitespace with A to Z lowercased and an end token appended.
        Each iteration sums the expected counts within each task, then aggregates them across tasks in Spark.
        """
        if not validate_integer("own_symbols", own_symbols) <= min(
            tokens_in_memory, (1 << 16) - _SHAPES
        ):
            raise OptionError(
                f"own_symbols must not exceed tokens_in_memory or {(1 << 16) - _SHAPES}"
            )
        texts = docs.select("text")
        partial_counts = texts.mapInArrow(
            _count_tokens, "token string, shape int, count long"
        )
        vocabulary = materialize_compressed(
            partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        top_tokens = (
            vocabulary.orderBy(desc("count"), "token").limit(tokens_in_memory).toArrow()
        )
        frequent = _FrequentTokens(
            top_tokens["token"].combine_chunks(),
            top_tokens["count"].to_numpy(),
            min(own_symbols, len(top_tokens)),
        )
        shape_stats = (
            vocabulary.groupBy("shape").agg(F.sum("count"), count("*")).toArrow()
        )
        shape_ids, token_counts, distinct_counts = (
            column.to_numpy() for column in shape_stats.columns
        )
        dedicated_counts = frequent.counts[:own_symbols] + 1
        shape_counts = np.bincount(shape_ids, token_counts + distinct_counts, _SHAPES)
        dedicated_counts_by_shape = np.bincount(
            top_tokens["shape"].to_numpy()[:own_symbols], dedicated_counts, _SHAPES
        )
        smoothed_counts = np.append(
            shape_counts - dedicated_counts_by_shape + 1, dedicated_counts
        )

        sequences = materialize_compressed(
            texts.mapInArrow(partial(_encode, frequent), "symbols binary"), "symbols"
        )
        frequencies = smoothed_counts / smoothed_counts.sum()
        model = HiddenMarkovModel.first_guess(
            frequencies, validate_integer("states", states), seed
        )
        for _ in range(validate_integer("iterations", iterations)):
            model = HiddenMarkovModel.from_counts(
                _expected_counts(sequences, model), frequencies
            )
        release_materialized(sequences)
        return cls(
            vocabulary,
            int(token_counts.sum()),
            int(distinct_counts.sum()),
            frequent,
            smoothed_counts,
            model,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a unigram
        model with add-one smoothing. A null or empty text consists of just the end token. Duplicate rows and null ids
        each get a result. Other columns are ignored. Empty input returns no rows. A model fitted on an empty corpus
        treats every token as unknown.
        """
        scorer = partial(_score_batches, self.frequent, self.symbol_shares, self.states)
        schema = "doc_id long, n_tokens long, frequent_log double, symbols_log double, rare array<string>"
        scored = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            scorer, schema
        )
        scored = materialize_compressed(
            scored.withColumn("row", monotonically_increasing_id()), "scored"
        )

        rare_tokens = scored.select("row", explode("rare").alias("token"))
        rare_counts = skew_join(
            rare_tokens, self.vocabulary.select("token", "count"), ["token"], "left"
        )
        rare_totals = rare_counts.groupBy("row").agg(
            count_if(isnull("count")).alias("unknown"),
            F.sum(log10(col("count") + 1)).alias("rare_log"),
        )
        log_count_sum = col("frequent_log") + coalesce("rare_log", lit(0.0))
        smoothed_total = lit(self.train_tokens + self.distinct_tokens + 1)
        return scored.join(rare_totals, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - coalesce("unknown", lit(0))).alias("n_known"),
            (log_count_sum - col("n_tokens") * log10(smoothed_total)).alias(
                "base_score"
            ),
            (log_count_sum + col("symbols_log")).alias("score"),
        )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.between_spaces(pc.ascii_lower(texts))
    token_ids = np.insert(words.numbers, words.offsets[1:], len(words.vocabulary))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    return Words(vocabulary, token_ids, words.offsets + np.arange(len(texts) + 1))


def _hash_token_shapes(tokens: pa.Array) -> np.ndarray:
    token_bytes = tokens.cast(pa.binary())
    affixes = pc.binary_replace_slice(
        token_bytes, _FIRST_BYTES, -_LAST_BYTES, b""
    ).dictionary_encode()
    return (
        (hash_strings(affixes.dictionary) % _SHAPES)
        .astype(np.int32)
        .take(affixes.indices.to_numpy())
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        columns = {
            "token": tokens.vocabulary,
            "shape": _hash_token_shapes(tokens.vocabulary),
            "count": tokens.counts(),
        }
        yield pa.record_batch(columns)


def _encode(
    frequent: _FrequentTokens, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        symbols, _ = frequent.look_up(tokens.vocabulary)
        yield pa.record_batch(
            {"symbols": to_binary_array(symbols.take(tokens.numbers), tokens.offsets)}
        )


def _expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    counts = model.expected_counts(np.zeros(0, int), np.zeros(1, int))

    def sum_partition_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_counts = sum(
            (
                model.expected_counts(*from_binary_array(batch["symbols"], "<u2"))
                for batch in batches
            ),
            counts,
        )
        cells = np.flatnonzero(partition_counts)
        yield pa.record_batch({"cell": cells, "count": partition_counts.take(cells)})

    totals = (
        sequences.mapInArrow(sum_partition_counts, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts.put(*(column.to_numpy() for column in totals.columns))
    return counts


def _score_batches(
    frequent: _FrequentTokens,
    symbol_shares: np.ndarray,
    model: HiddenMarkovModel,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute partial scores without the ``count + 1`` factors of rare tokens, which are listed for a later join."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        symbols, counts = frequent.look_up(tokens.vocabulary)
        sequences = symbols.take(tokens.numbers)
        is_rare = (counts == 0).take(tokens.numbers)
        log_normalizers = reduce_lists(
            np.log10(symbol_shares).take(sequences), tokens.offsets
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "frequent_log": reduce_lists(
                    np.log10(counts + 1).take(tokens.numbers), tokens.offsets
                ),
                "symbols_log": model.log10_likelihoods(sequences, tokens.offsets)
                - log_normalizers,
                "rare": to_list_array(
                    tokens.vocabulary.take(tokens.numbers[is_rare]),
                    lengths_to_offsets(is_rare)[tokens.offsets],
                ),
            }
        )
