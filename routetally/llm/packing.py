"""Pack documents into training sequences, grouping documents with similar vocabulary.

Each full window at the start of a document becomes its own sequence. The remainders go into a BM25 inverted index that
is sharded by document and uses corpus-wide term statistics. Remainders are assigned to shards by topic (the MinHash of
their words), which co-locates similar texts regardless of their position in the corpus. Within a shard, each window
starts with a seed text and is filled with the seed's highest-scoring unused neighbours.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from routetally.llm import bm25
from routetally.llm.arrays import (
    to_binary_array,
    from_binary_array,
    take_lists,
    lengths_to_offsets,
    parent_indices,
    reduce_lists,
)
from routetally.llm.tables import materialize_compressed
from routetally.llm.texts import BLOCK_BYTES, hash_strings, iter_text_blocks
from routetally.llm.tokenizing import word_ends, worker_encoder
from routetally.session import shuffle_partitions
from routetally.validation import validate_integer

_SPAN_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = 2048,
    shard_windows: int = 512,
    query_terms: int = 48,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, split the tokens into pieces and pack them into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset`` (token offset in the sequence). Sequence ids are
    unique but not consecutive. A neighbour that overflows a window is split, and the overflow seeds the next window.
    Every sequence therefore has exactly ``window`` tokens, except for the last one in each shard. A shard holds about
    ``shard_windows`` sequences.

    Duplicate texts share a window only when the shard has no other candidates left. Ties between neighbours are broken
    by topic. A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a
    null id. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    shard_tokens = validate_integer("window", window) * validate_integer(
        "shard_windows", shard_windows
    )
    validate_integer("query_terms", query_terms)
    analyzer = bm25.Analyzer(word_ends(tokenizer))
    texts = docs.select(col("doc_id").cast("long"), "text")
    chunks = texts.mapInArrow(
        partial(_chunk_documents, tokenizer, analyzer, end_id, window),
        f"{_SPAN_SCHEMA}, ids binary, topic long",
    )
    chunks = materialize_compressed(
        chunks.withColumn("chunk", monotonically_increasing_id()), "chunks"
    )
    statistics = bm25.Statistics.of(chunks, analyzer)

    def pack_shard(remainders: pa.Table) -> pa.Table:
        return _pack_shard(remainders, statistics, window, query_terms)

    remainders = _assign_shards(chunks.filter(col("length") < window), shard_tokens)
    shards = remainders.repartition(shuffle_partitions(spark), "shard").groupBy("shard")
    packed = shards.applyInArrow(
        pack_shard, f"{_SPAN_SCHEMA}, ids binary, sequence_id long, offset long"
    )
    full_chunks = chunks.filter(col("length") == window).withColumns(
        {"sequence_id": col("chunk"), "offset": lit(0)}
    )
    return packed.unionByName(full_chunks.select(packed.columns))


def _assign_shards(remainders: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign shards by range-partitioning the cumulative token count over topics.

    Each remainder is hashed to a position in its topic's token range, so a large topic spans many shards. There is at
    most one topic per hashed term, which bounds the size of the unpartitioned window and the broadcast.
    """
    topics = remainders.groupBy("topic").agg(F.sum("length").alias("tokens"))
    topics = topics.withColumn(
        "before", F.sum("tokens").over(Window.orderBy("topic")) - col("tokens")
    )
    position = col("before") + pmod(xxhash64("chunk"), col("tokens"))
    shard = call_function("div", position, lit(shard_tokens))
    return remainders.join(broadcast(topics), "topic").select(
        *remainders.columns, shard.alias("shard")
    )


def _chunk_documents(
    tokenizer: str,
    analyzer: bm25.Analyzer,
    end_id: int,
    window: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into chunks of ``window`` tokens. The last chunk may be shorter."""
    encode = worker_encoder(tokenizer)
    for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
        ids, doc_offsets = encode(block["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        doc_chunk_offsets = lengths_to_offsets(-(-doc_tokens // window))
        doc_idx = parent_indices(doc_chunk_offsets)
        start = (np.arange(len(doc_idx)) - doc_chunk_offsets[doc_idx]) * window
        length = np.minimum(doc_tokens[doc_idx] - start, window)
        offsets = lengths_to_offsets(length)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "ids": to_binary_array(ids, offsets),
                "topic": reduce_lists(*analyzer.terms(ids, offsets), np.minimum),
            }
        )


def _pack_shard(
    remainders: pa.Table, statistics: bm25.Statistics, window: int, query_terms: int
) -> pa.Table:
    remainders = remainders.sort_by([("topic", "ascending"), ("chunk", "ascending")])
    ids, offsets = from_binary_array(remainders["ids"], "<u4")
    index = bm25.ShardIndex(statistics, ids, offsets)
    content_hashes = hash_strings(remainders["ids"].combine_chunks())
    pieces = _fill_windows(
        partial(index.scores, query_terms=query_terms),
        np.diff(offsets).tolist(),
        content_hashes,
        window,
    )
    text_idx, text_offset, length, seed_idx, offset = np.array(list(pieces)).T
    piece_starts, piece_idx = np.unique(
        offsets[text_idx] + text_offset, return_inverse=True
    )
    return pa.table(
        {
            "doc_id": remainders["doc_id"].take(text_idx),
            "start": remainders["start"].to_numpy()[text_idx] + text_offset,
            "length": length,
            "doc_tokens": remainders["doc_tokens"].take(text_idx),
            "ids": to_binary_array(
                *take_lists(ids, np.append(piece_starts, len(ids)), piece_idx)
            ),
            "sequence_id": remainders["chunk"].take(seed_idx),
            "offset": offset,
        }
    )


def _fill_windows(
    score_fn, lengths: list[int], content_hashes: np.ndarray, window: int
) -> Iterator[tuple[int, ...]]:
    """Fill windows greedily, yielding (text index, offset in text, length, seed index, offset in window) per piece."""
    used = np.zeros(len(lengths), bool)
    text_idx = 0
    text_offset = 0
    n_remaining = len(lengths)
    while n_remaining:
        seed_idx, window_offset = text_idx, 0
        scores = np.where(used, -np.inf, score_fn(seed_idx))
        while n_remaining and window_offset < window:
            length = min(lengths[text_idx] - text_offset, window - window_offset)
            yield text_idx, text_offset, length, seed_idx, window_offset
            window_offset = window_offset + length
            text_offset = text_offset + length
            if text_offset == lengths[text_idx]:
                np.minimum(
                    scores,
                    -1,
                    out=scores,
                    where=content_hashes == content_hashes[text_idx],
                )
                used[text_idx], scores[text_idx], n_remaining = (
                    True,
                    -np.inf,
                    n_remaining - 1,
                )
                text_idx, text_offset = int(scores.argmax()), 0
