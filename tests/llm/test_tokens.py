"""Token ids match the reference tokenizer, round-trip through flat files, and are packed without loss."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routetally.llm import bm25, packing, queries, token_files, tokenizing
from routetally.llm.arrays import lengths_to_offsets
from routetally.llm.packing import pack
from routetally.llm.token_files import count_tokens, write_token_files
from routetally.llm.tokenizing import Encoder, read_tokenizer
from routetally.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_edge_case_documents_df,
    make_documents_df,
    generate_text,
)
from tests.support import to_multiset, tuples

TOKENIZER_DEFINITION = read_tokenizer(queries.TOKENIZER)
PLAIN = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZéÉßÿªµ1.,!?'sJ \t\n\x0b\x1c\x85\xa0̌́Σ", "'ll", "<|endoftext|>"]
)


def encode_token_ids(text, tokenizer=PLAIN):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(EDGE_CASE_FRAGMENTS).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER(pa.array(texts, pa.string()), end_id=1)
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == [
        [*encode_token_ids(text), 1] for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_each_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 40)
    encoder = Encoder(read_tokenizer(name))
    reference = Tokenizer.from_str(read_tokenizer(name))
    for seed in range(3):
        text = generate_text(seed, 200, "fr").title()
        assert encoder(pa.array([text]))[0].tolist() == encode_token_ids(
            text, reference
        )


def test_worker_reuses_token_cache_across_tasks(monkeypatch):
    batch = pa.record_batch({"doc_id": [1], "text": [generate_text(5, 200, "fr")]})
    task_args = (
        TOKENIZER_DEFINITION,
        bm25.Analyzer(tokenizing.word_ends(TOKENIZER_DEFINITION)),
        1,
        64,
        [batch],
    )
    first_result = list(packing._chunk_documents(*task_args))
    cache_misses = []
    encode = Encoder._encode_pieces
    monkeypatch.setattr(
        Encoder,
        "_encode_pieces",
        lambda self, pieces: cache_misses.extend(pieces) or encode(self, pieces),
    )
    assert list(packing._chunk_documents(*task_args)) == first_result
    assert cache_misses == []


@pytest.mark.parametrize(("id_type", "block_tokens"), [("<u2", 3), (">u4", 1000)])
def test_count_tokens_handles_documents_spanning_blocks(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_files, "_STRETCH_BLOCKS", 4)
    # The adjacent ids 1792 and 0 contain the byte pattern of the end id (7) at an unaligned offset.
    files = {
        "a b%20.bin": [7, 7, 1792, 0, 7, *[5] * 50, 7, 1, 7],
        "open.bin": [1, 2, 7, 3, 4],
        "none.bin": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, id_type).tobytes() + b"\x07")
    counts_df = count_tokens(spark, str(tmp_path), 7, id_type, block_tokens)
    first_file_rows = [
        (0, 0, 0, True),
        (1, 1, 0, True),
        (2, 2, 2, True),
        (3, 5, 50, True),
        (4, 56, 1, True),
    ]
    assert [row[1:] for row in sorted(tuples(counts_df))] == [
        *first_file_rows,
        (0, 0, 2, True),
        (1, 3, 2, False),
    ]


@pytest.mark.parametrize("rows", [len(EDGE_CASE_DOCUMENTS), 0])
def test_file_round_trip_preserves_token_counts(spark, tmp_path, rows):
    literal_tokenizer = Tokenizer.from_str(TOKENIZER_DEFINITION)
    literal_tokenizer.encode_special_tokens = True
    write_token_files(
        make_edge_case_documents_df(spark).limit(rows),
        str(tmp_path / "ids"),
        TOKENIZER_DEFINITION,
        49407,
    )
    counts_df = count_tokens(spark, str(tmp_path / "ids"), 49407).select(
        "n_tokens", "terminated"
    )
    assert to_multiset(counts_df) == to_multiset(
        [
            (len(encode_token_ids(row[1], literal_tokenizer)), True)
            for row in EDGE_CASE_DOCUMENTS[:rows]
        ]
    )


def test_rejects_text_that_encodes_to_end_id(spark, tmp_path):
    with pytest.raises(Exception, match="yields the end id"):
        write_token_files(
            make_documents_df(spark, ["the"]),
            str(tmp_path / "ids"),
            TOKENIZER_DEFINITION,
            encode_token_ids("the")[0],
        )


def test_index_scores_match_bm25_formula():
    rng = random.Random(2)
    texts = [rng.choices(range(30), k=rng.randint(1, 25)) for _ in range(12)]
    analyzer = bm25.Analyzer(np.ones(30, bool))
    idf = np.random.default_rng(0).random(1 << bm25.TERM_BITS)
    terms, _ = analyzer.terms(np.arange(30), np.array([0, 30]))
    shard = bm25.ShardIndex(
        bm25.Statistics(analyzer, idf, 10.0),
        np.concatenate(texts),
        lengths_to_offsets(list(map(len, texts))),
    )

    def score_term(word, text):
        return (
            idf[terms[word]]
            * text.count(word)
            * 2.2
            / (text.count(word) + 1.2 * (0.25 + 0.75 * len(text) / 10))
        )

    expected = [
        sum(score_term(word, text) for word in set(texts[0])) for text in texts[1:]
    ]
    assert shard.scores(0, query_terms=30)[1:] == pytest.approx(expected)


def test_term_statistics_aggregate_across_partitions(spark):
    texts = [random.Random(seed).choices(range(300), k=40) for seed in range(20)]
    tokens_df = spark.createDataFrame(
        [(np.array(text, "<u4").tobytes(), 40) for text in texts],
        "ids binary, length long",
    )
    analyzer = bm25.Analyzer(np.ones(300, bool))
    terms, _ = analyzer.terms(np.arange(300), np.array([0, 300]))
    doc_freqs = np.bincount(
        [term for text in texts for term in set(terms[text])],
        minlength=1 << bm25.TERM_BITS,
    )
    idf = bm25.Statistics.of(tokens_df.repartition(3), analyzer).idf
    assert np.allclose(idf, np.log(1 + (20 - doc_freqs + 0.5) / (doc_freqs + 0.5)))


def group_and_check_sequences(pieces, window):
    """Group pieces by sequence, asserting that they are contiguous and fit in the context window."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= window - piece.offset
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def test_packs_each_token_of_edge_case_documents_exactly_once(spark):
    pieces = pack(
        make_edge_case_documents_df(spark),
        TOKENIZER_DEFINITION,
        1,
        window=64,
        shard_windows=2,
    ).collect()
    group_and_check_sequences(pieces, 64)
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (row[0], [*encode_token_ids(row[1]), 1]) for row in EDGE_CASE_DOCUMENTS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    assert pack(make_documents_df(spark, []), TOKENIZER_DEFINITION, 1).collect() == []


def test_packing_groups_similar_documents_and_separates_duplicates(spark):
    topics = [
        "cat dog hen cow sheep goat pig",
        "red green blue pink gray black tan",
        "one two six ten four five nine",
    ]
    texts = [
        " ".join(random.Random(n).sample(topics[n % 3].split(), 5)) for n in range(36)
    ]
    sequences = group_and_check_sequences(
        pack(
            make_documents_df(spark, texts), TOKENIZER_DEFINITION, 1, window=24
        ).collect(),
        24,
    )
    assert [len({piece.doc_id % 3 for piece in pieces}) for pieces in sequences] == [
        1
    ] * 9
    sequences = group_and_check_sequences(
        pack(
            make_documents_df(spark, texts[:4] * 3), TOKENIZER_DEFINITION, 1, window=24
        ).collect(),
        24,
    )
    assert [len({piece.doc_id % 4 for piece in pieces}) for pieces in sequences] == [
        4
    ] * 3


def test_packs_corpus_with_minimal_padding(spark, small_tables):
    docs = tuples(read_table(spark, small_tables, "documents").select("doc_id", "text"))
    tokens_by_doc = {
        doc_id: np.array([*encode_token_ids(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = queries.packed_pieces(spark, small_tables).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(tokens_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(group_and_check_sequences(pieces, 2048)) == -(-total_tokens // 2048)
