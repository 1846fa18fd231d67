"""Write flat token files, with documents delimited only by an end token, and count the tokens in each document."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
)

from routetally.llm.arrays import to_binary_array, to_list_array
from routetally.llm.tables import materialize_compressed
from routetally.llm.texts import iter_text_blocks
from routetally.llm.tokenizing import Encoder
from routetally.session import shuffle_partitions
from routetally.validation import OptionError, validate_integer

# The prefix scan has two levels: first within segments of this many blocks, then over one summary row per segment.
_STRETCH_BLOCKS = 1024


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer: str, end_id: int, id_type: str = "<u2"
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new directory, one file per partition in row order.

    A null or empty text yields only ``end_id``. Special token names in a text are encoded as ordinary text. To avoid
    writing an unreadable file, the job fails if a text encodes to ``end_id`` or to an id that overflows ``id_type``.
    """
    separator = _to_id_array(end_id, id_type).tobytes().decode("latin-1")
    ids = docs.select("text").mapInArrow(
        partial(_encode, tokenizer, end_id, id_type), "ids binary"
    )
    # The text writer copies string bytes verbatim, so it can write binary files to any filesystem with safe retries.
    ids.select(col("ids").cast("string")).write.options(
        lineSep=separator, encoding="ISO-8859-1"
    ).text(output_dir)


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Locate the documents in the token files at ``path`` and count their tokens. ``id_type`` is the NumPy id dtype.

    Returns ``file`` (a URI), ``ordinal`` (zero-based index in the file), ``start`` (token offset in the file),
    ``n_tokens`` (excluding the end token) and ``terminated``. Files of any size are scanned in parallel in blocks of
    ``block_tokens`` tokens, and a prefix scan over the blocks finds where each block's first document starts.

    Two consecutive end tokens delimit an empty document. Tokens after a file's last end token form a document that is
    not ``terminated``. Trailing bytes that do not form a complete id are ignored. Empty files and empty directories
    yield no documents.
    """
    token_bytes = _to_id_array(end_id, id_type).itemsize
    validate_integer("block_tokens", block_tokens)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "_metadata.file_path AS file", f"length div {token_bytes} AS tokens"
    )
    block_ids = sequence(lit(0), expr(f"(tokens - 1) div {block_tokens}"))
    blocks = files.filter("tokens > 0").select("*", explode(block_ids).alias("block"))
    blocks = blocks.repartition(shuffle_partitions(spark), "file", "block")
    schema = "file string, block long, ends array<long>, n_ends long, last_end long, tokens long"
    doc_ends = materialize_compressed(
        blocks.mapInArrow(
            partial(_find_document_ends, end_id, id_type, block_tokens), schema
        ),
        "separators",
    )

    previous_ends = concat(array("end_before"), F.slice("ends", 1, size("ends") - 1))
    spans = arrays_zip(previous_ends.alias("after"), col("ends").alias("end"))
    joined = doc_ends.join(_compute_block_carryover(doc_ends), ["file", "block"])
    documents = joined.select(
        "file", "ends_before", "tokens", posexplode(spans).alias("position", "span")
    )
    return documents.select(
        "file",
        (col("ends_before") + col("position")).alias("ordinal"),
        (col("span.after") + 1).alias("start"),
        (col("span.end") - col("span.after") - 1).alias("n_tokens"),
        (col("span.end") < col("tokens")).alias("terminated"),
    )


def _compute_block_carryover(doc_ends: DataFrame) -> DataFrame:
    """Return, per block, the number of preceding end tokens in its file and the offset of the last one (-1 if none)."""

    def preceding_window(order_col: str, *partition_cols: str):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    blocks = doc_ends.select(
        "file",
        "block",
        "n_ends",
        "last_end",
        expr(f"block div {_STRETCH_BLOCKS} AS stretch"),
    )
    segments = blocks.groupBy("file", "stretch").agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last")
    )
    file_window = preceding_window("stretch", "file")
    segment_window = preceding_window("block", "file", "stretch")
    segment_offsets = segments.select(
        "file",
        "stretch",
        coalesce(F.sum("n_ends").over(file_window), lit(0)).alias("carried_ends"),
        coalesce(F.max("last").over(file_window), lit(-1)).alias("carried_end"),
    )
    return blocks.join(segment_offsets, ["file", "stretch"]).select(
        "file",
        "block",
        (
            col("carried_ends") + coalesce(F.sum("n_ends").over(segment_window), lit(0))
        ).alias("ends_before"),
        coalesce(F.max("last_end").over(segment_window), "carried_end").alias(
            "end_before"
        ),
    )


def _to_id_array(end_id: int, id_type: str) -> np.ndarray:
    if np.dtype(id_type).kind not in "iu" or not 0 <= end_id <= np.iinfo(id_type).max:
        raise OptionError(
            f"the end id {end_id} is no value of the integer type {id_type}"
        )
    return np.array([end_id], id_type)


def _encode(
    tokenizer: str, end_id: int, id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = Encoder(tokenizer, specials_as_text=True)
    for block in iter_text_blocks(batches):
        ids, offsets = encode(block["text"])
        if (ids == end_id).any() or ids.max(initial=0) > np.iinfo(id_type).max:
            raise ValueError(
                f"a text yields the end id {end_id} or an id that does not fit {id_type}"
            )
        yield pa.record_batch({"ids": to_binary_array(ids.astype(id_type), offsets)})


def _find_document_ends(
    end_id: int, id_type: str, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row for each block in which a document ends. EOF also ends a file's last document."""
    token_bytes = np.dtype(id_type).itemsize
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["block"] * block_tokens
        length = min(block_tokens, block["tokens"] - start)
        fs, path = FileSystem.from_uri(block["file"])
        with fs.open_input_file(path) as file:
            ids = np.frombuffer(
                file.read_at(length * token_bytes, start * token_bytes), id_type, length
            )
        ends = np.flatnonzero(ids == end_id) + start
        if start + length == block["tokens"] and ids[-1] != end_id:
            ends = np.append(ends, block["tokens"])
        if len(ends):
            summary = {
                "ends": to_list_array(ends, [0, len(ends)]),
                "n_ends": [len(ends)],
                "last_end": ends[-1:],
            }
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "block": [block["block"]],
                    **summary,
                    "tokens": [block["tokens"]],
                }
            )
