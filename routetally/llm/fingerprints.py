"""I-Match fingerprints with lexicon randomization, using only built-in DataFrame functions.

Each document is reduced to its terms with mid-range inverse document frequency: common terms are not discriminative,
and rare ones are mostly noise. Its signature is the hash of those terms, deduplicated and sorted (Chowdhury et al.,
TOIS 2002). A single changed term changes that hash, so extra signatures are computed over random subsets of the
lexicon, which are likely to exclude the changed term (Kolcz et al., KDD 2004). Subset sizes are successively halved,
so that both short and long documents have some subsets that contain only a few of their terms.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    explode_outer,
    first,
    isnull,
    lit,
    log,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from routetally.llm.tables import materialize_compressed
from routetally.validation import OptionError, validate_integer

_TERM_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"
_SEPARATOR = "-"

# Maximum lexicon size for a broadcast join, about 64 MB.
_MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(5), max_idf: float = math.log(10_000)
) -> DataFrame:
    """Materialize a table of 64-bit ``term`` hashes for all terms with ``ln(N / df)`` in ``[min_idf, max_idf]``.

    Terms are lowercased runs of letters and digits. ``N`` counts all rows, including duplicates and rows without
    text. A term must occur in at least ``N / exp(max_idf)`` documents, so the lexicon has at most ``exp(max_idf)``
    times as many terms as the average document, regardless of corpus size.
    """
    if not 0 <= min_idf <= max_idf:
        raise OptionError(f"the band from {min_idf} to {max_idf} is empty or negative")
    idf = log(lit(docs.count()) / col("count"))
    doc_freqs = (
        docs.select(explode(_hash_terms(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    return materialize_compressed(
        doc_freqs.filter(idf.between(min_idf, max_idf)).select("term"), "lexicon"
    )


def fingerprint(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    passthrough_cols: Sequence[str] = (),
    halvings: int = 8,
    subsets_per_size: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys``, ``passthrough_cols`` and a ``fingerprint`` column for every row. Other columns are ignored.

    A fingerprint is a hyphen-separated list of hexadecimal signatures. The first covers the full lexicon, followed by
    ``subsets_per_size`` signatures each for a half of it, a quarter, and so on. A signature is empty if the text has no
    terms in that subset. A text with no lexicon terms is hashed verbatim, so it matches only exact duplicates. Null
    text is treated as empty. Keys may be null or duplicated; each row gets its own result. Empty input gives empty
    output.

    Exploded terms are regrouped by ``keys``, which needs no shuffle if the input is already partitioned by one of them.
    ``passthrough_cols`` must be functionally dependent on the keys; unlike the keys, they are not copied to every term.
    """
    key_cols = [
        *(col(key).alias(f"key_{position}") for position, key in enumerate(keys))
    ]
    text = coalesce("text", lit(""))
    # Add a null sentinel term to each row, so that rows without any lexicon terms survive the join.
    terms = concat(array(lit(None).cast("long")), _hash_terms(text))
    tokenized_docs = docs.select(
        *key_cols,
        xxhash64(text).alias("verbatim"),
        struct(*passthrough_cols).alias("own"),
        terms.alias("terms"),
    )
    group_cols = tokenized_docs.columns[:-2]
    exploded_terms = tokenized_docs.select(
        *group_cols, "own", explode_outer("terms").alias("term")
    )

    lexicon_lookup = lexicon.select("term", lit(True).alias("listed"))
    if lexicon.count() <= _MAX_BROADCAST_TERMS:
        lexicon_lookup = broadcast(lexicon_lookup)
    filtered_terms = exploded_terms.join(lexicon_lookup, "term", "left").filter(
        col("listed") | isnull("term")
    )
    terms_by_doc = (
        filtered_terms.withColumn("own", when(isnull("term"), col("own")))
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_set("term")).alias("terms"),
            first("own", ignorenulls=True).alias("own"),
            count_if(isnull("term")).cast("int").alias("copies"),
        )
    )

    full_signature = F.hex(
        when(size("terms") > 0, xxhash64("terms")).otherwise(col("verbatim"))
    )
    subsets = [
        _filter_terms_by_mask(col("terms"), *pattern)
        for pattern in _generate_subset_masks(halvings, subsets_per_size, seed)
    ]
    subset_signatures = transform(
        array(*subsets), lambda terms: when(size(terms) > 0, F.hex(xxhash64(terms)))
    )
    fingerprint_col = array_join(
        concat(array(full_signature), subset_signatures), _SEPARATOR, ""
    )
    fingerprint_per_row = explode(array_repeat(fingerprint_col, "copies"))
    return terms_by_doc.select(*group_cols[:-1], "own.*", fingerprint_per_row).toDF(
        *keys, *passthrough_cols, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures in two fingerprints, ignoring positions that are empty in both."""
    matches = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda x, y: when(concat(x, y) != "", x == y),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )


def _hash_terms(text: Column) -> Column:
    words = array_remove(split(lower(text), _TERM_DELIMITER_PATTERN), "")
    return array_distinct(transform(words, lambda word: xxhash64(word)))


def _generate_subset_masks(
    halvings: int, subsets_per_size: int, seed: int
) -> list[tuple[int, int]]:
    """Return a ``(mask, expected_bits)`` term hash filter for each subset. Each mask bit halves the lexicon."""
    rng = random.Random(seed)
    masks = [
        sum(1 << bit for bit in rng.sample(range(63), num_bits))
        for num_bits in range(1, validate_integer("halvings", halvings) + 1)
        for _ in range(validate_integer("subsets_per_size", subsets_per_size))
    ]
    return [(mask, rng.getrandbits(63) & mask) for mask in masks]


def _filter_terms_by_mask(terms: Column, mask: int, expected_bits: int) -> Column:
    return F.filter(terms, lambda term: term.bitwiseAND(mask) == expected_bits)
