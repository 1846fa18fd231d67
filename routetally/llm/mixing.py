"""Mix corpus sources to target weights with exact word budgets, using only DataFrame functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    try_element_at,
    when,
    xxhash64,
)

from routetally.functions.literals import collection_literal
from routetally.llm.prefix_sums import PrefixSums
from routetally.llm.tables import materialize_compressed
from routetally.operators.ranks import rank_all
from routetally.validation import OptionError

# Takes one row per ``source`` and adds its ``weight``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_PLAN_COLUMNS = ("size", "source_size", "target", "taken")


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""
    weight_map = collection_literal(dict(weights), "map<string, double>")
    return lambda sources: sources.withColumn(
        "weight", coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((col("place") - 1) % len(weights)).cast("int")
        ranked = rank_all(sources, [asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", collection_literal(list(weights), "array<double>")[weight_index]
        ).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Compute how many words to sample from each document.

    A budget of ``total_share`` times the corpus word count is split across sources by weight. Each source is capped at
    ``max_epochs`` times its own word count, and the excess is redistributed to the others. A source contributes full
    epochs first, then documents in hash order, stopping at the exact word that meets its rounded target.

    Every row keeps its columns and gets ``size`` (its word count, split on ASCII whitespace), its source's
    ``source_size`` and ``target``, and ``taken``; these replace columns of the same names. Null is treated as its own
    source. Null and empty texts have size 0 and contribute nothing. Duplicate rows count as separate documents. Empty
    input returns no rows.
    """
    if not (total_share > 0 and max_epochs > 0):
        raise OptionError(
            f"total_share ({total_share}) and max_epochs ({max_epochs}) must lie above 0"
        )
    docs = docs.drop(*_PLAN_COLUMNS)
    passthrough_cols = [f"column_{position}" for position in range(len(docs.columns))]
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    keyed = docs.select("*", "source", xxhash64("doc_id", "text"), word_count).toDF(
        *passthrough_cols, "group", "lot", "amount"
    )
    prefix_sums = PrefixSums(keyed)

    sources = materialize_compressed(
        weighting(prefix_sums.totals().toDF("source", "source_size")), "sources"
    )
    target = _allocate_word_targets(sources, total_share, max_epochs)
    with_offsets = prefix_sums.rows(
        sources.select(
            col("source").alias("group"), "source_size", target.alias("target")
        )
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_words = least(
        "amount", greatest(budget % epoch_size - col("before"), lit(0))
    )
    sampled_words = (
        call_function("div", budget, epoch_size) * col("amount") + partial_epoch_words
    )
    return with_offsets.select(
        *passthrough_cols, "amount", "source_size", "target", sampled_words
    ).toDF(*docs.columns, *_PLAN_COLUMNS)


def apply_mix(plan: DataFrame) -> DataFrame:
    """Apply a plan from :func:`plan_mix`, emitting one row per zero-based ``epoch`` in which a document is sampled.

    Documents with no sampled words are dropped. The document at a source's budget cutoff is truncated after its last
    sampled word.
    """
    epochs = sequence(lit(0), call_function("div", col("taken") - 1, col("size")))
    exploded = plan.filter(col("taken") > 0).withColumn("epoch", explode(epochs))
    remaining_words = col("taken") - col("epoch") * col("size")
    truncated = array_join(
        F.slice(split("text", _WORD_END_PATTERN), 1, remaining_words.cast("int")), ""
    )
    text = when(remaining_words < col("size"), truncated).otherwise(col("text"))
    return exploded.withColumn("text", text).drop(*_PLAN_COLUMNS)


def _allocate_word_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> Column:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    max_words = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level > max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (total_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(weight * level, max_words)
        level = next_level
