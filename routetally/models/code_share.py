"""Predict which routes are code shares, which inflate rankings by listing one flight under several airlines.

The model is naive Bayes over a route's airline and its two airports. It is fitted with a single
aggregation and kept as a DataFrame, so it scales to any number of airlines and airports.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    struct,
)

from routetally.functions.routes import is_code_share
from routetally.operators.joins import materialize_and_measure_skew
from routetally.schemas import ROUTE_KEY

# Pseudocounts that smooth each code's rate towards the overall rate. Code sharing is mostly airline
# policy, so an airport needs far more rows before its rate adds information beyond its airlines' rates.
_PRIOR_ROWS = {"airline": 5, "source_airport": 100, "destination_airport": 100}

_FEATURE_KEY = ("feature", "code")


def score_routes(known_routes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fit on ``known_routes`` and add the code share ``probability`` to ``candidates``, which must be distinct.

    Codes not seen in ``known_routes`` do not affect the odds.
    """
    code_share_count = count_if(is_code_share(col("code_share")))
    (overall_rate,) = known_routes.agg(
        (code_share_count + 1) / (count("*") + 2)
    ).first()
    overall_log_odds = math.log(overall_rate / (1 - overall_rate))

    smoothed_rate = (code_share_count + col("prior_rows") * overall_rate) / (
        count("*") + col("prior_rows")
    )
    feature_weights = (
        known_routes.select("code_share", _explode_features())
        .groupBy(*_FEATURE_KEY, "prior_rows")
        .agg(
            (log(smoothed_rate / (1 - smoothed_rate)) - overall_log_odds).alias(
                "evidence"
            )
        )
    )

    features, skew = materialize_and_measure_skew(
        candidates.select("*", _explode_features()).drop("prior_rows"),
        _FEATURE_KEY,
        "clues",
    )
    log_odds = overall_log_odds + coalesce(F.sum("evidence"), lit(0.0))
    weighted_features = skew.join(features, feature_weights, _FEATURE_KEY, "left")
    return weighted_features.groupBy(*candidates.columns).agg(
        (1 / (1 + exp(-log_odds))).alias("probability")
    )


def score_new_routes(routes: DataFrame, feed: DataFrame) -> DataFrame:
    """Score the feed's routes that are missing from ``routes``. ``is_code_share`` is the label reported by the feed."""
    new_routes = (
        feed.dropna(subset=list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(bool_or(is_code_share(col("code_share"))).alias("is_code_share"))
        .join(routes.select(*ROUTE_KEY).distinct(), list(ROUTE_KEY), "left_anti")
    )
    return score_routes(routes, new_routes)


def _explode_features() -> Column:
    """Explode a route into one row per feature."""
    features = [
        struct(
            lit(name).alias("feature"),
            col(name).alias("code"),
            lit(prior_rows).alias("prior_rows"),
        )
        for name, prior_rows in _PRIOR_ROWS.items()
    ]
    return inline(array(*features))
