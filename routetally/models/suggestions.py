"""Suggest destinations that an airport does not serve yet, based on its one-stop connections.

A connection's ``score`` is the route count to the connecting airport, times the share of that airport's
routes that continue to the destination, times the square root of the destination's in-degree. A neighbour
of a close neighbour therefore outranks one of a hub's many destinations, unless that one is itself popular.

Connections are pruned rather than fully enumerated. An airport with ``d`` links excludes at most ``d + 1``
of a neighbour's destinations, so only the neighbour's top ``n + d + 1`` can be in its top ``n``. A first
pass over each neighbour's top few also sets a threshold (``bar``), the ``n``-th best score so far, below
which further connections are dropped before any shuffle. The result is identical to an exhaustive search.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from routetally.operators.counts import count_by
from routetally.operators.joins import (
    KeySkew,
    materialize_and_measure_skew,
    measure_skew,
    with_group_totals,
)
from routetally.operators.ranks import descending_order, rank_all, top_n_per_group
from routetally.options import TOP_N
from routetally.reports.popularity import filter_known_airport_routes
from routetally.storage import materialize
from routetally.validation import validate_integer

# Number of an airport's onward links per lookup page. Pages are ordered best first.
_PAGE_SIZE = 8
_PAGE_KEY = ("via", "page")

_CONNECTION_COLUMNS = ("src", "dst", "via", "score")


def suggest_routes(routes: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` unserved destinations for each airport code that has an outgoing link.

    A destination is scored by its best one-stop connection, which goes through ``via_airport``.
    Any remaining ranks are filled with the destinations of highest in-degree, with a ``score`` of 0
    and a null ``via_airport``.
    """
    validate_integer("n", n)
    endpoints = (
        filter_known_airport_routes(routes)
        .select("source_airport", "destination_airport")
        .toDF("src", "dst")
    )
    links = count_by(endpoints, ["src", "dst"], "routes")
    links = with_group_totals(
        links,
        ["src"],
        count("*").alias("links_out"),
        F.sum("routes").alias("routes_out"),
    )
    links, dst_skew = materialize_and_measure_skew(links, ["dst"], "links")
    onward_pages = materialize(_paginate_onward_destinations(links, dst_skew), "pages")

    first_pages = onward_pages.filter(col("page") == 1).drop("page")
    initial_connections = _score_connections(
        dst_skew.join(links.withColumnRenamed("dst", "via"), first_pages, ["via"])
    )
    initial_top_n = materialize(
        _top_unserved_destinations(initial_connections, links, n), "leaders"
    )

    candidate_pages = _select_candidate_pages(
        links, dst_skew, onward_pages, initial_top_n, n
    )
    candidate_pages, page_skew = materialize_and_measure_skew(
        candidate_pages, _PAGE_KEY, "pages-wanted"
    )
    extra_connections = _score_connections(
        page_skew.join(candidate_pages, onward_pages, _PAGE_KEY)
    ).filter(_meets_score_threshold("score"))
    return _top_unserved_destinations(
        initial_top_n.select(*_CONNECTION_COLUMNS).union(
            extra_connections.select(*_CONNECTION_COLUMNS)
        ),
        links,
        n,
    ).select(
        col("src").alias("source_airport"),
        "place",
        col("dst").alias("destination_airport"),
        col("via").alias("via_airport"),
        greatest("score", lit(0.0)).alias("score"),
    )


def _score_connections(pages: DataFrame) -> DataFrame:
    """Score the connections from each ``src`` to the destinations on a page of its ``via`` airport."""
    connections = pages.select("*", inline("onward")).filter(col("src") != col("dst"))
    return connections.withColumn("score", col("routes") * col("appeal"))


def _top_unserved_destinations(
    connections: DataFrame, links: DataFrame, n: int
) -> DataFrame:
    """Return each airport's top ``n`` destinations without a direct link, ranked by their best connection."""
    best_connections = top_n_per_group(
        connections.select(*_CONNECTION_COLUMNS),
        1,
        ["src", "dst"],
        descending_order("score", ["via"]),
    )
    unserved = best_connections.drop("place").join(links, ["src", "dst"], "left_anti")
    return top_n_per_group(unserved, n, ["src"], descending_order("score", ["dst"]))


def _meets_score_threshold(score_col: str) -> Column:
    """Check the score against ``bar``, which is null while an airport has unfilled ranks.

    Equal scores pass because they may still win the tie-break on airport codes.
    """
    return isnull("bar") | (col(score_col) >= col("bar"))


def _paginate_onward_destinations(links: DataFrame, dst_skew: KeySkew) -> DataFrame:
    """Rank each ``via`` airport's destinations by ``appeal`` and paginate. A null ``via`` lists all destinations."""
    in_degrees = count_by(links, ["dst"], "links_in")
    onward_score = (col("routes") / col("routes_out") * sqrt("links_in")).alias(
        "appeal"
    )
    onward_links = dst_skew.join(links, in_degrees, ["dst"]).select(
        col("src").alias("via"), "dst", onward_score
    )
    # The fallback score increases with in-degree but stays below that of any real connection.
    fallback = in_degrees.select("dst", (-1 / col("links_in")).alias("appeal"))
    ranked = rank_all(
        onward_links.unionByName(fallback, allowMissingColumns=True),
        descending_order("appeal", ["dst"]),
        ["via"],
    )
    pages = ranked.groupBy("via", ceil(col("place") / _PAGE_SIZE).alias("page"))
    return pages.agg(collect_list(struct("dst", "appeal")).alias("onward"))


def _select_candidate_pages(
    links: DataFrame,
    dst_skew: KeySkew,
    onward_pages: DataFrame,
    initial_top_n: DataFrame,
    n: int,
) -> DataFrame:
    """Return the pages left to score for each ``src``, with its route count to ``via`` and its threshold ``bar``."""
    max_pages = ceil((col("links_out") + n + 1) / _PAGE_SIZE)
    remaining_pages = onward_pages.filter(col("page") > 1).groupBy(
        col("via").alias("dst")
    )
    remaining_pages = remaining_pages.agg(
        F.max("page").alias("pages"), F.max(array_max("onward.appeal")).alias("appeal")
    )
    neighbours = dst_skew.join(links, remaining_pages, ["dst"]).select(
        "src",
        col("dst").alias("via"),
        "routes",
        (col("routes") * col("appeal")).alias("at_best"),
        least(max_pages, "pages").alias("last_page"),
    )
    fallback = count_by(links, ["src"], "links_out").select(
        "src",
        lit(1).alias("routes"),
        lit(0.0).alias("at_best"),
        max_pages.alias("last_page"),
    )
    page_ranges = neighbours.unionByName(fallback, allowMissingColumns=True)
    thresholds = initial_top_n.filter(col("place") == n).select(
        "src", col("score").alias("bar")
    )
    candidates = (
        measure_skew(links, ["src"])
        .join(page_ranges, thresholds, ["src"], "left")
        .filter(_meets_score_threshold("at_best"))
    )
    first_page = when(isnull("via"), 1).otherwise(2)
    return candidates.select(
        "src",
        "via",
        "routes",
        "bar",
        explode(sequence(first_page, "last_page")).alias("page"),
    )
