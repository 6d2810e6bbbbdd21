"""Recommendations based on co-purchases and co-reviews."""

from fractions import Fraction

from pyspark.sql import DataFrame

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.joins import semi_join_dense_keys, skew_join, tiled_join
from starshelf.operators.overlap import similar_pairs, top_overlaps
from starshelf.operators.paths import top_two_hop_targets
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.warehouse import profiles
from starshelf.warehouse.model import Staging

ALSO_BOUGHT = "also_bought"
MIN_LIKED_RATING = 4

_SKETCH_WORDS = 4


def _get_also_bought_links(staging: Staging) -> DataFrame:
    return materialize(profiles.known_links(staging, ALSO_BOUGHT))


def _get_identified_ratings(staging: Staging) -> DataFrame:
    """Return ratings with a user ID and a catalog product, without join fan-out."""
    identified_ratings = staging.ratings.filter("user_id != ''")
    return semi_join_dense_keys(identified_ratings, staging.listed_asins, "asin")


def two_hop_recommendations(staging: Staging, length: int = 20) -> DataFrame:
    """Rank each product's two-hop also-bought targets by path count, excluding direct links."""
    links = _get_also_bought_links(staging)
    self_links = links.selectExpr("source", "source AS target").distinct()
    top_targets = top_two_hop_targets(
        first=links.selectExpr("source", "target AS via"),
        second=links.selectExpr("source AS via", "target"),
        excluded=union_all([links, self_links]),
        limit=length,
    )
    return top_targets.selectExpr(
        "source AS asin", "pos", "target AS recommended_asin", "paths AS path_count"
    )


def personal_link_recommendations(staging: Staging, length: int = 10) -> DataFrame:
    """Rank each user's unrated products by also-bought link count from products they liked."""
    identified_ratings = staging.ratings.filter("user_id != ''").withColumnRenamed(
        "user_id", "source"
    )
    max_ratings = materialize_if_large(
        aggregate(identified_ratings, ["source", "asin"], "max(rating) AS best_rating")
    )
    top_targets = top_two_hop_targets(
        first=max_ratings.filter(f"best_rating >= {MIN_LIKED_RATING}").selectExpr(
            "source", "asin AS via"
        ),
        second=_get_also_bought_links(staging).selectExpr("source AS via", "target"),
        excluded=max_ratings.selectExpr("source", "asin AS target"),
        limit=length,
    )
    return top_targets.selectExpr(
        "source AS user_id", "pos", "target AS asin", "paths AS votes"
    )


def co_reviewed_products(staging: Staging, length: int = 20) -> DataFrame:
    """Return each product's top matches by reviewer overlap, with at least two shared reviewers."""
    reviewers = (
        _get_identified_ratings(staging)
        .selectExpr("asin AS item", "user_id AS member")
        .distinct()
    )
    return top_overlaps(reviewers, length).selectExpr(
        "item AS asin",
        "pos",
        "other AS other_asin",
        "shared AS shared_reviewers",
        "similarity",
    )


def substitute_products(
    catalog: DataFrame, threshold: Fraction = Fraction(3, 5), min_links: int = 5
) -> DataFrame:
    """Return product pairs with highly similar also-bought lists, with no false negatives."""
    links = profiles.extract_links(catalog, ALSO_BOUGHT).toDF("item", "member")
    return similar_pairs(links, threshold, min_links).selectExpr(
        "item AS asin", "other AS other_asin", "shared AS shared_links", "similarity"
    )


def link_follow_through(staging: Staging) -> DataFrame:
    """Count how often a product's reviewers later review a linked product, by relation type."""
    earliest = aggregate(
        _get_identified_ratings(staging),
        ["user_id", "asin"],
        "min(struct(review_date, ~rating AS highest_first, rating)) AS first",
    )
    first_reviews = materialize(
        earliest.select("user_id", "asin", "first.review_date", "first.rating")
    )
    # Products rated only by anonymous users still count as known, with zero reviewers.
    reviewer_counts = materialize_if_large(
        aggregate(
            union_all([first_reviews, staging.known_asins]),
            ["asin"],
            "count(user_id) AS reviewers",
        )
    )
    links = materialize_if_large(
        profiles.build_profiled_links(staging, reviewer_counts).filter(
            "asin != related_asin"
        )
    )

    link_exposures = links.selectExpr(
        "relation_type", "true AS is_link", "reviewers AS exposures"
    )
    return aggregate(
        union_all([link_exposures, _find_followed_links(links, first_reviews)]),
        ["relation_type"],
        "count_if(is_link) AS link_count",
        "sum(exposures) AS exposures",
        "count(is_higher) AS followed",
        "count_if(is_higher) AS rated_higher",
    )


def _find_followed_links(links: DataFrame, first_reviews: DataFrame) -> DataFrame:
    """Return one row per link and user who reviewed its source and, on a later day, its target.

    Each link is joined first on the endpoint with fewer reviewers, so a best seller's links
    don't each fan out to all its reviewers. A per-user Bloom filter of reviewed ASINs prunes
    most candidates before they are shuffled for the join on the other endpoint.
    """
    is_forward_sql = "reviewers <= related_reviewers"
    oriented_links = links.selectExpr(
        "relation_type",
        f"{is_forward_sql} AS is_forward",
        f"IF({is_forward_sql}, asin, related_asin) AS asin",
        f"IF({is_forward_sql}, related_asin, asin) AS far_asin",
    )
    far_reviews = first_reviews.selectExpr(
        "user_id", "asin AS far_asin", "review_date AS far_date", "rating AS far_rating"
    )
    word_index, bit_mask = _sketch_word_and_bit("asin")
    word_exprs = (
        f"bit_or(IF({word_index} = {index}, {bit_mask}, 0L))"
        for index in range(_SKETCH_WORDS)
    )
    sketches = aggregate(
        first_reviews, ["user_id"], f"array({', '.join(word_exprs)}) AS sketch"
    )
    candidates = tiled_join(
        skew_join(first_reviews, sketches, "user_id", "left"), oriented_links, "asin"
    )
    word_index, bit_mask = _sketch_word_and_bit("far_asin")
    review_pairs = candidates.filter(f"sketch[{word_index}] & {bit_mask} != 0").join(
        far_reviews, ["user_id", "far_asin"]
    )
    return review_pairs.filter(
        "IF(is_forward, far_date > review_date, review_date > far_date)"
    ).selectExpr(
        "relation_type",
        "IF(is_forward, far_rating > rating, rating > far_rating) AS is_higher",
    )


def _sketch_word_and_bit(asin_column: str) -> tuple[str, str]:
    """Return SQL expressions for an ASIN's word index and bit mask in a sketch."""
    bit_position = f"pmod(hash({asin_column}), {64 * _SKETCH_WORDS})"
    return f"shiftright({bit_position}, 6)", f"shiftleft(1L, {bit_position} % 64)"
