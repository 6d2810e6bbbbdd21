"""Reconciliation of ratings dropped or duplicated between staging and the fact table."""

from pyspark.sql import DataFrame

from starshelf.functions.dates import with_date_parts
from starshelf.operators.frames import aggregate, union_all
from starshelf.warehouse.flatten import flatten_related
from starshelf.warehouse.model import Staging

_COMPARED_FIELDS = ("brand", "price", "title")


def review_count_reconciliation(staging: Staging) -> DataFrame:
    """Reconcile monthly row counts: staged - dropped + extra copies = fact rows."""
    month_columns = ["review_year", "review_month"]
    monthly_counts = aggregate(
        with_date_parts(staging.ratings),
        ["asin", *month_columns],
        "count(*) AS ratings",
    )
    return aggregate(
        monthly_counts.join(staging.record_counts, "asin", "left"),
        month_columns,
        "sum(ratings) AS staged_count",
        "sum(IF(records IS NULL, ratings, 0)) AS dropped_count",
        "sum(ratings * nvl(records - 1, 0)) AS extra_count",
        "sum(ratings * nvl(records, 0)) AS fact_count",
    )


def _name_if_differing(field: str) -> str:
    partially_null_sql = f"count({field}) NOT IN (0, count(*))"
    return f"IF(min({field}) != max({field}) OR {partially_null_sql}, '{field}', NULL)"


def conflicting_catalog_records(staging: Staging) -> DataFrame:
    """Return ASINs with multiple records, their differing fields and surplus review counts."""
    versions = aggregate(
        staging.catalog.filter("asin IS NOT NULL"),
        ["asin", *_COMPARED_FIELDS],
        "count(*) AS copies",
    )
    differing_fields_sql = ", ".join(map(_name_if_differing, _COMPARED_FIELDS))
    conflicts = aggregate(
        versions,
        ["asin"],
        "sum(copies) AS record_count",
        "count(*) AS version_count",
        f"array_compact(array({differing_fields_sql})) AS differing_fields",
    ).filter("record_count > 1")
    rating_counts = staging.rating_totals.selectExpr("asin", "review_count AS ratings")
    return conflicts.join(rating_counts, "asin", "left").selectExpr(
        *conflicts.columns, "(record_count - 1) * nvl(ratings, 0) AS surplus_reviews"
    )


def find_missing_catalog_products(staging: Staging) -> DataFrame:
    """Return the ASINs that are rated or linked to but have no catalog record."""
    links = flatten_related(staging.catalog).select("asin", "related_asin").distinct()
    references = union_all(
        [
            staging.ratings.selectExpr("asin", "review_date", "true AS is_rating"),
            links.selectExpr("related_asin AS asin", "asin IS NOT NULL AS is_link"),
            staging.catalog.selectExpr("asin", "true AS is_record"),
        ]
    )
    totals = aggregate(
        references.filter("asin != ''"),
        ["asin"],
        "count_if(is_rating) AS rating_count",
        "max(review_date) AS last_review_date",
        "count_if(is_link) AS linking_products",
        "count_if(is_record) AS records",
    )
    return totals.filter("records = 0").drop("records")


def latest_rating_per_reviewer(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per identified user and ASIN, breaking ties by highest rating."""
    deduplicated = aggregate(
        ratings.filter("user_id != '' AND asin != ''"),
        ["user_id", "asin"],
        "max(struct(review_date, rating)) AS latest",
        "min(review_date) AS first_review_date",
        "count(*) AS rating_count",
    )
    latest_columns = ("latest.rating", "latest.review_date")
    return deduplicated.select(
        "user_id", "asin", *latest_columns, "first_review_date", "rating_count"
    )
