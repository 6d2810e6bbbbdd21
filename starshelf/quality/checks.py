"""Pass/fail data quality checks for warehouse tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.errors import QualityCheckError
from starshelf.operators.frames import aggregate, union_all
from starshelf.sources.scratch import materialize
from starshelf.warehouse.model import Warehouse


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``passed`` (true if non-empty) for each table."""
    counts = union_all(
        df.select(F.lit(name).alias("table_name"), F.expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return counts.selectExpr("*", "row_count > 0 AS passed")


def require_passed(report: DataFrame, error_prefix: str) -> DataFrame:
    """Materialize a report with one row per check, and raise an error listing any failed checks."""
    report = materialize(report)
    failed = sorted(row[0] for row in report.filter("NOT passed").collect())
    if failed:
        raise QualityCheckError(f"{error_prefix}: {', '.join(failed)}")
    return report


def require_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`count_rows`, but raises if any table is empty."""
    return require_passed(count_rows(tables), "empty tables")


def require_not_empty(df: DataFrame, name: str) -> DataFrame:
    """Return ``df``, or raise if it is empty. Avoids a full row count."""
    if df.isEmpty():
        raise QualityCheckError(f"empty tables: {name}")
    return df


def _summarize_violations(group_counts: DataFrame, **violation_exprs: str) -> DataFrame:
    """Return one row per check, summing ``items`` and its SQL violation count across groups."""
    totals = group_counts.selectExpr(
        "nvl(sum(items), 0) AS checked",
        *(f"nvl(sum({expr}), 0) AS {name}" for name, expr in violation_exprs.items()),
    )
    return totals.unpivot("checked", list(violation_exprs), "check_name", "violations")


def _review_checks(fact: DataFrame) -> DataFrame:
    review_counts = aggregate(
        fact,
        ["user_id", "asin", "review_date"],
        "count(*) AS items",
        "count_if(rating NOT BETWEEN 1 AND 5) AS out_of_range",
    )
    return _summarize_violations(
        review_counts,
        rating_range="out_of_range",
        user_present="IF(user_id = '', items, 0)",
        review_unique="items - 1",
    )


def _product_checks(products: DataFrame) -> DataFrame:
    asin_counts = aggregate(
        products,
        ["asin"],
        "count(*) AS items",
        "count_if(nvl(price, 0) <= 0) AS unpriced",
    )
    return _summarize_violations(
        asin_counts,
        product_unique="items - 1",
        asin_format="IF(length(asin) != 10 OR asin RLIKE '[^A-Za-z0-9]', items, 0)",
        price_positive="unpriced",
    )


def _link_check(warehouse: Warehouse, check_name: str, foreign_key: str) -> DataFrame:
    link_counts = aggregate(
        warehouse.links.selectExpr(f"{foreign_key} AS asin"),
        ["asin"],
        "count(*) AS items",
    )
    known_asins = warehouse.products.selectExpr("asin", "true AS is_known").distinct()
    return _summarize_violations(
        link_counts.join(known_asins, "asin", "left"),
        **{check_name: "IF(is_known, 0, items)"},
    )


def integrity_checks(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Check keys, ranges and referential integrity. ``strict`` raises only after all checks run."""
    report = union_all(
        [
            _review_checks(warehouse.fact),
            _product_checks(warehouse.products),
            _link_check(warehouse, "link_source_known", "asin"),
            _link_check(warehouse, "link_target_known", "related_asin"),
        ]
    ).selectExpr("check_name", "checked", "violations", "violations = 0 AS passed")
    return require_passed(report, "failed checks") if strict else report
