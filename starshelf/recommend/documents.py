"""Per-product JSON documents for the index that serves product pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.frames import aggregate, union_all
from starshelf.operators.ordering import first_per_group
from starshelf.recommend import indexes
from starshelf.session import run_concurrently
from starshelf.sources.scratch import materialize
from starshelf.warehouse import profiles
from starshelf.warehouse.model import Staging

LIST_NAMES = tuple(
    f"{goal}_{scope}"
    for scope in ("related", "category")
    for goal in ("better_selling", "better_rated", "cheaper")
)


def recommendation_lists(
    staging: Staging, length: int = indexes.LIST_LENGTH
) -> DataFrame:
    """Return ``(asin, list_name, picks)`` for each non-empty list, with ``picks`` deduplicated."""

    def build_lists(
        index: DataFrame, list_name_sql: str, *sort_columns: str
    ) -> DataFrame:
        sorted_sql = f"sort_array(collect_list(struct({', '.join(sort_columns)}, recommended_asin)))"
        picks_sql = f"array_distinct({sorted_sql}.recommended_asin) AS picks"
        named_index = index.selectExpr("*", f"{list_name_sql} AS list_name")
        # An index with a goal column is already partitioned by it; grouping by it avoids a shuffle.
        group_keys = [
            key for key in ("asin", "goal", "list_name") if key in named_index.columns
        ]
        return materialize(aggregate(named_index, group_keys, picks_sql).drop("goal"))

    sales_rank_index = indexes.better_selling_index(staging, length)
    list_specs = [
        (indexes.related_index(staging), "goal || '_related'"),
        (sales_rank_index, "'better_selling_category'", "product_category"),
        (indexes.better_rated_index(staging, length), "'better_rated_category'"),
        (indexes.cheaper_index(staging, length), "'cheaper_category'"),
    ]
    jobs = (partial(build_lists, *spec, "pos") for spec in list_specs)
    return union_all(run_concurrently(staging.catalog.sparkSession, *jobs))


def product_documents(staging: Staging) -> DataFrame:
    """Return each known ASIN with its cheapest record, metrics, categories and recommendations."""
    records = staging.catalog.select("asin", "brand", "title", "price")
    cheapest_records = first_per_group(
        records,
        ["asin"],
        [F.asc_nulls_last(name) for name in ("price", "brand", "title")],
    )
    metrics = profiles.product_profiles(
        staging, "review_count", "avg_rating", "sales_rank"
    )
    categories_sql = "sort_array(collect_list(product_category)) AS picks"
    browse_categories = profiles.browse_categories(staging.catalog)
    categories = aggregate(
        browse_categories, ["asin"], categories_sql, "'categories' AS list_name"
    )
    array_columns = ("categories", *LIST_NAMES)
    lists = aggregate(
        union_all([categories, recommendation_lists(staging)]),
        ["asin"],
        "map_from_entries(collect_list(struct(list_name, picks))) AS lists",
    )
    products = cheapest_records.join(metrics, "asin")
    return products.join(lists, "asin", "left").selectExpr(
        *products.columns,
        *(f"nvl(lists['{name}'], array()) AS {name}" for name in array_columns),
    )


def export_documents(staging: Staging, root: str) -> DataFrame:
    """Overwrite the JSON Lines export under ``root`` and read it back as a DataFrame."""
    documents = product_documents(staging)
    path = f"{root}/product_documents.json"
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)
    return documents.sparkSession.read.schema(documents.schema).json(path)
