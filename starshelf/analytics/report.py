"""Top-N report of recommendations and rankings, computed directly from the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.analytics.rankings import ALL_TIME_RANKINGS, best_rated_in_interval
from starshelf.functions.reviews import MIN_MAX_COLUMNS
from starshelf.operators.frames import union_all
from starshelf.recommend.requests import RECOMMENDATIONS
from starshelf.warehouse.model import Warehouse

_COLUMNS = (
    *(
        "report",
        "request_id",
        "pos",
        "asin",
        "user_id",
        "relation_type",
        "product_category",
    ),
    *(
        "brand",
        "title",
        "price",
        "sales_rank",
        "review_count",
        "avg_rating",
        *MIN_MAX_COLUMNS,
    ),
)


def build_top_n_report(
    warehouse: Warehouse, requests: DataFrame, length: int, year: int, month: int
) -> DataFrame:
    """Union the top ``length`` rows of each list, tagged with its query name in ``report``.

    The result is neither sorted nor materialized. Columns missing from a query are null.
    """
    results = {
        recommender: recommender(warehouse, requests, length)
        for recommender in RECOMMENDATIONS
    }
    results |= {ranking: ranking(warehouse, length) for ranking in ALL_TIME_RANKINGS}
    results[best_rated_in_interval] = best_rated_in_interval(
        warehouse, year, month, limit=length
    )
    tagged_dfs = (
        df.withColumn("report", F.lit(query.__name__)) for query, df in results.items()
    )
    return union_all(tagged_dfs).select(*_COLUMNS)
