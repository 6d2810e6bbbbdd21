"""Entry points that analyse the product graph in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starshelf.graph import products
from starshelf.sources.inputs import PRODUCT_REQUESTS
from starshelf.warehouse.model import Staging


def product_link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank over the related-product links, to within 0.1%."""
    return products.product_page_rank(Staging.read(spark, data_dir))


def requested_product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 products by personalized PageRank for each requested product."""
    requests = PRODUCT_REQUESTS.read(spark, data_dir)
    return products.product_affinity(Staging.read(spark, data_dir), requests)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the products that are connected through bought-together links."""
    return products.families(Staging.read(spark, data_dir))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked products, ignoring their categories."""
    return products.communities(Staging.read(spark, data_dir))
