"""A product-review warehouse on PySpark: loading, recommendations and analytics."""

from starshelf.warehouse.model import Staging, Warehouse

__all__ = ["Staging", "Warehouse"]
