"""Runs a full load from text files into staging and the warehouse, with row count checks."""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starshelf.ingest.staging import (
    CATALOG_STAGING,
    RATINGS_STAGING,
    stage_catalog,
    stage_ratings,
)
from starshelf.plans.ledger import Ledger
from starshelf.quality.checks import require_rows
from starshelf.session import run_concurrently
from starshelf.sources import files
from starshelf.sources.deliveries import read_lines
from starshelf.sources.tables import Table
from starshelf.warehouse.model import Warehouse


def load_from_text(
    spark: SparkSession,
    ratings_pattern: str,
    catalog_pattern: str,
    root: str,
    zone: str = "UTC",
    strict: bool = False,
) -> DataFrame:
    """Overwrite all ten tables under ``root`` and report their row counts.

    Staging tables already loaded from the same input files are reused, so an interrupted load
    resumes without parsing them again. The load fails if any table is empty.
    """
    stage = partial(_stage_once, root, strict=strict)
    rating_files = _SourceFiles(spark, ratings_pattern)
    catalog_files = _SourceFiles(spark, catalog_pattern)
    ratings, catalog = run_concurrently(
        spark,
        lambda: stage(RATINGS_STAGING, rating_files, stage_ratings, zone=zone),
        lambda: stage(CATALOG_STAGING, catalog_files, stage_catalog),
    )
    Ledger(spark, root).rebuild()
    staged = {RATINGS_STAGING.name: ratings, CATALOG_STAGING.name: catalog}
    return require_rows(staged | Warehouse.load(spark, root).by_name())


class _SourceFiles:
    """Lines of the files matching a glob, with a metadata hash (``version``) to detect changes."""

    def __init__(self, spark: SparkSession, pattern: str):
        self.lines = read_lines(spark, pattern)
        listing = spark.read.format("binaryFile").load(pattern)
        (self.version,) = listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()


def _stage_once(
    root: str,
    table: Table,
    source: _SourceFiles,
    stage: Callable[..., DataFrame],
    **options: object,
) -> DataFrame:
    spark = source.lines.sparkSession
    table_dir = table.path(root)

    def get_marker_path() -> str:
        """Derive the completion marker path from the inputs, options and the table's part files."""
        part_files = [
            name
            for name in files.list_entry_names(spark, table_dir)
            if name.startswith("part")
        ]
        digest = hashlib.sha256(
            repr((source.version, sorted(options.items()), part_files)).encode()
        )
        return f"{table_dir}/_STAGED-{digest.hexdigest()[:24]}"

    if files.exists(spark, get_marker_path()):
        return table.read(spark, root)
    staged = stage(source.lines, root, **options)
    files.mark(spark, get_marker_path())
    return staged
