"""Intermediate tables stored in the cluster's shared directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starshelf.session import default_setting
from starshelf.sources import files
from starshelf.sources.sizes import is_small

SHARED_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF} to a folder that all executors share"
        )
    return _get_process_temp_dir()


@cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="starshelf-")


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique path in this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it also provides size
    statistics for join planning and allows column pruning downstream.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    _scoped_paths.get([]).append(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if df in _materialized_paths:
            files.remove_owned_path(df.sparkSession, _materialized_paths.pop(df))


def materialize_with_metrics(
    rows: DataFrame, *agg_exprs: str
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute named SQL aggregates over all rows in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *map(F.expr, agg_exprs)))
    return materialized, observation.get


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless its inputs are small and cheaper to recompute."""
    return rows if is_small(rows) else materialize(rows)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files when a job ends instead of at garbage collection."""
    return default_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by :func:`materialize` within the block."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            files.remove_owned_path(spark, path)
