"""Parquet tables with a declared schema and layout."""

import re
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from starshelf.errors import IncompleteTableError
from starshelf.session import default_setting
from starshelf.sources import files
from starshelf.sources.sizes import repartition_if_small, is_small

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 16
_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def validate_commit_label(label: str) -> str:
    """Check that a commit label is safe to use in a path and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", label):
        raise ValueError(
            f"a label may hold only letters, digits, '.', '_' and '-': {label!r}"
        )
    return label


@dataclass(frozen=True)
class Table:
    """A table stored at ``<root>/<name>.parquet``.

    Marker files are stored in the same directory, so an overwrite also clears the append history.

    Attributes:
        fields: one ``"name type"`` per column. Reads never infer the schema, so a partition value
            such as ``007`` stays a string and an empty table stays readable.
        folders: the partition columns.
        order: the sort columns within each file.
        clustered: range-partition the files by ``order``, so that a lookup reads one file.
        gathered: shuffle large inputs by the partition columns before writing. With few
            partitions, this can be disabled so that each task writes a file to every partition.
    """

    name: str
    fields: tuple[str, ...]
    folders: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    clustered: bool = False
    gathered: bool = True

    @property
    def schema(self) -> str:
        return ", ".join(self.fields)

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.fields]

    def path(self, root: str) -> str:
        return f"{root}/{self.name}.parquet"

    def exists(self, spark: SparkSession, root: str) -> bool:
        """Return whether the table has a success marker. A partial write does not count."""
        return files.exists(spark, self._finish_mark(root))

    def require(self, spark: SparkSession, root: str) -> "Table":
        """Return the table if it :meth:`exists`, otherwise raise ``IncompleteTableError``."""
        if not self.exists(spark, root):
            raise IncompleteTableError(
                f"{self.path(root)} is missing or was not finished"
            )
        return self

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = [
            "CAST(NULL AS {1}) AS {0}".format(*field.split(" ", 1))
            for field in self.fields
        ]
        return spark.range(0).selectExpr(*nulls).limit(0)

    def read(self, spark: SparkSession, root: str, **options: str) -> DataFrame:
        """Read the table. Partition discovery uses one task per core, not one per partition."""
        parallelism = max(
            spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM
        )
        with default_setting(spark, _LISTING_PARALLELISM_CONF, parallelism):
            df = (
                spark.read.schema(self.schema)
                .options(**options)
                .parquet(self.path(root))
            )
        return df.selectExpr(*self.columns) if self.folders else df

    def read_if_any(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing or incomplete."""
        return self.read(spark, root) if self.exists(spark, root) else self.empty(spark)

    def read_folders(
        self, spark: SparkSession, root: str, partitions: Container[int]
    ) -> DataFrame:
        """Read the given top-level partitions without listing the files of the others."""
        path = self.path(root)
        existing = self.folder_numbers(spark, root)
        paths = [
            f"{path}/{self.folders[0]}={value}"
            for value in existing
            if value in partitions
        ]
        if not paths:
            return self.empty(spark)
        reader = spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def folder_numbers(self, spark: SparkSession, root: str) -> list[int]:
        """Return the top-level partition values, which must be integers."""
        entries = (
            name.partition("=")
            for name in files.list_entry_names(spark, self.path(root))
        )
        return [int(value) for column, _, value in entries if column == self.folders[0]]

    def write(self, df: DataFrame, root: str, includes: Iterable[str] = ()) -> None:
        """Overwrite the whole table, removing all existing partitions.

        ``includes`` lists the labels of appends already in ``df``, so they are not applied again.
        """
        self._writer(df, "static").parquet(self.path(root))
        files.mark(df.sparkSession, self._finish_mark(root), "\n".join(includes))

    def store(
        self, df: DataFrame, root: str, includes: Iterable[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.write(df, root, includes)
        return self.read(df.sparkSession, root)

    def replace_folders(self, df: DataFrame, root: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._writer(df, "dynamic").parquet(self.path(root))

    def replace_branch(
        self, df: DataFrame, root: str, partition_values: Sequence[int]
    ) -> None:
        """Overwrite the parent partition at ``partition_values`` with matching rows of ``df``."""
        specs = [
            f"{column}={value:d}"
            for column, value in zip(self.folders, partition_values)
        ]
        parent_columns = self.folders[: len(specs)]
        fields = tuple(
            field for field in self.fields if field.split()[0] not in parent_columns
        )
        subtable = replace(self, fields=fields, folders=self.folders[len(specs) :])
        writer = subtable._writer(df.filter(" AND ".join(specs)), "static")
        writer.parquet("/".join([self.path(root), *specs]))

    def append_once(self, df: DataFrame, root: str, label: str) -> None:
        """Append ``df`` exactly once, using ``label`` as the idempotency key.

        Files are written to a hidden staging directory, marked complete and moved into the table. A
        retry rewrites them if the marker is missing, and otherwise moves the remaining files. A
        missing table is created empty; an incomplete one raises an error.
        """
        spark = df.sparkSession
        staging_dir = f"{self.path(root)}/_appends/{validate_commit_label(label)}"
        if not self.exists(spark, root) and not files.list_entry_names(
            spark, self.path(root)
        ):
            files.mark(spark, self._finish_mark(root))
        if label in self._included(spark, root):
            return
        if not files.exists(spark, f"{staging_dir}/_COMPLETE"):
            self._writer(df, "static").parquet(staging_dir)
            files.mark(spark, f"{staging_dir}/_COMPLETE")
        files.publish(spark, staging_dir, self.path(root), f"part-{label}@")

    def appends(self, spark: SparkSession, root: str) -> list[str]:
        """Return the labels of completed appends, including those with files still in staging."""
        path = f"{self.path(root)}/_appends"
        started = files.list_entry_names(spark, path)
        completed = (
            label
            for label in started
            if files.exists(spark, f"{path}/{label}/_COMPLETE")
        )
        return sorted({*self._included(spark, root), *completed})

    def finish_appends(
        self, spark: SparkSession, root: str, labels: Iterable[str]
    ) -> None:
        """Publish any files of these completed appends that an interrupted run left in staging."""
        for label in labels:
            self.append_once(self.empty(spark), root, label)

    def read_appended(
        self, spark: SparkSession, root: str, labels: Sequence[str]
    ) -> DataFrame:
        """Read only the files written by the given appends."""
        if not labels:
            return self.empty(spark)
        return self.read(spark, root, pathGlobFilter=f"part-{{{','.join(labels)}}}@*")

    def _finish_mark(self, root: str) -> str:
        return f"{self.path(root)}/_SUCCESS"

    def _included(self, spark: SparkSession, root: str) -> list[str]:
        return files.read_marker(
            spark, self.require(spark, root)._finish_mark(root)
        ).split()

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        df = self._distribute(df.selectExpr(*self.columns))
        if self.order:
            df = df.sortWithinPartitions(*self.folders, *self.order)
        options = {
            "partitionOverwriteMode": overwrite_mode,
            _SUCCESS_MARKER_CONF: "false",
        }
        writer = df.write.mode("overwrite").options(**options)
        return writer.partitionBy(*self.folders) if self.folders else writer

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Shuffle each partition's rows into a few tasks. Rebalancing splits skewed partitions."""
        if self.clustered:
            return df.repartitionByRange(*self.folders, *self.order)
        if not self.folders:
            return df
        if is_small(df):
            return repartition_if_small(df, *self.folders)
        return df.hint("rebalance", *self.folders) if self.gathered else df
