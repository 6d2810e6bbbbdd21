"""Helpers for text file deliveries and the raw-line tables that archive them."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.ordering import number_rows
from starshelf.sources import files
from starshelf.sources.scratch import new_scratch_path

# Spark URL-encodes file names but leaves plus signs unescaped.
_FILE_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read matching plain or compressed files as ``source_file`` (path) and ``raw_line``."""
    lines = spark.read.text(pattern)
    return lines.selectExpr("_metadata.file_path AS source_file", "value AS raw_line")


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines like :func:`read_lines`, adding a global ``line_no`` in file path order."""
    lines = spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS source_file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place_in_block",
        "value AS raw_line",
    )
    numbered = number_rows(lines, ["source_file", "block", "place_in_block"])
    return numbered.selectExpr("pos AS line_no", "source_file", "raw_line")


def stream_lines(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream text files arriving in ``folder`` as ``source_file`` (name) and ``raw_line``.

    The directory holds either plain files or the partitioned output of :func:`restore_files`.
    """
    reader = spark.readStream.options(**options)
    if any(
        name.startswith("source_file=")
        for name in files.list_entry_names(spark, folder)
    ):
        reader = reader.schema("value string, source_file string")
        source_file_sql = "nvl(source_file, '')"
    else:
        source_file_sql = _FILE_NAME_SQL
    return reader.text(folder).selectExpr(
        f"{source_file_sql} AS source_file", "value AS raw_line"
    )


def restore_files(lines: DataFrame) -> str:
    """Write an archived delivery back to text for re-ingestion and return the output directory.

    Each source file becomes a directory of part files, so no single task writes a huge file.
    """
    output_dir = new_scratch_path(lines.sparkSession, "delivery")
    partition_columns = [column for column in lines.columns if column == "source_file"]
    lines.select("raw_line", *partition_columns).write.partitionBy(
        *partition_columns
    ).text(output_dir)
    return output_dir


def fingerprint(*deliveries: DataFrame) -> str:
    """Return a content hash of the deliveries, independent of line order and source file."""
    digest_expr = F.expr(
        "struct(count(*), sum(CAST(xxhash64(raw_line) AS decimal(38, 0))))"
    )
    digests = [tuple(lines.agg(digest_expr).first()[0]) for lines in deliveries]
    return hashlib.sha256(repr(digests).encode()).hexdigest()[:24]
