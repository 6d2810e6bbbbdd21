"""Test helpers for building small input tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starshelf.sources import inputs
from starshelf.sources.tables import Table
from starshelf.specs import with_definitions
from starshelf.warehouse.model import Staging

INPUT_TABLES = [value for value in vars(inputs).values() if isinstance(value, Table)]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_args: object, **_options: object) -> None:
    raise SimulatedCrash("stopped by the test")


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_rows(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table.schema), path)


def write_data_folder(data_dir: Path, tables: dict[Table, list]) -> str:
    """Write all input tables to ``data_dir``. Any missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        write_rows(Path(table.path(str(data_dir))), table, tables.get(table, []))
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def product(asin: str | None, **values: object) -> tuple:
    """Build a catalog row, using defaults for unspecified columns."""
    defaults = {
        "title": "Thing",
        "price": 1.0,
        "brand": "Acme",
        "related": {},
        "sales_ranks": {},
    }
    row = {"asin": asin, "categories": [], **defaults, **values}
    return tuple(row[column] for column in inputs.STAGED_CATALOG.columns)


def make_staging(spark: SparkSession, ratings: list, catalog: list) -> Staging:
    return Staging(
        make_dataframe(spark, ratings, inputs.STAGED_RATINGS.schema),
        make_dataframe(spark, catalog, inputs.STAGED_CATALOG.schema),
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return frozenset((key, _normalize_value(item)) for key, item in value.items())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with doubles rounded to 12 significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def collect_by_position(df: DataFrame, *columns: str) -> list:
    """Collect the values of the given columns, ordered by ``pos``."""
    rows = df.orderBy("pos").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def run_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.sql(f"CREATE VIEW {table.name} AS FROM '{table.path(data_dir)}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a statement with the shared SQL definitions in scope and return its rows."""
    return run_duckdb(data_dir, with_definitions(statement))[1]


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
