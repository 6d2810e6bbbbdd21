"""Small synthetic corpora and related test helpers."""

from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENT_FIELDS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th he in er an wh sh ing ly ed".split(),
    "de": "sch ung keit ge ver ü ä tz pf ie".split(),
    "fr": "eau oi é è que aux ç ou ment ai".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "a",
    "two words",
    "12345 678",
    "ÉCOLE École école İstanbul ß",
    "日本語のテキスト、句読点。" * 20,
    "😀👩\u200d👩\u200d👧 á no break\x1cfield\x85line ",
    "nul\x00byte",
    "it's I'll they've don't 'quoted' ''s",
    "before<|endoftext|>after <|endoftext|> x  <|endoftext|>",
    "trailing spaces   ",
    "two words",
]


def generate_text(rng: Random, n_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def perturb_text(rng: Random, text: str) -> str:
    words = text.split(" ")
    words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_reference_sql(name: str, data_dir: str, table: str) -> list[tuple]:
    """Run one of the package's reference SQL queries in DuckDB and return its rows."""
    statement = (files("starshelf.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(statement).fetchall()
