"""Corpus preprocessing pipeline: language filtering, deduplication, mixing and tokenization.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``, with any extra columns
passed through unchanged. Every stage handles nulls, duplicate rows and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm import bpe
from starshelf.llm.frames import stored
from starshelf.llm.language_id import (
    fit_language_model,
    identify_languages,
    is_accepted,
)
from starshelf.llm.mixing import MixRecipe, mix_sources, word_count
from starshelf.llm.queries import MIX_WEIGHTS, RANK_FILE, domain_of_source, read_table
from starshelf.llm.repeats import strip_repeated_text
from starshelf.llm.simhash_dedup import drop_near_duplicates
from starshelf.sources.scratch import release

MIN_LANGUAGE_SCORE = 0.5
# Cap at one epoch so that mixing does not reintroduce duplicates after deduplication.
MIX_RECIPE = MixRecipe(MIX_WEIGHTS, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as a labelled language, and set ``lang`` to it.

    Documents with null text or no letters are dropped. If no document is labelled, there is no
    training data and the input is returned unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    packed_docs = docs.select(F.struct("*").alias("row"), "text")
    accepted = identify_languages(packed_docs, model).filter(
        is_accepted(MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn(
        "row", F.col("row").withField("lang", accepted.lang_pred)
    ).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings, then drop documents with blank or null text."""
    cleaned = strip_repeated_text(docs).filter(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the words by domain, language and source, dropping documents with no words."""
    packed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", "text", "lang", "source"
    )
    mixed = mix_sources(
        packed_docs, MIX_RECIPE, word_count(), [domain_of_source(), "lang", "source"]
    )
    return mixed.select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens`` using BPE. Null text yields no tokens."""
    return bpe.encode(docs, RANK_FILE)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = stored(stage(spark, docs, sf_dir))
        release(previous)
    return docs
