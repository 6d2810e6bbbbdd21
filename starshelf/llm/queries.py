"""Queries that run the corpus operators on a data directory's tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm import bpe
from starshelf.llm.embedding_dedup import cluster_embeddings
from starshelf.llm.fingerprints import count_similar, with_fingerprints
from starshelf.llm.frames import stored, utf8
from starshelf.llm.language_id import fit_language_model, identify_languages
from starshelf.llm.license_templates import FAMILY_NAME_TEMPLATES
from starshelf.llm.licenses import scan_licenses
from starshelf.llm.mixing import ANY, MixRecipe, mix_sources, word_count
from starshelf.llm.repeats import remove_repeats
from starshelf.llm.simhash import as_hex
from starshelf.llm.simhash_dedup import near_duplicate_groups
from starshelf.llm.token_counts import count_tokens
from starshelf.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIN_COSINE = 0.93

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

# Curated sources by domain. All other sources default to web.
CURATED_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8", "src9"),
}
MIX_WEIGHTS = {
    ("web",): 50,
    ("books",): 20,
    ("news",): 15,
    ("science",): 15,
    (ANY, "en"): 40,
    (ANY, "de"): 20,
    (ANY, "es"): 20,
    (ANY, "fr"): 20,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the corpus tables: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def domain_of_source() -> Column:
    """Map a document's ``source`` to its domain."""
    cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    return F.coalesce(*cases, F.lit("web"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir), RANK_FILE)
    return bpe.decode(encoded, RANK_FILE).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to a model trained on them."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mix matching the corpus word count, using each document at most three times."""
    docs = read_table(spark, data_dir).withColumns(
        {"domain": domain_of_source(), "n_tokens": word_count().cast("bigint")}
    )
    mixed = mix_sources(docs, MixRecipe(MIX_WEIGHTS, max_epochs=3), "n_tokens")
    return mixed.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", as_hex("fingerprint"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster among vectors with the same label."""
    return cluster_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, within="label"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, data_dir), TOKENIZER_FILE, CONTEXT_TOKENS)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir)
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1"))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a hash of the remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir))
    return cleaned.withColumn(
        "n_bytes", F.length(utf8("text")).cast("bigint")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weighted-term SimHash and neighbour count within Hamming distance 3."""
    fingerprints = stored(
        with_fingerprints(read_table(spark, data_dir)).select("doc_id", "fingerprint")
    )
    return count_similar(fingerprints).withColumn("fingerprint", as_hex("fingerprint"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and where it mentions the three main families."""
    family_names = [template.name for template in FAMILY_NAME_TEMPLATES]
    family_matches = F.filter(
        "licenses", lambda match: match["template"].isin(family_names)
    )
    scanned = scan_licenses(read_table(spark, data_dir)).withColumn(
        "base", family_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
