"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

Parsing, rules, features and the fitted trees are all SQL expressions: no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.boosting import BoostedTrees, fit_boosted_trees
from starshelf.llm.frames import (
    stored,
    stratified_sample,
    with_computed,
    with_struct_fields,
)
from starshelf.operators.frames import aggregate, unique_column_name
from starshelf.operators.joins import skew_join

ALLOW = "allow"
BLOCK = "block"
SAMPLE_PER_VERDICT = 20_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Additive smoothing: added to each suffix's count for each verdict, so that a rare suffix
# does not leak the label of its only URL.
_SMOOTHING_PSEUDOCOUNT = 10


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the total and blocked URL counts per suffix in the labelled data."""

    trees: BoostedTrees
    suffix_counts: DataFrame

    def score(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add or overwrite ``block_probability``. A null URL is scored as an empty string."""
        features_column = unique_column_name("features", pages)
        featurized = _with_features(pages, url, self.suffix_counts, features_column)
        features = [
            f"{features_column}.{field}"
            for field in featurized.schema[features_column].dataType.names
        ]
        probability = F.expr(self.trees.probability_sql(features))
        return featurized.withColumn("block_probability", probability).drop(
            features_column
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    model: UrlModel | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    The verdict comes from the matching rule (see :func:`apply_rules`). If no rule matches, it is
    ``block`` when the probability exceeds 0.5. By default the model is trained on the URLs that
    match a rule; if none do, all URLs are allowed. Duplicate rows are preserved, and existing
    columns with the same names as the new ones are overwritten.
    """
    labelled = apply_rules(pages, rules, url)
    scored = (model or fit_url_model(labelled, url)).score(labelled, url)
    predicted = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted))


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``, plus the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://``, with ASCII letters lowercased. A null URL, or one without
    ``://``, has an empty host and path. Ties in rule length go to the first rule listed.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is either {ALLOW!r} or {BLOCK!r}")
    host, path = _parse_host_and_path(_url_or_empty(url))
    parsed = with_struct_fields(pages, F.struct(host.alias("host"), path.alias("path")))
    dot_prefixed_host = F.concat(F.lit("."), "host")
    rule_matches = (
        F.when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(parsed, F.coalesce(*rule_matches, no_match))


def fit_url_model(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    sample_per_verdict: int = SAMPLE_PER_VERDICT,
    n_trees: int = 30,
    depth: int = 4,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> UrlModel:
    """Train a model on the rows whose ``verdict`` is ``allow`` or ``block``.

    Suffix statistics use all such rows. The trees are fitted on at most ``sample_per_verdict``
    distinct URLs per verdict. Samples are weighted to match the class distribution of all rows, so
    downsampling does not bias the predicted probabilities.
    """
    examples = labelled.filter(F.col(verdict).isin(ALLOW, BLOCK)).select(
        _url_or_empty(url).alias("url"), (F.col(verdict) == BLOCK).alias("blocked")
    )
    suffixes = examples.select(
        "blocked",
        F.posexplode(F.array(*_extract_suffixes(F.col("url")).values())).alias(
            "kind", "suffix"
        ),
    )
    suffix_counts = stored(
        aggregate(
            suffixes,
            ["kind", "suffix"],
            "count(*) AS urls",
            "count_if(blocked) AS blocked",
        )
    )
    featurized = _with_features(examples, "url", suffix_counts, "features")
    sample = stratified_sample(featurized, "blocked", sample_per_verdict, seed)
    features = np.array([row.features for row in sample], dtype=float)
    labels = np.array([row.blocked for row in sample], dtype=int)
    block_rate = suffix_counts.selectExpr("nvl(sum(blocked) / sum(urls), 0)").first()[0]
    class_priors = np.where(labels, block_rate, 1 - block_rate)
    weights = len(labels) * class_priors / np.bincount(labels)[labels]
    trees = fit_boosted_trees(features, labels, weights, n_trees, depth, learning_rate)
    return UrlModel(trees, suffix_counts)


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical feature expressions for a non-null URL, keyed by feature name."""
    host, path = _parse_host_and_path(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    length = F.length(url)

    def compute_char_ratio(pattern: str) -> Column:
        return F.regexp_count(url, F.lit(pattern)) / F.greatest(length, F.lit(1))

    def add_entropy(total: Column, character: Column) -> Column:
        frequency = (length - F.length(F.replace(url, character))) / length
        return total - frequency * F.log2(frequency)

    distinct_chars = F.array_distinct(F.regexp_extract_all(url, F.lit("(?s)."), 0))
    return {
        "url_length": length,
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "digit_ratio": compute_char_ratio("[0-9]"),
        "symbol_ratio": compute_char_ratio("[^0-9A-Za-z]"),
        "entropy": F.aggregate(distinct_chars, F.lit(0.0), add_entropy),
        "parameters": F.regexp_count(query, F.lit("[^&;]+")),
        "parameters_with_value": F.regexp_count(query, F.lit("=[^&;]+")),
    }


def _url_or_empty(url: str) -> Column:
    return F.coalesce(F.col(url), F.lit(""))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path


def _extract_suffixes(url: Column) -> dict[str, Column]:
    host, path = _parse_host_and_path(url)
    return {
        "top_domain": F.substring_index(host, ".", -1),
        "extension": F.lower(F.regexp_extract(path, r"\.([0-9A-Za-z]{1,8})\z", 1)),
    }


def _with_features(
    df: DataFrame, url: str, suffix_counts: DataFrame, output_column: str
) -> DataFrame:
    """Add all features as one struct. Unseen suffixes get a count of 0 and a block rate of 0.5."""
    features = lexical_features(_url_or_empty(url))
    temp_columns = []
    for kind, (name, suffix) in enumerate(
        _extract_suffixes(_url_or_empty(url)).items()
    ):
        join_key, urls_column, blocked_column = (
            unique_column_name(f"{name}_{part}", df) for part in ("key", "n", "bad")
        )
        counts = suffix_counts.filter(F.col("kind") == kind).select(
            "suffix", "urls", "blocked"
        )
        df = df.withColumn(join_key, suffix)
        df = skew_join(
            df, counts.toDF(join_key, urls_column, blocked_column), join_key, "left"
        )
        n_urls = F.coalesce(urls_column, F.lit(0))
        n_blocked = F.coalesce(blocked_column, F.lit(0))
        features[f"{name}_urls"] = n_urls
        features[f"{name}_blocked_share"] = (n_blocked + _SMOOTHING_PSEUDOCOUNT) / (
            n_urls + 2 * _SMOOTHING_PSEUDOCOUNT
        )
        temp_columns += [join_key, urls_column, blocked_column]
    record = F.struct(
        *(value.cast("double").alias(field) for field, value in features.items())
    )
    return with_computed(df, output_column, record).drop(*temp_columns)
