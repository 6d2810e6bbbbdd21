"""Test token budgets on hand-checked trees, and selection against a per-leaf reference sort."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from starshelf.llm.mixing import (
    ANY,
    MixRecipe,
    allocate_leaf_budgets,
    mix_sources,
    word_count,
)
from starshelf.llm.queries import source_mixture
from tests.llm.corpus import read_sample_rows
from tests.support import to_multiset, make_dataframe

FIELDS = "doc_id bigint, text string, domain string, lang string, source string, tokens bigint"
AVAILABLE_TOKENS = {
    "web/en/a": 1_000,
    "web/en/b": 10,
    "web/de/c": 1_000,
    "books/en/d": 1_000,
}


def collect_leaf_budgets(spark, available_tokens, recipe):
    leaves = [(path.split("/"), tokens) for path, tokens in available_tokens.items()]
    leaf_stats_df = make_dataframe(spark, leaves, "path array<string>, tokens bigint")
    return {
        row.path[-1]: row.budget
        for row in allocate_leaf_budgets(leaf_stats_df, recipe, 3).collect()
    }


@pytest.mark.parametrize(
    "supply, recipe, expected",
    [
        (
            AVAILABLE_TOKENS,
            MixRecipe(total_tokens=400),
            {"a": 90, "b": 10, "c": 100, "d": 200},
        ),
        (
            AVAILABLE_TOKENS | {"web/en/a": 30},
            MixRecipe(total_tokens=400),
            dict(a=30, b=10, c=160, d=200),
        ),
        (
            AVAILABLE_TOKENS | {"web/en/a": 30, "web/de/c": 50},
            MixRecipe(total_tokens=400),
            {"a": 30, "b": 10, "c": 50, "d": 310},
        ),
        (
            AVAILABLE_TOKENS,
            MixRecipe(total_tokens=400, max_epochs=3),
            {"a": 70, "b": 30, "c": 100, "d": 200},
        ),
        (
            AVAILABLE_TOKENS,
            MixRecipe(corpus_share=5),
            {"a": 1_000, "b": 10, "c": 1_000, "d": 1_000},
        ),
        (
            AVAILABLE_TOKENS,
            MixRecipe({(ANY, "en"): 3, ("books", "en"): 0}, total_tokens=400),
            {"a": 290, "b": 10, "c": 100},
        ),
    ],
    ids=[
        "sibling",
        "parents_sibling",
        "other_domain",
        "epochs",
        "too_small",
        "zero_weight",
    ],
)
def test_redistributes_token_shortfall_to_nearest_branches(
    spark, supply, recipe, expected
):
    assert collect_leaf_budgets(spark, supply, recipe) == expected


@pytest.mark.usefixtures("large_input_plans")
def test_each_leaf_selects_shuffled_epoch_prefix_closest_to_budget(spark):
    rng = Random(1)
    recipe = MixRecipe(total_tokens=30_000, max_epochs=4, seed=5)
    rows = [
        (doc_id, None, "web", "en", rng.choice("aaaaaaaaaabbbc"), rng.randint(1, 99))
        for doc_id in range(1_500)
    ]
    docs_df = make_dataframe(spark, rows, FIELDS)
    ordered_df = docs_df.selectExpr("*", "explode(sequence(0, 3)) AS epoch").orderBy(
        "source",
        "epoch",
        F.expr("shiftrightunsigned(xxhash64(5, epoch, xxhash64(doc_id)), 1)"),
    )
    expected = []
    for _, leaf_rows in groupby(ordered_df.collect(), lambda row: row.source):
        cumulative_tokens = 0
        for row in leaf_rows:
            if cumulative_tokens + row.tokens / 2 <= 10_000:
                expected.append(row)
            cumulative_tokens += row.tokens
    assert max(row.epoch for row in expected) > 0
    assert to_multiset(
        mix_sources(docs_df.repartition(7), recipe, "tokens")
    ) == to_multiset(expected)


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    texts = ["a b", "a b", None, "", "word " * 200_000]
    docs_df = make_dataframe(
        spark, [(None, text, None, None, None, None) for text in texts], FIELDS
    )
    docs_df = docs_df.selectExpr("*", "'old' AS epoch", "1 AS _card", "2 AS path")
    mixed_df = mix_sources(
        docs_df, MixRecipe(corpus_share=2, max_epochs=2), word_count()
    )
    assert mixed_df.columns == docs_df.columns
    expected = [(size, epoch, 1, 2) for size in (3, 3, 1_000_000) for epoch in (0, 1)]
    assert to_multiset(
        mixed_df.select(F.length("text"), "epoch", "_card", "path")
    ) == to_multiset(expected)
    assert mix_sources(docs_df.limit(0), MixRecipe(), word_count()).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixRecipe({("web",): -1})


def test_query_matches_target_domain_weights(spark, sample_dir):
    total_tokens = sum(len(row["text"].split()) for row in read_sample_rows(sample_dir))
    shares = Counter()
    for row in source_mixture(spark, sample_dir).collect():
        shares[row.domain] += row.n_tokens / total_tokens
    target_shares = {"web": 0.5, "books": 0.2, "news": 0.15, "science": 0.15}
    assert shares == pytest.approx(target_shares, abs=0.01)
