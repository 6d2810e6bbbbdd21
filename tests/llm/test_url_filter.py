"""Test URL rules on hand-computed cases and the gradient-boosted model on held-out URLs.

All URLs are synthetic.
"""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from starshelf.llm.queries import URL_RULES, url_verdicts
from starshelf.llm.url_filter import (
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.corpus import generate_text, run_reference_sql
from tests.support import to_multiset, make_dataframe, get_executed_plan

CASES = [
    (
        "https://WWW.Example.com/en/a",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.example.com/en/?x=1",
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, None),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("x://net/es/#://com/", "net", "/es/", "net/es/", "block"),
    ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def urls(spark, values):
    return make_dataframe(spark, zip(values), "url string")


def test_longest_matching_rule_takes_precedence(spark):
    assert to_multiset(
        apply_rules(urls(spark, [case[0] for case in CASES]), URL_RULES)
    ) == to_multiset(CASES)


def test_first_rule_takes_precedence_on_equal_length(spark):
    rules = [Rule("block", "org", "/ab"), Rule("allow", "a.org", "/")]
    assert apply_rules(urls(spark, ["x://a.org/ab"]), rules).first().verdict == "block"


def test_extracts_lexical_features(spark):
    url = "http://a.b.org/x/12/?p=1&q#z?r=2"
    features = urls(spark, [url]).withColumns(lexical_features(F.col("url"))).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert features.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert features.digit_ratio == pytest.approx(4 / len(url))
    assert (features.host_depth, features.path_depth) == (3, 2)
    assert (features.parameters, features.parameters_with_value) == (2, 1)


def test_model_classifies_held_out_urls(spark):
    rng = Random(1)

    def generate_labeled_url():
        name = generate_text(rng, 1)
        variant = rng.randrange(6)
        blocked_urls = [
            f"http://{name}.zip/{generate_text(rng, 1)}",
            f"http://{name}.org/{rng.getrandbits(96):x}",
            f"http://{name}.org/a?b=c&d=e&f=g",
        ]
        return (
            (blocked_urls[variant], "block")
            if variant < 3
            else (f"http://{name}.org/{name}", "allow")
        )

    train_df, test_df = (
        make_dataframe(
            spark,
            [generate_labeled_url() for _ in range(count)],
            "url string, verdict string",
        )
        for count in (1_500, 300)
    )
    predictions = (
        fit_url_model(train_df, sample_per_verdict=400).score(test_df).collect()
    )
    assert (
        sum(
            (row.block_probability > 0.5) == (row.verdict == "block")
            for row in predictions
        )
        >= 294
    )


def test_downsampling_does_not_bias_probabilities(spark):
    rng = Random(2)

    def generate_labeled_url():
        tld, block_probability = rng.choices([("org", 0.05), ("zip", 0.9)], [19, 1])[0]
        url = f"http://{''.join(rng.sample('abcdefjklmn', 6))}.{tld}/"
        return url, "block" if rng.random() < block_probability else "allow"

    train_df = make_dataframe(
        spark,
        [generate_labeled_url() for _ in range(8_000)],
        "url string, verdict string",
    )
    model = fit_url_model(train_df, sample_per_verdict=500)
    low_risk, high_risk = model.score(
        urls(spark, ["http://abcdef.org/", "http://abcdef.zip/"])
    ).collect()
    assert low_risk.block_probability == pytest.approx(0.05, abs=0.02)
    assert high_risk.block_probability > 0.7


def test_classifies_edge_case_urls_without_python_udfs(spark):
    input_urls = [*(case[0] for case in CASES), None, "http://a.org/" + "ab1/" * 50_000]
    pages = urls(spark, input_urls).selectExpr(
        "*", "7 AS host", "8 AS verdict", "9 AS _features"
    )
    classified = classify_urls(pages, URL_RULES)
    rows = classified.collect()
    assert Counter(row.url for row in rows) == Counter(input_urls)
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert {row["_features"] for row in rows} == {9}
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(classified))


def test_defaults_to_allow_without_labels(spark):
    assert classify_urls(urls(spark, ["http://a.org/"]), []).first().verdict == "allow"
    assert classify_urls(urls(spark, []), URL_RULES).collect() == []


def test_url_verdicts_query_applies_matching_rules(spark, sample_dir):
    rows = url_verdicts(spark, sample_dir).collect()
    rule_verdicts = [(*row[:4], row.verdict if row.rule else None) for row in rows]
    assert to_multiset(rule_verdicts) == to_multiset(
        run_reference_sql("url_rule_matches", sample_dir, "pages")
    )
    matched_rows = [row for row in rows if row.rule]
    model_agrees = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in matched_rows
    ]
    assert sum(model_agrees) > 0.85 * len(matched_rows)
