"""Test the models against exact solutions and against simple baselines on held-out data."""

import datetime as dt
from collections import Counter, defaultdict
from random import Random
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from starshelf.learning import (
    categories,
    embeddings,
    offsets,
    prices,
    queries,
    segments,
    tastes,
)
from starshelf.learning.evaluation import EVALUATION, is_held_out_product
from starshelf.warehouse.model import Staging
from tests.support import to_multiset, make_dataframe, product, select, make_staging

VALID_RATINGS_SQL = """
    FROM staged_ratings SEMI JOIN staged_catalog USING (asin)
    WHERE user_id <> '' AND rating BETWEEN 1 AND 5"""
CUTOFF = dt.datetime(2015, 4, 1)
EARLY = dt.datetime(2014, 1, 1)


def split_ratings(data_dir):
    ratings = select(data_dir, VALID_RATINGS_SQL)
    return [r[:3] for r in ratings if r[3] < CUTOFF], [
        r[:3] for r in ratings if r[3] >= CUTOFF
    ]


def is_held_out(asin):
    return sum(map(ord, asin)) % 5 == 0


def read_evaluation_metrics(spark, root):
    return {
        row.metric: (row.model, row.baseline)
        for row in EVALUATION.read(spark, root).collect()
    }


def test_product_holdout_split_uses_asin_code_points(spark):
    asins = ["", "A", "B", "é", "æ", "a\n", *(chr(0x1F380 + n) for n in range(5))]
    flagged_df = make_dataframe(spark, zip(asins), "asin string").select(
        "asin", is_held_out_product()
    )
    assert dict(flagged_df.collect()) == {asin: is_held_out(asin) for asin in asins}


@pytest.mark.usefixtures("either_plan")
def test_debiased_ratings_match_exact_ridge_solution(spark, odd_dir):
    users, asins, ratings, _ = zip(*select(odd_dir, VALID_RATINGS_SQL))
    distinct_asins = sorted(set(asins))
    design = np.hstack(
        [
            np.equal.outer(asins, distinct_asins),
            np.equal.outer(users, sorted(set(users))),
        ]
    )
    design = design.astype(float)
    penalty = 5 * np.eye(design.shape[1])
    exact_biases = np.linalg.solve(
        design.T @ design + penalty, design.T @ (np.array(ratings) - mean(ratings))
    )

    result = queries.debiased_product_ratings(spark, odd_dir).collect()
    assert {row.asin: row.adjusted_rating for row in result} == pytest.approx(
        dict(zip(distinct_asins, exact_biases + mean(ratings))), rel=0.001
    )
    for row in result:
        product_ratings = [
            rating for asin, rating in zip(asins, ratings) if asin == row.asin
        ]
        assert (row.rating_count, row.raw_rating) == (
            len(product_ratings),
            pytest.approx(mean(product_ratings)),
        )


def test_predicted_ratings_beat_product_mean_baseline(spark, sample_dir, root):
    training, held_out = split_ratings(sample_dir)
    ratings_by_asin = defaultdict(list)
    for _, asin, rating in training:
        ratings_by_asin[asin].append(rating)
    product_means = {asin: mean(ratings) for asin, ratings in ratings_by_asin.items()}
    global_mean = mean(rating for _, _, rating in training)

    result = queries.predict_ratings(spark, sample_dir, root).collect()
    predictions = {(row.user_id, row.asin): row.predicted_rating for row in result}
    rmse = (
        mean((predictions[user, asin] - rating) ** 2 for user, asin, rating in held_out)
        ** 0.5
    )
    baseline_rmse = (
        mean(
            (product_means.get(asin, global_mean) - rating) ** 2
            for _, asin, rating in held_out
        )
        ** 0.5
    )

    assert {row[:2]: row.held_out_count for row in result} == Counter(
        r[:2] for r in held_out
    )
    assert all(1 <= value <= 5 for value in predictions.values())
    assert rmse <= 0.98 * baseline_rmse
    assert read_evaluation_metrics(spark, root)[
        "root_mean_squared_error"
    ] == pytest.approx((rmse, baseline_rmse))


def test_held_out_ratings_do_not_affect_predictions(spark, odd_dir, tmp_path):
    staging = Staging.read(spark, odd_dir)
    inverted_rating = F.expr(
        "IF(review_date >= TIMESTAMP_NTZ '2015-04-01', 6 - rating, rating)"
    )
    modified_staging = Staging(
        staging.ratings.withColumn("rating", inverted_rating), staging.catalog
    )
    original_df, modified_df = (
        offsets.predict_ratings(inputs, CUTOFF.date(), str(tmp_path / name)).drop(
            "actual_rating"
        )
        for name, inputs in (("first", staging), ("second", modified_staging))
    )
    assert to_multiset(original_df) == to_multiset(modified_df)


def test_recommendations_reach_popularity_baseline_hits_with_higher_coverage(
    spark, sample_dir, root
):
    training, held_out = split_ratings(sample_dir)
    rated_by_user = defaultdict(set)
    for user, asin, _ in training:
        rated_by_user[user].add(asin)
    reviewer_counts = Counter(
        asin for rated in rated_by_user.values() for asin in rated
    )
    ranked_asins = sorted(
        reviewer_counts, key=lambda asin: (-reviewer_counts[asin], asin)
    )
    baseline = {
        user: [a for a in ranked_asins if a not in rated][:10]
        for user, rated in rated_by_user.items()
    }

    recs = defaultdict(list)
    scores = defaultdict(list)
    for row in sorted(
        queries.learned_user_recommendations(spark, sample_dir, root).collect()
    ):
        recs[row.user_id].append(row.asin)
        scores[row.user_id].append(row.score)

    def count_hits(recs_by_user):
        return len(
            {user for user, asin, _ in held_out if asin in recs_by_user.get(user, ())}
        )

    def count_distinct_products(recs_by_user):
        return len({asin for asins in recs_by_user.values() for asin in asins})

    assert set(recs) == set(rated_by_user)
    assert all(
        len(set(recs[user]) - rated) == len(recs[user]) == 10
        for user, rated in rated_by_user.items()
    )
    assert all(
        user_scores == sorted(user_scores, reverse=True)
        for user_scores in scores.values()
    )
    assert count_hits(recs) >= count_hits(baseline)
    assert count_distinct_products(recs) >= 3 * count_distinct_products(baseline)
    assert read_evaluation_metrics(spark, root) == {
        "hits": (count_hits(recs), count_hits(baseline)),
        "distinct_products": (
            count_distinct_products(recs),
            count_distinct_products(baseline),
        ),
    }


@pytest.mark.usefixtures("large_input_plans")
def test_recommends_all_unrated_products_when_few_remain(spark, root):
    paths = [[["Toys"]], [["Books", None]], [], None]
    catalog = [product(f"P{n}", categories=paths[n % 4]) for n in range(30)]
    rating_counts = {"all": 30, "most": 27, "one": 1}
    ratings = [
        (user, f"P{n}", 5, EARLY)
        for user, count in rating_counts.items()
        for n in range(count)
    ]
    recs_df = tastes.recommend_and_evaluate(
        make_staging(spark, ratings, catalog), CUTOFF.date(), root
    )
    assert to_multiset(recs_df.select("user_id")) == {("most",): 3, ("one",): 10}
    assert {row.asin for row in recs_df.filter("user_id = 'most'").collect()} == {
        "P27",
        "P28",
        "P29",
    }


def test_recommendations_are_exact_when_only_heavy_users_scan_full_rankings(
    spark, root, monkeypatch
):
    rng = Random(3)
    category_by_asin = {
        f"P{n:03d}": "Toys" if n < 90 else f"Shelf {n % 3}" for n in range(120)
    }
    rated_by_user = {
        f"U{n}": set(rng.sample(sorted(category_by_asin), n % 9 + 1)) for n in range(60)
    }
    rated_by_user["avid"] = set(category_by_asin) - set(sorted(category_by_asin)[::11])
    ratings = [
        (user, asin, 5, EARLY)
        for user, rated in rated_by_user.items()
        for asin in rated
    ]
    catalog = [
        product(asin, categories=[[category]])
        for asin, category in category_by_asin.items()
    ]
    reviewer_counts = Counter(asin for _, asin, *_ in ratings)
    category_counts = Counter(
        category_by_asin[asin] for asin in reviewer_counts.elements()
    )

    def score(rated, asin):
        category = category_by_asin[asin]
        smoothed_count = sum(
            category_by_asin[a] == category for a in rated
        ) + 2 * category_counts[category] / len(ratings)
        return (
            smoothed_count
            / (len(rated) + 2)
            * reviewer_counts[asin]
            / category_counts[category]
        )

    def spy_on_leading_rows(users_df, *args, leading_rows=tastes.leading_rows):
        full_scan_users.update(row.user_id for row in users_df.collect())
        return leading_rows(users_df, *args)

    full_scan_users = set()
    monkeypatch.setattr(tastes, "leading_rows", spy_on_leading_rows)
    monkeypatch.setattr(tastes, "SMOOTHING_CHOICES", (2,))
    recs_df = tastes.recommend_and_evaluate(
        make_staging(spark, ratings, catalog), CUTOFF.date(), root
    )
    rows = sorted(recs_df.collect())
    assert full_scan_users == {"avid"}
    assert all(row.asin not in rated_by_user[row.user_id] for row in rows)
    assert [r.score for r in rows] == pytest.approx(
        [score(rated_by_user[r.user_id], r.asin) for r in rows]
    )
    for user, rated in rated_by_user.items():
        top_scores = sorted(
            (score(rated, asin) for asin in set(reviewer_counts) - rated), reverse=True
        )[:10]
        assert [row.score for row in rows if row.user_id == user] == pytest.approx(
            top_scores
        )


def test_recommendations_use_all_category_paths_and_catalog_records(spark, root):
    toys = ["Toys"]
    kites = ["Outdoor", "Wind", "Kites"]
    tops = ["Outdoor", "Wind", "Tops"]
    catalog = [product(f"kite{n}", categories=[toys, kites]) for n in range(3)]
    catalog += [
        product(f"top{n}", categories=[path]) for n in range(3) for path in (toys, tops)
    ]
    rated_by_user = {
        "kite fan": ["kite0", "kite1"],
        "top fan": ["top0", "top1"],
        "both": ["kite2", "top2"],
    }
    ratings = [
        (user, asin, 5, EARLY)
        for user, asins in rated_by_user.items()
        for asin in asins
    ]
    recs_df = tastes.recommend_and_evaluate(
        make_staging(spark, ratings, catalog), CUTOFF.date(), root
    )
    top_asin_by_user = dict(
        recs_df.filter("pos = 1").select("user_id", "asin").collect()
    )
    assert (top_asin_by_user["kite fan"], top_asin_by_user["top fan"]) == (
        "kite2",
        "top2",
    )


def test_similar_products_have_high_recall_and_share_root_category(
    spark, sample_dir, root
):
    result = queries.learned_similar_products(spark, sample_dir, root).collect()
    asins, vectors = zip(*embeddings.PRODUCT_VECTORS.read(spark, root).collect())
    similarities = np.array(vectors) @ np.array(vectors).T - 3 * np.eye(len(asins))
    nearest_indices = np.argsort(-similarities)[:, :10]
    exact_pairs = {
        (asins[i], asins[j]) for i, row in enumerate(nearest_indices) for j in row
    }
    root_categories = dict(
        select(sample_dir, "SELECT asin, min(path[1]) FROM listed_paths GROUP BY asin")
    )

    assert to_multiset(zip(asins)) == to_multiset(
        select(sample_dir, "SELECT asin FROM known")
    )
    recall = len(exact_pairs & {(row.asin, row.similar_asin) for row in result}) / len(
        exact_pairs
    )
    assert recall > 0.9
    assert EVALUATION.read(spark, root).first().model == pytest.approx(recall, abs=0.02)
    assert (
        mean(
            root_categories.get(row.asin) == root_categories.get(row.similar_asin)
            for row in result
        )
        > 0.7
    )


@pytest.mark.usefixtures("large_input_plans")
def test_embeds_unlinked_products_using_shared_reviewers(spark):
    rng = Random(1)
    catalog = [
        product(f"{cluster}{n}", related=None) for cluster in "abcd" for n in range(25)
    ]
    ratings = [
        (f"{cluster}{user}", f"{cluster}{n}", 5, EARLY)
        for cluster in "abcd"
        for n in range(25)
        for user in rng.sample(range(20), 5)
    ]
    vectors_df = embeddings.product_vectors(make_staging(spark, ratings, catalog))
    neighbours = embeddings.nearest_neighbours(
        vectors_df, length=3, block_size=33
    ).collect()
    assert len(neighbours) == 300
    assert mean(row.asin[0] == row.similar_asin[0] for row in neighbours) > 0.95


def test_root_category_model_halves_majority_class_error(spark, sample_dir, root):
    root_categories = select(
        sample_dir,
        """
        SELECT asin, min(nullif(path[1], ''))
        FROM staged_catalog LEFT JOIN listed_paths USING (asin)
        WHERE asin IS NOT NULL
        GROUP BY asin
        HAVING count(DISTINCT nullif(path[1], '')) < 2
        """,
    )
    training = {
        asin: category
        for asin, category in root_categories
        if category and not is_held_out(asin)
    }
    ((majority_class, _),) = Counter(training.values()).most_common(1)

    result = queries.predict_root_category(spark, sample_dir, root).collect()
    held_out = [row for row in result if row.actual_category]
    accuracy = mean(row.predicted_category == row.actual_category for row in held_out)
    baseline_accuracy = mean(majority_class == row.actual_category for row in held_out)

    assert to_multiset(row[:2] for row in result) == to_multiset(
        r for r in root_categories if r[0] not in training
    )
    assert {row.predicted_category for row in result} <= set(training.values())
    assert 1 - accuracy <= (1 - baseline_accuracy) / 2
    assert read_evaluation_metrics(spark, root)["accuracy"] == pytest.approx(
        (accuracy, baseline_accuracy)
    )


def test_saved_category_model_scores_new_products(spark, root):
    training = [
        ("B", "Red Kite", "Toys"),
        ("C", "Blue Kite", "Toys"),
        ("D", "Red Pan", "Kitchen"),
    ]
    catalog = [
        product(asin, title=title, categories=[[category]])
        for asin, title, category in training
    ]
    categories.predict_root_category(make_staging(spark, [], catalog).catalog, root)

    titles = {"pan": "PAN!", "blank": None}
    new_products = [
        product(asin, title=title, brand="New") for asin, title in titles.items()
    ]
    new_products_df = make_staging(spark, [], new_products).catalog
    model = categories.CategoryModel.load(spark, root)
    predictions_df = model.predict(
        categories.product_tokens(new_products_df), new_products_df.select("asin")
    )
    assert dict(predictions_df.collect()) == {"pan": "Kitchen", "blank": "Toys"}


def test_estimated_prices_beat_median_baseline(spark, sample_dir, root):
    min_price_sql = "SELECT asin, min(price) FILTER (price > 0) FROM staged_catalog WHERE asin NOT NULL"
    actual_prices = select(sample_dir, f"{min_price_sql} GROUP BY asin")
    training = {
        asin: price for asin, price in actual_prices if price and not is_held_out(asin)
    }

    result = queries.estimate_missing_prices(spark, sample_dir, root).collect()
    held_out = [row for row in result if row.actual_price]
    error = mean(
        abs(np.log(row.predicted_price / row.actual_price)) for row in held_out
    )
    baseline_error = mean(
        abs(np.log(median(training.values()) / row.actual_price)) for row in held_out
    )

    assert to_multiset(row[:2] for row in result) == to_multiset(
        row for row in actual_prices if row[0] not in training
    )
    assert all(0 < row.predicted_price < np.inf for row in result)
    assert error <= 0.75 * baseline_error
    assert read_evaluation_metrics(spark, root)[
        "mean_absolute_log_error"
    ] == pytest.approx((error, baseline_error), rel=0.01)
    features_df = prices.product_features(Staging.read(spark, sample_dir).catalog)
    assert to_multiset(result) <= to_multiset(
        prices.score_prices(features_df, root).drop("tokens")
    )


def test_price_estimates_depend_on_category_and_ignore_held_out_prices(spark, root):
    def get_price(asin, base_price):
        return 1e6 if is_held_out(asin) else base_price

    price_by_category = {"Pins": 2.0, "Pianos": 900.0}
    priced = [
        product(
            f"{category}{n}",
            price=get_price(f"{category}{n}", base_price),
            categories=[[category]],
        )
        for category, base_price in price_by_category.items()
        for n in range(200)
    ]
    unpriced = [
        *[product("pin", price=None, categories=[None, ["Pins", None, ""]])] * 2,
        product("piano", price=0.0, categories=[["Pianos"]]),
        product("bare", price=-1.0, title=None, brand="New", categories=None),
        product(None, price=None),
        product(
            "pooled", price=None, title="Thing in more words than the other record"
        ),
        product("pooled", price=None, categories=[["Pianos"]]),
    ]
    result_df = prices.estimate_missing_prices(
        make_staging(spark, [], priced + unpriced).catalog, root
    )
    estimates = dict(
        result_df.filter("actual_price IS NULL").drop("actual_price").collect()
    )
    assert estimates.pop("pooled") > 5 * estimates["bare"]
    assert 2 < estimates.pop("bare") < 900
    assert estimates == pytest.approx({"pin": 2, "piano": 900}, rel=0.1)


def test_price_model_has_no_weights_for_unused_features(spark, root):
    catalog = [
        product(f"P{n}", price=1.0 + n % 3, brand=f"Brand {n % 3}") for n in range(30)
    ]
    prices.estimate_missing_prices(make_staging(spark, [], catalog).catalog, root)
    # Three brands, one title token, and one feature shared by all rows.
    assert LinearRegressionModel.load(prices.model_path(root)).numFeatures == 5


def test_five_segments_explain_most_variance(spark, sample_dir, root):
    result = queries.reviewer_segments(spark, sample_dir, root).collect()
    reviewer_stats_sql = """
        SELECT user_id, count(*), avg(rating), date_diff('day', min(review_date), max(review_date))
        FROM reviews WHERE user_id <> '' GROUP BY user_id"""
    features = np.array([(np.log(row[1]), row[2], np.log1p(row[3])) for row in result])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in result])
    centroid_rows = sorted(segments.SEGMENT_CENTROIDS.read(spark, root).collect())
    centroids = np.array([row[2:] for row in centroid_rows])

    assert to_multiset(row[:4] for row in result) == to_multiset(
        select(sample_dir, reviewer_stats_sql)
    )
    assert [row[:2] for row in centroid_rows] == list(
        enumerate(np.bincount(labels, minlength=5))
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_identical_reviewers_share_one_segment(spark, root):
    ratings = [(user, "P", 4, EARLY) for user in ("", "A", "B", "C")]
    result_df = segments.reviewer_segments(
        make_staging(spark, ratings, [product("P")]), root
    )
    assert to_multiset(result_df) == to_multiset((user, 1, 4.0, 0, 0) for user in "ABC")
