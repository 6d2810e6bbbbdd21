"""Classifies products into root categories using naive Bayes on title words and brand.

The model is a table with one row per observed (token, category) pair, so its vocabulary can
scale with the catalog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.text import tokenize_words
from starshelf.learning import evaluation
from starshelf.operators.frames import aggregate, with_global_aggregates
from starshelf.operators.joins import spread_join
from starshelf.sources.scratch import materialize, materialize_if_large
from starshelf.sources.tables import Table

TOKEN_COUNTS = Table(
    "token_counts", ("token string", "category string", "products bigint")
)
CATEGORY_PRIORS = Table(
    "category_priors", ("category string", "log_prior double", "log_unseen double")
)

SMOOTHING = 0.5

_MAJORITY_CATEGORY = "min(struct(-log_prior, category)).category"


@dataclass(frozen=True)
class CategoryModel:
    """A naive Bayes classifier backed by the ``TOKEN_COUNTS`` and ``CATEGORY_PRIORS`` tables."""

    counts: DataFrame
    priors: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "CategoryModel":
        return cls(TOKEN_COUNTS.read(spark, root), CATEGORY_PRIORS.read(spark, root))

    @classmethod
    def train(cls, tokens: DataFrame, labels: DataFrame, root: str) -> "CategoryModel":
        """Fit to the ``(asin, category)`` labels and save the model under ``root``."""
        labelled_tokens = spread_join(tokens, labels, "asin")
        counts = aggregate(
            labelled_tokens, ["token", "category"], "count(*) AS products"
        )
        counts = TOKEN_COUNTS.store(counts, root)
        category_stats = aggregate(
            labels, ["category"], "ln(count(*)) AS log_prior"
        ).join(aggregate(counts, ["category"], "sum(products) AS tokens"), "category")
        priors = with_global_aggregates(
            category_stats, counts, vocabulary="count(DISTINCT token)"
        ).selectExpr(
            "*",
            f"ln({SMOOTHING}D / (tokens + {SMOOTHING}D * vocabulary)) AS log_unseen",
        )
        return cls(counts, CATEGORY_PRIORS.store(priors, root))

    def predict(self, tokens: DataFrame, products: DataFrame) -> DataFrame:
        """Add ``predicted_category`` to ``products``, which has one row per asin.

        Predicts the most probable category among those that share a token with the product,
        falling back to the majority category.
        """
        tokens = spread_join(tokens, products.select("asin"), "asin", "left_semi")
        matches = materialize_if_large(spread_join(tokens, self.counts, "token"))
        doc_lengths = aggregate(matches, ["asin"], "count(DISTINCT token) AS length")
        token_scores = aggregate(
            matches,
            ["asin", "category"],
            f"sum(ln(1 + products / {SMOOTHING}D)) AS evidence",
        )
        scored = spread_join(
            token_scores.join(doc_lengths, "asin"), self.priors, "category"
        )
        argmax_expr = (
            "max(struct(log_prior + length * log_unseen + evidence, category)).category"
        )
        top_categories = aggregate(scored, ["asin"], f"{argmax_expr} AS likeliest")
        predictions = products.join(top_categories, "asin", "left")
        return with_global_aggregates(
            predictions, self.priors, commonest=_MAJORITY_CATEGORY
        ).selectExpr(
            *products.columns, "nvl(likeliest, commonest) AS predicted_category"
        )


def product_tokens(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(asin, token)`` pairs: one token per title word and one for the brand."""
    tokens = F.array_append(
        tokenize_words("title"), F.expr("concat('brand:', lower(trim(brand)))")
    )
    return catalog.select("asin", F.explode(tokens).alias("token")).distinct()


def predict_root_category(catalog: DataFrame, root: str) -> DataFrame:
    """Train and save a model, then classify held-out products and those without a root category.

    Products with multiple root categories are ignored. The saved evaluation uses a majority-class
    baseline.
    """
    root_categories = catalog.filter("asin IS NOT NULL").selectExpr(
        "asin", "transform(categories, path -> nullif(get(path, 0), '')) AS roots"
    )
    root_bounds = aggregate(
        root_categories,
        ["asin"],
        "min(array_min(roots)) AS category",
        "max(array_max(roots)) AS last_root",
    )
    is_training = F.isnotnull("category") & ~evaluation.is_held_out_product()
    products = materialize(
        root_bounds.filter("category <=> last_root").withColumn("trains", is_training)
    )
    tokens = materialize(product_tokens(catalog))

    model = CategoryModel.train(
        tokens, products.filter("trains").select("asin", "category"), root
    )
    products_to_score = products.filter("NOT trains").selectExpr(
        "asin", "category AS actual_category"
    )
    predictions = materialize(model.predict(tokens, products_to_score))

    held_out = predictions.filter("actual_category IS NOT NULL")
    metrics = with_global_aggregates(
        held_out, model.priors, commonest=_MAJORITY_CATEGORY
    ).selectExpr(
        "'accuracy' AS metric",
        "avg(int(predicted_category = actual_category)) AS model",
        "avg(int(commonest = actual_category)) AS baseline",
        "count(*) AS held_out",
    )
    evaluation.report(metrics, root)
    return predictions
