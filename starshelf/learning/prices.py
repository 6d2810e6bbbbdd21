"""Estimates prices by ridge regression of log price on categories, brand and title words."""

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.text import tokenize_words
from starshelf.learning import evaluation
from starshelf.operators.frames import aggregate
from starshelf.sources.scratch import materialize, materialize_with_metrics

L2_PENALTY = 5.0
TOLERANCE = 1e-3

_HASH_BUCKETS_PER_TOKEN = 16
_MIN_HASH_BUCKETS = 4_096
_MAX_ITERATIONS = 2**31 - 1
_MAX_HASH_BUCKETS = 2**31 - 1
_CATEGORY_TOKENS = """
    transform(
        array_compact(flatten(array_compact(nvl(categories, array())))),
        name -> concat('category:', name)
    )"""


def model_path(root: str) -> str:
    """Return the path of the price model under ``root``."""
    return f"{root}/price_model"


@dataclass(frozen=True)
class _Encoder:
    """Hashes tokens into buckets and creates a feature for each bucket seen in training.

    The hash space is sparse to limit collisions. Empty buckets are dropped because they carry no
    signal but would enlarge every gradient aggregated during training.
    """

    hashing: HashingTF
    filled: CountVectorizerModel

    @classmethod
    def fit(cls, training: DataFrame) -> "_Encoder":
        vocab_size = training.select(F.explode("tokens")).distinct().count()
        num_buckets = max(_HASH_BUCKETS_PER_TOKEN * vocab_size, _MIN_HASH_BUCKETS)
        hashing_tf = HashingTF(
            inputCol="tokens", outputCol="hashed", numFeatures=num_buckets, binary=True
        )
        vectorizer = CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=_MAX_HASH_BUCKETS
        )
        return cls(hashing_tf, vectorizer.fit(_hash_features(training, hashing_tf)))

    @classmethod
    def load(cls, root: str) -> "_Encoder":
        path = model_path(root)
        return cls(
            HashingTF.load(f"{path}/hashing"),
            CountVectorizerModel.load(f"{path}/slots"),
        )

    def save(self, root: str) -> None:
        self.hashing.save(f"{model_path(root)}/hashing")
        self.filled.save(f"{model_path(root)}/slots")

    def encode(self, features: DataFrame) -> DataFrame:
        return self.filled.transform(_hash_features(features, self.hashing))


def product_features(catalog: DataFrame) -> DataFrame:
    """Return each asin's lowest positive ``actual_price`` and its records' distinct ``tokens``."""
    tokens = F.concat(
        F.expr(_CATEGORY_TOKENS),
        F.expr("array(concat('brand:', lower(trim(brand))))"),
        tokenize_words("title"),
    )
    return aggregate(
        catalog.filter("asin IS NOT NULL").select(
            "asin", "price", F.explode(tokens).alias("token")
        ),
        ["asin"],
        "min(IF(price > 0, price, NULL)) AS actual_price",
        "sort_array(collect_set(token)) AS tokens",
    )


def score_prices(features: DataFrame, root: str) -> DataFrame:
    """Add ``predicted_price`` to :func:`product_features` using the model saved under ``root``."""
    return _score(
        features, _Encoder.load(root), LinearRegressionModel.load(model_path(root))
    )


def _hash_features(features: DataFrame, hashing_tf: HashingTF) -> DataFrame:
    # Add sentinel bucket -1 to every row, so that there is a feature even with no tokens.
    buckets = F.array_append(F.unwrap_udt("hashed")["indices"], -1).cast(
        "array<string>"
    )
    return hashing_tf.transform(features).withColumn("slots", buckets)


def _score(
    features: DataFrame, encoder: _Encoder, model: LinearRegressionModel
) -> DataFrame:
    return model.transform(encoder.encode(features)).selectExpr(
        *features.columns, "exp(prediction) AS predicted_price"
    )


def estimate_missing_prices(catalog: DataFrame, root: str) -> DataFrame:
    """Train and save a model, then predict prices for held-out and unpriced products.

    The feature space is sized from the training vocabulary, and training runs until it converges
    within ``TOLERANCE``. The baseline in the saved evaluation always predicts the median price.
    """
    is_training = F.isnotnull("actual_price") & ~evaluation.is_held_out_product()
    training_filter = "trains AND actual_price < double('inf')"
    products, training_stats = materialize_with_metrics(
        product_features(catalog).withColumn("trains", is_training),
        f"count_if({training_filter}) AS size",
        f"percentile_approx(IF({training_filter}, actual_price, NULL), 0.5) AS median",
    )
    products_to_score = products.filter("NOT trains")
    if not training_stats["size"]:
        return products_to_score.selectExpr(
            "asin", "actual_price", "double(NULL) AS predicted_price"
        )

    regression = LinearRegression(
        regParam=L2_PENALTY / training_stats["size"],
        standardization=False,
        solver="l-bfgs",
        tol=TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    training = products.filter(training_filter).withColumn(
        "label", F.log("actual_price")
    )
    encoder = _Encoder.fit(training)
    model = regression.fit(encoder.encode(training))
    model.write().overwrite().save(model_path(root))
    encoder.save(root)
    predictions = materialize(
        _score(products_to_score, encoder, model).select(
            "asin", "actual_price", "predicted_price"
        )
    )
    metrics = predictions.selectExpr(
        "'mean_absolute_log_error' AS metric",
        "avg(abs(ln(predicted_price) - ln(actual_price))) AS model",
        f"avg(abs(ln({training_stats['median']!r}D) - ln(actual_price))) AS baseline",
        "count(actual_price) AS held_out",
    )
    evaluation.report(metrics, root)
    return predictions
