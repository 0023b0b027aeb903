"""Predict star ratings from review text."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_array_literal
from tillhouse.learning.results import TrainingRun
from tillhouse.model.feeds import REVIEWS
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.feeds import Feeds

NEUTRAL_RATING = 3

# Unigrams and bigrams are hashed into this many features, which avoids building a vocabulary.
NUM_FEATURES = 2**16


def rating_pipeline() -> Pipeline:
    """Build a ridge regression pipeline on the full comment's unigrams and bigrams, clipping predictions to [1, 5]."""
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="comment",
                outputCol="words",
                pattern=r"[\p{L}\p{N}]+|\p{So}",
                gaps=False,
            ),
            NGram(inputCol="words", outputCol="pairs", n=2),
            _add_column("concat(words, pairs) AS terms"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            LinearRegression(
                labelCol="rating",
                solver="l-bfgs",
                regParam=0.001,
                standardization=False,
                maxIter=25,
            ),
            _add_column("least(greatest(prediction, 1), 5) AS predicted_rating"),
        ]
    )


def predict_review_rating(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train on review comments from earlier deliveries and predict ratings for the latest delivery.

    Saves the model and reports its RMSE alongside a baseline that always predicts the training mean.
    """
    feeds = Feeds(spark, source)
    run = TrainingRun(spark, target)
    latest_delivery = timestamp_array_literal(feeds.deliveries(["reviews"])[-1:])
    reviews, train_stats = checkpoint_with_aggregates(
        feeds.unchecked("reviews")
        .filter(
            "email IS NOT NULL AND sku IS NOT NULL AND rating BETWEEN 1 AND 5 AND comment <> ''"
        )
        .groupBy(*REVIEWS.columns)
        .agg(F.array_contains(latest_delivery, F.min("load_ts")).alias("held_out")),
        mean="avg(IF(held_out, NULL, rating))",
    )
    fallback = Pipeline(stages=[_add_column(f"{NEUTRAL_RATING}D AS predicted_rating")])
    model = (fallback if train_stats["mean"] is None else rating_pipeline()).fit(
        reviews.filter("NOT held_out")
    )
    model.save(run.model_path)

    predictions, metrics = checkpoint_with_aggregates(
        model.transform(reviews.filter("held_out")).select(
            *REVIEWS.columns, "predicted_rating"
        ),
        rmse="sqrt(avg(pow(rating - predicted_rating, 2)))",
        baseline_rmse=f"sqrt(avg(pow(rating - {train_stats['mean'] or NEUTRAL_RATING}D, 2)))",
    )
    run.report(metrics)
    return predictions


def _add_column(expression: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expression} FROM __THIS__")
