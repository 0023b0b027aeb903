"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning.results import TrainingRun
from tillhouse.session import checkpoint_with_aggregates
from tillhouse.sources.snapshot import Snapshot

FEATURES = (
    "past_orders",
    "recency_days",
    "tenure_days",
    "orders_30_days",
    "orders_90_days",
    "orders_180_days",
)


def build_customer_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Compute `FEATURES` as of `cutoff` and the `ordered_again` label for each customer with an earlier order."""
    orders_with_age_df = orders.withColumn(
        "age", F.datediff(F.lit(cutoff), "order_date")
    ).filter(F.col("age") > -horizon_days)
    return (
        orders_with_age_df.groupBy("user_id")
        .agg(
            F.expr("count_if(age > 0) AS past_orders"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            *(
                F.expr(f"count_if(age BETWEEN 1 AND {days}) AS orders_{days}_days")
                for days in (30, 90, 180)
            ),
            F.expr("any(age <= 0) AS ordered_again"),
        )
        .filter("past_orders > 0")
    )


def repeat_purchase_pipeline() -> Pipeline:
    """Build a logistic regression pipeline on the log-transformed `FEATURES`."""
    log_features_sql = ", ".join(
        f"log1p({feature}) AS log_{feature}" for feature in FEATURES
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{feature}" for feature in FEATURES],
                outputCol="features",
            ),
            LogisticRegression(
                probabilityCol="odds", regParam=0.001, maxIter=25, tol=1e-4
            ),
        ]
    )


def predict_repeat_purchase(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2025, 7, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Return each customer's probability of ordering within `horizon_days` of `cutoff`, with the actual outcome.

    The model is trained on features from one horizon earlier, so all labels are known by the cutoff. If the
    training set is empty, every probability is 0.5. Saves the model and reports the area under the ROC curve.
    """
    orders = Snapshot(spark, source).dated_orders()
    run = TrainingRun(spark, target)
    training_features_df = build_customer_features(
        orders, cutoff - timedelta(horizon_days), horizon_days
    )
    training_df, training_stats = checkpoint_with_aggregates(
        _with_label(training_features_df), rows="count(*)"
    )

    customers = build_customer_features(orders, cutoff, horizon_days)
    probability = F.lit(0.5)
    if training_stats["rows"]:
        repeat_purchase_pipeline().fit(training_df).save(run.model_path)
        # Reload the model to drop its training summary, which references the session and is not always serializable.
        model = PipelineModel.load(run.model_path)
        customers = model.transform(customers)
        probability = 1 - vector_to_array("odds")[0]
    else:
        run.save_constant_model(probability="0.5D")
    predictions_df, label_stats = checkpoint_with_aggregates(
        customers.select(
            "user_id",
            "past_orders",
            "recency_days",
            "ordered_again",
            probability.alias("probability"),
        ),
        mixed="any(ordered_again) AND NOT every(ordered_again)",
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    run.report(
        {
            "area_under_roc": (
                evaluator.evaluate(_with_label(predictions_df))
                if label_stats["mixed"]
                else None
            )
        }
    )
    return predictions_df


def _with_label(customers: DataFrame) -> DataFrame:
    return customers.withColumn("label", F.col("ordered_again").cast("double"))
