"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import purchase_summaries
from tillhouse.learning.results import TrainingRun
from tillhouse.session import compute_aggregates
from tillhouse.sources.snapshot import Snapshot

MEASURES = ("recency_days", "total_orders", "total_revenue")


def segment_pipeline(segments: int) -> Pipeline:
    """Build a k-means pipeline. `MEASURES` are log-scaled and standardized so outliers do not get their own cluster."""
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0)) AS log_{name}" for name in MEASURES
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{measure}" for measure in MEASURES],
                outputCol="logarithms",
            ),
            StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
            KMeans(predictionCol="segment", k=segments, tol=0.01, maxIter=30, seed=1),
        ]
    )


def segment_customers(
    spark: SparkSession, source: str, target: str | None = None, segments: int = 5
) -> DataFrame:
    """Assign each customer to one of `segments` clusters. The saved model includes the scaler and the centroids.

    If all customers have identical features, training is skipped and a constant model assigns them to segment 0.
    """
    customers, num_customers = purchase_summaries(
        Snapshot(spark, source).dated_orders()
    )
    has_variance_expr = " OR ".join(
        f"greatest(min({name}), 0) < max({name})" for name in MEASURES
    )
    run = TrainingRun(spark, target)
    if not compute_aggregates(customers, differ=has_variance_expr)["differ"]:
        run.save_constant_model(segment="0")
        run.report({"mean_squared_distance": 0.0})
        return customers.select("user_id", *MEASURES, F.lit(0).alias("segment"))
    model = segment_pipeline(segments).fit(customers)
    model.save(run.model_path)
    run.report(
        {"mean_squared_distance": model.stages[-1].summary.trainingCost / num_customers}
    )
    return model.transform(customers).select("user_id", *MEASURES, "segment")
