"""Storage for the models and evaluation metrics of training runs.

<target>/model-<unique>/   the fitted model from one run
<target>/evaluation/       a table with the latest run's metrics and model path
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.model.spec import index_by_name, plain_table
from tillhouse.sources.store import TableStore, overwrite
from tillhouse.sources.tables import create_single_row_df

log = logging.getLogger(__name__)

EVALUATION = plain_table("evaluation", metric="string", value="double", model="string")


class TrainingRun:
    def __init__(self, spark: SparkSession, target: str | None):
        self.store = TableStore(spark, target, index_by_name(EVALUATION))
        self.model_path = f"{self.store.root}/model-{uuid.uuid4().hex}"

    def save_constant_model(self, **prediction_exprs: str) -> None:
        """Save a fallback model for empty training data that adds the constant SQL `prediction_exprs` to every row."""
        columns_sql = ", ".join(
            f"{expr} AS {name}" for name, expr in prediction_exprs.items()
        )
        PipelineModel(
            [SQLTransformer(statement=f"SELECT *, {columns_sql} FROM __THIS__")]
        ).save(self.model_path)

    def report(self, metrics: Mapping[str, float | None]) -> None:
        """Log the metrics and overwrite the `evaluation` table with them."""
        log.info("%s scored %s", self.model_path, dict(metrics))
        values = F.array(*(F.lit(value).cast("double") for value in metrics.values()))
        exploded_metrics = F.explode(
            F.map_from_arrays(F.lit(list(metrics)), values)
        ).alias("metric", "value")
        metrics_df = create_single_row_df(self.store.spark).select(
            exploded_metrics, F.lit(self.model_path).alias("model")
        )
        self.store.apply("evaluation", overwrite(metrics_df, audit=False))


def get_latest_run(
    spark: SparkSession, target: str
) -> tuple[str, dict[str, float | None]]:
    """Return the model path and metrics of the latest run in `target`."""
    rows = TableStore(spark, target, index_by_name(EVALUATION))["evaluation"].collect()
    return rows[0].model, {row.metric: row.value for row in rows}
