"""Daily demand forecasting per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.learning.results import TrainingRun
from tillhouse.operators.lookup import lookup
from tillhouse.session import compute_aggregates, checkpoint_with_aggregates
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table

# Exponential decay factor per week, giving a half-life of about one month.
WEEKLY_DECAY = 0.85


def forecast_category_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: date = date(2025, 9, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast each category's unit sales for `days` days from `start`, using only earlier orders.

    The forecast is the category's exponentially smoothed weekly units times the weekday's share of units across
    all categories; individual categories are too noisy to estimate their own weekly seasonality. Writes the
    `demand_forecast` table and reports its absolute error alongside a seasonal naive baseline (last week repeated).
    """
    snapshot = Snapshot(spark, source)
    run = TrainingRun(spark, target)
    weighted_units_sql = (
        f"IF(day < 0, units * pow({WEEKLY_DECAY}, (-1 - day) DIV 7), NULL)"
    )
    daily_df, global_stats = checkpoint_with_aggregates(
        snapshot.dated_lines()
        .join(snapshot["products"], "product_id")
        .groupBy("category_id", F.datediff("order_date", F.lit(start)).alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .withColumn("weighted", F.expr(weighted_units_sql)),
        weeks="greatest(ceil(-min(day) / 7), 1)",
        by_weekday=f"array({', '.join(f'sum(IF(pmod(day, 7) = {weekday}, weighted, NULL))' for weekday in range(7))})",
    )
    weekday_units = [units or 0.0 for units in global_stats["by_weekday"]]
    weekday_shares = F.lit(
        [units / (sum(weekday_units) or 1) for units in weekday_units]
    )
    total_weight = (1 - WEEKLY_DECAY ** global_stats["weeks"]) / (1 - WEEKLY_DECAY)

    horizon_df = (
        daily_df.filter("day < 0")
        .groupBy("category_id")
        .agg((F.sum("weighted") / total_weight).alias("weekly_units"))
        .withColumn("day", F.expr(f"explode(sequence(0, {days - 1}))"))
        .withColumn("day_in_last_week", F.expr("pmod(day, 7) - 7"))
    )
    horizon_df = lookup(horizon_df, daily_df, ["category_id", "day"], "units AS sold")
    horizon_df = lookup(
        horizon_df,
        daily_df,
        {"category_id": "category_id", "day_in_last_week": "day"},
        "units AS sold_last_week",
    )
    forecast_df = horizon_df.select(
        "category_id",
        F.date_add(F.lit(start), "day").alias("order_date"),
        F.expr("coalesce(sold, 0) AS actual_units"),
        F.round(
            F.col("weekly_units") * F.get(weekday_shares, F.expr("pmod(day, 7)")), 4
        ).alias("forecast_units"),
        F.expr("coalesce(sold_last_week, 0) AS baseline_units"),
    )

    forecast_df = save_table(forecast_df, "demand_forecast", run.store.root)
    metrics = compute_aggregates(
        forecast_df,
        absolute_error="sum(abs(actual_units - forecast_units))",
        baseline_absolute_error="sum(abs(actual_units - baseline_units))",
    )
    run.report(metrics)
    return forecast_df.drop("baseline_units")
