"""Customer analytics: RFM scoring, cohort retention and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.dates import date, month_start
from tillhouse.model.feeds import ADDRESS_COLUMNS
from tillhouse.model.spec import AMOUNT
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup, semi_join, prepare_for_skew_join
from tillhouse.operators.ranking import running_totals
from tillhouse.session import checkpoint, checkpoint_with_aggregates
from tillhouse.sources.snapshot import Snapshot

# SQL expression for each RFM measure; higher is better.
RFM_MEASURES = {
    "recency": "-recency_days",
    "frequency": "total_orders",
    "monetary": "total_revenue",
}
MAX_SCORE = 5


def purchase_summaries(
    orders: DataFrame, users: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Aggregate dated `orders` per customer and return the summaries and the customer count.

    Each summary has the first and last order date, recency, order count and revenue. Recency is relative to the
    latest order date across all included customers. If `users` is given, only those customers are included.
    """
    summaries = orders.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("*").alias("total_orders"),
        money.sum_or_zero("total_amount").alias("total_revenue"),
    )
    if users is not None:
        summaries = semi_join(summaries, users, ["user_id"])
    summaries, aggregates = checkpoint_with_aggregates(
        summaries, latest="max(last_order_date)", customers="count(*)"
    )
    recency = F.datediff(date(aggregates["latest"]), "last_order_date")
    return summaries.withColumn("recency_days", recency), aggregates["customers"]


def customer_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each customer's recency, frequency and spend from 1 to 5 by the exact share of customers ranked lower.

    To avoid sorting all customers, only the distinct values of each measure are sorted to find each score's lower
    threshold. Every customer is then compared against these thresholds (at most fifteen).
    """
    snapshot = Snapshot(spark, source)
    customers, customer_count = purchase_summaries(
        snapshot.dated_orders(), snapshot["users"]
    )
    measure_columns = {
        measure: F.expr(expression).cast(AMOUNT)
        for measure, expression in RFM_MEASURES.items()
    }
    histogram = (
        customers.withColumns(measure_columns)
        .unpivot([], list(measure_columns), "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("customers"))
    )
    score_expr = F.expr(
        f"CAST(1 + {MAX_SCORE} * (no_better - customers) DIV {max(customer_count, 1)} AS int)"
    )
    thresholds = (
        running_totals(histogram, ["value"], within=["measure"], no_better="customers")
        .groupBy("measure", score_expr.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    scores = {f"{measure}_score": F.lit(1) for measure in measure_columns}
    for measure, score, threshold in sorted(thresholds):
        scores[f"{measure}_score"] = F.when(
            measure_columns[measure] >= threshold, score
        ).otherwise(scores[f"{measure}_score"])
    columns = [
        "user_id",
        "first_order_date",
        "last_order_date",
        "recency_days",
        "total_orders",
        "total_revenue",
    ]
    return customers.select(columns).withColumns(scores)


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention for monthly acquisition cohorts, split by whether the first order used a promotion.

    Orders are pre-aggregated per customer and month, so each window partition has at most one row per month.
    """
    customer_months = (
        Snapshot(spark, source)
        .dated_orders()
        .groupBy("user_id", month_start("created_at").alias("month"))
        .agg(
            F.expr(
                "min(struct(created_at, order_id, promotion_id IS NOT NULL AS promoted)).promoted AS promoted"
            ),
            F.sum("total_amount").alias("revenue"),
        )
    )
    customer_window = Window.partitionBy("user_id").orderBy("month")
    cohort_columns = {
        "cohort_month": F.first("month").over(customer_window),
        "won_by_promotion": F.first("promoted").over(customer_window),
    }
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_window = Window.partitionBy(*cohort_columns).orderBy("months_since")
    return (
        customer_months.withColumns(cohort_columns)
        .groupBy(*cohort_columns, months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money.sum_or_zero("revenue").alias("total_revenue"),
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .selectExpr(
            *cohort_columns,
            "months_since",
            "cohort_size",
            "active_customers",
            "total_revenue",
            "active_customers / cohort_size AS retention",
        )
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that are transitively connected by a shared normalized email, phone number or address.

    Each account is linked only to the lowest user ID with the same value, rather than pairwise, so a placeholder
    phone number shared by millions of accounts adds just one edge per account.
    """
    users = Snapshot(spark, source)["customers"]
    match_key_exprs = [
        f"array('email', translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}'))",
        "IF(phone_number <> '', array('phone', phone_number), NULL)",
        f"array('address', {', '.join(ADDRESS_COLUMNS)})",
    ]
    match_keys = users.selectExpr(
        "user_id AS a", f"explode(array({', '.join(match_key_exprs)})) AS trait"
    ).filter("trait IS NOT NULL")
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )

    components = checkpoint(
        connected_components(
            match_keys.join(prepare_for_skew_join(shared_keys), "trait")
        )
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    account_groups = components.join(
        prepare_for_skew_join(component_stats), "component"
    )
    return lookup(
        users, account_groups, {"user_id": "node"}, "lowest", "size"
    ).selectExpr(
        "user_id",
        "coalesce(lowest, user_id) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
