"""Product recommendations based on the purchases of customers in the same community.

Communities (the `taste` column) are detected in the customer-product graph by label propagation under bipartite
modularity (Barber and Clark, 2009). Each pass is a join and two aggregations over the purchases, which avoids
both a customer-product cross join and a self-join of each customer's products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.learning.results import TrainingRun
from tillhouse.operators.lookup import absent_from, semi_join, prepare_for_skew_join
from tillhouse.operators.merge import union_by_name
from tillhouse.operators.ranking import running_totals
from tillhouse.session import (
    checkpoint,
    compute_aggregates,
    checkpoint_with_aggregates,
    run_concurrently,
)
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.store import save_table

# Number of label propagation rounds, each from customers to products and back.
REFINEMENT_ITERATIONS = 1

# Products above this share of all purchases are too widely bought to indicate a community.
POPULAR_PRODUCT_SHARE = 0.005

# Each customer's candidate ranks are distributed across tasks in blocks of this size.
RANKS_PER_BLOCK = 500


def detect_communities(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, purchase_count: int
) -> DataFrame:
    """Assign a community label (`taste`) to each `user_id`. `customers` and `products` hold each node's `degree`.

    Any product can seed a community. A customer's initial label is the best-selling product they bought, with
    products above `POPULAR_PRODUCT_SHARE` ranked last. Label propagation then merges related communities.
    """
    seed_priority_sql = (
        f"IF(degree > {POPULAR_PRODUCT_SHARE} * {purchase_count}, -degree, degree)"
    )
    initial_label = F.expr(
        f"max_by(product_id, struct({seed_priority_sql}, product_id)) AS taste"
    )
    purchases_by_user = purchases.join(products, "product_id").groupBy("user_id")
    customer_labels_df = checkpoint(
        purchases_by_user.agg(F.count("*").alias("degree"), initial_label)
    )
    for _ in range(REFINEMENT_ITERATIONS):
        product_labels_df = _propagate_labels(
            products,
            "product_id",
            customer_labels_df,
            "user_id",
            purchases,
            purchase_count,
        )
        customer_labels_df = _propagate_labels(
            customers,
            "user_id",
            product_labels_df,
            "product_id",
            purchases,
            purchase_count,
        )
    return customer_labels_df


def recommend_products(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = date(2025, 7, 1),
    places: int = 10,
) -> DataFrame:
    """For each customer with a purchase before `cutoff`, recommend the top `places` products they had not yet bought.

    A product's score is its number of buyers in the customer's community, plus a fractional tiebreaker for overall
    popularity. Saves the model as three tables and reports hits on purchases from `cutoff` onward, alongside
    those of a best-seller baseline.
    """
    run = TrainingRun(spark, target)
    interactions_df, stats = checkpoint_with_aggregates(
        Snapshot(spark, source)
        .dated_lines()
        .groupBy("user_id", "product_id")
        .agg(
            (F.min("order_date") < cutoff).alias("earlier"),
            (F.max("order_date") >= cutoff).alias("later"),
        ),
        purchases="count_if(earlier)",
    )
    purchases = interactions_df.filter("earlier").select("user_id", "product_id")
    customers = _degrees(purchases, "user_id")
    products = _degrees(purchases, "product_id")

    def fit_best_sellers() -> DataFrame:
        ranked_df = running_totals(
            products, [F.desc("degree"), "product_id"], place="1"
        )
        scored_df = ranked_df.selectExpr(
            "place", "product_id", "1 / (place + 1) AS score"
        )
        return save_table(scored_df, "best_sellers", run.model_path)

    def fit_communities() -> DataFrame:
        labels_df = detect_communities(
            purchases, customers, products, stats["purchases"]
        )
        return save_table(labels_df, "customer_tastes", run.model_path)

    best_sellers_df, communities_df = run_concurrently(
        spark, fit_best_sellers, fit_communities
    )
    community_ranking_df = save_table(
        _rank_community_products(purchases, communities_df, best_sellers_df),
        "taste_favourites",
        run.model_path,
    )

    baseline_df = checkpoint(
        _top_unpurchased(
            _top_candidates(customers, best_sellers_df, places), purchases, places
        )
    )
    recommendations_df = _top_unpurchased(
        union_by_name(
            [
                _top_candidates(communities_df, community_ranking_df, places, "taste"),
                baseline_df,
            ]
        ),
        purchases,
        places,
    )
    recommendations_df = save_table(
        recommendations_df, "recommendations", run.store.root
    )

    combined_df = union_by_name(
        [recommendations_df.withColumn("is_ours", F.lit(True)), baseline_df]
    )
    hits_df = semi_join(
        combined_df, interactions_df.filter("later"), ["user_id", "product_id"]
    )
    run.report(
        compute_aggregates(
            hits_df, hits="count(is_ours)", baseline_hits="count_if(is_ours IS NULL)"
        )
    )
    return recommendations_df


def _degrees(purchases: DataFrame, id: str) -> DataFrame:
    return checkpoint(purchases.groupBy(id).agg(F.count("*").alias("degree")))


def _propagate_labels(
    nodes: DataFrame,
    id: str,
    neighbours: DataFrame,
    neighbour_id: str,
    purchases: DataFrame,
    purchase_count: int,
) -> DataFrame:
    """Assign each node the neighbour label with the highest modularity gain (observed minus expected count)."""
    label_shares_df = neighbours.groupBy("taste").agg(
        (F.sum("degree") / purchase_count).alias("share")
    )
    return checkpoint(
        purchases.join(neighbours, neighbour_id)
        .groupBy(id, "taste")
        .agg(F.count("*").alias("votes"))
        .join(prepare_for_skew_join(label_shares_df), "taste")
        .join(nodes, id)
        .groupBy(id, "degree")
        .agg(F.expr("max_by(taste, struct(votes - degree * share, taste)) AS taste"))
    )


def _rank_community_products(
    purchases: DataFrame, communities_df: DataFrame, best_sellers_df: DataFrame
) -> DataFrame:
    """Return all products purchased in each community, with their `score` and rank (`place`)."""
    buyer_counts_df = (
        purchases.join(communities_df, "user_id")
        .groupBy("taste", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    scored_df = buyer_counts_df.join(best_sellers_df, "product_id").selectExpr(
        "taste", "product_id", "buyers + score AS score"
    )
    return running_totals(
        scored_df, [F.desc("score"), "product_id"], within=["taste"], place="1"
    )


def _top_candidates(
    customers: DataFrame, ranking_df: DataFrame, places: int, *within: str
) -> DataFrame:
    """Return each customer's top `degree + places` candidates, enough even if all their past purchases rank first."""
    blocks_df = customers.selectExpr(
        "*", f"explode(sequence(1, degree + {places}, {RANKS_PER_BLOCK})) AS first"
    )
    # Set the partition count explicitly, or AQE would coalesce the small partitions just before the explode.
    num_partitions = int(
        customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = blocks_df.repartition(num_partitions, "user_id", "first")
    last_rank_sql = f"least(first + {RANKS_PER_BLOCK - 1}, degree + {places})"

    def join_ranking(
        rank_blocks_df: DataFrame, ranked_products_df: DataFrame
    ) -> DataFrame:
        user_ranks_df = rank_blocks_df.selectExpr(
            "user_id", *within, f"explode(sequence(first, {last_rank_sql})) AS place"
        )
        return user_ranks_df.join(ranked_products_df, [*within, "place"]).select(
            "user_id", "product_id", "score"
        )

    # Spark estimates the exploded side at its pre-explode size and would broadcast it without a join hint.
    if within:
        return join_ranking(repartitioned_df, ranking_df.hint("merge"))
    # Broadcast the global ranking's first block: every customer needs it, so its ranks would be hot keys in a shuffle.
    first_block_df = F.broadcast(ranking_df.filter(f"place <= {RANKS_PER_BLOCK}"))
    return union_by_name(
        [
            join_ranking(repartitioned_df.filter("first = 1"), first_block_df),
            join_ranking(
                repartitioned_df.filter("first > 1"), ranking_df.hint("merge")
            ),
        ]
    )


def _top_unpurchased(
    candidates: DataFrame, purchases: DataFrame, places: int
) -> DataFrame:
    join_keys = ["user_id", "product_id"]
    unpurchased_df = absent_from(
        candidates.groupBy(*join_keys).agg(F.max("score").alias("score")),
        purchases,
        join_keys,
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    )
    return unpurchased_df.select(
        "user_id", rank.alias("recommendation_rank"), "product_id", "score"
    ).filter(F.col("recommendation_rank") <= places)
