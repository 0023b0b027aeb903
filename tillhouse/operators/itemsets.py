"""Exact frequent itemset mining that avoids generating every pair in very large baskets.

Itemsets grow by one item per level, as in Eclat (Zaki, 2000): the set P + a + b is a pair (a, b) of items that
extend the prefix P in a basket. Only extensions that were frequent at the previous level are considered.

A regular basket yields a bounded number of pairs per item. A bulk basket's pair count is quadratic in its size,
so the prefix filter from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) is applied: if two items share
t baskets, at least one of those is outside the t - 1 largest of either item. Each item therefore generates no
candidate pairs in its t - 1 largest bulk baskets, which are only probed for candidates from other baskets.
The rest of each bulk basket is split into blocks, so that no single task holds the whole basket.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import absent_from, semi_join, prepare_for_skew_join
from tillhouse.operators.merge import union_by_name
from tillhouse.session import checkpoint, checkpoint_with_aggregates

# Baskets with more frequent items than this threshold are treated as bulk baskets.
BULK_SIZE = 128

_GROUP_KEYS = ["basket", "prefix"]
_PAIR_KEYS = ["prefix", "a", "b"]


def frequent_itemsets(
    items: DataFrame, min_count: int, max_size: int, bulk_size: int = BULK_SIZE
) -> Iterator[DataFrame]:
    """For each size from 1 to `max_size`, yield the itemsets that occur in at least `min_count` baskets.

    `items` contains distinct (`basket`, `item`) rows and is read more than once. Each result has `items`, in
    ascending order, and `baskets`, the exact support count.
    """
    frequent_items = checkpoint(_count_frequent(items, ["item"], min_count))
    yield frequent_items.selectExpr("array(item) AS items", "baskets")

    extensions = semi_join(items, frequent_items, ["item"]).selectExpr(
        "basket", "slice(array(item), 1, 0) AS prefix", "item"
    )
    has_bulk = True
    for _ in range(2, max_size + 1):
        # Longer prefixes have fewer extensions, so once a level has no bulk groups, no later level does.
        if has_bulk:
            extensions = checkpoint(extensions)
            group_sizes = extensions.groupBy(*_GROUP_KEYS).agg(
                F.count("*").alias("size")
            )
            bulk_groups, stats = checkpoint_with_aggregates(
                group_sizes.filter(F.col("size") > bulk_size), groups="count(*)"
            )
            has_bulk = stats["groups"] > 0
        if has_bulk:
            pairs = _candidate_pairs(extensions, bulk_groups, min_count, bulk_size)
        else:
            pairs = _small_group_pairs(extensions)
        frequent_pairs = checkpoint(_count_frequent(pairs, _PAIR_KEYS, min_count))
        yield frequent_pairs.selectExpr(
            "concat(prefix, array(a, b)) AS items", "baskets"
        )
        extensions = semi_join(pairs, frequent_pairs, _PAIR_KEYS).selectExpr(
            "basket", "concat(prefix, array(a)) AS prefix", "b AS item"
        )


def _count_frequent(rows: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def _small_group_pairs(extensions: DataFrame) -> DataFrame:
    """Generate all item pairs for groups known to be no larger than the bulk size."""
    item_lists = (
        extensions.groupBy(*_GROUP_KEYS)
        .agg(F.collect_list("item").alias("items"))
        .filter("size(items) > 1")
    )
    return _explode_pairs(checkpoint(item_lists), "items", "items")


def _candidate_pairs(
    extensions: DataFrame, bulk_groups: DataFrame, min_count: int, block_size: int
) -> DataFrame:
    """Return every occurrence of each pair that may be frequent."""
    size_window = Window.partitionBy("prefix", "item").orderBy(
        F.desc("size"), F.desc("basket")
    )
    bulk_extensions = extensions.join(bulk_groups, _GROUP_KEYS)
    ranked = bulk_extensions.withColumn("place", F.row_number().over(size_window))
    deferred = checkpoint(ranked.filter(F.col("place") < min_count))
    generated_pairs = _small_group_pairs(
        absent_from(extensions, bulk_groups, _GROUP_KEYS)
    ).unionByName(
        _blocked_pairs(
            absent_from(bulk_extensions, deferred, [*_GROUP_KEYS, "item"]), block_size
        )
    )

    candidates = generated_pairs.select(*_PAIR_KEYS).distinct()
    probes = union_by_name(
        candidates.join(
            deferred.selectExpr(*_GROUP_KEYS, f"item AS {item_col}"),
            ["prefix", item_col],
        )
        for item_col in ("a", "b")
    ).distinct()
    for item_col in ("a", "b"):
        probes = semi_join(
            probes,
            bulk_extensions,
            {"basket": "basket", "prefix": "prefix", item_col: "item"},
        )
    return generated_pairs.unionByName(checkpoint(probes))


def _blocked_pairs(extensions: DataFrame, block_size: int) -> DataFrame:
    block_counts = extensions.groupBy(*_GROUP_KEYS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = checkpoint(
        extensions.join(prepare_for_skew_join(block_counts), _GROUP_KEYS)
        .groupBy(
            *_GROUP_KEYS, "blocks", F.expr("pmod(xxhash64(item), blocks) AS block")
        )
        .agg(F.collect_list("item").alias("items"))
    )
    replicated_blocks = blocks.selectExpr(
        *_GROUP_KEYS, "items AS others", "explode(sequence(0, blocks - 1)) AS block"
    )
    return _explode_pairs(
        replicated_blocks.repartition(*_GROUP_KEYS, "block").join(
            blocks, [*_GROUP_KEYS, "block"]
        ),
        "others",
        "items",
    )


def _explode_pairs(item_lists: DataFrame, left_col: str, right_col: str) -> DataFrame:
    left_exploded = item_lists.selectExpr(
        *_GROUP_KEYS, f"explode({left_col}) AS a", f"{right_col} AS partners"
    )
    return left_exploded.selectExpr(*_GROUP_KEYS, "a", "explode(partners) AS b").filter(
        "a < b"
    )
