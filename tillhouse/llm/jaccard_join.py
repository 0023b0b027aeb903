"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivots alone cannot partition them.
The corpus is therefore first split, using only signatures, into candidate components (the `island` column) that
provably have no matches between them. Most documents are singletons, and their shingles are never stored or shuffled.
The metric join in `voronoi` then finds all similar pairs among the rest. Identical shingle sets are deduplicated
before the join. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import map_texts
from tillhouse.llm.components import find_components
from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    TEXT_HASH_EXPR,
    prepare_join_side,
    wrap_rows_in_struct,
)
from tillhouse.llm.shingles import PROFILE_SCHEMA, build_profiles, shingle_sets
from tillhouse.llm.voronoi import metric_join
from tillhouse.operators.lookup import (
    absent_from,
    lookup,
    semi_join,
    prepare_for_skew_join,
)
from tillhouse.session import checkpoint, override_settings

TASK_SHINGLES = 2_000_000
# Every step materializes its output, so its shuffle files can be cleaned up immediately.
SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `text_hash`, `n_shingles`, `component_id` and `n_links` per row.

    A shingle is `shingle_words` consecutive words, with A-Z lowercased; a shorter text forms a single shingle.
    Two documents match if their shingle sets have a Jaccard similarity of at least `percent` / 100. `component_id` is
    the minimum ID in the connected component, and `n_links` is the number of directly matching rows.

    Null texts and texts without words have an empty set and match nothing. Each row is a separate document, so
    duplicate rows match each other. Null IDs are ignored for `component_id`, which is null only if every ID in the
    component is null. Empty input produces empty output. Other columns are not read.
    """
    if not (shingle_words >= 1 and 1 <= percent <= 100):
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be from 1 to 100 percent"
        )

    def profile_texts(texts: pa.Array) -> pa.Array:
        return build_profiles(shingle_sets(texts, shingle_words), percent)

    profiles = docs.select(
        "doc_id",
        F.expr(TEXT_HASH_EXPR),
        map_texts("text", profile_texts, PROFILE_SCHEMA).alias("profile"),
    )
    profiles = checkpoint(
        profiles.selectExpr(
            *DOCUMENT_KEY, "monotonically_increasing_id() AS serial", "profile.*"
        )
    )
    with override_settings(docs.sparkSession, SPARK_CONF):
        doc_nodes = _assign_node_ids(profiles)
        duplicates = prepare_join_side(
            doc_nodes.filter("serial <> node").select("serial"), "16"
        )
        components = _candidate_components(
            absent_from(profiles, duplicates, ["serial"]).selectExpr(
                "serial AS node", "probes"
            )
        )

        nodes = doc_nodes.filter("serial = node").join(components, "node")
        nodes = prepare_join_side(
            nodes.selectExpr(
                *DOCUMENT_KEY, "node", "copies", "first_id", "component AS island"
            ),
            "96",
        )
        groups = _resolve_groups(
            metric_join(
                _load_shingle_sets(docs, nodes, shingle_words), percent, task_shingles
            ),
            nodes,
        )
    return lookup(doc_nodes, groups, ["node"], "least_id", "links").selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "coalesce(least_id, first_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum ID in each `find_near_duplicates` component, preserving all columns.

    Unmatched rows are always kept. Matching rows with the same ID and text are deduplicated to one. If matching rows
    share the minimum ID, or all have null IDs, the ID cannot break the tie, so one row per distinct text is kept.
    """
    matched_docs = checkpoint(
        find_near_duplicates(docs, shingle_words, percent).filter("n_links > 0")
    )
    canonical_counts = matched_docs.groupBy(*DOCUMENT_KEY).agg(
        F.expr("count_if(doc_id <=> component_id) AS leaders")
    )
    duplicate_keys = prepare_join_side(canonical_counts.filter("leaders <> 1"))
    keyed_docs = wrap_rows_in_struct(docs, "doc_id", TEXT_HASH_EXPR)
    deduped = absent_from(keyed_docs, duplicate_keys, DOCUMENT_KEY, nulls_equal=True)
    if not (tied_keys := duplicate_keys.filter("leaders > 1")).isEmpty():
        deduped = deduped.union(
            semi_join(
                keyed_docs, tied_keys, DOCUMENT_KEY, nulls_equal=True
            ).dropDuplicates([*DOCUMENT_KEY])
        )
    return deduped.select("row.*")


def _assign_node_ids(profiles: DataFrame) -> DataFrame:
    """Map rows with identical non-empty sets to one `node` (their minimum `serial`), with `copies` and `first_id`."""
    empty_set_key_expr = "IF(n_shingles = 0, serial, -1) AS alone"
    digests = profiles.selectExpr(
        *DOCUMENT_KEY, "serial", "n_shingles", "digest", empty_set_key_expr
    )
    nodes = digests.groupBy("digest", "alone").agg(
        F.min("serial").alias("node"),
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
    )
    return checkpoint(
        digests.join(prepare_for_skew_join(nodes), ["digest", "alone"]).drop(
            "digest", "alone"
        )
    )


def _candidate_components(nodes: DataFrame) -> DataFrame:
    """Return the `component` of each `node` that shares one of its rarest signatures with another node.

    Each probe drops its `spare` most frequent signatures, so boilerplate does not connect unrelated documents.
    """
    probes = nodes.selectExpr("node", "posexplode(probes) AS (probe, content)")
    postings = probes.selectExpr(
        "node", "probe", "content.spare", "explode(content.signatures) AS signature"
    )
    shared_signatures = checkpoint(
        postings.groupBy("signature").agg(F.count("*").alias("sets")).filter("sets > 1")
    )
    by_frequency_desc = F.sort_array(
        F.collect_list(F.struct("sets", "signature")), asc=False
    )["signature"]
    rare_postings = checkpoint(
        postings.join(shared_signatures.hint("shuffle_hash"), "signature")
        .groupBy("node", "probe", "spare")
        .agg(by_frequency_desc.alias("signatures"))
        .selectExpr(
            "node",
            "explode(slice(signatures, spare + 1, size(signatures))) AS signature",
        )
    )
    hubs = rare_postings.groupBy("signature").agg(F.min("node").alias("hub"))
    return find_components(
        rare_postings.join(prepare_for_skew_join(hubs), "signature").selectExpr(
            "node AS a", "hub AS b"
        )
    )


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Reread the texts of `nodes` and compute shingle sets for those documents only."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return shingle_sets(texts, shingle_words).to_arrow()

    texts = docs.selectExpr("doc_id", TEXT_HASH_EXPR, "text")
    node_texts = lookup(
        texts, nodes, DOCUMENT_KEY, "island", "node", "copies", nulls_equal=True
    ).filter("node IS NOT NULL")
    deduped = node_texts.select("island", "node", "copies", "text").distinct()
    shingles_df = deduped.select(
        "island",
        "node",
        "copies",
        map_texts("text", compute_shingles, "array<bigint>").alias("shingles"),
    )
    return checkpoint(
        shingles_df.withColumn("n_shingles", F.size("shingles").cast("bigint"))
    )


def _resolve_groups(join_results: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each matched `node` with its `links` and its group's `least_id`, merging forests of split components."""
    join_results = checkpoint(join_results)
    merged_components = find_components(
        join_results.filter("NOT whole").selectExpr("node AS a", "root AS b")
    )
    matched = join_results.groupBy("node").agg(
        F.min("root").alias("root"), F.sum("links").alias("links")
    )
    matched = lookup(
        lookup(matched, merged_components, ["node"], "component"),
        nodes,
        ["node"],
        "first_id",
    )
    matched = checkpoint(
        matched.selectExpr(
            "node", "links", "first_id", "coalesce(component, root) AS component"
        )
    )
    min_ids = matched.groupBy("component").agg(F.min("first_id").alias("least_id"))
    return prepare_join_side(
        matched.join(prepare_for_skew_join(min_ids), "component").select(
            "node", "links", "least_id"
        ),
        "48",
    )
