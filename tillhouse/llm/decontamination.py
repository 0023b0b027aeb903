"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Each window of consecutive words is fingerprinted by its minimum k-gram hash. Identical windows select the same
k-gram, so joining document and benchmark fingerprints finds every shared window. Each match is then extended word by
word, which makes the result exact. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    TEXT_HASH_EXPR,
    prepare_join_side,
    wrap_rows_in_struct,
)
from tillhouse.operators.lookup import absent_from, lookup, semi_join
from tillhouse.session import checkpoint_with_aggregates

# Every ASCII character other than a lowercase letter or a digit is a word separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIXED_CASE_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
WORDS_EXPR = (
    f"array_remove(split({LOWERCASE_TEXT_EXPR}, r'{SEPARATOR_PATTERN}'), '') AS words"
)
WORD_COUNT_EXPR = f"size(array_remove(split(coalesce(text, ''), r'{MIXED_CASE_SEPARATOR_PATTERN}'), ''))"
WINDOWS_PER_BLOCK = 512


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the words in each row of `docs` that are covered by a window from `benchmark` (`item_id`, `text`).

    A window is `window` consecutive words of an item, or the whole item if it is shorter; A-Z are lowercased. Returns
    `doc_id`, `n_words`, `n_hit` (the matched word count), the sorted matching `item_ids`, and `spans`, the matched
    ranges as zero-based word offsets with an inclusive `start` and exclusive `end`.

    Null and empty texts have no words. Each input row produces one result, even with a null or duplicate ID. Items
    with a null ID still match but are omitted from `item_ids`, and duplicate items are listed once. An empty benchmark
    produces no matches. Other columns are not read.
    """
    word_counts = docs.selectExpr(
        "doc_id", TEXT_HASH_EXPR, f"CAST({WORD_COUNT_EXPR} AS bigint) AS n_words"
    )
    hits = _find_hits(docs, benchmark, window)
    return lookup(
        word_counts, hits, DOCUMENT_KEY, "n_hit", "item_ids", "spans", nulls_equal=True
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows in which `measure_contamination` finds a match, preserving all columns."""
    keyed_docs = wrap_rows_in_struct(docs, "doc_id", TEXT_HASH_EXPR)
    return absent_from(
        keyed_docs, _find_hits(docs, benchmark, window), DOCUMENT_KEY, nulls_equal=True
    ).select("row.*")


def winnow(texts: DataFrame, window: int, keys: Sequence[str]) -> DataFrame:
    """Fingerprint the `words` array column, returning `keys`, `fingerprint` and the k-gram's word offset `at`.

    Ties go to the rightmost k-gram. A k-gram selected by the previous window is not emitted again, except at
    the start of a block. Blocks exist only to limit row size for long texts.
    """
    k = _kgram_size(window)
    gram_cols = [f"gram{offset}" for offset in range(window - k + 1)]

    def hash_gram(offset: int) -> str:
        return f"xxhash64({', '.join(f'get(hashes, i + {offset + word_idx})' for word_idx in range(k))})"

    starts_expr = f"sequence(0, size(hashes) - {window}, {WINDOWS_PER_BLOCK})"
    block_expr = f"named_struct('first', s, 'hashes', slice(hashes, s + 1, {WINDOWS_PER_BLOCK + window - 1}))"
    argmin_cases = " ".join(
        f"WHEN {name} THEN {offset}"
        for offset, name in reversed(list(enumerate(gram_cols)))
    )
    fingerprint_expr = f"named_struct('fingerprint', lowest, 'at', first + i + CASE lowest {argmin_cases} END)"
    return (
        texts.selectExpr(*keys, "transform(words, word -> xxhash64(word)) AS hashes")
        .selectExpr(
            *keys,
            f"inline(IF(size(hashes) >= {window}, transform({starts_expr}, s -> {block_expr}), NULL))",
        )
        .selectExpr("*", f"explode(sequence(0, size(hashes) - {window})) AS i")
        .selectExpr(
            *keys,
            "first",
            "i",
            f"{hash_gram(-1)} AS gone",
            *(f"{hash_gram(i)} AS {g}" for i, g in enumerate(gram_cols)),
        )
        .selectExpr("*", f"least({', '.join([gram_cols[0], *gram_cols])}) AS lowest")
        .selectExpr(
            *keys,
            f"inline(IF(i = 0 OR gone < lowest OR {gram_cols[-1]} = lowest, array({fingerprint_expr}), NULL))",
        )
    )


def _find_hits(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return `n_hit`, `item_ids` and `spans` for each contaminated document."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_index, tiers = _item_fingerprints(benchmark, window)
    tokenized = docs.selectExpr("doc_id", TEXT_HASH_EXPR, WORDS_EXPR)
    matches = semi_join(
        _winnow_tiers(dict.fromkeys(tiers, tokenized), DOCUMENT_KEY),
        item_index,
        ["tier", "fingerprint"],
    )
    seeds = matches.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_set(struct(tier, fingerprint, at)) AS seeds")
    )

    texts = docs.selectExpr("doc_id", TEXT_HASH_EXPR, "text")
    with_seeds = lookup(
        texts,
        prepare_join_side(seeds, "64 + 40 * size(seeds)"),
        DOCUMENT_KEY,
        "seeds",
        nulls_equal=True,
    )
    candidates = with_seeds.filter("seeds IS NOT NULL").selectExpr(
        *DOCUMENT_KEY, "seeds", WORDS_EXPR
    )
    runs = _extend_matches(
        _with_context(candidates, window, DOCUMENT_KEY).join(
            item_index, ["tier", "fingerprint"]
        ),
        window,
    )

    runs_by_doc = runs.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_set(struct(start, end)) AS runs"),
        F.expr("sort_array(collect_set(item_id)) AS item_ids"),
    )
    hit_expr = "sort_array(array_distinct(flatten(transform(runs, run -> sequence(run.start, run.end - 1))))) AS hit"
    spans_expr = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans"""
    hits = runs_by_doc.selectExpr("*", hit_expr).selectExpr(
        *DOCUMENT_KEY, "item_ids", "size(hit) AS n_hit", spans_expr
    )
    return prepare_join_side(hits, "96 + 8 * size(item_ids) + 32 * size(spans)")


def _item_fingerprints(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the benchmark items' fingerprints with their context words, and the tiers in use.

    A tier is a winnowing window size. Items shorter than `window` round their length down to a power of two,
    which limits the number of winnowing passes over the documents however much item lengths vary.
    """
    items = (
        benchmark.selectExpr("item_id", TEXT_HASH_EXPR, WORDS_EXPR)
        .filter("size(words) > 0")
        .selectExpr("*", f"least(size(words), {window}) AS needed")
        .selectExpr(
            "*",
            f"IF(needed = {window}, needed, shiftleft(1, length(bin(needed)) - 1)) AS item_tier",
        )
    )
    items, item_stats = checkpoint_with_aggregates(
        items, tiers="collect_set(item_tier)"
    )
    tiers = sorted(item_stats["tiers"]) or [window]
    fingerprints = _winnow_tiers(
        {tier: items.filter(f"item_tier = {tier}") for tier in tiers}, ["text_hash"]
    )
    seeds = fingerprints.groupBy("text_hash").agg(
        F.expr("collect_set(struct(tier, fingerprint, at)) AS seeds")
    )
    item_index = (
        _with_context(items.join(seeds, "text_hash"), window, ["item_id", "needed"])
        .drop("at")
        .distinct()
    )
    row_bytes_expr = (
        "64 + 16 * size(item_context) + octet_length(concat_ws('', item_context))"
    )
    return (
        prepare_join_side(
            item_index.withColumnRenamed("context", "item_context"), row_bytes_expr
        ),
        tiers,
    )


def _winnow_tiers(
    texts_by_tier: dict[int, DataFrame], keys: Sequence[str]
) -> DataFrame:
    tier_dfs = (
        winnow(df, tier, keys).withColumn("tier", F.lit(tier))
        for tier, df in texts_by_tier.items()
    )
    return reduce(DataFrame.union, tier_dfs)


def _with_context(texts: DataFrame, window: int, keys: Sequence[str]) -> DataFrame:
    """Explode seeds and add `context`: the words of all windows containing the k-gram, null-padded outside the text."""
    context_expr = f"transform(sequence({-_max_lookback(window)}, {window - 1}), step -> get(words, seed.at + step))"
    seed_expr = f"struct(seed.tier, seed.fingerprint, seed.at, {context_expr})"
    return texts.selectExpr(
        *keys,
        f"inline(transform(seeds, seed -> {seed_expr})) AS (tier, fingerprint, at, context)",
    )


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Extend each match in both directions up to the first mismatch, keeping runs that cover a full window."""
    lookback = _max_lookback(window)

    def count_leading_matches(flags_expr: str) -> str:
        return (
            f"CAST(array_position(array_append({flags_expr}, false), false) AS int) - 1"
        )

    return (
        matches.selectExpr(
            "*",
            "zip_with(context, item_context, (ours, theirs) -> (ours = theirs) <=> true) AS same",
        )
        .selectExpr(
            "*",
            f"at - ({count_leading_matches(f'reverse(slice(same, 1, {lookback}))')}) AS first",
            f"at + ({count_leading_matches(f'slice(same, {lookback + 1}, {window})')}) AS past",
        )
        .selectExpr(
            "*",
            "inline(IF(past - first >= needed, array(struct(first, past)), NULL)) AS (start, end)",
        )
    )


def _kgram_size(window: int) -> int:
    """Return k: half the window, or most or all of a short one, where smaller k-grams would match too often."""
    return max(window // 2, min(window, 3))


def _max_lookback(window: int) -> int:
    """Return the maximum number of words that can precede a k-gram within its window."""
    return window - _kgram_size(window)
