"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Cutoffs are calibrated per stratum on a labelled holdout set, following Learn then Test (Angelopoulos, Bates,
Candès, Jordan and Lei, 2021). Each cutoff is validated with an exact binomial test, using fixed-sequence testing
within a rule and a Bonferroni correction across rules and strata. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import prepare_join_side
from tillhouse.operators.lookup import lookup
from tillhouse.session import checkpoint_with_aggregates

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
BASE_FAILED_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule is a ratio in [0, 1] computed from the `text_statistics` columns. High values are rejected.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "stutter": "try_divide(n_stutters, n_words)",
    "repeats": "try_divide(n_repeat_words, n_words)",
}
# Candidate cutoffs are multiples of 1 / CUTOFF_STEPS. The grid is fixed before any labels are seen.
CUTOFF_STEPS = 1000


def text_statistics(docs: DataFrame, stratum: str) -> DataFrame:
    """Compute text statistics for each row of `docs`, with its `doc_id` and the value of the `stratum` SQL expression.

    `n_words` and `word_chars` count words and their code points. `n_dup_lines` counts non-blank lines that duplicate
    an earlier line, `n_repeat_words` counts words covered by an 8-gram that occurs more than once, and `n_stutters`
    counts words equal to the previous word. Words and n-grams are compared by 64-bit hash, within each text only.
    All counts are 0 for null or empty text. Other columns are not read.
    """

    def count_matches_sql(char_class: str) -> str:
        return f"octet_length(text) - octet_length(regexp_replace(text, r'{char_class}+', ''))"

    def cast_to_long(**exprs: str) -> list[str]:
        return [f"CAST({expr} AS bigint) AS {name}" for name, expr in exprs.items()]

    df = docs.selectExpr(
        "doc_id", f"{stratum} AS stratum", "coalesce(text, '') AS text"
    ).selectExpr(
        "*",
        f"array_remove(split(text, r'[{WHITESPACE_CHARS}]+'), '') AS words",
        rf"filter(split(text, r'\n'), line -> line RLIKE r'[^{WHITESPACE_CHARS}]') AS lines",
    )
    count_exprs = cast_to_long(
        n_words="size(words)",
        word_chars="length(array_join(words, ''))",
        n_symbols=count_matches_sql(SYMBOL_PATTERN),
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_capitals=count_matches_sql("[A-Z]"),
    )
    df = df.selectExpr(
        "doc_id",
        "stratum",
        *count_exprs,
        "transform(words, word -> xxhash64(word)) AS grams",
    )
    df = df.selectExpr(
        "*",
        *cast_to_long(
            n_stutters="size(filter(grams, (word, i) -> word = get(grams, i - 1)))"
        ),
    )
    for ngram_size in (1, 2, 4):
        prefixes_expr = f"slice(grams, 1, greatest(size(grams) - {ngram_size}, 0))"
        merged_ngrams_expr = f"transform({prefixes_expr}, (gram, i) -> xxhash64(gram, grams[i + {ngram_size}]))"
        df = df.withColumn("grams", F.expr(merged_ngrams_expr))

    sorted_ngrams_expr = "sort_array(transform(grams, (gram, at) -> named_struct('gram', gram, 'at', at)))"
    duplicates_expr = "filter(ordered, (w, i) -> w.gram IN (get(ordered, i - 1).gram, get(ordered, i + 1).gram))"
    coverage_expr = (
        f"transform(starts, (at, i) -> least(get(starts, i + 1) - at, {REPEAT_WINDOW}))"
    )
    return (
        df.selectExpr(
            "*",
            f"IF(size(array_distinct(grams)) < size(grams), {sorted_ngrams_expr}, array()) AS ordered",
        )
        .selectExpr("*", f"sort_array({duplicates_expr}.at) AS starts")
        .selectExpr(
            "*",
            f"aggregate({coverage_expr}, 0L, (total, words) -> total + words) AS n_repeat_words",
        )
        .drop("grams", "ordered", "starts")
    )


def calibrate(
    statistics: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error_level: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Select an inclusive rejection `cutoff` for each `stratum` and `rule`, in units of 1 / CUTOFF_STEPS.

    `labels` contains `doc_id` and `label` (1 for good, 0 for bad) and should be a random sample. If so, with
    probability at least 1 - `error_level`, the combined rules reject at most a fraction `risk` of the good documents
    that pass the base rules, in all strata simultaneously. Among the cutoffs that pass the binomial test, the one
    maximizing `bad_rejected - good_rejected` is selected, with ties going to the most lenient. A rule is omitted if it
    has no net gain or too few labels to validate a cutoff. `good`, `good_rejected` and `bad_rejected` are counts on
    the holdout set.

    Null is treated as its own stratum. Labels with a null ID or any other value are ignored, and a document with
    conflicting labels counts as good.
    """
    if not (0 < risk < 1 and 0 < error_level < 0.5):
        raise ValueError(
            "the risk must lie between 0 and 1, and the error level between 0 and 0.5"
        )
    doc_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    holdout = statistics.filter(f"NOT ({BASE_FAILED_EXPR})").selectExpr(
        "doc_id", "stratum", f"{_rule_levels_sql(rules)} AS levels"
    )
    histogram = (
        holdout.join(doc_labels, "doc_id")
        .selectExpr("stratum", "label", "explode(levels) AS (rule, cutoff)")
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            F.expr("count_if(label = 1) AS good_here"),
            F.expr("count_if(label = 0) AS bad_here"),
        )
    )
    histogram, metrics = checkpoint_with_aggregates(
        histogram, tests="count(DISTINCT struct(stratum, rule))"
    )

    totals = histogram.groupBy("stratum", "rule").agg(F.sum("good_here").alias("good"))
    critical_values = with_binomial_critical_value(
        totals, "good", risk / len(rules), error_level / max(metrics["tests"], 1)
    )
    cutoff_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    candidates = histogram.withColumns(
        {
            "good_rejected": F.sum("good_here").over(cutoff_window),
            "bad_rejected": F.sum("bad_here").over(cutoff_window),
        }
    )
    best_expr = "max(struct(bad_rejected - good_rejected AS gain, cutoff, good, good_rejected, bad_rejected)) AS best"
    return (
        lookup(
            candidates,
            critical_values,
            ["stratum", "rule"],
            "good",
            "allowance",
            nulls_equal=True,
        )
        .filter("good_rejected <= allowance AND bad_rejected > good_rejected")
        .groupBy("stratum", "rule")
        .agg(F.expr(best_expr))
        .select("stratum", "rule", "best.*")
        .drop("gain")
    )


def apply_rules(
    statistics: DataFrame, cutoffs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add `base_failed`, `failed_rules` (the calibrated rules that failed) and `kept` (true if no rule failed).

    Strata without cutoffs are evaluated against the base rules only.
    """
    by_stratum = cutoffs.groupBy("stratum").agg(
        F.expr("sort_array(collect_list(struct(rule, cutoff))) AS cutoffs")
    )
    by_stratum = prepare_join_side(
        by_stratum,
        "64 * (1 + size(cutoffs)) + coalesce(octet_length(CAST(stratum AS string)), 0)",
    )
    failed_rules_expr = f"coalesce(filter(cutoffs, c -> {_rule_levels_sql(rules)}[c.rule] >= c.cutoff).rule, array())"
    return (
        lookup(statistics, by_stratum, ["stratum"], "cutoffs", nulls_equal=True)
        .withColumns(
            {
                "base_failed": F.expr(BASE_FAILED_EXPR),
                "failed_rules": F.expr(failed_rules_expr),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("cutoffs")
    )


def with_binomial_critical_value(
    rows: DataFrame, trials_col: str, rate: float, alpha: float
) -> DataFrame:
    """Add `allowance`: the largest k with P(Binomial(`trials_col`, `rate`) <= k) <= `alpha`, or -1 if none exists.

    The CDF is summed term by term, starting 40 standard deviations below the mean. The omitted terms sum to less
    than the smallest positive double.
    """
    mean_expr = f"{trials_col} * {rate!r}D"
    k_range_expr = f"sequence(greatest(floor({mean_expr} - 40 * sqrt({mean_expr})), 0), floor({mean_expr}))"
    log_pmf_expr = (
        f"{_log_factorial(trials_col)} - {_log_factorial('k')} - {_log_factorial(f'({trials_col} - k)')}"
        f" + k * ln({rate!r}D) + ({trials_col} - k) * log1p(-{rate!r}D)"
    )
    cdf = F.sum(F.expr(f"exp({log_pmf_expr})")).over(
        Window.partitionBy(*rows.columns).orderBy("k")
    )
    cdf_df = rows.selectExpr("*", f"explode({k_range_expr}) AS k").withColumn(
        "tail", cdf
    )
    return cdf_df.groupBy(*rows.columns).agg(
        F.expr(f"max(IF(tail <= {alpha!r}D, k, -1)) AS allowance")
    )


def _log_factorial(n: str) -> str:
    """Build SQL for ln(n!): exact for n <= 20, otherwise Stirling's series, accurate to 12 decimal places."""
    series_expr = (
        f"1 / (12D * {n}) - 1 / (360 * pow({n}, 3)) + 1 / (1260 * pow({n}, 5))"
    )
    stirling_expr = f"{n} * ln({n}) - {n} + ln(2 * pi() * {n}) / 2 + {series_expr}"
    return f"IF({n} <= 20, ln(factorial(CAST({n} AS int))), {stirling_expr})"


def _rule_levels_sql(rules: Mapping[str, str]) -> str:
    """Build SQL for a map from each rule name to the document's ratio, rounded down to an integer cutoff step."""
    entries = (
        f"'{name}', CAST(least(greatest({ratio}, 0), 1) * {CUTOFF_STEPS} AS int)"
        for name, ratio in rules.items()
    )
    return f"map({', '.join(entries)})"
