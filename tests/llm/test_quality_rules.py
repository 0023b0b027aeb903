import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tillhouse.llm import jobs, sql
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.quality_rules import (
    apply_rules,
    calibrate,
    text_statistics,
    with_binomial_critical_value,
)
from tillhouse.session import compute_aggregates

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stutters",
)
ONE_RULE = {"noise": "noise"}


def brute_force_statistics(text):
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(byte in b"#*$%&|<>" for byte in text),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        sum(ord("A") <= byte <= ord("Z") for byte in text),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
    )


def make_holdout(spark, rows):
    """Build the statistics and labels DataFrames from (stratum, label, noise) rows."""
    indexed_rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = spark.createDataFrame(
        indexed_rows, "doc_id bigint, stratum string, label int, noise double"
    )
    return (
        df.selectExpr(
            "doc_id", "stratum", "noise", "50 AS n_words", "0 AS n_repeat_words"
        ),
        df,
    )


def test_statistics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "B\n", "#|\t", "\r\n", "é "]
    rows = [
        (i, "".join(rng.choices(fragments[: 2 + i % 5], k=i))) for i in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (300, "same " * 50_000),
        (301, f"{random_text(1, 8)} x {random_text(1, 8)}"),
        (302, f"{random_text(1, 7)} x {random_text(1, 7)}"),
    ]
    expected = [
        (doc_id, *brute_force_statistics((text or "").encode()))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        text_statistics(make_documents_df(spark, rows), "stratum"),
        expected,
        "doc_id",
        *COUNT_COLUMNS,
    )


def test_critical_value_matches_exact_binomial_tail(spark):
    def exact_critical_value(n):
        tails = accumulate(
            Fraction(comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 20 + 1)
        )
        return sum(tail <= Fraction(1, 100) for tail in tails) - 1

    trial_counts = [0, 1, 20, 21, 89, 90, 130, 500, 1234, 6000]
    df = spark.createDataFrame([(n,) for n in trial_counts], "n bigint")
    assert_rows_equal(
        with_binomial_critical_value(df, "n", 0.05, 0.01),
        [(n, exact_critical_value(n)) for n in trial_counts],
    )


def test_risk_bound_holds_in_all_strata_when_bad_documents_lower_cutoffs(spark):
    rng = random.Random(1)
    rows = [
        (str(stratum), 1, rng.random()) for stratum in range(40) for _ in range(300)
    ]
    rows += [
        (str(stratum), 0, 1 - rng.random() / 2)
        for stratum in range(40)
        for _ in range(600)
    ]
    cutoffs_df = calibrate(
        *make_holdout(spark, rows), risk=0.2, error_level=0.05, rules=ONE_RULE
    )
    true_risks = [1 - cutoff / 1000 for (cutoff,) in collect_rows(cutoffs_df, "cutoff")]
    assert len(true_risks) == 40 and 0.05 < min(true_risks) and max(true_risks) <= 0.2


def test_calibrates_cutoff_for_each_stratum_with_enough_labels(spark, either_join):
    rows = (
        [("code", 1, 0.5)] * 200
        + [("code", 0, 0.75)] * 9
        + [(None, 1, 0.0)] * 200
        + [(None, 0, 0.5)] * 9
    )
    stats_df, labels_df = make_holdout(
        spark, rows + [("rare", 1, 0.0), ("rare", 0, 1.0), ("new", None, 1.0)]
    )
    labels_df = labels_df.select("doc_id", "label")
    edge_case_labels_df = spark.createDataFrame(
        [(None, 0), (0, 0), (1, 5)], labels_df.schema
    )
    cutoffs_df = calibrate(
        stats_df, labels_df.union(labels_df).union(edge_case_labels_df), rules=ONE_RULE
    )
    assert_rows_equal(
        cutoffs_df, [("code", "noise", 750, 200, 0, 9), (None, "noise", 500, 200, 0, 9)]
    )
    rejected_df = apply_rules(stats_df, cutoffs_df, ONE_RULE).filter("NOT kept")
    assert_rows_equal(
        rejected_df,
        [("code", 0.75, ["noise"]), (None, 0.5, ["noise"])] * 9,
        "stratum",
        "noise",
        "failed_rules",
    )


def test_applies_only_base_rules_without_labels(spark):
    for rows in ([], EDGE_CASE_ROWS):
        stats_df = text_statistics(make_documents_df(spark, rows), "stratum")
        verdicts_df = apply_rules(
            stats_df,
            calibrate(stats_df, spark.createDataFrame([], "doc_id bigint, label int")),
        )
        assert_rows_equal(
            verdicts_df,
            [(doc_id, len(text or "") > 100) for doc_id, text in rows],
            "doc_id",
            "kept",
        )


def test_job_matches_reference_sql(assert_job_matches_sql):
    assert_job_matches_sql(jobs.rule_verdicts, sql.BASE_RULES_SQL)


def test_job_rejects_low_quality_documents_that_pass_base_rules(spark, large_shop):
    labelled_df = jobs.rule_verdicts(spark, large_shop).join(
        read_corpus_table(spark, large_shop, "labels"), "doc_id"
    )
    rate_exprs = {
        "good": "avg(IF(quality = 1, int(kept), NULL))",
        "bad": "avg(IF(quality = 0, int(kept), NULL))",
    }
    pass_rates = compute_aggregates(labelled_df.filter("NOT base_failed"), **rate_exprs)
    assert pass_rates["good"] > 0.98 and pass_rates["bad"] < 0.3
