import random
import re
from itertools import groupby

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    words,
)
from tillhouse.llm import jobs, sql
from tillhouse.llm.decontamination import (
    WORDS_EXPR,
    measure_contamination,
    drop_contaminated,
    winnow,
)


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, benchmark, window):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    item_ids_by_ngram = {}
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in benchmark if tokenize(text)
    ):
        for start in range(max(len(item_words) - window, 0) + 1):
            item_ids_by_ngram.setdefault(item_words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        doc_words, matched_positions, matched_ids = tokenize(text), set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(doc_words) - width + 1):
                if doc_words[start : start + width] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[doc_words[start : start + width]]
        runs = [
            list(run)
            for _, run in groupby(
                enumerate(sorted(matched_positions)), lambda pair: pair[1] - pair[0]
            )
        ]
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            matched_ids - {None}
        ), [(run[0][1], run[-1][1] + 1) for run in runs]


@pytest.mark.parametrize("window", [1, 4, 10])
def test_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices("aAb", k=rng.choice([3, 12, 40, 700]))))
        for i in range(60)
    ]
    benchmark = [
        (i, ", ".join(rng.choices("ab", k=rng.randint(7, 25)))) for i in range(8)
    ] + [(8, "a " * 30)]
    result_df = measure_contamination(
        make_documents_df(spark, rows), items(spark, benchmark), window
    )
    assert_rows_equal(result_df, brute_force_contamination(rows, benchmark, window))


def test_edge_case_rows_and_benchmark_items_match_brute_force(spark, either_join):
    passage = words("passage", 30)
    benchmark = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (2, "ONE!"),
    ]
    benchmark += [
        (None, random_text("no id", 12)),
        (3, None),
        (4, "?!"),
        (5, "é é"),
        (6, LONG_TEXT[-90:]),
    ]
    benchmark += [
        (7, random_text("shared id a", 10)),
        (8, random_text("repeated row", 5)),
    ]
    rows = [
        (
            n,
            f"{random_text(n, 500 + n)} {'; '.join(passage[n : n + 9 + n % 2])} {random_text(-n, n)}",
        )
        for n in range(20)
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    expected = list(brute_force_contamination(rows + EDGE_CASE_ROWS, benchmark, 10))
    assert [row[2] for row in expected[:20]] == [0, 10] * 10
    assert_rows_equal(measure_contamination(docs, items(spark, benchmark)), expected)
    clean_df = drop_contaminated(docs, items(spark, benchmark))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df, [row[:1] for row in expected if not row[2]], "doc_id")


def test_winnowing_has_expected_density_and_covers_every_window(spark):
    words_df = make_documents_df(spark, [(1, random_text(1, 5000))]).selectExpr(
        WORDS_EXPR
    )
    positions = sorted(row.at for row in winnow(words_df, 10, []).collect())
    assert len(positions) == pytest.approx(5000 * 2 / 7, rel=0.06)
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 4996])
        )
        <= 6
    )


def test_empty_tables(spark):
    assert (
        measure_contamination(
            make_documents_df(spark, []), items(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert_rows_equal(
        measure_contamination(make_documents_df(spark, [(1, "a b")]), items(spark, [])),
        [(1, 2, 0, [], [])],
    )


def test_job_matches_reference_sql(assert_job_matches_sql):
    assert_job_matches_sql(jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL)
