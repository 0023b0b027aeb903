import random
from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df
from tillhouse.llm import jobs, sql
from tillhouse.llm.batches import mix64
from tillhouse.llm.corpus import BROADCAST_CONFIG_KEY
from tillhouse.llm.cuckoo import CuckooFilter, FilterFullError, ShardedFilters
from tillhouse.llm.line_dedup import LineIndex
from tillhouse.session import override_settings
from tillhouse.sources.files import FileSystem

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(indexed_rows, rows, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").encode().split(b"\n"):
            doc_ids_by_line[line.strip().lower()].add(doc_id)
    doc_ids_by_line[b""] = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[line.encode().strip().lower()]) < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_pages(doc_ids, distinct_lines):
    return [
        (
            i,
            "\n".join(
                f"line {n}"
                for n in random.Random(i).choices(range(distinct_lines), k=12)
            ),
        )
        for i in doc_ids
    ]


def filter_contains(cuckoo, hashes):
    return ShardedFilters({1: cuckoo.to_bytes()}, 3).contains(
        np.ones(len(hashes), int), hashes
    )


def test_cuckoo_filter_supports_deletes_and_has_low_false_positive_rate():
    members, non_members = np.split(
        mix64(np.arange(226_000, dtype=np.uint64)), [26_000]
    )
    cuckoo = CuckooFilter.holding(members)
    assert (
        filter_contains(cuckoo, members).all()
        and 0 < filter_contains(cuckoo, non_members).mean() < 3e-4
    )
    cuckoo.delete(members[::2])
    assert (
        filter_contains(cuckoo, members[1::2]).all()
        and filter_contains(cuckoo, members[::2]).mean() < 1e-3
    )
    cuckoo.delete(members[1::2])
    assert not any(cuckoo.to_bytes())
    with pytest.raises(KeyError):
        cuckoo.delete(members[:1])
    with pytest.raises(FilterFullError):
        CuckooFilter.holding(members[:3]).insert(non_members[:50])


# The thresholds allow broadcasting both filters and keys, only the filters, or neither.
@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500, 0])
def test_edge_case_rows_match_brute_force(spark, target, broadcast_bytes):
    variants = [
        "Home",
        " home\r",
        "\tHOME\x0b",
        "home ",
        "É",
        "é",
        "É",
        "twice\ntwice\ntwice",
        "\n\n \n",
    ]
    rows = (
        make_pages(range(40), 150)
        + EDGE_CASE_ROWS
        + [(100 + n, f"{line}\nown {n}\n") for n, line in enumerate(variants)]
    )
    rows += [(200, "home"), (None, "home\nend"), (201, LONG_TEXT + "\nhome")]
    docs = make_documents_df(spark, rows)
    index = LineIndex(spark, target, min_documents=3, shards=4)
    index.insert(docs)
    with override_settings(spark, {BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        cleaned_df = index.dedupe(docs.withColumnRenamed("label", "n_lines"))
    assert cleaned_df.columns == [*docs.columns[:-1], "n_lines", "n_dropped"]
    assert_rows_equal(
        cleaned_df, brute_force_line_dedup(rows, rows, 3), *RESULT_COLUMNS
    )


def test_filter_false_positives_are_not_dropped(spark, target):
    index = LineIndex(spark, target, min_documents=1, shards=1)
    index.insert(
        make_documents_df(spark, [(1, "\n".join(f"frequent {n}" for n in range(3000)))])
    )
    unindexed_docs = make_documents_df(
        spark, [(2, "\n".join(f"rare {n}" for n in range(100_000)))]
    )
    assert collect_rows(index.dedupe(unindexed_docs), "n_dropped") == [(0,)]


def test_index_reflects_incremental_upserts_and_deletes(spark, target):
    first_batch = make_pages(range(20), 400)
    second_batch = make_pages(range(20, 150), 400)
    docs = make_documents_df(spark, first_batch + second_batch)
    index = LineIndex(spark, target, min_documents=3, shards=2)
    index.insert(make_documents_df(spark, first_batch))
    initial_counts = collect_rows(index.reference_counts())
    index.insert(docs)
    assert_rows_equal(
        index.dedupe(docs),
        brute_force_line_dedup(
            first_batch + second_batch, first_batch + second_batch, 3
        ),
        *RESULT_COLUMNS,
    )

    reopened = LineIndex(spark, target, min_documents=3, shards=2)
    reopened.delete(spark.range(20, 999).toDF("doc_id"))
    assert_rows_equal(reopened.reference_counts(), initial_counts)
    assert_rows_equal(
        reopened.dedupe(docs),
        brute_force_line_dedup(first_batch, first_batch + second_batch, 3),
        *RESULT_COLUMNS,
    )

    upserts = [(0, None), (1, "line 1"), (2, "line 1"), (20, "line 1")]
    reopened.insert(make_documents_df(spark, upserts))
    assert_rows_equal(
        reopened.dedupe(docs),
        brute_force_line_dedup(
            first_batch[3:] + upserts, first_batch + second_batch, 3
        ),
        *RESULT_COLUMNS,
    )
    with pytest.raises(ValueError):
        LineIndex(spark, target, min_documents=4, shards=2)


def test_failure_before_commit_leaves_index_unchanged(spark, target, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    docs = make_documents_df(spark, [(1, "same"), (2, "same")])
    monkeypatch.setattr(FileSystem, "create_text", fail)
    with pytest.raises(OSError):
        LineIndex(spark, target, min_documents=2).insert(docs)
    assert_rows_equal(
        LineIndex(spark, target, min_documents=2).dedupe(docs),
        [("same",), ("same",)],
        "text",
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.remove_frequent_lines(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(assert_job_matches_sql):
    assert_job_matches_sql(jobs.deduplicated_lines, sql.DEDUPLICATED_LINES_SQL)
