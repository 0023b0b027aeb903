from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.shops import DEC, JAN, NOV
from tillhouse.operators.dedupe import first_by, last_by
from tillhouse.operators.history import merge_history, detect_new_versions, value_as_of
from tillhouse.operators.lookup import absent_from, lookup, semi_join
from tillhouse.operators.merge import (
    keep_earliest_load,
    diff_snapshots,
    update_from,
    upsert,
    upsert_if_changed,
)
from tillhouse.session import checkpoint

HISTORY_SCHEMA = "k int, v int, record_start_date timestamp_ntz, record_end_date timestamp_ntz, is_active boolean"


def test_deduplication_keeps_whole_rows_and_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, 2, None), (1, 1, "b"), (None, None, "c"), (None, 5, "d")],
        "k int, at int, v string",
    )
    assert_rows_equal(
        first_by(df, ["k"], ["at"], n="count(*)"),
        [(1, 1, "b", 2), (None, None, "c", 2)],
    )
    assert_rows_equal(last_by(df, ["k"], ["at"]), [(1, 2, None), (None, 5, "d")])


def test_null_join_keys_match_only_with_nulls_equal(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "k string")
    lookup_df = spark.createDataFrame([(None, 1), ("a", 2)], "k string, id int")
    assert_rows_equal(
        lookup(df, lookup_df, ["k"], "id"), [(None, None), ("", None), ("a", 2)]
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["k"], "id", nulls_equal=True),
        [(None, 1), ("", None), ("a", 2)],
    )
    assert_rows_equal(absent_from(df, lookup_df, ["k"]), [(None,), ("",)])
    assert_rows_equal(
        semi_join(df, lookup_df, ["k"], nulls_equal=True), [(None,), ("a",)]
    )


def test_lookup_ignores_rows_from_later_loads(spark):
    df = spark.createDataFrame(
        [("new", NOV), ("new", DEC), ("old", NOV)], "name string, load_ts timestamp_ntz"
    )
    lookup_df = spark.createDataFrame(
        [("new", 2, DEC), ("old", 1, None)], "label string, id int, since timestamp_ntz"
    )
    result_df = lookup(df, lookup_df, {"name": "label"}, "id", known_since="since")
    assert_rows_equal(result_df, [("new", NOV, None), ("new", DEC, 2), ("old", NOV, 1)])


def test_upsert_overwrites_with_null_and_preserves_ids_and_unmatched_rows(spark):
    target_df = spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y")], "id int, k string, v string"
    )
    source_df = spark.createDataFrame([("a", None), ("c", "z")], "k string, v string")
    merged_df = upsert(
        target_df,
        source_df,
        ["k"],
        ["v"],
        lambda inserts_df: inserts_df.selectExpr("*", "3 AS id"),
    )
    assert_rows_equal(merged_df, [(1, "a", None), (2, "b", "y"), (3, "c", "z")])
    assert_rows_equal(
        update_from(target_df, source_df, ["k"], ["v"]), [(1, "a", None), (2, "b", "y")]
    )


def test_upsert_if_changed_ignores_changes_to_untracked_columns(spark):
    schema = "k int, measure int, note string"
    target_df = spark.createDataFrame(
        [(1, 10, "old"), (2, None, "old"), (3, 30, "old")], schema
    )
    source_df = spark.createDataFrame(
        [(1, 10, "new"), (2, 20, "new"), (4, None, None)], schema
    )
    assert_rows_equal(
        upsert_if_changed(target_df, source_df, ["k"], ["measure"]),
        [
            (1, "unchanged", 10, "old"),
            (2, "updated", 20, "new"),
            (3, "unchanged", 30, "old"),
            (4, "inserted", None, None),
        ],
    )


def test_diff_snapshots_distinguishes_missing_rows_from_all_null_rows(spark):
    old_df = spark.createDataFrame(
        [(1, None, None), (2, 1, None), (3, 1, None)], "k int, a int, b int"
    )
    new_df = spark.createDataFrame(
        [(2, 1, None), (3, None, 1), (4, None, None)], "k int, a int, b int"
    )
    expected = [(1, "delete", []), (3, "update", ["a", "b"]), (4, "insert", [])]
    assert_rows_equal(
        diff_snapshots(old_df, new_df, ["k"], ["a", "b"]),
        expected,
        "k",
        "action",
        "changed_columns",
    )


def test_keep_earliest_load_preserves_duplicates_within_load(spark):
    df = spark.createDataFrame(
        [(None, DEC), (None, DEC), (None, JAN), (1, JAN)],
        "k int, load_ts timestamp_ntz",
    )
    assert_rows_equal(
        keep_earliest_load(df, ["k"], nulls_equal=True),
        [(None, DEC), (None, DEC), (1, JAN)],
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    seen=st.dictionaries(
        st.tuples(st.integers(1, 6), st.integers(0, 5)),
        st.sampled_from([None, 1, 2]),
        min_size=12,
    ),
    split=st.integers(0, 6),
)
def test_scd2_history_does_not_depend_on_load_batching(spark, seen, split):
    records = sorted(
        (datetime(2025, month, 1), key, value) for (month, key), value in seen.items()
    )
    expected, active_versions = [], {}
    for load_ts, key, value in records:
        if key not in active_versions or active_versions[key][1] != value:
            if key in active_versions:
                active_versions[key][3:] = load_ts, False
            active_versions[key] = [key, value, load_ts, None, True]
            expected.append(active_versions[key])

    df = spark.createDataFrame(records, "load_ts timestamp_ntz, k int, v int")
    history_df = spark.createDataFrame([], HISTORY_SCHEMA)
    for batch_filter in (f"month(load_ts) <= {split}", f"month(load_ts) > {split}"):
        new_versions_df = detect_new_versions(
            df.filter(batch_filter), ["k"], ["v"], history_df.filter("is_active")
        )
        history_df = checkpoint(merge_history(history_df, new_versions_df, ["k"]))
    assert_rows_equal(history_df, expected)


def test_value_as_of_treats_valid_from_as_inclusive(spark):
    changes_df = spark.createDataFrame(
        [("a", None, 1), ("a", NOV, 1), ("a", DEC, 2), ("b", DEC, 3)],
        "k string, valid_from timestamp_ntz, v int",
    )
    expected = [
        ("a", NOV, 1),
        ("a", DEC, 2),
        ("a", JAN, 2),
        ("a", JAN, 2),
        ("b", NOV, None),
        ("c", JAN, None),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "k string, at timestamp_ntz"
    )
    assert_rows_equal(value_as_of(df, changes_df, "k", "at", "v"), expected)
