"""Tests for feeds delivered as folders of CSV files. The data is synthetic, with intentionally malformed lines."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import shops
from tests.awkward_shop import TEXTS
from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import DEC, NOV, write_csv_delivery
from tillhouse.model.spec import plain_table
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.feeds import Feeds
from tillhouse.staging.csv_jobs import (
    review_csv_round_trip,
    stage_csv_feeds,
    stage_order_line_files,
)


def test_preserves_line_numbers_across_file_splits(
    spark, source, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    files = [(NOV, "a.csv", 700), (NOV, "b.csv", 3), (DEC, "a.csv", 400)]
    for load_ts, name, num_lines in files:
        write_csv_delivery(
            source,
            "brands",
            *map(str, range(2, num_lines + 1)),
            load_ts=load_ts,
            name=name,
        )
    lines_df = (
        Feeds(spark, str(source))
        .raw_lines("brands")
        .filter("line_no > 1")
        .orderBy("row_id")
    )
    expected = [
        (load_ts, line_no, str(line_no))
        for load_ts, _, num_lines in files
        for line_no in range(2, num_lines + 1)
    ]
    assert collect_rows(lines_df, "load_ts", "line_no", "raw_line") == expected


def test_staging_isolates_malformed_lines(spark, source):
    write_csv_delivery(source, "brands", 'A,"open', 'B,""', "", "C,", line_end="\r\n")
    expected = [
        (None, "quoting"),
        (["B", ""], None),
        ([None], "field_count"),
        (["C", None], None),
    ]
    assert_rows_equal(
        stage_csv_feeds(spark, str(source)), expected, "fields", "problem"
    )


def test_every_record_is_staged_or_quarantined(spark, source, target):
    write_csv_delivery(
        source,
        "order_details_archive",
        "a,3/4/2023 7:05,S,-1",
        ",,,",
        "a,2/30/2023,S,1",
        'a,,S,""',
        "a",
    )
    staged_df = stage_order_line_files(spark, str(source), target)
    assert_rows_equal(
        staged_df,
        [(datetime(2023, 3, 4, 7, 5), -1), (None, None)],
        "created_at",
        "quantity",
    )
    quarantined_df = spark.read.parquet(
        f"{target}/order_details_archive/part-*/rejected=true"
    ).select("rejection.*")
    expected = [
        (4, "unreadable:created_at"),
        (5, "unreadable:quantity"),
        (6, "field_count"),
    ]
    assert_rows_equal(
        quarantined_df.filter("file_name LIKE '%/part.csv'"),
        expected,
        "line_no",
        "reason",
    )


def test_typed_csv_feeds_report_rejection_reasons(spark, source):
    write_csv_delivery(
        source,
        "reviews",
        "a,S,5,",
        'a,S,5,""',
        "a,S,five,x",
        "a,S,5",
        "a,S,5,x,y",
        "a,S,9,x",
    )
    reviews_df = Feeds(spark, str(source))["reviews"].orderBy("row_id")
    expected_reasons = [
        None,
        None,
        "unreadable:rating",
        "field_count",
        "field_count",
        "not_allowed:rating",
    ]
    assert [
        reason for (reason,) in collect_rows(reviews_df, "reason")
    ] == expected_reasons
    assert collect_rows(reviews_df, "comment")[:2] == [(None,), ("",)]


def test_export_is_standard_csv_and_round_trips(spark, source, target):
    texts = [
        *TEXTS,
        "\r",
        "a\rb",
        "\n",
        '"',
        '\\"',
        "\x00",
        "\ufeffa",
        "\t",
        "long, " * 20_000,
    ]
    timestamps = [datetime(2025, 3, 9, 2, 30, 0, 1), NOV]
    reviews = [
        shops.feed_review(load_ts, text, text, None, text)
        for text in texts
        for load_ts in timestamps
    ]
    round_trip_df = review_csv_round_trip(
        spark, shops.write_shop(source, feed_reviews=reviews), target
    )
    assert_rows_equal(
        round_trip_df,
        [(text, text, None, text, load_ts) for text in texts for load_ts in timestamps],
    )

    files = list(Path(target).rglob("*.csv"))
    comments = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            comments += [row["comment"] for row in csv.DictReader(file)]
    assert len(files) > 1
    assert sorted(comments) == sorted(text or "" for text in texts * 2)


@pytest.mark.parametrize("record", ["a,one", "a", "a,1,surplus"])
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(f"name,size\nfine,1\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(
            spark, str(tmp_path), plain_table("things", name="string", size="int")
        ).count()
