"""Tests for multiline CSV records. The data is synthetic, with intentionally malformed lines."""

import random
import re

import pytest
from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import DEC, NOV, write_csv_delivery
from tillhouse.plans.operational import OperationalLoad
from tillhouse.sources.csv_files import read_lines
from tillhouse.sources.feeds import Feeds, FlatDelivery
from tillhouse.sources.files import FileSystem

FIELD = r'(?:"(?:[^"]|"")*"|[^,"]*)'


def parse_records_sequentially(lines):
    """Yield the starting line number and text of each record in a two-field feed."""
    start = 0
    while start < len(lines):
        odd_quote_indices = [
            i for i in range(start, len(lines)) if lines[i].count('"') % 2
        ]
        candidate = (
            "\n".join(lines[start : odd_quote_indices[1] + 1])
            if odd_quote_indices[:1] == [start] and len(odd_quote_indices) > 1
            else ""
        )
        record = (
            candidate
            if re.fullmatch(rf"{FIELD},{FIELD}\r?", candidate)
            else lines[start]
        )
        yield start + 2, record
        start += record.count("\n") + 1


def test_records_from_split_files_match_sequential_parsing(
    spark, source, configure, many_partitions
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    rng, expected = random.Random(0), []
    sample_lines = [
        'a,"b',
        'c"',
        '"',
        '"d',
        'e",f',
        "g,h",
        "",
        'i ""j""',
        '",x"',
        '","',
        'k,"l"',
        'he said "hi"',
        'm"\r',
    ]
    for name, count in [("a.csv", 1500), ("b.csv", 40), ("c.csv", 1)]:
        lines = [*rng.choices(sample_lines, k=count), 'z,"open at the end']
        write_csv_delivery(source, "brands", *lines, name=name)
        expected += [(name, *record) for record in parse_records_sequentially(lines)]
    assert sum("\n" in text for _, _, text in expected) > 50
    records_df = Feeds(spark, str(source)).raw_lines("brands").filter("line_no > 1")
    assert_rows_equal(
        records_df, expected, "right(file_name, 5)", "line_no", "raw_line"
    )

    largest_files = FileSystem(spark).entries(str(next((source / "brands").iterdir())))[
        :1
    ]
    assert len(read_lines(spark, {"brands": largest_files}).inputFiles()) > 2


def test_loads_flat_folder_as_single_delivery(spark, source, target):
    source.mkdir()
    (source / "PaymentMethods.csv").write_text("Name\nVoucher\n")
    (source / "payment_methods [2].CSV").write_text("Name\nCard\n")
    with pytest.raises(FileNotFoundError, match="neither a snapshot nor a delivery"):
        OperationalLoad(spark, str(source), target)
    db = OperationalLoad(
        spark, FlatDelivery(spark, str(source), DEC), target, ["payment_methods"]
    ).run()
    assert_rows_equal(db["payment_methods"], [(1, "Voucher", DEC), (2, "Card", DEC)])
    (source / "Suppliers.csv").write_text("Name\n")
    with pytest.raises(ValueError, match="not named after a feed"):
        FlatDelivery(spark, str(source), DEC)


def test_incremental_load_reads_only_pending_delivery_files(
    spark, source, target, monkeypatch
):
    def run_load():
        return OperationalLoad(spark, str(source), target, ["brands"]).run()

    def read_lines_spy(spark, files, *args):
        opened_files.extend(file.name for file in files["brands"])
        return read_lines(spark, files, *args)

    opened_files = []
    monkeypatch.setattr("tillhouse.sources.feeds.read_lines", read_lines_spy)
    for load_ts, name in [(NOV, "old.csv"), (DEC, "new.csv")]:
        write_csv_delivery(source, "brands", f"{name},", load_ts=load_ts, name=name)
        run_load()
    spark.sparkContext.setJobGroup("nothing pending", "")
    db = run_load()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("nothing pending") == []
    assert (
        opened_files == ["old.csv", "new.csv"] and len(collect_rows(db["brands"])) == 2
    )


def test_rejects_invalid_delivery_folder_name(spark, source):
    (source / "brands" / "november").mkdir(parents=True)
    with pytest.raises(ValueError, match="november"):
        Feeds(spark, str(source)).deliveries()
