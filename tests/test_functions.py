import csv
import io
import itertools
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tillhouse.functions import money
from tillhouse.functions.csv_text import parse_as, split_fields, unquote
from tillhouse.functions.dates import calendar_parts, timestamp_literal


def evaluate(spark, schema, rows, column):
    return [
        value
        for (value,) in collect_rows(spark.createDataFrame(rows, schema).select(column))
    ]


def split(spark, lines):
    return evaluate(
        spark,
        "line string",
        [(line,) for line in lines],
        F.transform(split_fields(F.col("line")), unquote),
    )


def reference_split_fields(line):
    """Parse a CSV line character by character and return its fields, or None if the quoting is invalid."""
    fields, field, state = [], None, "start"
    for char in line.removesuffix("\r") + ",":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == ",":
            fields = [*fields, field]
            field = None
            state = "start"
        elif char == '"' and state != "plain":
            field = "" if state == "start" else field + '"'
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = (field or "") + char, "plain"
    return tuple(fields) if state == "start" else None


def round_to_cents(value):
    return (
        Decimal(int(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)) / 100
    )


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\r', repeat=length)
    ]
    assert split(spark, lines) == [reference_split_fields(line) for line in lines]


def test_split_fields_handles_very_long_lines(spark):
    fields = ['"' * 100_000, "é,😀\\" * 50_000, *map(str, range(20_000))]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r").writerow(fields)
    assert split(spark, [buffer.getvalue()]) == [tuple(fields)]


@pytest.mark.parametrize(
    ("type", "readable", "unreadable"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["", "+1", " 1", "1 ", "1.0", "2147483648", "١", "1\n"],
        ),
        (
            "decimal(5,2)",
            {
                "2.005": Decimal("2.01"),
                "-2.005": Decimal("-2.01"),
                "0" * 60 + "1." + "4" * 60: Decimal("1.44"),
            },
            ["", ".5", "5.", "1e1", "1000", "9" * 60, "NaN"],
        ),
        (
            "boolean",
            {"1": True, "T": True, "tRuE": True, "0": False, "F": False},
            ["", "yes", "no", " 1", "falſe"],
        ),
        (
            "timestamp_ntz",
            {
                "3/4/2023 7:05": datetime(2023, 3, 4, 7, 5),
                "03/12/2023 02:30:59": datetime(2023, 3, 12, 2, 30, 59),
                "2/29/2024": datetime(2024, 2, 29),
            },
            [
                "",
                "2/29/2023",
                "13/1/2023",
                "1/1/23",
                "1/1/0000",
                "1/1/2023 24:00",
                "1/1/2023 1:5",
                "1/1/2023 1:00:60",
            ],
        ),
        (
            "date",
            {"1/15/2024 9:00": date(2024, 1, 15), "10/10/1582": date(1582, 10, 10)},
            ["2024-01-15", "1/15/2024 9"],
        ),
    ],
)
def test_parses_valid_values_and_returns_null_for_invalid(
    spark, type, readable, unreadable
):
    rows = [(text,) for text in [*readable, *unreadable, None]]
    expected = [*readable.values(), *[None] * (len(unreadable) + 1)]
    assert (
        evaluate(spark, "text string", rows, parse_as(F.col("text"), type)) == expected
    )


def test_discount_rounds_once_half_away_from_zero(spark):
    cases = [
        ("0.05", "10"),
        ("-0.05", "10"),
        ("245.84", "3"),
        ("0.15", "3.33"),
        ("1234567890123456789012.34", "33.33"),
    ]
    rows = [(Decimal(amount), Decimal(percent)) for amount, percent in cases]
    actual = evaluate(
        spark,
        "a decimal(28,2), p decimal(5,2)",
        [*rows, (Decimal(5), None)],
        money.discount("a", "p"),
    )
    assert actual == [
        *(
            round_to_cents(Fraction(amount) * Fraction(percent) / 100)
            for amount, percent in rows
        ),
        0,
    ]


def test_mean_in_cents_is_exact_near_rounding_boundary(spark):
    rng = random.Random(0)
    rows = [
        (Decimal(rng.randrange(-(10**12), 10**12)) / 10**6, rng.randrange(1, 10**4))
        for _ in range(300)
    ]
    rows += [
        (Decimal("4999999999.999999"), 10**12),
        (Decimal(5_000_000_000), 10**12),
        (Decimal("-0.01"), 2),
    ]
    actual = evaluate(
        spark,
        "total decimal(32,6), n bigint",
        [*rows, (Decimal(1), 0)],
        money.mean_in_cents("total", "n"),
    )
    assert actual == [*(round_to_cents(Fraction(total) / n) for total, n in rows), None]


def test_calendar_parts_uses_calendar_year_with_iso_week(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, 12, 30),), (date(2023, 1, 1),)], "d date"
    ).withColumns(calendar_parts("d"))
    assert collect_rows(dates_df.drop("d")) == [
        (2024, 4, 12, 30, 1),
        (2023, 1, 1, 1, 52),
    ]


def test_timestamp_literal_preserves_time_in_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert collect_rows(spark.range(1).select(timestamp_literal(dst_gap_ts))) == [
        (dst_gap_ts,)
    ]
