"""Reassemble multiline CSV records whose quoted fields contain line breaks.

A line with balanced quotes (an even number of double quotes) is a record. An unbalanced line is merged with the lines
up to and including the file's next unbalanced line, if the result has valid quoting and the feed's field count.
Otherwise it becomes an invalid record and parsing resumes on the next line, so a stray quote invalidates only one line.

No file has to be processed by a single task: lines are parsed independently, and only valid records are concatenated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields
from tillhouse.model.spec import Table
from tillhouse.operators.lookup import absent_from, lookup, prepare_for_skew_join
from tillhouse.operators.ranking import running_totals
from tillhouse.session import checkpoint, checkpoint_with_aggregates

_LINE_KEY = ["file_name", "line_no"]


def merge_multiline_records(lines: DataFrame, feeds: Mapping[str, Table]) -> DataFrame:
    """Return `model.feeds.RAW_LINES` rows with each multiline record merged into the `raw_line` of its first row."""
    quoted_lines, stats = checkpoint_with_aggregates(
        _count_quoted_line_delimiters(lines, feeds), odd="count_if(is_odd)"
    )
    if stats["odd"] < 2:
        return lines
    record_lines = checkpoint(
        _find_record_boundaries(quoted_lines).selectExpr(
            "file_name", "first", "explode(sequence(first, last)) AS line_no"
        )
    )
    merged_records = (
        lines.join(record_lines, _LINE_KEY)
        .groupBy("file_name", "first", "feed", "load_ts")
        .agg(
            F.min("row_id").alias("row_id"),
            F.min("line_no").alias("line_no"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "raw_line")))[
                    "raw_line"
                ],
                "\n",
            ).alias("raw_line"),
        )
    )
    return absent_from(lines, record_lines, _LINE_KEY).unionByName(
        merged_records.drop("first")
    )


def _count_quoted_line_delimiters(
    lines: DataFrame, feeds: Mapping[str, Table]
) -> DataFrame:
    """Count the field delimiters that each line containing quotes would contribute to a multiline record.

    `going_on` is the count if the line ends inside a quoted field, and `ending` if it is unbalanced and starts inside
    one. Either is null if the line cannot be parsed that way. Lines without quotes contribute no delimiters.
    """

    def count_delimiters(prefix: Column, suffix: str) -> Column:
        return (
            F.array_size(split_fields(F.concat(prefix, "raw_line", F.lit(suffix)))) - 1
        )

    expected_count_cases = " ".join(
        f"WHEN '{name}' THEN {len(feed.fields) - 1}" for name, feed in feeds.items()
    )
    is_unbalanced = (
        F.octet_length("raw_line") - F.octet_length(F.replace("raw_line", F.lit('"')))
    ) % 2 == 1
    return lines.filter(
        (F.col("line_no") > 1) & F.col("raw_line").contains('"')
    ).select(
        *_LINE_KEY,
        F.expr(f"CASE feed {expected_count_cases} END AS wanted"),
        is_unbalanced.alias("is_odd"),
        count_delimiters(F.when(is_unbalanced, "").otherwise('"'), '"').alias(
            "going_on"
        ),
        F.when(is_unbalanced, count_delimiters(F.lit('"'), "")).alias("ending"),
    )


def _find_record_boundaries(quoted_lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record.

    Span n runs from a file's nth unbalanced line to the next. Consecutive valid spans share a boundary line,
    so only every other span in a run is a record, starting with the first.
    """
    numbered_lines = running_totals(
        quoted_lines, ["line_no"], within=["file_name"], opened="CAST(is_odd AS int)"
    )
    stack_expr = "stack(2, opened, going_on, false, IF(is_odd, opened - 1, 0), ending, true) AS (span, n, ends)"
    span_lines = numbered_lines.selectExpr(*_LINE_KEY, "wanted", stack_expr)
    spans = (
        span_lines.filter("span > 0")
        .groupBy("file_name", "span")
        .agg(
            F.min("line_no").alias("first"),
            F.max("line_no").alias("last"),
            F.expr(
                "any(ends) AND count(n) = count(*) AND sum(n) = max(wanted) AS is_good"
            ),
        )
    )
    valid_spans = running_totals(
        checkpoint(spans.filter("is_good")), ["span"], within=["file_name"], place="1"
    )
    valid_spans = valid_spans.withColumn("run", F.expr("span - place"))
    run_starts = valid_spans.groupBy("file_name", "run").agg(
        F.min("span").alias("start")
    )
    return lookup(
        valid_spans, prepare_for_skew_join(run_starts), ["file_name", "run"], "start"
    ).filter("(span - start) % 2 = 0")
