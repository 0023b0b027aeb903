"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date as Date
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def timestamp_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would apply the local time zone."""
    return F.expr(timestamp_sql(moment))


def timestamp_array_literal(timestamps: Iterable[datetime]) -> Column:
    """Return an array literal of TIMESTAMP_NTZ values."""
    return F.expr(
        f"CAST(array({', '.join(map(timestamp_sql, timestamps))}) AS array<timestamp_ntz>)"
    )


def date(day: Date | None) -> Column:
    """Return a date literal that is exact for any year and keeps its type when null."""
    return F.lit(day and day.isoformat()).cast("date")


def to_date(column: str) -> Column:
    return F.expr(f"CAST({column} AS date)")


def month_start(column: str) -> Column:
    """Truncate `column` to the first day of the month."""
    return F.trunc(to_date(column), "month")


def quarter_start(column: str) -> Column:
    """Truncate `column` to the first day of the calendar quarter."""
    return F.trunc(to_date(column), "quarter")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(start_date, end_date))


def calendar_parts(column: str) -> dict[str, Column]:
    """Extract the calendar year, quarter, month, day and ISO 8601 week. The week may belong to an adjacent year."""
    return {
        "year": F.year(column),
        "quarter": F.quarter(column),
        "month": F.month(column),
        "day": F.dayofmonth(column),
        "week": F.weekofyear(column),
    }
