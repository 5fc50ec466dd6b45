"""Calendar attributes and timestamp literals, all independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import INT, TIMESTAMP


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in this project."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | None) -> Column:
    """Return a wall-clock timestamp literal that supports Parquet predicate pushdown."""
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast(TIMESTAMP)


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders later timestamps first inside an ascending ``struct``."""
    return time_literal(datetime(1970, 1, 1)) - timestamp


def year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted month."""
    return F.trunc(F.to_date(timestamp), "month")


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return calendar columns for a date, using English names and ISO week numbers."""
    return {
        "sale_year": F.year(date),
        "sale_quarter": F.quarter(date),
        "sale_month": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
        "week_of_year": F.weekofyear(date),
        "day_of_month": F.dayofmonth(date),
        "day_name": F.date_format(date, "EEEE"),
    }


def date_labels(date: Column | str) -> dict[str, Column]:
    """Return the weekend flag (1 or 0) and month label that dashboards slice by."""
    return {
        "is_weekend": (F.weekday(date) >= 5).cast(INT),
        "year_month": year_month(date),
    }
