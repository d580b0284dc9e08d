"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(date: Column | str) -> Column:
    """Truncate a date to its month, giving a cheap grouping key that sorts chronologically."""
    return F.trunc(date, "month")


def to_epoch_month(date: Column | str) -> Column:
    """Convert a date to the number of months since January 1970, for month arithmetic."""
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def from_epoch_month(epoch_month: Column | str) -> Column:
    """Convert a `to_epoch_month` value to the first day of that month."""
    return F.add_months(F.expr("DATE '1970-01-01'"), epoch_month)


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM. Formatting is slow, so apply it after aggregating."""
    return F.date_format(date, "yyyy-MM")


def days_in_month(date: Column | str) -> Column:
    """Return the number of days in the date's month."""
    return F.dayofmonth(F.last_day(date))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
