"""Calendar functions on the text dates of bars."""

from pyspark.sql import Column, functions as F

DATE_FORMAT = "yyyy-MM-dd"


def calendar_date(col: str | Column = "date") -> Column:
    """A `yyyy-MM-dd` string as a DATE, null when it is null or not a real day.

    The parse is strict: '2019-02-30', '02/14/2019', 'n/a' and '' give null
    instead of failing the query under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c, DATE_FORMAT)


def year_of_date(col: str | Column = "date") -> Column:
    """Calendar year of a `yyyy-MM-dd` date string as INT, null when not a date."""
    return F.year(calendar_date(col)).cast("int")
