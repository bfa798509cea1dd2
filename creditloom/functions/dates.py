"""Strict date parsing and calendar features, independent of time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Average month length, used to express loan durations in months.
DAYS_PER_MONTH = 30.41

# A cast alone would also accept "2018-7-4", "2018" or trailing text.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# SQL templates for the calendar features of a date column. `date` is the day of month and `day` is
# the ISO day of week (Monday = 1, Sunday = 7). A null date yields 0 for flags and null otherwise.
CALENDAR_PARTS = {
    "date": "dayofmonth({0})",
    "day": "weekday({0}) + 1",
    "month": "month({0})",
    "year": "year({0})",
    "quarter": "quarter({0})",
    "is_weekday": "IF(weekday({0}) < 5, 1, 0)",
}
QUARTER_BOUNDARY_PARTS = {
    "date_str": "string({0})",
    "is_quarter_start": "IF({0} = trunc({0}, 'quarter'), 1, 0)",
    "is_quarter_end": "IF({0} + 1 = trunc({0} + 1, 'quarter'), 1, 0)",
}


def is_unreadable_date(text: Column) -> Column:
    """Check whether `text` is non-null but not a valid yyyy-MM-dd date. Never returns null."""
    return text.isNotNull() & (~text.rlike(_ISO_DATE) | text.try_cast("date").isNull())


def duration_in_months(start: Column, end: Column) -> Column:
    """Return the duration rounded to average-length months; negative if `end` precedes `start`."""
    return F.rint(F.datediff(end, start) / DAYS_PER_MONTH).cast("int")
