"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.design import Period
from cohortspark.functions.values import ColumnOrName, as_column

DAYS_PER_YEAR = 365.2425
SECONDS_PER_DAY = 86_400
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for malformed or invalid dates.

    A plain cast would also accept padding, a month with no day, and trailing text.
    """
    text = as_column(text).cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def in_period(day: ColumnOrName, period: Period) -> Column:
    """Return true if the date falls within the period, bounds inclusive."""
    return as_column(day).between(period.start, period.end)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def age_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the fractional age in mean Gregorian years, negative if ``as_of`` precedes birth."""
    return F.datediff(as_of, birth_date) / DAYS_PER_YEAR
