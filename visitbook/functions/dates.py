"""Helpers for parsing dates and timestamps, computing ages and coarsening dates for sharing."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, column
from visitbook.functions.text import full_match_pattern

DAYS_PER_YEAR = 365.2425
SECONDS_PER_DAY = 86_400

# The year 2929 is a known typo in the sites' files.
_YEAR_PATTERN = r"(?!2929|0000)\d{4}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d?:\d\d(?::\d\d)?"

# Fast path: most timestamps can be cast directly, which is much cheaper than rewriting them.
_CANONICAL_TIMESTAMP_PATTERN = rf"\A{_ISO_DATE_PATTERN} {_TIME_PATTERN}\z"
# Maps each timestamp format used by the sites to a regex replacement in year-month-day order.
_TIMESTAMP_REWRITES = {
    full_match_pattern(rf"({_ISO_DATE_PATTERN}) +({_TIME_PATTERN})"): "$1 $2",
    full_match_pattern(
        rf"(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) +({_TIME_PATTERN})"
    ): "$3-$1-$2 $4",
    full_match_pattern(rf"(\d\d?)/(\d\d?)/(\d\d) +({_TIME_PATTERN})"): "20$3-$1-$2 $4",
}


def read_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date. Return null for other formats and invalid dates."""
    text = column(text)
    return F.when(
        text.rlike(full_match_pattern(_ISO_DATE_PATTERN)), text.try_cast("date")
    )


def read_time(text: ColumnOrName) -> Column:
    """Parse an ISO or US date followed by a time as ``timestamp_ntz``. Return null if parsing fails."""
    text = column(text)
    rewrites = [
        F.when(text.rlike(pattern), F.regexp_replace(text, pattern, repl))
        for pattern, repl in _TIMESTAMP_REWRITES.items()
    ]
    return F.coalesce(
        F.when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text), *rewrites
    ).try_cast("timestamp_ntz")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, floored: minus one hour gives -1."""
    seconds = F.floor((column(end) - column(start)).cast("decimal(18, 6)")).cast("long")
    return F.floor(seconds / SECONDS_PER_DAY)


def age_in_years(born: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the age in fractional years as of ``day``."""
    return F.datediff(column(day), column(born)) / DAYS_PER_YEAR


def age_in_months(born: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the age in completed months as of ``day``. A month counts only once the birth day-of-month is reached."""
    born, day = column(born), column(day)
    months = (F.year(day) - F.year(born)) * 12 + F.month(day) - F.month(born)
    return months - (F.dayofmonth(day) < F.dayofmonth(born)).cast("long")


def quarter_before(day: ColumnOrName) -> Column:
    """Return the latest calendar quarter start strictly before ``day``, which is coarse enough to share."""
    return F.trunc(F.date_sub(column(day), 1), "quarter")


def is_outside_grace_period(
    day: ColumnOrName, as_of: datetime.date, grace_days: int
) -> Column:
    """Return whether ``day`` is more than ``grace_days`` before or after ``as_of``, or null if ``day`` is null."""
    return F.abs(F.datediff(column(day), F.lit(as_of))) > grace_days
