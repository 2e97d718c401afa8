"""Helpers for parsing and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, column
from visitbook.functions.text import full_match_pattern

_DECIMAL_PATTERN = full_match_pattern(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)")


def read_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Return null for anything else.

    A direct cast would also accept ``NaN``, ``1d`` and ``1e3``, which are data entry errors in a form.
    """
    text = column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(number)
    return F.when(F.abs(number) < float("inf"), number)


def round_half_even(number: ColumnOrName, digits: int = 0) -> Column:
    """Round half to even in binary floating point, matching the analysts' NumPy and R code."""
    scale = 10**digits
    return F.rint(column(number) * scale) / scale


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded half to even to one decimal place.

    Scaling before dividing avoids floating-point error on exact ties.
    """
    return F.rint(F.try_divide(column(part) * 1000, column(whole))) / 10


def clip_upper(number: ColumnOrName, limit: float) -> Column:
    """Cap the number at ``limit``. Unlike ``least``, this preserves nulls."""
    number = column(number)
    return F.when(number > limit, limit).otherwise(number)
