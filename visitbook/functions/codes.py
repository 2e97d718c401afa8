"""Helpers for coded answers and checkbox groups.

A checkbox field is exported as one column per option, named ``field___code`` and set to ``1`` when checked.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, column, typed_literal

CHECKBOX_SEPARATOR = "___"


def checkbox_column(field: str, code: int | str) -> str:
    """Return the column name for one option of a checkbox field."""
    return f"{field}{CHECKBOX_SEPARATOR}{code}"


def checkbox_columns(field: str, codes: Iterable[int | str]) -> list[str]:
    """Return the column names for the given options of a checkbox field."""
    return [checkbox_column(field, code) for code in codes]


def field_of(column_name: str) -> str:
    """Return the data dictionary field that a column belongs to."""
    return column_name.partition(CHECKBOX_SEPARATOR)[0]


def ticked(box_column: ColumnOrName) -> Column:
    """Return whether the checkbox is checked. The result is never null."""
    return column(box_column).eqNullSafe("1")


def count_checked(box_columns: Iterable[str]) -> Column:
    """Count how many of the checkbox columns are checked."""
    return sum((ticked(name).cast("int") for name in box_columns), F.lit(0))


def recode(
    code: ColumnOrName, labels: Mapping[str, str], keep_unmapped: bool = True
) -> Column:
    """Map a code to its label. Unmapped codes pass through if ``keep_unmapped`` is set, and become null otherwise."""
    code = column(code)
    label = F.try_element_at(typed_literal(dict(labels), "map<string,string>"), code)
    return F.coalesce(label, code) if keep_unmapped else label


def collapse_checkboxes(
    field: str, values: Mapping[str, str], multiple_code: str, unknown_code: str
) -> Column:
    """Collapse a checkbox group into a single code.

    If exactly one option in ``values`` is checked, return its value. If more are checked, return ``multiple_code``.
    The ``unknown_code`` option maps to itself and applies only when no other option is checked.
    """
    return F.coalesce(
        F.when(count_checked(checkbox_columns(field, values)) > 1, multiple_code),
        *[
            F.when(ticked(checkbox_column(field, code)), value)
            for code, value in {**values, unknown_code: unknown_code}.items()
        ],
    )
