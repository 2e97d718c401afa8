"""Helpers for referencing columns, building literals and combining conditions."""

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Export headers may contain spaces, dots and slashes."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name, or the given expression unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def typed_literal(value: object, data_type: str) -> Column:
    """Encode a nested list or dict of any size as a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def to_string_array(column_names: Iterable[str]) -> Column:
    """Combine the named columns into an array of strings.

    Operating on the array takes a single expression, which keeps query plans small for tables with thousands of
    columns.
    """
    return F.expr(f"array({', '.join(map(quoted, column_names))})").cast(
        "array<string>"
    )


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps the rows with nulls."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def nulls_last_key(value: ColumnOrName) -> Column:
    """Build a sort key for ``min_by`` and ``max_by`` that orders nulls after all other values."""
    value = column(value)
    return F.struct(F.isnull(value).alias("missing"), value.alias("value"))
