"""Helpers for selecting, casting and reshaping columns. All of them scale to tables with thousands of columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from visitbook.functions.basics import typed_literal, quoted, to_string_array
from visitbook.operators.checks import require_columns


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by literal name, in the given order."""
    return df.selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, raising on unknown names so that a typo cannot silently leave a column in place."""
    require_columns(df.columns, columns, "The table")
    return df.drop(*columns)


def find_matching_columns(
    df: DataFrame, prefixes: Sequence[str] = (), substrings: Sequence[str] = ()
) -> list[str]:
    """Return the sorted column names that start with any of ``prefixes`` or contain any of ``substrings``."""
    return sorted(
        name
        for name in df.columns
        if name.startswith(tuple(prefixes))
        or any(substr in name for substr in substrings)
    )


def rewrite_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace any number of columns with SQL expressions in a single projection."""
    if not expressions:
        return df
    return df.selectExpr(
        *[
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def with_column_no_pushdown(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but ensure that an expensive expression is evaluated only once per row.

    Predicate pushdown moves later filters below a projection by inlining the whole expression at every reference to
    the column. Spark cannot do that with the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str, keep_others: bool = False
) -> DataFrame:
    """Enforce a schema: raise on missing columns and cast columns whose type differs."""
    require_columns(df.columns, schema.names, source)
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    casts = {
        name: f"CAST({quoted(name)} AS {dtype})"
        for name, dtype in expected.items()
        if actual[name] != dtype
    }
    return rewrite_columns(df if keep_others else select_columns(df, expected), casts)


def cast_to_string(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to string, skipping those that are already strings."""
    dtypes = dict(df.dtypes)
    return rewrite_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS STRING)"
            for name in columns
            if dtypes[name] != "string"
        },
    )


def nullify_empty_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in ``keep``."""
    columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep
    ]
    return rewrite_columns(
        df, {name: f"IF({quoted(name)} = '', NULL, {quoted(name)})" for name in columns}
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Look up the name at the 0-based index in ``position_col``."""
    return F.get(typed_literal(list(names), "array<string>"), F.col(position_col))


def cells(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with the keys, ``position``, ``column_name`` and a string ``value``."""
    packed_df = cast_to_string(df, columns).select(
        *map(quoted, keys), to_string_array(columns).alias("_values")
    )
    exploded_df = packed_df.select(
        *map(quoted, keys), F.posexplode("_values").alias("position", "value")
    )
    return exploded_df.withColumn("column_name", name_at(columns))


def expand_array_columns(
    df: DataFrame, element_names: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Expand array columns into one column per element, named according to ``element_names``."""
    expressions = []
    for name in df.columns:
        if name in element_names:
            expressions += [
                f"{quoted(name)}[{i}] AS {quoted(alias)}"
                for i, alias in enumerate(element_names[name])
            ]
        else:
            expressions.append(quoted(name))
    return df.selectExpr(*expressions)
