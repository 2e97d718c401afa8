"""Helpers for cleaning hand-entered text. A value is *blank* when it is null, empty or only whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, any_of, column, null_as_false

WHITESPACE = " \t\r\n"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.trim(column(text), F.lit(WHITESPACE))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column(text), F.lit(""))


def tidy(text: ColumnOrName) -> Column:
    """Trim the text. Return null if it is blank."""
    return empty_as_null(trim_whitespace(text))


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the text is non-blank. The result is never null."""
    return null_as_false(F.ltrim(column(text), F.lit(WHITESPACE)) != "")


def contains_any_token(text: ColumnOrName, *tokens: str) -> Column:
    """Return whether the text contains any of the tokens, ignoring case. Null input gives false."""
    upper = F.upper(column(text))
    return null_as_false(any_of(upper.contains(token.upper()) for token in tokens))


def single_line(text: ColumnOrName) -> Column:
    """Trim the text and remove line breaks. Return null if the result is empty."""
    return empty_as_null(F.translate(trim_whitespace(text), "\r\n", ""))


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove all spaces, preserving other whitespace."""
    return F.replace(column(text), F.lit(" "))


def concat_non_blank(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate the trimmed, non-blank values with the separator. Return null if all are blank."""
    return empty_as_null(F.concat_ws(separator, *map(tidy, cols)))


def normalize_height(text: ColumnOrName) -> Column:
    """Normalize a height to feet and inches separated by a double quote, with no spaces or surrounding quotes."""
    unquoted = F.trim(column(text), F.lit("'\""))
    return F.translate(unquoted, "' ", '"')


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing leading and trailing whitespace."""
    return rf"\A[{WHITESPACE}]*(?:{pattern})[{WHITESPACE}]*\z"
