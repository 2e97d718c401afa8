"""Helpers for parsing and normalizing subject ids and pins.

An id with an underscore suffix (``_withdrawn``, ``_CC``) is *flagged*. A *pin* is the composite key ``subject_event``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitbook.functions.basics import ColumnOrName, column
from visitbook.functions.text import WHITESPACE, tidy, trim_whitespace

SEPARATOR = "_"
ID_LENGTH = 10
PIN_LENGTH = 13


def strip_id_suffix(text: ColumnOrName) -> Column:
    """Return the subject id of a pin or flagged id by removing the first underscore, if any, and the text after it."""
    return F.substring_index(column(text), SEPARATOR, 1)


def tail(text: ColumnOrName) -> Column:
    """Return the suffix after the first underscore (a pin's event or an id's flag), or null without an underscore."""
    text = column(text)
    position = F.instr(text, SEPARATOR)
    return F.when(position > 0, F.substr(text, position + 1))


def is_flagged(subject_id: ColumnOrName) -> Column:
    """Return whether the id has a suffix, even an empty one."""
    return column(subject_id).contains(SEPARATOR)


def token(label: ColumnOrName, index: int) -> Column:
    """Split a label on underscores and return the token at the zero-based index, or null if out of range."""
    return F.get(F.split(column(label), SEPARATOR), index)


def extract_leading_id(text: ColumnOrName) -> Column:
    """Extract the fixed-length subject id from the start of a pin or label."""
    return F.substring(column(text), 1, ID_LENGTH)


def make_pin(subject: ColumnOrName, event: ColumnOrName) -> Column:
    """Build a pin from a subject and an event. Return null if either is null."""
    return F.concat(column(subject), F.lit(SEPARATOR), column(event))


def clean_pin(typed: ColumnOrName) -> Column:
    """Uppercase a hand-entered pin and trim it at both ends and around its first underscore. Return null if blank."""
    typed = column(typed)
    # Fast path: nearly all pins have no whitespace, and checking for it is much cheaper than trimming.
    has_no_whitespace = typed.rlike(rf"\A[^{WHITESPACE}]++\z")
    trimmed = F.nullif(
        F.concat_ws(
            SEPARATOR,
            trim_whitespace(strip_id_suffix(typed)),
            trim_whitespace(tail(typed)),
        ),
        F.lit(""),
    )
    return F.upper(F.when(has_no_whitespace, typed).otherwise(trimmed))


def extract_interview_pin(typed: ColumnOrName, marker: str) -> Column:
    """The pin inside a freely typed interview id, such as ``syd0000001-v1 mood`` with the marker ``MOOD``."""
    without_marker = F.replace(F.upper(column(typed)), F.lit(marker))
    return F.substring(F.translate(without_marker, "- ", SEPARATOR), 1, PIN_LENGTH)


def visit_code(visit: ColumnOrName) -> Column:
    """Normalize a visit to its event code: ``2`` becomes ``V2`` and ``CR`` is unchanged. Return null if blank."""
    return F.regexp_replace(tidy(visit), r"\A\d+\z", "V$0")


def classify_by_substring(
    text: ColumnOrName, labels: Mapping[str, str], default: str | None = None
) -> Column:
    """Return the label of the first key in ``labels`` that the text contains, or ``default`` if none match."""
    text = column(text)
    matches = [
        F.when(text.contains(substring), label) for substring, label in labels.items()
    ]
    return F.coalesce(*matches, F.lit(default).cast("string"))
