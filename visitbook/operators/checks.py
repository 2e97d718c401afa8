"""Validation checks that fail a job before it writes invalid data."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from visitbook.functions.basics import column


class CheckFailed(ValueError):
    """Raised when data violates a constraint that the job depends on."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise if any required column is missing. Names must match exactly."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise CheckFailed(f"{source} lacks the columns {', '.join(missing)}")


def require_known(name: str, valid_names: Collection[str], label: str) -> None:
    """Raise if ``name`` is not one of ``valid_names``."""
    if name not in valid_names:
        raise CheckFailed(
            f"There is no {label} {name!r}; choose from {', '.join(valid_names)}"
        )


def require_unique(df: DataFrame, keys: Sequence[str], source: str) -> int:
    """Raise on duplicate keys, reporting one example. Otherwise return the row count."""
    key_counts = df.groupBy(F.struct(*map(column, keys)).alias("key")).count()
    duplicate_key = F.when(F.col("count") > 1, F.col("key"))
    total, num_duplicates, example = key_counts.agg(
        F.sum("count"), F.count(duplicate_key), F.min(duplicate_key)
    ).first()
    if num_duplicates:
        raise CheckFailed(
            f"{num_duplicates} keys repeat in {source}, for example {example.asDict()}"
        )
    return total or 0


def collect_bounded(df: DataFrame, max_rows: int, label: str) -> list[Row]:
    """Collect a metadata table to the driver. Raise instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise CheckFailed(f"There are more than {max_rows} {label}")
    return rows
