"""Lists of withheld columns, either supplied by a curator or stored with an open-tier snapshot."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from visitbook.operators.columns import conform_to_schema, build_string_schema
from visitbook.sources.files import scan_export
from visitbook.sources.folders import Folder

WITHHELD_FILE = "_WITHHELD"


def read_withheld_list(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Read the ``field_name`` values per ``dataset``. The list is no larger than the schemas, so collecting is safe."""
    fields_df = conform_to_schema(
        scan_export(spark, path), build_string_schema(["dataset", "field_name"]), path
    ).fillna("")
    return dict(fields_df.groupBy("dataset").agg(F.collect_set("field_name")).collect())


@dataclass(frozen=True)
class WithheldColumns:
    """The columns that must not appear in a snapshot's files, keyed by partition directory name.

    An unlisted partition falls back to the union of all entries, so repartitioning cannot bypass the restriction.
    """

    by_part: Mapping[str, Collection[str]] = field(default_factory=dict)

    @classmethod
    def stored_in(cls, snapshot_dir: Folder) -> WithheldColumns:
        return cls((snapshot_dir / WITHHELD_FILE).read_json(default={}))

    def store_in(self, snapshot_dir: Folder) -> None:
        (snapshot_dir / WITHHELD_FILE).write_json(
            {part: sorted(columns) for part, columns in self.by_part.items()}
        )

    def of(self, part: str) -> set[str]:
        return (
            set(self.by_part[part])
            if part in self.by_part
            else set().union(*self.by_part.values())
        )

    def __or__(self, other: WithheldColumns) -> WithheldColumns:
        return WithheldColumns(
            {
                part: self.of(part) | other.of(part)
                for part in {**self.by_part, **other.by_part}
            }
        )

    def __bool__(self) -> bool:
        return any(self.by_part.values())
