"""Parquet tables that are updated incrementally across job runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from visitbook.operators.groups import last_per_key
from visitbook.sources.folders import COMPLETE_MARKER, Folder, VersionedOutput
from visitbook.workspace import writing_unsorted

_CHANGES_ONLY = "_CHANGES_ONLY"
# Above this many pending upserts, the table is compacted into a new base version to keep reads cheap.
MAX_PENDING_CHANGES = 16


class StoredTable:
    """A merge-on-read table with one row per key, stored as a base version plus the deltas upserted since.

    Upserts are atomic and idempotent, and write only the upserted rows.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self._folder = folder
        self._versions = VersionedOutput(folder)
        self.keys = list(keys)

    def exists(self) -> bool:
        return self._versions.exists()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        with self._versions.writing() as version:
            rows.write.parquet(version.path)

    def upsert(self, rows: DataFrame) -> None:
        """Insert the rows, replacing stored rows with the same key."""
        if not self.exists():
            self.replace(rows)
            return
        with self._versions.writing() as version:
            rows.write.parquet(version.path)
            (version / _CHANGES_ONLY).touch()
        *deltas, _ = self._live_versions()
        if len(deltas) > MAX_PENDING_CHANGES:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current rows by merging pending deltas into the base version."""
        *deltas, base_version = self._live_versions()
        base_df = self._folder.spark.read.parquet(base_version.path)
        if not deltas:
            return base_df
        value_cols = [name for name in base_df.columns if name not in self.keys]
        latest_df = last_per_key(
            self._with_version(deltas), self.keys, ["version"], value_cols
        )
        unchanged_df = base_df.join(
            latest_df,
            [base_df[key].eqNullSafe(latest_df[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df)

    def changes(self) -> DataFrame:
        """Return the change log of all upserted rows, each with the ``version`` that wrote it."""
        deltas = [
            version
            for version in self._versions.newest_first()
            if (version / _CHANGES_ONLY).exists()
        ]
        return (
            self._with_version(deltas)
            if deltas
            else self._with_version([self._versions.current()]).limit(0)
        )

    def _live_versions(self) -> list[Folder]:
        live_versions = []
        for version in self._versions.newest_first():
            live_versions.append(version)
            if not (version / _CHANGES_ONLY).exists():
                return live_versions
        raise FileNotFoundError(f"No table has been stored in {self._folder.path}")

    def _with_version(self, versions: Sequence[Folder]) -> DataFrame:
        reader = self._folder.spark.read.option("basePath", self._folder.path)
        return reader.parquet(*[version.path for version in versions])


class BatchTable:
    """An append-only table with idempotent writes per batch ID, so a replayed batch is not stored twice."""

    def __init__(
        self, folder: Folder, schema: StructType, split_by: Sequence[str] = ()
    ):
        self._folder = folder
        self._schema = schema
        self._split_by = split_by

    def append(self, rows: DataFrame, batch_id: int) -> None:
        versions = VersionedOutput(self._folder / f"batch={batch_id}")
        if versions.exists():
            return
        with versions.writing() as version, writing_unsorted(rows.sparkSession):
            rows.select(self._schema.names).write.partitionBy(*self._split_by).parquet(
                version.path
            )

    def read(self) -> DataFrame:
        spark = self._folder.spark
        paths = [
            marker.parent.path
            for marker in self._folder.glob(f"batch=*/version=*/{COMPLETE_MARKER}")
        ]
        if not paths:
            return spark.createDataFrame([], self._schema)
        reader = spark.read.schema(self._schema).option("basePath", self._folder.path)
        return reader.parquet(*paths).select(self._schema.names)
