"""Reader for a copy of one release tier, such as an analyst's download."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from visitbook.operators.checks import CheckFailed
from visitbook.operators.columns import conform_to_schema
from visitbook.sources.files import scan_csv
from visitbook.sources.folders import COMPLETE_MARKER, Folder
from visitbook.sources.snapshots import get_snapshot_folder


class Download:
    """A self-contained folder of ``<dataset>/<date>/`` snapshots. Only the partitions being read must be present."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def read(
        self, dataset: str, date: datetime.date, partition: str, schema: StructType
    ) -> DataFrame:
        """Read one snapshot partition, such as ``study=adult``. Columns not in ``schema`` are kept as strings.

        Files are first validated against the published manifest. The job fails if one is missing, truncated or
        left over from an earlier download. A partition published with no files returns an empty DataFrame.
        """
        spark = self._folder.spark
        snapshot = get_snapshot_folder(self._folder, dataset, date)
        if not (snapshot / COMPLETE_MARKER).exists():
            raise FileNotFoundError(
                f"{self._folder.path} has no complete dataset {dataset} of {date}"
            )

        actual_sizes = (snapshot / partition).sizes("*.csv")
        expected_sizes = get_published_file_sizes(snapshot, partition)
        for name, size in expected_sizes.items():
            if actual_sizes.get(name) != size:
                raise FileNotFoundError(
                    f"The file {partition}/{name} of dataset {dataset} of {date} is missing or damaged"
                )
        if expected_sizes and (
            extra_files := sorted(actual_sizes.keys() - expected_sizes.keys())
        ):
            raise CheckFailed(
                f"The file {partition}/{extra_files[0]} does not belong to dataset {dataset} of {date}"
            )
        df = (
            scan_csv(spark, (snapshot / partition).path)
            if actual_sizes
            else scan_csv(spark, [], schema)
        )
        return conform_to_schema(
            df, schema, f"Dataset {dataset} of {date}", keep_others=True
        )


def get_published_file_sizes(snapshot: Folder, partition: str) -> dict[str, int]:
    """Return a partition's published file sizes, keyed by file name. A rewritten partition has its own manifest.

    An empty ``partition`` selects the files at the snapshot root.
    """
    entries = (
        (*path.rpartition("/")[::2], size)
        for path, size in (snapshot / COMPLETE_MARKER).read_json(default={}).items()
    )
    original_sizes = {
        name: size
        for file_partition, name, size in entries
        if file_partition == partition
    }
    return (
        (snapshot / partition / COMPLETE_MARKER).read_json(default=original_sizes)
        if partition
        else original_sizes
    )
