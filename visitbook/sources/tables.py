"""The study's raw tables and the schemas that the jobs require."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from visitbook.functions.codes import checkbox_columns
from visitbook.operators.checks import require_known
from visitbook.operators.columns import conform_to_schema
from visitbook.protocol import ADULT, RACE_BOXES, RACE_UNKNOWN
from visitbook.sources.dictionary import DataDictionary
from visitbook.sources.folders import Folder, VersionedOutput

_TYPES = {
    "": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "time": TimestampNTZType(),
}


def parse_schema(*specs: str) -> StructType:
    """Build a schema from space-separated columns, each written as ``name:type``, or just ``name`` for strings."""
    columns = [entry.partition(":") for spec in specs for entry in spec.split()]
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, _, type_name in columns]
    )


EXPORT_KEY = ["record_id", "event_name"]

# Exports may also contain any number of answer columns, which are passed through unchanged.
SCHEMAS = {
    "adult_export": parse_schema(
        "record_id:long event_name subject_id dob pseudo_guid gender site racial ethnic",
        "counterbalance_v1 counterbalance_v2 v1_date v2_date v3_date v6_startdate age age_v2 age_v3 age_v6",
        "visit visit2 visit3 visit4 visit5 visit6 visit7 visit8 visit9",
        "covid_dt covid_complete bt_covid_dt covid_2_complete rt_covid_dt covid_remote_complete",
        "covid_summary_rt_test covid_summary_notes covid_remote_summary_complete general_note height weight",
        *checkbox_columns("covid_summary_rt_pt", range(1, 10)),
        *checkbox_columns("misscat", (3, 4, 7, 8)),
    ),
    "adult_migrated": parse_schema("record_id:long event_name"),
    "youth_export": parse_schema(
        "record_id:long source_db event_name subject_id dob pseudo_guid gender site",
        "intake_date v3_date covid_dt covidy_dt covid18_dt age age_v3 covidy_age covid18_age",
        "visit_type visit visit2 visit3 visit4 visit7 visit8 covid_complete covid_2_complete",
        "child_id parent_id parent_id_dif p_c_latino sub_latino general_note height weight",
        *checkbox_columns("misscat", (3, 5, 9)),
        *checkbox_columns("misscog", (1, 2, 3)),
        *checkbox_columns("missint", (1, 2)),
        *checkbox_columns("p_c_race", [*RACE_BOXES, RACE_UNKNOWN]),
        *checkbox_columns("sub_race", [*RACE_BOXES, RACE_UNKNOWN]),
    ),
    "battery_items": parse_schema(
        "pin inst study site device_id item_id item_order:int response score:double response_time:double",
        "inst_ended uploaded_at:time",
    ),
    "battery_scores": parse_schema(
        "pin inst study site device_id date_finished raw_score:double theta:double t_score:double se:double",
        "item_count:int uploaded_at:time",
    ),
    "test_records": parse_schema(
        "row_no:long source subject_id visit assessment unusable unusable_specify cc age test_date examiner",
        "accuracy median_rt verbal_total verbal_delay matrix_raw matrix_scaled",
    ),
    "adult_interviews": parse_schema(
        "study_id event_name subject_id v1_date v2_date",
        "register_visit_1_complete register_visit_2_complete interview_complete",
    ),
    "youth_interviews": parse_schema(
        "record_id:long patientid patienttype dateofinterview k_unusable additionalinfo"
    ),
    "crosswalks": parse_schema("row_no:long kind left_id right_id"),
    "exclusion_lists": parse_schema(
        "row_no:long reviewer sheet entry reason more_info data_collected age"
    ),
    "corrections": parse_schema(
        "seq:long kind subject event instrument expected new_value"
    ),
    "published_rows": parse_schema(
        "row_no:long snapshot_date:date dataset tier subject event"
    ),
    "data_dictionary": parse_schema(
        "dataset field_name form_name section_header field_type field_label choices branching_logic",
        "field_annotation withheld",
    ),
}


class DatasetSource(NamedTuple):
    """The source table of a data dictionary dataset. In a shared table, ``named_by`` is the discriminator column."""

    table: str
    keys: list[str]
    named_by: str | None = None


DATASETS = {
    "adult": DatasetSource("adult_export", EXPORT_KEY),
    "adult_migrated": DatasetSource("adult_migrated", EXPORT_KEY),
    "child": DatasetSource("youth_export", EXPORT_KEY, "source_db"),
    "parent": DatasetSource("youth_export", EXPORT_KEY, "source_db"),
    "teen": DatasetSource("youth_export", EXPORT_KEY, "source_db"),
    "adult_interview": DatasetSource("adult_interviews", ["study_id", "event_name"]),
    "youth_interview": DatasetSource("youth_interviews", ["record_id"]),
    "q": DatasetSource("test_records", ["row_no"], "source"),
}
RELEASED_DATASETS = tuple(name for name in DATASETS if name != "adult_migrated")


class StudyTables:
    """The study tables in one directory, loaded and validated on first access.

    Each table is stored at ``<name>.parquet``, or as versions under ``<name>`` when written by the ingestion jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables = dict(tables or {})

    def path(self, name: str) -> str:
        """Return the path of an unversioned table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table with its declared columns cast to their declared types. Raises if any are missing."""
        if name not in self._tables:
            path = self._locate(name)
            self._tables[name] = conform_to_schema(
                self.spark.read.parquet(path), SCHEMAS[name], path, keep_others=True
            )
        return self._tables[name]

    def _locate(self, name: str) -> str:
        versions = VersionedOutput(Folder(self.spark, self.folder) / name)
        if Folder(self.spark, self.path(name)).exists():
            return self.path(name)
        if versions.exists():
            return versions.current().path
        raise FileNotFoundError(f"{self.folder} has no table {name}")

    def replacing(self, **overrides: DataFrame) -> StudyTables:
        """Return a copy with the given tables overridden."""
        return StudyTables(self.spark, self.folder, {**self._tables, **overrides})

    def export(self, study: str) -> DataFrame:
        """Return a study's exported rows, with ``source_db`` identifying each row's source database."""
        if study == ADULT:
            return self["adult_export"].withColumn("source_db", F.lit(ADULT))
        return self["youth_export"]

    def dataset(self, name: str) -> DataFrame:
        """Return the raw rows of a dataset in the data dictionary."""
        require_known(name, DATASETS, "dataset")
        table, _, discriminator_col = DATASETS[name]
        return (
            self[table].filter(F.col(discriminator_col) == name)
            if discriminator_col
            else self[table]
        )

    def fields(self, dataset: str) -> DataFrame:
        """Return the data dictionary rows for one dataset."""
        return self["data_dictionary"].filter(F.col("dataset") == dataset)

    def corrections(self, *kinds: str) -> DataFrame:
        return self["corrections"].filter(F.col("kind").isin(*kinds))

    def crosswalk(self, kind: str) -> DataFrame:
        return self["crosswalks"].filter(F.col("kind") == kind)

    @cached_property
    def dictionary(self) -> DataDictionary:
        return DataDictionary(self["data_dictionary"])
