"""Build subject rosters from the baseline rows of the study databases."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook import protocol
from visitbook.functions.basics import any_of, nulls_last_key
from visitbook.functions.codes import collapse_checkboxes, recode
from visitbook.functions.dates import read_date
from visitbook.functions.ids import strip_id_suffix, is_flagged, tail
from visitbook.functions.numbers import read_number
from visitbook.functions.text import contains_any_token, tidy, trim_whitespace
from visitbook.operators.columns import union_by_name
from visitbook.operators.groups import first_per_key, last_per_key
from visitbook.protocol import ADULT, CHILD, FREEZE_DATE, PARENT, STUDIES, TEEN, YOUTH
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize, guard_broadcast

ROSTER_COLUMNS = [
    "subject",
    "source_db",
    "record_id",
    "dob",
    "site",
    "pseudo_guid",
    "parent_record_id",
    "parent_at_v1",
]


def is_baseline(study: str) -> Column:
    """Return whether an export row is its record's baseline (V1) row."""
    return any_of(
        (F.col("source_db") == database)
        & (F.col("event_name") == protocol.BASELINE_EVENTS[database])
        for database in protocol.DATABASES[study]
    )


def get_baseline_rows(tables: StudyTables, study: str) -> DataFrame:
    """Return the baseline (V1) rows from all of a study's databases."""
    return tables.export(study).filter(is_baseline(study))


def is_eligible(subject: Column, study: str) -> Column:
    """Return whether a trimmed id has the study's prefix and is neither flagged nor a practice id."""
    is_practice = contains_any_token(subject, *protocol.PRACTICE_MARKERS)
    return (
        subject.startswith(protocol.ID_PREFIXES[study])
        & ~is_flagged(subject)
        & ~is_practice
    )


def _baseline_attributes() -> dict[str, Column]:
    return {
        "dob": read_date("dob"),
        "site": tidy("site"),
        "pseudo_guid": tidy("pseudo_guid"),
    }


def _sex() -> Column:
    return recode(tidy("gender"), protocol.SEX_LABELS)


def _race_from_checkboxes(field: str) -> Column:
    code = collapse_checkboxes(
        field, protocol.RACE_BOXES, protocol.RACE_SEVERAL, protocol.RACE_UNKNOWN
    )
    return recode(code, protocol.RACE_LABELS, keep_unmapped=False)


def build_adult_roster(tables: StudyTables, demographics: bool = False) -> DataFrame:
    """Deduplicate eligible adults, keeping the lowest ``record_id`` and counting each adult's ``records``."""
    attributes = _baseline_attributes()
    if demographics:
        attributes["sex"] = _sex()
        attributes["race"] = recode(tidy("racial"), protocol.RACE_LABELS)
        attributes["ethnic_group"] = recode(
            tidy("ethnic"), protocol.ADULT_ETHNIC_LABELS
        )
    baseline = get_baseline_rows(tables, ADULT).withColumns(
        {"subject": trim_whitespace("subject_id"), **attributes}
    )
    eligible = baseline.filter(is_eligible(F.col("subject"), ADULT))
    return first_per_key(
        eligible,
        ["subject"],
        ["record_id"],
        ["source_db", "record_id", *attributes],
        "records",
    )


def build_youth_roster(tables: StudyTables, demographics: bool = False) -> DataFrame:
    """Return one row per eligible child or teen, linking each child to the first parent record that references them.

    Parent rows are grouped under the child's id together with the child's own rows to avoid a join.
    """
    subject_attributes = {
        "source_db": F.col("source_db"),
        "record_id": F.col("record_id"),
        **_baseline_attributes(),
    }
    parent_attributes = {
        "parent_record_id": F.col("record_id"),
        "parent_at_v1": tidy("parent_id"),
    }
    if demographics:
        subject_attributes["sex"] = _sex()
        subject_attributes["race"] = _race_from_checkboxes("sub_race")
        subject_attributes["ethnic_group"] = recode(
            tidy("sub_latino"), protocol.YOUTH_ETHNIC_LABELS, keep_unmapped=False
        )
        parent_attributes["race"] = _race_from_checkboxes("p_c_race")
        parent_attributes["ethnic_group"] = recode(
            tidy("p_c_latino"), protocol.YOUTH_ETHNIC_LABELS
        )

    def to_struct(fields: dict[str, Column]) -> Column:
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    is_parent = F.col("source_db") == PARENT
    baseline = get_baseline_rows(tables, YOUTH).select(
        trim_whitespace(
            F.when(is_parent, F.col("child_id")).otherwise(F.col("subject_id"))
        ).alias("subject"),
        F.when(~is_parent, to_struct(subject_attributes)).alias("own"),
        F.when(~is_parent, F.struct(F.col("source_db") == TEEN, "record_id")).alias(
            "precedence"
        ),
        F.when(is_parent, to_struct(parent_attributes)).alias("parent"),
    )
    grouped = baseline.filter(is_eligible(F.col("subject"), YOUTH)).groupBy("subject")
    deduplicated = grouped.agg(
        F.min_by("own", "precedence").alias("own"),
        F.min_by("parent", "parent.parent_record_id").alias("parent"),
        F.count("precedence").alias("records"),
    )
    # For attributes in both records, use the parent-reported value for children and the self-reported one for teens.
    is_child = F.col("own.source_db") == CHILD
    attributes = {name: F.col(f"own.{name}") for name in subject_attributes}
    attributes |= {
        name: F.when(is_child, F.col(f"parent.{name}")).otherwise(attributes.get(name))
        for name in parent_attributes
    }
    return (
        deduplicated.filter("records > 0").withColumns(attributes).drop("own", "parent")
    )


def build_combined_roster(tables: StudyTables, demographics: bool = False) -> DataFrame:
    """Union the adult and youth rosters. Their id prefixes differ, so subject ids remain unique."""
    return union_by_name(
        [
            build_adult_roster(tables, demographics),
            build_youth_roster(tables, demographics),
        ]
    )


def get_flagged_ids(tables: StudyTables, *studies: str) -> DataFrame:
    """Return the latest record (the one with the greatest age) per flagged id and database in the given studies."""
    baseline = union_by_name(
        get_baseline_rows(tables, study).select(
            "source_db", "subject_id", "record_id", read_number("age").alias("age")
        )
        for study in studies
    )
    flagged = baseline.filter((F.col("source_db") != PARENT) & is_flagged("subject_id"))
    latest = last_per_key(
        flagged,
        ["source_db", "subject_id"],
        [nulls_last_key("age"), "record_id"],
        ["record_id", "age"],
    )
    subject = trim_whitespace(strip_id_suffix("subject_id"))
    flag = trim_whitespace(tail("subject_id"))
    return latest.select(
        "source_db",
        "subject_id",
        subject.alias("subject"),
        flag.alias("flag"),
        "record_id",
        "age",
    )


def get_excluded_subjects(tables: StudyTables) -> DataFrame:
    """Return each ``subject`` that has only flagged records."""
    flagged = (
        get_flagged_ids(tables, *STUDIES)
        .select("subject")
        .filter("subject != ''")
        .distinct()
    )
    return flagged.join(
        guard_broadcast(build_combined_roster(tables)), "subject", "left_anti"
    )


def subject_roster(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Return one row per eligible subject, with baseline attributes and, for children, the parent record.

    Deduplication prefers child records over teen records, then the lowest ``record_id``. Subjects with duplicates
    are written to the ``subjects_with_several_records`` report.
    """
    roster = materialize(build_combined_roster(StudyTables(spark, input_dir)))
    duplicates = roster.filter("records > 1").select(
        "subject", "records", "source_db", "record_id"
    )
    Snapshots(spark, output_dir, snapshot_date).write(
        duplicates, "subjects_with_several_records"
    )
    return roster.select(ROSTER_COLUMNS)


def flagged_subjects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """List ids with a flag suffix such as ``_withdrawn``, and write one report per database."""
    flagged = get_flagged_ids(StudyTables(spark, input_dir), *STUDIES)
    return Snapshots(spark, output_dir, snapshot_date).report(
        flagged, "flagged_subjects", split_by="source_db"
    )


def demographics_harmonize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each subject's sex, race and ethnic group from database-specific codes to standard labels."""
    roster = build_combined_roster(StudyTables(spark, input_dir), demographics=True)
    return roster.select("subject", "site", "sex", "race", "ethnic_group")
