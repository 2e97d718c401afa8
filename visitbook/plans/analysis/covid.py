"""COVID-19 extracts covering the two online questionnaires and the remote visit."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.codes import recode
from visitbook.operators.columns import cells, select_columns, name_at
from visitbook.operators.joins import flag_matching_keys
from visitbook.operators.profile import value_counts
from visitbook.plans.inventory.events import VISIT_KEY, build_adult_event_rows
from visitbook.plans.inventory.inventories import BATTERIES, Inventories
from visitbook.plans.release.databases import adult_export_dataset
from visitbook.plans.release.instruments import get_released_battery_rows
from visitbook.plans.release.publish import check_publishable
from visitbook.protocol import ADULT, FREEZE_DATE, REMOTE_VISIT, VISITS
from visitbook.sources.dictionary import DataDictionary, Field
from visitbook.sources.snapshots import OPEN, Snapshots
from visitbook.sources.tables import EXPORT_KEY, StudyTables
from visitbook.workspace import materialize

# COVID testing questions, keyed by the event that records them. The second questionnaire uses the bt_ prefix.
TEST_QUESTIONS = {
    "Covid": ["covid_tested", "covid_positive", "bt_covid_tested", "bt_covid_positive"],
    REMOTE_VISIT: ["rt_covid_tested", "rt_covid_positive"],
}
WORKING_MEMORY_TEST = "Sequence Ordering v2"
_EVENT_BY_QUESTION = {
    question: event
    for event, questions in TEST_QUESTIONS.items()
    for question in questions
}


@dataclass(frozen=True)
class Topic:
    """Field and event filters for the adult database. The defaults select COVID-19 data.

    A field is included if its form name contains any of ``forms`` (case-insensitive) or its field name contains any
    of ``fields``, unless the form name contains any of ``skipped_forms``.
    """

    forms: Sequence[str] = ("covid",)
    fields: Sequence[str] = ("rt_screen",)
    skipped_forms: Sequence[str] = ("register",)
    events: Sequence[str] = tuple(TEST_QUESTIONS)

    def includes(self, field: Field) -> bool:
        def form_matches(substrings: Sequence[str]) -> bool:
            return any(
                substring.upper() in field.form.upper() for substring in substrings
            )

        name_matches = any(substring in field.name for substring in self.fields)
        return (form_matches(self.forms) or name_matches) and not form_matches(
            self.skipped_forms
        )


class TopicExtract:
    """Released adult data filtered to a topic.

    ``chosen`` maps the selected columns to their dictionary fields, and ``wide`` holds the extract in wide format.
    """

    def __init__(
        self, released_df: DataFrame, dictionary: DataDictionary, topic: Topic
    ):
        column_fields = dictionary.describe(
            ADULT, [name for name in released_df.columns if name not in VISIT_KEY]
        )
        self.chosen = {
            name: field
            for name, field in column_fields.items()
            if topic.includes(field) and not field.withheld
        }
        self.field_names = [field.name for field in self.chosen.values()]
        filtered_df = released_df.filter(F.col("event").isin(*topic.events))
        self.wide = materialize(select_columns(filtered_df, [*VISIT_KEY, *self.chosen]))

    def outputs(self, fields_df: DataFrame) -> dict[str, DataFrame]:
        """Return the extract and its data dictionary rows from ``fields_df``, keyed by output table name."""
        selected_fields_df = fields_df.filter(
            F.col("field_name").isin(self.field_names)
        )
        return {
            "covid_extract": self.wide,
            "covid_extract_dictionary": selected_fields_df,
        }

    def cells(self) -> DataFrame:
        """Unpivot the extract to long format, with one row per cell."""
        return cells(self.wide, VISIT_KEY, list(self.chosen)).select(
            *VISIT_KEY,
            "column_name",
            name_at(self.field_names).alias("field_name"),
            name_at([field.form for field in self.chosen.values()]).alias("form_name"),
            "value",
        )


def scores_at_event(
    scores_df: DataFrame, inventory_df: DataFrame, event: str, measures: Sequence[str]
) -> DataFrame:
    """Return released adult scores for an event, following inventory redirects to scores stored under other visits."""
    source_event = F.regexp_extract(
        "status_battery", rf"\ASEE ({'|'.join(VISITS[ADULT])})\z", 1
    )
    redirected_visits_df = inventory_df.filter(
        (F.col("event") == event) & (source_event != "")
    )
    redirects_df = redirected_visits_df.select(
        "subject", source_event.alias("source_event")
    )
    flagged_df = flag_matching_keys(
        scores_df.withColumnRenamed("event", "source_event"),
        redirects_df,
        redirects_df.columns,
        "redirected",
    )
    extract_df = flagged_df.filter(
        F.col("redirected") | (F.col("source_event") == event)
    )
    return extract_df.select(
        "pin", "subject", F.lit(event).alias("event"), "source_event", *measures
    )


def score_extract_name(test: str, event: str) -> str:
    """Return the output table name for a score extract."""
    return f"scores_{test}_{event}".replace(" ", "_")


def count_covid_test_answers(df: DataFrame) -> DataFrame:
    """Count ``subjects`` per COVID testing ``question`` and ``answer``. Expects adult rows with an ``event`` column."""
    question_cols = [
        question for question in _EVENT_BY_QUESTION if question in df.columns
    ]
    counts_df = value_counts(
        df.filter(F.col("event").isin(*TEST_QUESTIONS)), ["event"], question_cols
    )
    counts_df = counts_df.filter(
        F.col("event") == recode("column_name", _EVENT_BY_QUESTION)
    )
    return counts_df.selectExpr(
        "column_name AS question",
        "coalesce(value, '(blank)') AS answer",
        "count AS subjects",
    )


def covid_survey_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    forms: Sequence[str] = Topic.forms,
    fields: Sequence[str] = Topic.fields,
    skipped_forms: Sequence[str] = Topic.skipped_forms,
    events: Sequence[str] = Topic.events,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Extract a topic (COVID-19 by default) from the open adult release, selecting columns via the data dictionary.

    A field is included if its form name contains any of ``forms`` (case-insensitive) or its field name contains any
    of ``fields``, unless the form name contains any of ``skipped_forms``. Writes ``covid_extract`` with one row per
    subject and event, and ``covid_extract_dictionary`` with the selected fields. Returns the extract in long format.
    """
    inventories = Inventories.of(spark, input_dir, output_dir, inventory_date)
    tables = inventories.tables
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    dataset = adult_export_dataset(inventories).bound_by(snapshots)
    is_publishable = check_publishable(dataset.faults, snapshots)
    extract = TopicExtract(
        dataset.files(ADULT, OPEN),
        tables.dictionary,
        Topic(forms, fields, skipped_forms, events),
    )
    if is_publishable:
        snapshots.write_all(**extract.outputs(tables.fields(ADULT)))
    return extract.cells()


def covid_score_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    test: str = WORKING_MEMORY_TEST,
    event: str = REMOTE_VISIT,
    subjects: Sequence[str] | None = None,
    measures: Sequence[str] = ("raw_score",),
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Extract released adult scores for one test and event, optionally filtered to ``subjects``.

    If the inventory redirects the event's battery to another visit, that visit's scores are used and
    ``source_event`` records the visit.
    """
    inventories = Inventories.of(
        spark, input_dir, output_dir, inventory_date
    ).for_admitting(BATTERIES)
    scores_df = get_released_battery_rows(inventories, "battery_scores")
    scores_df = scores_df.filter((F.col("study") == ADULT) & (F.col("inst") == test))
    if subjects is not None:
        scores_df = scores_df.filter(F.col("subject").isin(*subjects))
    extract_df = scores_at_event(scores_df, inventories.events(ADULT), event, measures)
    return Snapshots(spark, output_dir, snapshot_date).report(
        extract_df, score_extract_name(test, event)
    )


def covid_test_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count answers to the COVID testing and test result questions for each of the three survey rounds."""
    events_df = build_adult_event_rows(
        StudyTables(spark, input_dir), carry=list(_EVENT_BY_QUESTION)
    )
    return count_covid_test_answers(
        events_df.select(*EXPORT_KEY, "event", *_EVENT_BY_QUESTION).distinct()
    )
