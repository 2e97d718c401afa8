"""End-to-end analysis extracts built only from a download of the open tier."""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.columns import union_by_name, build_string_schema
from visitbook.plans.analysis.covid import (
    WORKING_MEMORY_TEST,
    Topic,
    TopicExtract,
    score_extract_name,
    scores_at_event,
    count_covid_test_answers,
)
from visitbook.plans.analysis.timing import (
    LATER_VISITS,
    summarize_visit_gaps,
    round_gap_summary,
    compute_follow_up_timing,
)
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.release.dictionaries import DICTIONARIES, PUBLISHED_DICTIONARY
from visitbook.protocol import ADULT, FREEZE_DATE, REMOTE_VISIT
from visitbook.sources.dictionary import DataDictionary
from visitbook.sources.downloads import Download
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import parse_schema
from visitbook.workspace import materialize, run_concurrently

_ADULT_PARTITION = f"study={ADULT}"
_INVENTORY_SCHEMA = parse_schema(
    "subject event site days_from_baseline:long status_battery"
)
_SCORES_SCHEMA = parse_schema("subject event pin inst raw_score:double")
_OUTPUT_COLUMNS = [
    "part",
    "subject",
    "event",
    "column_name",
    "source_event",
    "text_value",
    "number_value",
]


def extract_open_release(
    spark: SparkSession,
    open_dir: str,
    inventory_date: datetime.date,
    export_date: datetime.date,
    scores_date: datetime.date,
    dictionary_date: datetime.date,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    forms: Sequence[str] = Topic.forms,
    fields: Sequence[str] = Topic.fields,
    events: Sequence[str] = Topic.events,
    test: str = WORKING_MEMORY_TEST,
) -> DataFrame:
    """Build the COVID-19 extracts from open-tier adult files, without access to raw tables or the restricted tier.

    ``open_dir`` contains ``inventories``, ``adult_export``, ``battery_scores`` and ``data_dictionaries``, each of
    which may have a different snapshot date. A missing file fails the job before anything is written. Columns are
    selected via the published data dictionary, as in ``covid_survey_extract``.

    Writes the wide ``covid_extract`` with its dictionary, the test's scores at the remote visit and ``visit_timing``,
    plus the reports ``visit_gap_summary``, ``remote_battery_tests`` and ``covid_test_counts``. Returns the union of
    the three extracts in long format, where ``part`` is survey, score or timing.
    """
    download = Download(spark, open_dir)
    inventory_df = download.read(
        "inventories", inventory_date, _ADULT_PARTITION, _INVENTORY_SCHEMA
    ).select(_INVENTORY_SCHEMA.names)
    export_df = download.read(
        "adult_export", export_date, _ADULT_PARTITION, build_string_schema(VISIT_KEY)
    )
    scores_df = download.read(
        "battery_scores", scores_date, _ADULT_PARTITION, _SCORES_SCHEMA
    ).select(_SCORES_SCHEMA.names)
    dictionary_df = download.read(
        DICTIONARIES, dictionary_date, f"source_db={ADULT}", PUBLISHED_DICTIONARY
    )

    # Materialize reused inputs so they are only parsed once.
    is_remote = F.col("event") == REMOTE_VISIT
    is_selected_test = F.col("inst") == test
    survey_extract, inventory_df, scores_df = run_concurrently(
        spark,
        [
            lambda: TopicExtract(
                export_df,
                _to_data_dictionary(dictionary_df),
                Topic(forms, fields, events=events),
            ),
            partial(materialize, inventory_df),
            partial(materialize, scores_df.filter(is_remote | is_selected_test)),
        ],
    )
    extract_dfs = scores_at_event(
        scores_df.filter(is_selected_test), inventory_df, REMOTE_VISIT, ["raw_score"]
    ), compute_follow_up_timing(inventory_df)
    test_scores_df, timing_df = run_concurrently(
        spark, [partial(materialize, df) for df in extract_dfs]
    )
    Snapshots(spark, output_dir, snapshot_date).write_all(
        visit_gap_summary=round_gap_summary(summarize_visit_gaps(timing_df)),
        remote_battery_tests=scores_df.filter(is_remote)
        .groupBy("inst")
        .agg(F.count("*").alias("row_count")),
        covid_test_counts=count_covid_test_answers(export_df),
        visit_timing=timing_df,
        **survey_extract.outputs(dictionary_df),
        **{score_extract_name(test, REMOTE_VISIT): test_scores_df},
    )
    return _union_extracts(survey_extract.cells(), test_scores_df, timing_df)


def _to_data_dictionary(published_df: DataFrame) -> DataDictionary:
    internal_cols = {
        "dataset": F.lit(ADULT),
        "withheld": F.when(F.col("withheld"), "y"),
    }
    return DataDictionary(
        published_df.withColumns(internal_cols).fillna("", ["field_name", "form_name"])
    )


def _union_extracts(
    survey_df: DataFrame, scores_df: DataFrame, timing_df: DataFrame
) -> DataFrame:
    days_df = timing_df.select(
        "subject",
        *[
            F.col(name).cast("double").alias(event)
            for event, name in LATER_VISITS.items()
        ],
    )
    dfs_by_part = {
        "survey": survey_df.withColumnRenamed("value", "text_value"),
        "score": scores_df.withColumns(
            {"column_name": F.lit("raw_score"), "number_value": F.col("raw_score")}
        ),
        "timing": days_df.unpivot(
            "subject", list(LATER_VISITS), "event", "number_value"
        ).withColumn("column_name", F.lit("days_from_baseline")),
    }
    return union_by_name(
        df.withColumn("part", F.lit(part)) for part, df in dfs_by_part.items()
    ).select(_OUTPUT_COLUMNS)
