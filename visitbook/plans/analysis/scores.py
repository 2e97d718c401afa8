"""Longitudinal change and age norms for battery scores."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.ids import strip_id_suffix, tail
from visitbook.operators.events import pivot_events
from visitbook.operators.joins import join_lookup
from visitbook.operators.regression import fit_quadratic, predict_quadratic
from visitbook.plans.instruments.battery import get_earliest_scores
from visitbook.plans.inventory.events import build_event_spine
from visitbook.protocol import ALL_VISITS, FREEZE_DATE
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

_T_MEAN, _T_DEVIATION = 50, 10
_MIN_NORM_ROWS = 10
_MIN_SPREAD = 1e-6


def score_change_by_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot T-scores by visit for each subject and test, and compute the change from V1 at each follow-up."""
    scores_df = get_earliest_scores(StudyTables(spark, input_dir)["battery_scores"])
    keyed_df = scores_df.withColumns(
        {"subject": strip_id_suffix("pin"), "event": tail("pin")}
    )
    baseline, *follow_ups = (visit.lower() for visit in ALL_VISITS)
    wide_df = pivot_events(
        keyed_df,
        ["subject", "inst"],
        "t_score",
        {v: f"t_{v.lower()}" for v in ALL_VISITS},
        anchor="V1",
    )
    return wide_df.withColumns(
        {
            f"change_{visit}": F.col(f"t_{visit}") - F.col(f"t_{baseline}")
            for visit in follow_ups
        }
    )


def score_age_norms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Fit a quadratic regression of T-score on age per study and test, and return age-corrected scores.

    The fitted curves are written to ``age_norms``.
    """
    tables = StudyTables(spark, input_dir)
    group_cols = ["study", "inst"]
    visits_df = build_event_spine(tables).select("pin", "study", "event_age").dropna()
    scores_df = get_earliest_scores(tables["battery_scores"]).filter(
        F.isnotnull("t_score")
    )
    scores_with_age_df = materialize(
        scores_df.join(visits_df, "pin").select(
            "pin", "inst", "study", "event_age", "t_score"
        )
    )
    curves_df = fit_quadratic(
        scores_with_age_df, group_cols, "event_age", "t_score", _MIN_NORM_ROWS
    )
    Snapshots(spark, output_dir, snapshot_date).write(curves_df, "age_norms")

    expected_t = predict_quadratic("event_age")
    corrected_t = F.when(
        F.col("s") >= _MIN_SPREAD,
        _T_MEAN + _T_DEVIATION * (F.col("t_score") - expected_t) / F.col("s"),
    )
    joined_df = join_lookup(scores_with_age_df, curves_df, group_cols, "inner")
    return joined_df.select(
        *scores_with_age_df.columns,
        expected_t.alias("expected_t"),
        corrected_t.alias("corrected_t"),
    )
