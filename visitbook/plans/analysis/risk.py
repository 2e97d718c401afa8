"""Logistic regression on study, site, visit and age to assess whether battery data is missing at random.

All features are categorical, so visits are pre-aggregated into counts per feature combination. The model is fitted
on this small weighted dataset, which makes training cost independent of study size.
"""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.operators.columns import cells, union_by_name
from visitbook.plans.instruments.battery import summarize_battery_pins
from visitbook.plans.inventory.events import build_event_spine
from visitbook.protocol import FREEZE_DATE, YOUTH
from visitbook.sources.snapshots import Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import materialize

MODEL_NAME = "missing_battery_model"
_FEATURE_COLUMNS = ["site", "visit", "age_band"]
_YOUTH_BAND_YEARS = 4
_ADULT_BAND_YEARS = 10
_OLDEST_BAND = 90
_NUM_FEATURES = 4_096
_REG_PARAM = 0.002
# Weight of two synthetic rows, one per class, that keep the fit well-defined when all real labels are the same.
_PRIOR_WEIGHT = 0.001


def _visits(tables: StudyTables) -> DataFrame:
    """Return each visit's ``pin``, ``subject`` and features. An unknown site or age gets its own category."""
    band_width = F.when(F.col("study") == YOUTH, _YOUTH_BAND_YEARS).otherwise(
        _ADULT_BAND_YEARS
    )
    clamped_age = F.when(
        F.isnotnull("event_age"),
        F.greatest(F.lit(0), F.least("event_age", F.lit(_OLDEST_BAND))),
    )
    age_band = F.coalesce(
        F.concat(F.lit("from "), F.floor(clamped_age / band_width) * band_width),
        F.lit("unknown"),
    )
    return (
        build_event_spine(tables)
        .filter(F.isnotnull("pin"))
        .select(
            "pin",
            "subject",
            F.coalesce("site", F.lit("unknown")).alias("site"),
            F.concat_ws(" ", "study", "event").alias("visit"),
            F.concat_ws(" ", "study", age_band).alias("age_band"),
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(df)


def _with_risk(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    return model.transform(_with_features(df)).select(
        *df.columns, vector_to_array("probability")[1].alias("risk")
    )


def _fit_model(counts_df: DataFrame) -> LogisticRegressionModel:
    observed_df = counts_df.selectExpr(
        *_FEATURE_COLUMNS, "double(missing) AS label", "double(visits) AS weight"
    )
    labels_df = counts_df.sparkSession.range(2, numPartitions=1)
    prior_df = labels_df.selectExpr(
        "double(id) AS label", f"double({_PRIOR_WEIGHT}) AS weight"
    )
    return LogisticRegression(weightCol="weight", regParam=_REG_PARAM).fit(
        _with_features(union_by_name([observed_df, prior_df]))
    )


def _evaluate_model(counts_df: DataFrame) -> dict[str, DataFrame]:
    """Compute model and baseline mean squared error, plus the missing rate and mean risk per factor level.

    The baseline always predicts the missing rate of the training set.
    """
    weight = F.col("visits")
    label = F.col("missing").cast("double")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(value * weight), F.sum(weight))

    baseline_rate = (
        counts_df.filter("NOT held_out").agg(weighted_mean(label)).first()[0]
    )
    errors_df = counts_df.groupBy("held_out").agg(
        F.sum(weight).alias("visits"),
        weighted_mean((label - F.col("risk")) ** 2).alias("model_error"),
        weighted_mean((label - F.lit(baseline_rate)) ** 2).alias("baseline_error"),
    )
    levels_df = cells(counts_df, ["visits", "missing", "risk"], _FEATURE_COLUMNS)
    factors_df = levels_df.groupBy(
        F.col("column_name").alias("factor"), F.col("value").alias("level")
    ).agg(
        F.sum(weight).alias("visits"),
        weighted_mean(label).alias("missing_share"),
        weighted_mean(F.col("risk")).alias("mean_risk"),
    )
    return {"missing_battery_errors": errors_df, "missing_battery_factors": factors_df}


def missing_battery_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Train a model and predict each visit's risk of missing battery data.

    Subjects whose ID ends in 0 or 5 are held out as the test set. Saves the model and writes its error metrics and
    the missing rate per site, visit and age band.
    """
    tables = StudyTables(spark, input_dir)
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    joined_df = _visits(tables).join(
        summarize_battery_pins(tables["battery_scores"]), "pin", "left"
    )
    is_held_out = F.substring("subject", -1, 1).isin("0", "5").alias("held_out")
    visits_df = materialize(
        joined_df.select(
            "pin",
            is_held_out,
            F.isnull("row_count").alias("missing"),
            *_FEATURE_COLUMNS,
        )
    )
    counts_df = materialize(
        visits_df.groupBy("held_out", "missing", *_FEATURE_COLUMNS).agg(
            F.count("*").alias("visits")
        )
    )
    with snapshots.work(MODEL_NAME).writing() as version:
        _fit_model(counts_df.filter("NOT held_out")).save(version.path)
    # Reload the model: a freshly fitted one serializes its training summary, and thus the session, into every task.
    model = LogisticRegressionModel.load(version.path)
    snapshots.write_all(**_evaluate_model(_with_risk(counts_df, model)))
    return _with_risk(visits_df, model).drop(*_FEATURE_COLUMNS)


def score_battery_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    snapshot_date: datetime.date = FREEZE_DATE,
) -> DataFrame:
    """Score the current visits with the model saved in ``output_dir`` for ``snapshot_date``."""
    version = Snapshots(spark, output_dir, snapshot_date).work(MODEL_NAME).current()
    scored_df = _with_risk(
        _visits(StudyTables(spark, input_dir)),
        LogisticRegressionModel.load(version.path),
    )
    return scored_df.select("pin", "risk")
