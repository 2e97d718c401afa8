"""Build and publish the release datasets for the battery and the three smaller instruments."""

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import any_of, null_as_false
from visitbook.functions.codes import recode
from visitbook.functions.ids import (
    strip_id_suffix,
    extract_leading_id,
    tail,
    visit_code,
)
from visitbook.functions.text import (
    is_filled,
    contains_any_token,
    tidy,
    trim_whitespace,
)
from visitbook.operators.columns import find_matching_columns, nullify_empty_strings
from visitbook.operators.joins import (
    anti_join_keys,
    join_lookup,
    filter_by_key_flag,
    estimate_key_counts,
)
from visitbook.plans.instruments.battery import with_clean_pin
from visitbook.plans.instruments.records import is_confirmed_usable, is_usable
from visitbook.plans.inventory.events import VISIT_KEY, get_withdrawn_visits
from visitbook.plans.inventory.inventories import Inventories
from visitbook.plans.release.publish import (
    ALL_PARTS,
    Dataset,
    PartLayout,
    policy_faults,
    publish,
)
from visitbook.protocol import ADULT, FREEZE_DATE, STUDIES, SUPERSEDED_MARKER, YOUTH
from visitbook.sources.dictionary import find_unmatched_fields
from visitbook.sources.snapshots import OPEN, Snapshots
from visitbook.sources.tables import StudyTables
from visitbook.workspace import (
    is_small,
    materialize,
    materialize_if_large,
    guard_broadcast,
)

# Allowlist of released columns. It keeps timestamps and any columns added by a new export out of the files.
RELEASED_COLUMNS = {
    "battery_scores": [
        "device_id",
        "inst",
        "raw_score",
        "theta",
        "t_score",
        "se",
        "item_count",
    ],
    "battery_items": [
        "device_id",
        "inst",
        "item_id",
        "item_order",
        "response",
        "score",
        "response_time",
    ],
    "cognitive": ["row_no", "examiner", "accuracy", "median_rt"],
    "task": ["row_no", "cc", "age", "examiner", "accuracy", "median_rt"],
    "q": [
        "row_no",
        "subject_id",
        "visit",
        "assessment",
        "unusable",
        "age",
        "test_date",
        "examiner",
        "verbal_total",
        "verbal_delay",
        "matrix_raw",
        "matrix_scaled",
    ],
}
# Datasets that have only an open tier, mapped to their names in the data dictionary.
OPEN_ONLY_DATASETS = {
    "cognitive_tests": "cognitive",
    "task_records": "task",
    "battery_scores": "battery_scores",
    "battery_items": "battery_items",
}
# Timestamp columns that are only published once a dataset has a restricted tier.
TIME_COLUMNS = {"battery_scores": ["date_finished"], "battery_items": ["inst_ended"]}

# The correction for a test name that some tablets corrupted, and the tests outside each study's protocol.
MISSPELT_TESTS = {"Shape Natch`v2": "Shape Match v2"}
OFF_PROTOCOL_TESTS = {ADULT: ["School Worries 8-17"], YOUTH: ["Daily Outlook 18+"]}

# Adults take the verbal q test; youths take the others.
_Q_COLUMN_PREFIXES = {ADULT: "verbal_", YOUTH: "matrix_"}
_ADULT_Q_TEST = "VERBAL"


def _is_on_protocol() -> Column:
    test_name = recode("inst", MISSPELT_TESTS)
    return ~null_as_false(
        any_of(
            (F.col("study") == study) & test_name.isin(tests)
            for study, tests in OFF_PROTOCOL_TESTS.items()
        )
    )


def get_released_battery_rows(
    inventories: Inventories,
    table: str,
    pins_df: DataFrame | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of ``battery_scores`` or ``battery_items`` that have an allowed pin and are on protocol.

    ``pins_df`` lists the table's pins with their ``count`` and ``allowed`` flag. Passing it avoids shuffling the rows
    even when the allowed and disallowed pin sets are both too large to broadcast.
    """
    data_columns = [*RELEASED_COLUMNS[table], *extra_columns]
    df = with_clean_pin(
        inventories.tables[table]
        .filter(_is_on_protocol())
        .select("study", "site", "pin", *data_columns)
    )
    df = df.filter(F.isnotnull("pin"))
    allowed_pins_df = inventories.allowed_pins
    if pins_df is None or is_small(allowed_pins_df):
        allowed_df = join_lookup(
            df, allowed_pins_df, ["pin"], "left_semi", estimate_key_counts(df, ["pin"])
        )
    else:
        allowed_df = filter_by_key_flag(df, pins_df, "pin", "allowed")
    allowed_df = nullify_empty_strings(allowed_df, keep=extra_columns).withColumn(
        "inst", recode("inst", MISSPELT_TESTS)
    )
    return allowed_df.select(
        "study",
        "site",
        strip_id_suffix("pin").alias("subject"),
        tail("pin").alias("event"),
        "pin",
        *data_columns,
    )


def _build_battery_dataset(
    inventories: Inventories, table: str, layout: PartLayout
) -> Dataset:
    """Build the dataset for a battery table, with a report of row and pin counts before and after filtering.

    The table is scanned twice: three columns to count the pins, then the released columns.
    """
    by_pin = with_clean_pin(inventories.tables[table]).groupBy("study", "pin")
    counts_df = by_pin.agg(
        F.count("*").alias("count"), F.count_if(_is_on_protocol()).alias("on_protocol")
    )
    flagged_df = counts_df.join(
        guard_broadcast(inventories.allowed_pins).withColumn("allowed", F.lit(True)),
        "pin",
        "left",
    )
    released_count = F.when(F.col("allowed"), F.col("on_protocol")).otherwise(0)
    pins_df = materialize(
        flagged_df.withColumns(
            {"allowed": F.isnotnull("allowed"), "after": released_count}
        )
    )
    report_df = pins_df.groupBy("study").agg(
        F.sum("count").alias("rows_before"),
        F.count("pin").alias("pins_before"),
        F.sum("after").alias("rows_after"),
        F.count_if(F.col("after") > 0).alias("pins_after"),
    )
    visit_counts_df = (
        pins_df.filter("after > 0")
        .select(strip_id_suffix("pin"), tail("pin"), "after")
        .toDF(*VISIT_KEY, "count")
    )
    released_df = get_released_battery_rows(
        inventories, table, pins_df, TIME_COLUMNS[table]
    )
    return Dataset(
        table,
        released_df,
        {ALL_PARTS: layout},
        reports={f"{table}_release_counts": report_df},
        tally=visit_counts_df,
    )


def _filter_inventoried_subjects(
    df: DataFrame,
    subject: Column,
    event: Column,
    visits_df: DataFrame,
    tables: StudyTables,
) -> DataFrame:
    """Keep records of subjects in ``visits_df`` and add their study. Unlisted visits are kept unless withdrawn."""
    keyed_df = df.withColumns({"subject": subject, "event": event})
    subjects_df = materialize_if_large(visits_df.select("subject", "study").distinct())
    key_counts = estimate_key_counts(keyed_df, ["subject"])
    return join_lookup(
        anti_join_keys(keyed_df, get_withdrawn_visits(tables), VISIT_KEY),
        subjects_df,
        ["subject"],
        "inner",
        key_counts,
    )


def _select_released_columns(df: DataFrame, source: str) -> DataFrame:
    return nullify_empty_strings(
        df.select("study", *VISIT_KEY, *RELEASED_COLUMNS[source])
    )


def _get_usable_cognitive_tests(inventories: Inventories) -> DataFrame:
    """Return the cognitive tests that are not marked unusable and have a blank ``cc``."""
    tables = inventories.tables
    usable_df = tables["test_records"].filter(
        (F.col("source") == "cognitive") & is_usable() & ~is_filled("cc")
    )
    eligible_df = _filter_inventoried_subjects(
        usable_df,
        trim_whitespace("subject_id"),
        tidy("visit"),
        inventories.visits(*STUDIES),
        tables,
    )
    return _select_released_columns(eligible_df, "cognitive")


def _get_usable_task_records(inventories: Inventories) -> DataFrame:
    """Return the youth task records that are confirmed as usable."""
    tables = inventories.tables
    usable_df = tables["test_records"].filter(
        (F.col("source") == "task") & is_confirmed_usable()
    )
    eligible_df = _filter_inventoried_subjects(
        usable_df,
        trim_whitespace("subject_id"),
        tidy("visit"),
        inventories.visits(YOUTH),
        tables,
    )
    return _select_released_columns(eligible_df, "task")


def build_instrument_dataset(
    inventories: Inventories, name: str, withheld: Sequence[str]
) -> Dataset:
    """Build one of ``OPEN_ONLY_DATASETS`` with both a restricted and an open tier.

    The restricted tier has all released and timestamp columns; the open tier omits the ``withheld`` columns.
    These are the largest tables and each tier is written in a single pass, so only the file headers are validated.
    """
    if name in TIME_COLUMNS:
        return replace(
            _build_battery_dataset(inventories, name, PartLayout(withheld)),
            compare_tiers=False,
        )
    released_df = (
        _get_usable_cognitive_tests(inventories)
        if name == "cognitive_tests"
        else _get_usable_task_records(inventories)
    )
    return Dataset(
        name, released_df, {ALL_PARTS: PartLayout(withheld)}, compare_tiers=False
    )


def find_open_only_violations(tables: StudyTables, *names: str) -> list[str]:
    """Find fields that the dictionary withholds from the named ``OPEN_ONLY_DATASETS`` but that match no column."""
    dictionary_names = [OPEN_ONLY_DATASETS[name] for name in names]
    violations = (
        find_unmatched_fields(
            tables.dictionary.withheld_fields(name), name, RELEASED_COLUMNS[name]
        )
        for name in dictionary_names
    )
    return sum(violations, [])


def build_open_only_dataset(inventories: Inventories, name: str) -> Dataset:
    """Build one of ``OPEN_ONLY_DATASETS``, excluding timestamps and the columns that the dictionary withholds."""
    tables = inventories.tables
    withheld = tables.dictionary.withheld_columns(
        OPEN_ONLY_DATASETS[name], RELEASED_COLUMNS[OPEN_ONLY_DATASETS[name]]
    )
    dataset = build_instrument_dataset(
        inventories, name, [*TIME_COLUMNS.get(name, ()), *withheld]
    )
    return replace(
        dataset, tiers=(OPEN,), faults=find_open_only_violations(tables, name)
    )


def get_q_columns(tables: StudyTables) -> list[str]:
    """Return the output columns of ``build_q_dataset``. They do not depend on ``tables``."""
    return ["study", *VISIT_KEY, *RELEASED_COLUMNS["q"]]


def build_q_dataset(inventories: Inventories) -> Dataset:
    """Build the dataset of study-specific q tests, with a report of released visits missing from the inventories."""
    tables = inventories.tables
    visits_df = materialize(inventories.visits(*STUDIES))
    usable_df = tables.dataset("q").filter(
        is_usable() & ~contains_any_token("subject_id", SUPERSEDED_MARKER)
    )
    eligible_df = _filter_inventoried_subjects(
        usable_df,
        extract_leading_id(trim_whitespace("subject_id")),
        visit_code("visit"),
        visits_df,
        tables,
    )
    eligible_df = eligible_df.filter(
        (F.col("study") == ADULT)
        == null_as_false(F.col("assessment").contains(_ADULT_Q_TEST))
    )

    study_by_column = {
        name: study
        for study, prefix in _Q_COLUMN_PREFIXES.items()
        for name in find_matching_columns(eligible_df, [prefix])
    }
    eligible_df = eligible_df.withColumns(
        {
            name: F.when(F.col("study") == study, F.col(name))
            for name, study in study_by_column.items()
        }
    )
    released_df = _select_released_columns(eligible_df, "q")
    withheld = tables.dictionary.withheld_columns("q", RELEASED_COLUMNS["q"])
    layouts = {
        study: PartLayout(
            withheld,
            [
                name
                for name in released_df.columns
                if study_by_column.get(name, study) != study
            ],
        )
        for study in STUDIES
    }
    unlisted_df = (
        released_df.select("study", *VISIT_KEY)
        .distinct()
        .join(guard_broadcast(visits_df), VISIT_KEY, "left_anti")
    )
    return Dataset(
        "q_tests",
        released_df,
        layouts,
        faults=policy_faults(tables, "q"),
        reports={"q_visits_unlisted": unlisted_df},
    )


def release_battery_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Publish battery scores for allowed pins per study, excluding timestamps and off-protocol tests."""
    dataset = build_open_only_dataset(
        Inventories.of(spark, input_dir, output_dir, inventory_date), "battery_scores"
    )
    return publish(dataset, Snapshots(spark, output_dir, snapshot_date)).files(
        ALL_PARTS, OPEN
    )


def release_battery_items(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Publish battery item responses for allowed pins per study, excluding timestamps and off-protocol tests."""
    dataset = build_open_only_dataset(
        Inventories.of(spark, input_dir, output_dir, inventory_date), "battery_items"
    )
    return publish(dataset, Snapshots(spark, output_dir, snapshot_date)).files(
        ALL_PARTS, OPEN
    )


def release_cognitive_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Publish inventoried subjects' usable cognitive tests per study, without ages."""
    dataset = build_open_only_dataset(
        Inventories.of(spark, input_dir, output_dir, inventory_date), "cognitive_tests"
    )
    return publish(dataset, Snapshots(spark, output_dir, snapshot_date)).files(
        ALL_PARTS, OPEN
    )


def release_task_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Publish inventoried youths' task records that are explicitly confirmed as usable."""
    dataset = build_open_only_dataset(
        Inventories.of(spark, input_dir, output_dir, inventory_date), "task_records"
    )
    return (
        publish(dataset, Snapshots(spark, output_dir, snapshot_date))
        .files(ALL_PARTS, OPEN)
        .drop("study")
    )


def release_q_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Publish the usable q tests in both tiers, limiting each study to its own tests and columns."""
    dataset = build_q_dataset(
        Inventories.of(spark, input_dir, output_dir, inventory_date)
    )
    return publish(dataset, Snapshots(spark, output_dir, snapshot_date)).side_by_side()
