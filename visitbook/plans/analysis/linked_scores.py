"""Analysis table that joins every instrument's released scores to the visits they apply to."""

import datetime
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal
from visitbook.functions.codes import recode
from visitbook.functions.ids import make_pin
from visitbook.functions.numbers import finite, read_number
from visitbook.functions.text import is_filled
from visitbook.operators.columns import (
    cells,
    find_matching_columns,
    union_by_name,
    expand_array_columns,
)
from visitbook.operators.joins import join_lookup, estimate_key_counts
from visitbook.plans.inventory.events import VISIT_KEY
from visitbook.plans.inventory.inventories import Inventories
from visitbook.plans.release.instruments import build_open_only_dataset, build_q_dataset
from visitbook.protocol import (
    ADULT,
    FREEZE_DATE,
    STUDIES,
    VISITS,
    STATUSES_WITH_DATA,
    YOUTH,
    YOUTH_TESTS,
)
from visitbook.sources.snapshots import OPEN, Snapshots
from visitbook.workspace import materialize, run_concurrently

_SCORED_INSTRUMENTS = {ADULT: ("battery", "cognitive", "q"), YOUTH: YOUTH_TESTS}
# Column name prefixes of the cognitive, task and q measures.
_MEASURES = ("accuracy", "median_rt", "verbal_", "matrix_")
_PARENT_BATTERY = "battery_parent"


def _compute_mean_scores(inventories: Inventories) -> DataFrame:
    """Compute the count and mean of open-tier values per ``source`` instrument, ``pin`` and ``measure``."""
    battery_df = build_open_only_dataset(inventories, "battery_scores").rows.filter(
        is_filled("inst")
    )
    score_dfs = [
        battery_df.selectExpr(
            "'battery' AS source", "pin", "event", "inst AS measure", "t_score AS value"
        )
    ]
    datasets = {
        "cognitive": build_open_only_dataset(inventories, "cognitive_tests"),
        "task": build_open_only_dataset(inventories, "task_records"),
        "q": build_q_dataset(inventories),
    }
    for source, dataset in datasets.items():
        open_df = dataset.side_by_side().filter(F.col("tier") == OPEN)
        long_df = cells(open_df, VISIT_KEY, find_matching_columns(open_df, _MEASURES))
        numeric_df = long_df.select(
            F.lit(source),
            make_pin(*VISIT_KEY),
            "event",
            "column_name",
            read_number("value"),
        )
        score_dfs.append(numeric_df.toDF(*score_dfs[0].columns))
    valid_df = union_by_name(score_dfs).filter(F.isnotnull(finite("value")))
    by_measure = valid_df.groupBy(
        "source", "pin", F.col("event").alias("source_event"), "measure"
    )
    return by_measure.agg(F.count("*").alias("n"), F.avg("value").alias("value"))


def _build_source_links(inventories: Inventories, study: str) -> DataFrame:
    """Map each visit and instrument with data to the ``source`` instrument and ``pin`` it is stored under."""
    status = F.col("status")
    is_parent_battery = F.col("instrument") == _PARENT_BATTERY
    redirect_visit = recode(
        status, {f"SEE {visit}": visit for visit in VISITS[ADULT]}, keep_unmapped=False
    )
    pin = make_pin(
        "subject",
        F.when(status.isin(*STATUSES_WITH_DATA), F.col("event")).otherwise(
            redirect_visit
        ),
    )
    if _PARENT_BATTERY in _SCORED_INSTRUMENTS[study]:
        pin = F.when(~is_parent_battery, pin).when(
            status.isin(*STATUSES_WITH_DATA), F.col("parent_pin")
        )
    source = F.when(is_parent_battery, "battery").otherwise(F.col("instrument"))
    visits_df = inventories.coverage(study, _SCORED_INSTRUMENTS[study]).filter(
        F.isnotnull("pin") & F.isnotnull(pin)
    )
    links_df = visits_df.select(
        *VISIT_KEY, "instrument", source.alias("source"), pin.alias("pin")
    )
    return links_df.withColumn("study", F.lit(study))


def _disambiguate_column_names(names: Iterable[str]) -> Iterator[str]:
    """Yield the names, adding a numeric suffix on collision. Column names must be unique regardless of case."""
    seen = Counter()
    for name in names:
        seen[name.lower()] += 1
        yield name if seen[name.lower()] == 1 else f"{name} #{seen[name.lower()]}"


def _write_wide_scores(
    scores: DataFrame, inventories: Inventories, snapshots: Snapshots, study: str
) -> None:
    study_df = scores.filter(F.col("study") == study).withColumn(
        "name", F.concat_ws(":", "instrument", "measure")
    )
    score_cols = sorted(
        row.name for row in study_df.select("name").distinct().collect()
    )
    score_maps_df = study_df.groupBy(VISIT_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("own")
    )
    visits_df = (
        inventories.events(study)
        .filter(F.isnotnull("pin"))
        .select(VISIT_KEY)
        .join(score_maps_df, VISIT_KEY, "left")
    )
    values = F.transform(
        typed_literal(score_cols, "array<string>"), lambda name: F.col("own")[name]
    ).alias("values")
    wide_df = expand_array_columns(
        visits_df.select(*VISIT_KEY, values),
        {"values": list(_disambiguate_column_names(score_cols))},
    )
    snapshots.write(wide_df, f"{study}_visit_scores")


def linked_visit_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    snapshot_date: datetime.date = FREEZE_DATE,
    inventory_date: datetime.date | None = None,
) -> DataFrame:
    """Link the released scores of all instruments, including the parent battery, to each visit.

    If a status redirects an instrument to another visit, that visit's scores are linked and ``source_event``
    records the visit. Repeats and retakes are averaged. Writes ``adult_visit_scores`` and
    ``youth_visit_scores``, with one row per visit and one ``<instrument>:<measure>`` column per measure.
    """
    inventories = Inventories.of(
        spark, input_dir, output_dir, inventory_date
    ).for_admitting(_SCORED_INSTRUMENTS)
    links_df = union_by_name(
        _build_source_links(inventories, study) for study in STUDIES
    )
    join_keys = ["source", "pin"]
    joined_df = join_lookup(
        links_df,
        materialize(_compute_mean_scores(inventories)),
        join_keys,
        "inner",
        estimate_key_counts(links_df, join_keys),
    )
    scores_df = materialize(
        joined_df.select(
            "study", *VISIT_KEY, "instrument", "measure", "source_event", "n", "value"
        )
    )
    snapshots = Snapshots(spark, output_dir, snapshot_date)
    run_concurrently(
        spark,
        [
            partial(_write_wide_scores, scores_df, inventories, snapshots, study)
            for study in STUDIES
        ],
    )
    return scores_df
