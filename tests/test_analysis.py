"""Tests for approximate aggregate accuracy, risk model performance on held-out visits, and extract outputs."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, read_csv_rows, collect_sorted_rows
from visitbook.functions.text import WHITESPACE
from visitbook.plans.analysis.covid import covid_score_extract, covid_survey_extract
from visitbook.plans.analysis.risk import missing_battery_risk, score_battery_risk
from visitbook.plans.instruments.battery import (
    approx_item_reach,
    approx_response_time_percentiles,
)

UPLOAD_DEFAULTS = {"study": "adult", "site": "1", "uploaded_at": datetime(2021, 1, 1)}


def test_approx_item_reach_is_close_to_exact_distinct_count(spark, messy):
    pins = defaultdict(list)
    for item in pq.read_table(f"{messy}/battery_items.parquet").to_pylist():
        if all(
            (item[name] or "").strip(WHITESPACE) for name in ("pin", "inst", "item_id")
        ):
            parts = tuple(
                part.strip(WHITESPACE) for part in item["pin"].upper().split("_", 1)
            )
            pins[item["study"], item["inst"], item["item_id"]].append(parts)
    estimates = {
        row[:3]: row[3:] for row in collect_sorted_rows(approx_item_reach(spark, messy))
    }
    assert estimates.keys() == pins.keys()
    for key, (row_count, estimate) in estimates.items():
        exact = len(set(pins[key]))
        assert row_count == len(pins[key]) and abs(estimate - exact) <= max(
            3, 0.05 * exact
        )


def test_approx_percentiles_are_within_rank_error_tolerance(spark, study):
    rng = random.Random(6)
    times = {
        "many": [rng.lognormvariate(0, 1) for _ in range(60_000)] + [1.0] * 30_000,
        "one": [2.5],
    }
    for instrument, values in times.items():
        for seconds in [*values, None, math.nan, math.inf]:
            study.add(
                "battery_items",
                inst=instrument,
                response_time=seconds,
                **UPLOAD_DEFAULTS,
            )
    study.add("battery_items", inst=" ", response_time=1.0, **UPLOAD_DEFAULTS)
    estimates = collect_sorted_rows(
        approx_response_time_percentiles(spark, study.write())
    )
    assert len(estimates) == 14
    for _, instrument, percentile, n, seconds in estimates:
        values = sorted(times[instrument])
        lower_rank = bisect_left(values, seconds)
        upper_rank = bisect_right(values, seconds)
        assert n == len(values) and lower_rank < upper_rank
        assert (
            upper_rank >= (percentile / 100 - 0.005) * n - 1
            and lower_rank <= (percentile / 100 + 0.005) * n + 1
        )


def test_risk_model_beats_baseline_on_held_out_visits(spark, data, output):
    data_dir = str(data / "sf0.1")
    visits = missing_battery_risk(spark, data_dir, str(output)).toPandas()
    training = visits[~visits.held_out]
    held_out = visits[visits.held_out]
    assert len(held_out) >= 2_000 and visits.risk.between(0, 1).all()
    assert training.risk.mean() == pytest.approx(training.missing.mean(), abs=0.002)
    errors = {
        "model_error": ((held_out.missing - held_out.risk) ** 2).mean(),
        "baseline_error": ((held_out.missing - training.missing.mean()) ** 2).mean(),
    }
    assert errors["model_error"] < 0.95 * errors["baseline_error"]

    reported = {
        row["held_out"]: row
        for row in read_csv_rows(output / "internal" / "missing_battery_errors")
    }["true"]
    assert {name: float(reported[name]) for name in errors} == pytest.approx(errors)
    assert_rows_equal(
        score_battery_risk(spark, data_dir, str(output)),
        list(zip(visits.pin, visits.risk)),
    )


def test_held_out_visits_do_not_leak_into_training(spark, study):
    for record_id, subject in enumerate(["SYA1", "SYA2", "SYA5", "SYA10"]):
        study.add(
            "adult_export",
            record_id=record_id,
            event_name="visit_1_arm_1",
            subject_id=subject,
            visit="1",
        )
    for pin in ("SYA1_V1", " sya2_v1"):
        study.add("battery_scores", pin=pin, **UPLOAD_DEFAULTS)
    visits = missing_battery_risk(spark, study.write()).collect()
    assert {visit.pin for visit in visits if visit.held_out and visit.missing} == {
        "SYA5_V1",
        "SYA10_V1",
    }
    assert len({visit.risk for visit in visits}) == 1 and visits[0].risk < 0.02


def test_score_extract_uses_another_visit_only_when_inventory_references_it(
    spark, study
):
    for record_id, registration in ((1, "12"), (2, "9")):
        study.add(
            "adult_export",
            record_id=record_id,
            event_name="visit_1_arm_1",
            subject_id=f"SYA{record_id}",
            visit="1",
        )
        study.add(
            "adult_export", record_id=record_id, event_name="visit_2_arm_1", visit2="2"
        )
        study.add(
            "adult_export",
            record_id=record_id,
            event_name="covid_remote_arm_1",
            visit9=registration,
        )
    for pin in ("SYA1_V1", "SYA1_V2", "SYA1_V2", "SYA2_V2", "SYA2_CR"):
        study.add("battery_scores", pin=pin, inst="Recall", **UPLOAD_DEFAULTS)
    data_dir = study.write()
    referenced_row = ("SYA1_V2", "SYA1", "CR", "V2", None)
    direct_row = ("SYA2_CR", "SYA2", "CR", "CR", None)
    assert_rows_equal(
        covid_score_extract(spark, data_dir, test="Recall"),
        [referenced_row, referenced_row, direct_row],
    )
    assert_rows_equal(
        covid_score_extract(spark, data_dir, test="Recall", subjects=["SYA2"]),
        [direct_row],
    )


def test_survey_extract_columns_match_its_data_dictionary(spark, data, output):
    long_df = covid_survey_extract(spark, str(data / "sf0.001"), str(output))
    extract = read_csv_rows(output / "internal" / "covid_extract")
    dictionary = read_csv_rows(output / "internal" / "covid_extract_dictionary")
    columns = set(extract[0]) - {"subject", "event"}
    assert {name.partition("___")[0] for name in columns} == {
        field["field_name"] for field in dictionary
    }
    assert "covid1___4" in columns and "covid_dt" not in columns
    assert long_df.count() == len(extract) * len(columns)
