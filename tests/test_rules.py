import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_formatted_plan
from visitbook.operators.rules import (
    apply_rules,
    change,
    compose_patches,
    overwrite,
    trace_rules,
)

VALUES = list("abcdef")
DENSE = range(900)
SPARSE = range(-(2**62), 2**62 - 1)


def test_rules_are_applied_sequentially(spark):
    df = spark.createDataFrame(
        [("NO", 1), ("YES", 1), ("NO", 2), ("YES", 3), ("NO", None)],
        "start string, n long",
    )
    rules = {
        "redirect": change(F.col("n") == 1, {"NO": "SEE V2", "YES": "YES BUT"}),
        "excuse": change(F.col("n") <= 2, {"NO": "NE PM"}),
        "not due": overwrite(F.col("n") == 3, "NE"),
    }
    expected = [
        ("SEE V2", "redirect"),
        ("YES BUT", "redirect"),
        ("NE PM", "excuse"),
        ("NE", "not due"),
        ("NO", None),
    ]
    assert_rows_equal(
        df.select(apply_rules(F.col("start"), rules.values())),
        [(value,) for value, _ in expected],
    )
    assert_rows_equal(
        df.select(trace_rules(F.col("start"), rules).alias("traced")).select(
            "traced.*"
        ),
        expected,
    )


def test_plan_size_grows_linearly_with_rule_count(spark):
    def get_plan_size(rule_count):
        rules = [
            change(F.col("id") == n, {str(n): str(n + 1)}) for n in range(rule_count)
        ]
        return len(
            get_formatted_plan(
                spark.range(1).select(
                    apply_rules(F.col("id").cast("string"), rules).alias("value")
                )
            )
        )

    assert get_plan_size(40) < 2.2 * get_plan_size(20)


@pytest.mark.parametrize(
    "places, run_length", [(DENSE, 65_536), (DENSE, 7), (SPARSE, 65_536)]
)
def test_composed_patches_match_sequential_application(spark, places, run_length):
    rng = random.Random(3)
    patches = [
        (
            rng.choice([0, 0, rng.randrange(40)]),
            seq,
            rng.choices([None, *VALUES], [1] + [9] * len(VALUES))[0],
            rng.choice([None, *VALUES]),
        )
        for seq in rng.sample(places, 600)
    ]
    sequential_results = {
        (key, start): start
        for key, _, _, value in patches
        if value
        for start in [*VALUES, "other"]
    }
    for key, _, expected, new_value in sorted(patches, key=lambda patch: patch[1]):
        for start in [*VALUES, "other"]:
            if new_value and expected in (None, sequential_results[key, start]):
                sequential_results[key, start] = new_value

    patches_df = spark.createDataFrame(
        patches, "key long, seq long, expected string, new_value string"
    )
    composed_df = compose_patches(patches_df, ["key"], run_length).withColumn(
        "start", F.explode(F.lit([*VALUES, "other"]))
    )
    patched_df = composed_df.select(
        "key", "start", apply_rules(F.col("start"), [F.col("step")])
    )
    assert_rows_equal(
        patched_df, [(*case, value) for case, value in sequential_results.items()]
    )
