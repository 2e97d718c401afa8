"""Ordered rules and manually maintained patches that transform a string value in sequence.

A *step* is a small transition table: ``moves`` maps input values to their replacements, and ``fallback``, if
set, replaces every other value. A rule is a conditional step. All patches for one cell compose into a single
step, which can therefore be applied at any position in the rule sequence.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.functions.basics import typed_literal

_STEP_TYPE = "struct<moves:map<string,string>,fallback:string>"
# Maximum number of steps collected into a single row.
RUN_LENGTH = 65_536


def overwrite(condition: Column, value: str) -> Column:
    """Build a rule that replaces any current value with ``value`` when ``condition`` is true."""
    return F.when(
        condition, typed_literal({"moves": {}, "fallback": value}, _STEP_TYPE)
    )


def change(condition: Column, transitions: Mapping[str, str]) -> Column:
    """Build a rule that maps values through ``transitions`` and leaves unmapped values unchanged."""
    return F.when(condition, typed_literal({"moves": dict(transitions)}, _STEP_TYPE))


def _apply_step(value: Column, step: Column) -> Column:
    return F.coalesce(step["moves"][value], step["fallback"], value)


def _fold_steps(steps: Column, initial_value: Column) -> Column:
    return F.aggregate(steps, initial_value, _apply_step)


def apply_rules(initial_value: Column, steps: Collection[Column]) -> Column:
    """Apply all steps in order. A null step, such as a rule whose condition is not met, is a no-op.

    Uses a fold because nested ``when`` expressions double in size with each rule that references the current value.
    """
    return _fold_steps(F.array(*steps), initial_value) if steps else initial_value


def trace_rules(initial_value: Column, steps: Mapping[str, Column]) -> Column:
    """Apply named steps like ``apply_rules``, returning a struct of the ``value`` and the ``step`` name that set it."""

    def apply_entry(acc: Column, entry: Column) -> Column:
        value = _apply_step(acc["value"], entry["step"])
        return F.when(value.eqNullSafe(acc["value"]), acc).otherwise(
            make_result(value, entry["name"])
        )

    def make_result(value: Column, step: Column) -> Column:
        return F.struct(value.alias("value"), step.alias("step"))

    entries = [
        F.struct(F.lit(name).alias("name"), step.alias("step"))
        for name, step in steps.items()
    ]
    return F.aggregate(
        F.array(*entries),
        make_result(initial_value, F.lit(None).cast("string")),
        apply_entry,
    )


def compose_patches(
    patches: DataFrame, keys: Sequence[str], run_length: int = RUN_LENGTH
) -> DataFrame:
    """Compose each key's patches into a single ``step``, ordered by their unique ``seq``.

    A patch sets ``new_value`` if ``expected`` is null or equals the current value. Patches with a null ``new_value``
    are ignored. Composition is associative, so it is computed as a tree reduction over runs of consecutive ``seq``
    values, which spreads a key with any number of patches across tasks.
    """
    patches = patches.filter(F.isnotnull("new_value"))
    min_seq, max_seq = (
        bound or 0 for bound in patches.agg(F.min("seq"), F.max("seq")).first()
    )
    is_conditional = F.isnotnull("expected")
    step = F.struct(
        F.when(is_conditional, F.create_map("expected", "new_value"))
        .otherwise(F.create_map())
        .alias("moves"),
        F.when(~is_conditional, F.col("new_value")).alias("fallback"),
    )
    steps = patches.select(
        *keys,
        F.expr(f"CAST(seq AS DECIMAL(20)) - ({min_seq})").alias("place"),
        step.alias("step"),
    )
    max_position = max_seq - min_seq
    while True:
        steps = _compose_runs(steps, keys, run_length)
        max_position //= run_length
        if max_position == 0:
            return steps.drop("place")


def _compose_runs(steps: DataFrame, keys: Sequence[str], run_length: int) -> DataFrame:
    runs = steps.groupBy(*keys, F.expr(f"place DIV {run_length}").alias("run"))
    collected_steps = F.collect_list(F.struct("place", "step"))
    sorted_steps = F.array_sort(
        collected_steps,
        lambda left, right: F.signum(left["place"] - right["place"]).cast("int"),
    )
    run_steps = F.col("steps")
    expected_values = F.array_distinct(
        F.flatten(F.transform(run_steps, lambda step: F.map_keys(step["moves"])))
    )
    composed = F.struct(
        F.map_from_arrays(
            expected_values,
            F.transform(
                expected_values, lambda expected: _fold_steps(run_steps, expected)
            ),
        ).alias("moves"),
        # Null represents any value that no patch in the run expects.
        _fold_steps(run_steps, F.lit(None).cast("string")).alias("fallback"),
    )
    return runs.agg(sorted_steps["step"].alias("steps")).select(
        *keys, F.col("run").alias("place"), composed.alias("step")
    )


def with_patches(
    df: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    target_col: str,
    target_names: Sequence[str],
) -> DataFrame:
    """Add a ``patch_<name>`` step column per target name, composed from the patches whose ``target_col`` equals it."""
    target = F.col(target_col)
    steps = compose_patches(
        patches.filter(target.isin(*target_names)), [*keys, target_col]
    )
    patch_exprs = [
        F.any_value(F.when(target == name, F.col("step")), True).alias(f"patch_{name}")
        for name in target_names
    ]
    return df.join(steps.groupBy(*keys).agg(*patch_exprs), list(keys), "left")
