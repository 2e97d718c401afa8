"""Per-group least-squares regression, using sums that Spark partially aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitbook.operators.joins import join_lookup
from visitbook.workspace import materialize, materialize_if_large


def predict_quadratic(x: str) -> Column:
    """Return the fitted value at ``x`` for a row that has been joined to its group's coefficients."""
    offset = F.col(x) - F.col("center")
    return F.col("intercept") + offset * (F.col("slope") + offset * F.col("curvature"))


def fit_quadratic(
    df: DataFrame, keys: Sequence[str], x: str, y: str, min_rows: int = 4
) -> DataFrame:
    """Fit ``y = intercept + slope * (x - center) + curvature * (x - center)^2`` in each group.

    Groups need at least ``min_rows`` rows and three distinct values of ``x``. The result includes the row count ``n``
    and the residual standard deviation ``s``. ``df`` is read three times: sums are mean-centered and residuals are
    computed directly, because the one-pass formulas suffer catastrophic cancellation on a close fit.
    """
    group_stats = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(x).alias("center"),
        F.avg(y).alias("mean_y"),
        F.min(x).alias("lowest"),
        F.max(x).alias("highest"),
    )
    with_stats = join_lookup(
        df,
        materialize_if_large(group_stats.filter(F.col("n") >= min_rows)),
        keys,
        "inner",
    )
    u = F.col(x) - F.col("center")
    v = F.col(y) - F.col("mean_y")
    uu, uuu, uuuu, uv, uuv = map(
        F.avg, (u * u, u * u * u, u * u * u * u, u * v, u * u * v)
    )
    # The residual of u^2 regressed on a constant and u is orthogonal to both, so its coefficient is a simple ratio.
    projection_coef = F.try_divide(uuu, uu)
    curvature = F.try_divide(
        uuv - projection_coef * uv, uuuu - projection_coef * uuu - uu * uu
    )
    coefficients = with_stats.groupBy(*keys).agg(
        F.max((F.col(x) > F.col("lowest")) & (F.col(x) < F.col("highest"))).alias(
            "determined"
        ),
        F.max("center").alias("center"),
        (F.max("mean_y") - curvature * uu).alias("intercept"),
        (F.try_divide(uv, uu) - curvature * projection_coef).alias("slope"),
        curvature.alias("curvature"),
    )
    fitted = join_lookup(
        df, materialize_if_large(coefficients.filter("determined")), keys, "inner"
    )
    residual_sum_squares = F.sum(F.pow(F.col(y) - predict_quadratic(x), 2))
    return materialize(
        fitted.groupBy(*keys).agg(
            *[
                F.max(name).alias(name)
                for name in ("center", "intercept", "slope", "curvature")
            ],
            F.count("*").alias("n"),
            F.sqrt(F.try_divide(residual_sum_squares, F.count("*") - 3)).alias("s"),
        )
    )
