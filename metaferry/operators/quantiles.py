"""Approximate weighted quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM_QUANTILE_POINTS = 1_000
_SKETCH_ACCURACY = 10_000


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the exact `total_weight` per key and an approximate quantile per named probability.

    Spark's quantile sketch does not support weights, and replicating rows would multiply the work.
    Instead, each distinct integer weight gets its own sketch, which is reduced to 1,000 evenly
    spaced quantile points that share the group's total weight equally. Only these are sorted.
    Each result is a value from the input, with a rank error of at most about 0.11% of the total.
    """
    ranks = F.expr(
        f"array({', '.join(f'{(n + 1) / _NUM_QUANTILE_POINTS}D' for n in range(_NUM_QUANTILE_POINTS))})"
    )
    sketches = df.groupBy(*keys, weight_col).agg(
        F.sum(weight_col).alias("mass"),
        F.percentile_approx(value_col, ranks, _SKETCH_ACCURACY).alias("at"),
    )
    key_window = Window.partitionBy(*keys)
    points = sketches.select(
        *keys, "mass", F.explode("at").alias(value_col)
    ).withColumn(
        "share",
        F.sum("mass").over(key_window.orderBy(value_col))
        / F.sum("mass").over(key_window),
    )
    quantiles = [
        F.min(F.when(F.col("share") >= probability, F.col(value_col))).alias(name)
        for name, probability in probabilities.items()
    ]
    total_weight = F.expr(f"sum(mass) div {_NUM_QUANTILE_POINTS}").alias("total_weight")
    return points.groupBy(*keys).agg(total_weight, *quantiles)
