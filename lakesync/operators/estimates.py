"""Approximate distinct counts and percentiles (sketch based, mergeable, fixed memory)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches: 1% keeps estimates within 5%.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(rows: DataFrame, group: list, counted: dict[str, str]) -> DataFrame:
    """``approx_count_distinct`` of each ``counted`` column (output name -> column) per group."""
    aggs = [F.approx_count_distinct(col, DISTINCT_RSD).alias(name) for name, col in counted.items()]
    return rows.groupBy(*group).agg(*aggs)


def approx_percentiles(rows: DataFrame, group: list, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact count and sketch percentiles of ``value`` per group."""
    qs = list(quantiles.values())
    agg = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, qs, PERCENTILE_ACCURACY).alias("q")
    )
    return agg.select(*group, "n", *[F.col("q")[i].alias(name) for i, name in enumerate(quantiles)])
