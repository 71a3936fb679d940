"""Analytics over yearly series: ranks, running totals, streaks, spans, gaps and trends.

Every function here starts from a table with one row per key and year (a yearly aggregate), so
each window partition holds at most one row per calendar year of a key and never grows with the
number of schedule rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's years up to and including this one."""
    w = Window.partitionBy(*keys).orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value).over(w))


def year_span(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """First and last year, distinct years and the longest run of missing years per key."""
    years = df.select(*keys, "year").distinct()
    w = Window.partitionBy(*keys).orderBy("year")
    gaps = years.withColumn("_gap", F.col("year") - F.lag("year").over(w) - 1)
    return gaps.groupBy(*keys).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years_offered"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def missing_years(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``[keys..., missing_year]`` for every year strictly between two consecutive present years.

    Gaps are generated from each pair of adjacent present years, so the output is proportional to
    the number of missing years and no calendar is cross-joined with the keys.
    """
    years = df.select(*keys, "year").distinct()
    w = Window.partitionBy(*keys).orderBy("year")
    pairs = years.withColumn("_prev", F.lag("year").over(w)).filter(F.col("year") - F.col("_prev") > 1)
    return pairs.select(
        *keys, F.explode(F.sequence(F.col("_prev") + 1, F.col("year") - 1)).alias("missing_year")
    )


def growth_streaks(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Longest run of consecutive year-over-year increases per key and the year it ends.

    A step is a pair of adjacent calendar years with a strictly larger value in the later one; a
    missing year, a fall or a tie ends a run. Runs are found with the gaps-and-islands method: a
    new island starts at every non-step, and a running count of non-steps labels the islands.
    """
    w = Window.partitionBy(*keys).orderBy("year")
    steps = df.select(
        *keys,
        "year",
        (
            (F.lag("year").over(w) == F.col("year") - 1) & (F.col(value) > F.lag(value).over(w))
        ).alias("_step"),
    ).withColumn("_step", F.coalesce("_step", F.lit(False)))
    islands = steps.withColumn(
        "_island", F.sum(F.when(~F.col("_step"), 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    runs = islands.groupBy(*keys, "_island").agg(
        F.count_if("_step").alias("_len"), F.max(F.when(F.col("_step"), F.col("year"))).alias("_end")
    )
    best = runs.groupBy(*keys).agg(F.max(F.struct("_len", "_end")).alias("_best"))
    return best.select(
        *keys,
        F.col("_best._len").cast("int").alias("longest_streak"),
        F.col("_best._end").cast("int").alias("streak_end_year"),
    )


def first_to_last(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Value in the first and the last year of each key with at least two years."""
    agg = df.groupBy(*keys).agg(
        F.min(F.struct("year", value)).alias("_first"),
        F.max(F.struct("year", value)).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.filter(F.col("_n") >= 2).select(
        *keys,
        F.col("_first.year").alias("first_year"),
        F.col("_last.year").alias("last_year"),
        F.col(f"_first.{value}").alias(f"{value}_first"),
        F.col(f"_last.{value}").alias(f"{value}_last"),
    )


def linear_trend(df: DataFrame, keys: Sequence[str], value: str, min_points: int = 3) -> DataFrame:
    """Ordinary least squares ``value = a + b * year`` per key, from summed moments.

    Returns ``[keys..., n, last_year, mean_year, mean_value, slope, intercept]`` for keys with at
    least ``min_points`` years. Years are centred on the key's mean year before the fit, which
    keeps the sums of squares small and the slope numerically stable; predictions are best made
    as ``mean_value + slope * (year - mean_year)``, which avoids cancelling large terms.
    """
    own = Window.partitionBy(*keys)
    stats = df.select(
        *keys,
        "year",
        value,
        F.count(F.lit(1)).over(own).alias("n"),
        F.avg("year").over(own).alias("_my"),
        F.avg(F.col(value).cast("double")).over(own).alias("_mv"),
        F.max("year").over(own).alias("last_year"),
    )
    centred = stats.select(
        *keys,
        "n",
        "last_year",
        "_my",
        "_mv",
        (F.col("year") - F.col("_my")).alias("_dx"),
        (F.col(value).cast("double") - F.col("_mv")).alias("_dv"),
    )
    fit = centred.filter(F.col("n") >= min_points).groupBy(*keys, "n", "last_year", "_my", "_mv").agg(
        (F.sum(F.col("_dx") * F.col("_dv")) / F.sum(F.col("_dx") * F.col("_dx"))).alias("slope")
    )
    return fit.select(
        *keys,
        "n",
        "last_year",
        F.col("_my").alias("mean_year"),
        F.col("_mv").alias("mean_value"),
        "slope",
        (F.col("_mv") - F.col("slope") * F.col("_my")).alias("intercept"),
    )
