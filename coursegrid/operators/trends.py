"""Year-over-year comparisons of a yearly series.

A yearly series has one row per key and year. Pairing adjacent years is a window over the key
ordered by year: ``lag`` brings the previous row alongside, and only a previous year that is
exactly one less is kept, so gaps are neither bridged nor filled with zero. The window runs
after the yearly aggregation, so each window partition holds at most one row per year of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pair_consecutive_years(yearly: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Rows ``[year_from, year_to, dims..., value_from, value_to]`` for every key and pair of
    calendar years Y, Y+1 that both have a value. A lone year, or 2015 next to 2017, gives none.
    """
    w = Window.partitionBy(*dims).orderBy("year")
    paired = yearly.select(
        F.lag("year").over(w).alias("year_from"),
        F.col("year").alias("year_to"),
        *dims,
        F.lag(measure).over(w).alias("value_from"),
        F.col(measure).alias("value_to"),
    )
    return paired.filter(F.col("year_from") == F.col("year_to") - 1)


def year_over_year(yearly: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Rows ``[year_from, year_to, dims..., delta]``: later year minus earlier year.

    The delta is a signed difference, not a percentage, and zero deltas are kept.
    """
    paired = pair_consecutive_years(yearly, dims, measure)
    return paired.select(
        "year_from", "year_to", *dims, (F.col("value_to") - F.col("value_from")).alias("delta")
    )


def change_drivers(rows: DataFrame) -> DataFrame:
    """Why a department's students changed between two years in a row, in four parts that add up.

    ``rows`` has year, department, course_name and enrolled_n. Courses found in one year only are new or
    dropped. For the others, the change splits into the effect of more sections, at the mean size of
    both years, and of larger sections, at the mean number. Each course's year counts as the later year
    of one pair and the earlier of the next, so pairs are formed by one aggregation without a join.
    """
    course = rows.groupBy("department", "course_name", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("enrolled_n").alias("students"))
    sides = F.explode(F.array(F.struct(F.col("year").alias("year_from"), F.lit(1).alias("side")), F.struct((F.col("year") - 1).alias("year_from"), F.lit(2).alias("side"))))
    sides = course.withColumn("_pair", sides).select("department", "course_name", "n", "students", "_pair.*")

    def of(side: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(column))), F.lit(0))

    paired = sides.groupBy("department", "course_name", "year_from").agg(
        of(1, "n").alias("n1"), of(2, "n").alias("n2"), of(1, "students").alias("s1"), of(2, "students").alias("s2")
    )
    m1, m2 = F.try_divide("s1", "n1"), F.try_divide("s2", "n2")
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    sections = F.when(both, (F.col("n2") - F.col("n1")) * (m1 + m2) / 2).otherwise(0.0)
    size = F.when(both, (m2 - m1) * (F.col("n1") + F.col("n2")) / 2).otherwise(0.0)
    return (
        paired.groupBy("year_from", "department")
        .agg(
            F.sum("n1").alias("_n1"),
            F.sum("n2").alias("_n2"),
            (F.sum("s2") - F.sum("s1")).alias("delta"),
            F.sum(F.when(F.col("n1") == 0, F.col("s2")).otherwise(0)).alias("new_courses"),
            (-F.sum(F.when(F.col("n2") == 0, F.col("s1")).otherwise(0))).alias("dropped_courses"),
            F.sum(sections).alias("section_effect"),
            F.sum(size).alias("size_effect"),
        )
        .filter("_n1 > 0 AND _n2 > 0")
        .select("year_from", (F.col("year_from") + 1).alias("year_to"), "department", "delta", "new_courses", "dropped_courses", "section_effect", "size_effect")
    )
