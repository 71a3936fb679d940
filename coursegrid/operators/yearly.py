"""The five yearly measures of the schedule.

Each function takes the raw schedule (the eleven text fields), applies its own validity rule and
aggregates per year and key. All are single-shuffle hash aggregations with map-side partial
aggregation, so a key that holds a large share of the rows is combined before the shuffle rather
than sent to one task. Every input row counts, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.text import WEEKDAYS, letter_count
from coursegrid.operators import filters


def seat_utilization_yearly(schedule: DataFrame) -> DataFrame:
    """Mean of the per-row ratio enrolled / capacity per year and course id.

    The mean of ratios, not total enrolled over total capacity. Course ids compare as exact
    text, so ``07123`` and ``7123`` are different courses.
    """
    return (
        filters.utilization_rows(schedule)
        .groupBy("year", "course_id")
        .agg(F.avg("utilization").alias("utilization"))
    )


def course_enrollment_yearly(schedule: DataFrame) -> DataFrame:
    """Students per year and exact course name, as a 64-bit sum; shared names merge."""
    return (
        filters.enrollment_rows(schedule)
        .groupBy("year", "course_name")
        .agg(F.sum("enrolled_n").alias("students"))
    )


def stack_weekdays(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Turns one column per weekday into one row per weekday, dropping zero counts."""
    pairs = ", ".join(f"'{day}', `{day}`" for day, _ in WEEKDAYS)
    stacked = df.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(WEEKDAYS)}, {pairs}) AS (weekday, {value})")
    return stacked.filter(F.col(value) > 0)


def weekday_counts(days: str | Column = "days") -> list[Column]:
    """One column per weekday counting its letters in ``days`` (H and R both count Thursday)."""
    return [letter_count(days, letters).alias(day) for day, letters in WEEKDAYS]


def weekday_meetings_yearly(schedule: DataFrame) -> DataFrame:
    """Meetings per year, weekday and building; one meeting per weekday letter, repeats counted.

    Rather than exploding every row into its meetings before the shuffle, each row carries seven
    letter counts that are summed per (year, building); the result is unpivoted to weekdays after
    the aggregation, so the shuffle moves one partial row per (year, building) and task.
    """
    counted = filters.meeting_rows(schedule).select("year", "building", *weekday_counts("days"))
    summed = counted.groupBy("year", "building").agg(
        *[F.sum(day).alias(day) for day, _ in WEEKDAYS]
    )
    out = stack_weekdays(summed, ["year", "building"], "meetings")
    return out.select("year", "weekday", "building", "meetings")


def day_part_enrollment_yearly(schedule: DataFrame) -> DataFrame:
    """Students per year, day part and building, as a 64-bit sum."""
    return (
        filters.timed_rows(schedule)
        .groupBy("year", "day_part", "building")
        .agg(F.sum("enrolled_n").alias("students"))
    )


def department_offerings_yearly(schedule: DataFrame) -> DataFrame:
    """Rows (sections, not distinct courses) per year and exact department text."""
    return (
        filters.department_rows(schedule)
        .groupBy("year", "department")
        .agg(F.count(F.lit(1)).alias("offerings"))
    )
