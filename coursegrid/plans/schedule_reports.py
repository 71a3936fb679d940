"""Runnable yearly and year-over-year schedule reports over the stored tables.

Each function takes a ``SparkSession`` and the folder that holds the tables and returns a lazy
DataFrame. Nothing is collected: the caller decides whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.functions.text import (
    day_part,
    nz,
    term_pieces,
    term_season,
    term_year,
    weekday_letters,
    weekday_of_letter,
)
from coursegrid.operators import analyses, filters, ordering, profile, revisions, trends
from coursegrid.schema import SCHEDULE_FIELDS
from coursegrid.sources.tables import class_sections, schedule_of


def _schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_of(class_sections(spark, tables_dir))


def seat_utilization_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seat utilization of each course id in each calendar year."""
    return analyses.SEAT_UTILIZATION.yearly(_schedule(spark, tables_dir))


def course_enrollment_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students enrolled under each course name in each calendar year."""
    return analyses.COURSE_ENROLLMENT.yearly(_schedule(spark, tables_dir))


def weekday_meetings_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class meetings per weekday and building in each calendar year."""
    return analyses.WEEKDAY_MEETINGS.yearly(_schedule(spark, tables_dir))


def day_part_enrollment_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students in class per part of the day and building in each calendar year."""
    return analyses.DAY_PART_ENROLLMENT.yearly(_schedule(spark, tables_dir))


def department_offerings_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections offered by each department in each calendar year."""
    return analyses.DEPARTMENT_OFFERINGS.yearly(_schedule(spark, tables_dir))


def _change(analysis: analyses.Analysis, spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.change(analysis.yearly(_schedule(spark, tables_dir)))


def seat_utilization_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in a course's mean seat utilization between consecutive years."""
    return _change(analyses.SEAT_UTILIZATION, spark, tables_dir)


def course_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in students per course name between consecutive years."""
    return _change(analyses.COURSE_ENROLLMENT, spark, tables_dir)


def weekday_meetings_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in meetings per weekday and building between consecutive years."""
    return _change(analyses.WEEKDAY_MEETINGS, spark, tables_dir)


def day_part_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in students per day part and building between consecutive years."""
    return _change(analyses.DAY_PART_ENROLLMENT, spark, tables_dir)


def department_offerings_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in sections offered per department between consecutive years."""
    return _change(analyses.DEPARTMENT_OFFERINGS, spark, tables_dir)


def course_enrollment_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per course name side by side for each two consecutive years."""
    yearly = analyses.COURSE_ENROLLMENT.yearly(_schedule(spark, tables_dir))
    paired = trends.pair_consecutive_years(yearly, ["course_name"], "students")
    return paired.withColumnRenamed("value_from", "students_from").withColumnRenamed(
        "value_to", "students_to"
    )


def validity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each analysis keeps and drops under its own validity rule, in one scan."""
    parsed = filters.with_parsed(_schedule(spark, tables_dir))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(rule()).alias(name) for name, rule in filters.RULES.items()],
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name in filters.RULES)
    stacked = counts.selectExpr("_total", f"stack({len(filters.RULES)}, {pairs}) AS (analysis, kept)")
    return stacked.select("analysis", "kept", (F.col("_total") - F.col("kept")).alias("dropped"))


def meeting_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per weekly class meeting of each row valid for the weekday analysis."""
    rows = filters.meeting_rows(_schedule(spark, tables_dir))
    letters = rows.select("col0", "year", "building", F.explode(weekday_letters("days")).alias("letter"))
    return letters.select("col0", "year", weekday_of_letter("letter").alias("weekday"), "building")


def day_part_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day part of every distinct time-slot text, with how many rows carry it."""
    cs = class_sections(spark, tables_dir)
    counted = cs.groupBy(nz("time_slot").alias("time_slot")).agg(F.count(F.lit(1)).alias("sections"))
    return counted.select("time_slot", day_part("time_slot").alias("day_part"), "sections")


def section_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row seat utilization of each row valid for the utilization analysis."""
    rows = filters.utilization_rows(_schedule(spark, tables_dir))
    return rows.select(
        "col0",
        "year",
        "course_id",
        F.col("enrolled_n").alias("enrolled"),
        F.col("capacity_n").alias("capacity"),
        "utilization",
    )


def term_year_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and year read from every distinct term text, with how many rows carry it."""
    cs = class_sections(spark, tables_dir)
    counted = cs.groupBy(nz("term").alias("term")).agg(F.count(F.lit(1)).alias("sections"))
    return counted.select(
        "term",
        term_season("term").alias("season"),
        term_year("term").alias("year"),
        F.size(term_pieces("term")).cast("int").alias("pieces"),
        "sections",
    )


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yearly and change row labelled with its report key and placed in key-byte order."""
    from coursegrid.plans import jobs

    # Each yearly table is read twice, for itself and for its changes, so it is written once.
    schedule = _schedule(spark, tables_dir)
    rows = jobs.all_report_rows(schedule, jobs.stored_yearly_tables(spark, schedule))
    placed = ordering.positions_within_groups(rows, "report", "key")
    return placed.select("report", F.col("pos").cast("bigint").alias("pos"), "key", "value")


def _kept_rows(spark: SparkSession, tables_dir: str, rule) -> DataFrame:
    rows = filters.with_parsed(_schedule(spark, tables_dir)).filter(rule())
    return rows.select(*SCHEDULE_FIELDS, "year")


def utilization_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows the seat-utilization analysis keeps, with their year."""
    return _kept_rows(spark, tables_dir, filters.utilization_ok)


def enrollment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows the course-enrollment analysis keeps, with their year."""
    return _kept_rows(spark, tables_dir, filters.enrollment_ok)


def meeting_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows the weekday-meetings analysis keeps, with their year."""
    return _kept_rows(spark, tables_dir, filters.meeting_ok)


def timed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows the day-part analysis keeps, with their year."""
    return _kept_rows(spark, tables_dir, filters.timed_ok)


def department_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule rows the department-offerings analysis keeps, with their year."""
    return _kept_rows(spark, tables_dir, filters.department_ok)


def yearly_report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each line of the five yearly reports was revised as later extractions arrived."""
    return revisions.line_revisions(class_sections(spark, tables_dir))


def schedule_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, malformed, distinct and most common values of each schedule field."""
    return profile.field_profile(_schedule(spark, tables_dir))
