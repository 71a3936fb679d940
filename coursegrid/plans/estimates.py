"""Approximate and sampled estimates: bounded-error answers at a fraction of the exact cost.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna summaries; both
merge map-side, so a group of any size costs one small sketch per task and shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.functions.text import nz
from coursegrid.operators import filters
from coursegrid.sources.tables import class_sections, schedule_of

# Relative standard deviation of the distinct-count sketch: 5% error is five deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000
SAMPLE_FRACTION = 0.01


def _schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_of(class_sections(spark, tables_dir))


def approx_distinct_courses_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-empty course ids per department and year."""
    rows = filters.department_rows(_schedule(spark, tables_dir))
    course = F.when(nz("course_id") != "", F.col("course_id"))
    return rows.groupBy("year", "department").agg(
        F.approx_count_distinct(course, rsd=DISTINCT_RSD).cast("double").alias("courses_estimate")
    )


def approx_utilization_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of per-section utilization per building and year."""
    rows = filters.utilization_rows(_schedule(spark, tables_dir))
    q = rows.groupBy("year", "building").agg(
        F.percentile_approx("utilization", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_q")
    )
    return q.select("year", "building", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_course_names(spark: SparkSession, tables_dir: str, share: float = 0.0075) -> DataFrame:
    """Course names holding at least ``share`` of all students across all years.

    Per-name totals are combined map-side before the shuffle; the grand total arrives as a
    scalar subquery, so no row is joined against every other.
    """
    rows = filters.enrollment_rows(_schedule(spark, tables_dir))
    totals = rows.groupBy("course_name").agg(F.sum("enrolled_n").alias("_s"))
    grand = rows.select(F.sum("enrolled_n")).scalar()
    return totals.filter(F.col("_s") >= F.lit(share) * grand).select(
        "course_name", F.col("_s").cast("double").alias("students_estimate")
    )


def sampled_enrollment_estimate(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int | None = None
) -> DataFrame:
    """Yearly sections and students estimated from a Bernoulli sample of schedule rows."""
    rows = filters.with_parsed(_schedule(spark, tables_dir)).filter(
        filters.has_year() & F.col("enrolled_n").isNotNull()
    )
    sample = rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    scale = 1.0 / fraction
    return sample.groupBy("year").agg(
        F.count(F.lit(1)).alias("sample_rows"),
        (F.count(F.lit(1)) * scale).alias("sections_estimate"),
        (F.sum("enrolled_n") * scale).cast("double").alias("students_estimate"),
    )
