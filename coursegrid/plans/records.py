"""Runnable record-level reports: current records, version history and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid import storage
from coursegrid.functions.text import digits_as_long
from coursegrid.operators import changes, filters, revisions, seating
from coursegrid.schema import RECORD_FIELDS, SCHEDULE_FIELDS
from coursegrid.sources.tables import class_sections, read_table, schedule_of


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "section_changes")


def current_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest extracted version of every record; re-extractions and repeats removed."""
    return changes.latest_extractions(class_sections(spark, tables_dir))


def apply_section_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every record after the registrar change feed is applied."""
    return changes.apply_changes(class_sections(spark, tables_dir), _changes(spark, tables_dir))


def section_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every record from extractions and changes, with validity intervals."""
    return changes.record_history(class_sections(spark, tables_dir), _changes(spark, tables_dir))


def change_base_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change beside the record as last extracted at or before it, and the enrollment
    difference it makes."""
    based = changes.change_bases(class_sections(spark, tables_dir), _changes(spark, tables_dir))
    delta = digits_as_long("new_enrolled") - digits_as_long("base_enrolled")
    return based.withColumn("enrolled_delta", delta)


def orphan_section_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes that name a record never extracted nor inserted."""
    return changes.orphan_changes(class_sections(spark, tables_dir), _changes(spark, tables_dir))


def current_seat_utilization_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat utilization per course and year over the current, updated records."""
    current = apply_section_changes(spark, tables_dir).select("col0", *RECORD_FIELDS)
    rows = filters.utilization_rows(current)
    return rows.groupBy("year", "course_id").agg(
        F.avg("utilization").alias("utilization"), F.count(F.lit(1)).alias("sections")
    )


def late_extractions_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each year, how many were extracted on or after January 1 of the year after next,
    and the latest extraction time."""
    rows = filters.with_year(class_sections(spark, tables_dir)).filter(filters.has_year())
    cutoff = F.make_timestamp(F.col("year") + 2, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("sections"),
        F.count_if(F.col("extracted_at") >= cutoff).alias("late_sections"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def full_section_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each record, the first change after which it became full."""
    return changes.full_section_alerts(class_sections(spark, tables_dir), _changes(spark, tables_dir))


def reconcile_yearly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the five yearly reports, counted from all extractions and from current records.

    The current records are written once, since all five reports read them.
    """
    path = storage.new_run_folder(spark, "current_records")
    apply_section_changes(spark, tables_dir).select(*SCHEDULE_FIELDS).write.parquet(path)
    current = spark.read.parquet(path)
    raw = schedule_of(class_sections(spark, tables_dir))
    return revisions.compared_lines(revisions.report_lines(raw), revisions.report_lines(current))


def surplus_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections each course could have saved in a term by filling its largest ones first."""
    return seating.surplus_sections(current_sections(spark, tables_dir))
