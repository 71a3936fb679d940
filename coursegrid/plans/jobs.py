"""Whole schedule jobs: landed files in, yearly and year-over-year text reports out.

A job reads the landed lines once, keeps each file's latest delivery, splits the lines by
position and computes its analysis. The yearly table is written once as Parquet in a work folder
of the run's own; the change table and both text reports are derived from that small table, so the
raw lines are scanned a single time. A job's output folder is refused if it exists and appears with
all its reports in one rename, so a job that stopped can be run again into the same folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid import storage
from coursegrid.functions.text import nz
from coursegrid.operators.analyses import ANALYSES, Analysis, BY_NAME
from coursegrid.operators.filters import with_year
from coursegrid.schema import SCHEDULE_FIELDS
from coursegrid.sources import lines as raw_lines
from coursegrid.sources import reports
from coursegrid.sources.tables import class_sections, read_table, schedule_of


def read_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule as the jobs read it from the landed files: eleven text fields per line."""
    return landed_schedule(spark, tables_dir)


def landed_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven schedule fields of every line of each file's latest delivery."""
    parsed = raw_lines.parse_lines(read_table(spark, tables_dir, "schedule_lines"))
    return parsed.select(*SCHEDULE_FIELDS)


def read_schedule_files(spark: SparkSession, path: str) -> DataFrame:
    """The eleven schedule fields of every line of the exported text files at ``path``.

    ``path`` may name a file, a pattern or a folder, whose subfolders are read too; names that start with
    ``.`` or ``_`` are skipped, as Spark always does. A line ends at a line feed, a carriage return or both.
    Empty lines are skipped. Lines are split as landed ones are: on every comma, without quoting or
    trimming; missing fields are empty and fields past the eleventh are ignored.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path).filter("value != ''")
    pieces = F.split("value", ",", -1)
    return lines.select(*[nz(F.get(pieces, F.lit(i))).alias(name) for i, name in enumerate(SCHEDULE_FIELDS)])


def import_schedule_folder(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Stores the exported text files below ``path`` as one Parquet schedule table, the new folder ``out_dir``.

    Returns the stored table: the eleven fields of every line and the ``year`` of its term. All analyses of
    ``operators.analyses`` run on it. ``out_dir`` appears only when the table is complete.
    """
    storage.refuse_existing(spark, out_dir)
    rows = with_year(read_schedule_files(spark, path))
    staged = storage.staging_path(out_dir)
    rows.write.parquet(staged)
    storage.publish(spark, staged, out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet in a new folder on shared storage and returns a DataFrame reading it back.

    This cuts the lineage: later stages and recomputations after a lost executor start from the
    written files rather than from the raw input.
    """
    path = storage.new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_yearly_tables(spark: SparkSession, schedule: DataFrame) -> dict[str, DataFrame]:
    """The five yearly tables of ``schedule``, each written once, by the name of its analysis."""
    return {a.name: _materialize(spark, a.yearly(schedule), a.yearly_name) for a in ANALYSES}


def publish_reports(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Writes each ``[key, value]`` table as the text report ``out_dir/<name>``.

    Rows whose key holds a tab or line break are listed in ``<name>_unwritable`` (Parquet). All
    reports are written to a hidden folder first, which becomes ``out_dir`` in one rename.
    """
    storage.refuse_existing(spark, out_dir)
    staged = storage.staging_path(out_dir)
    for name, table in tables.items():
        reports.write_text_report(spark, table, f"{staged}/{name}", f"{staged}/{name}_unwritable")
    storage.publish(spark, staged, out_dir)


def run_analysis(
    spark: SparkSession, schedule: DataFrame, analysis: Analysis, out_dir: str
) -> DataFrame:
    """Computes one analysis and writes its yearly and change reports as the new folder ``out_dir``.

    Returns the change table.
    """
    storage.refuse_existing(spark, out_dir)
    yearly = _materialize(spark, analysis.yearly(schedule), analysis.yearly_name)
    change = analysis.change(yearly)
    tables = {
        analysis.yearly_name: reports.labelled(yearly, analysis.dims, analysis.measure, change=False),
        analysis.change_name: reports.labelled(change, analysis.dims, "delta", change=True),
    }
    publish_reports(spark, tables, out_dir)
    return change


def run_schedule_files(spark: SparkSession, path: str, analysis: str, out_dir: str) -> DataFrame:
    """One analysis, named as in ``operators.analyses``, over the exported text files at ``path``."""
    return run_analysis(spark, read_schedule_files(spark, path), BY_NAME[analysis], out_dir)


def _run_landed(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or storage.new_run_folder(spark, f"run_{name}")
    return run_analysis(spark, landed_schedule(spark, tables_dir), BY_NAME[name], out_dir)


def run_seat_utilization(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seat-utilization job over the landed files; returns the change report."""
    return _run_landed(spark, tables_dir, "seat_utilization", out_dir)


def run_course_enrollment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Course-enrollment job over the landed files; returns the change report."""
    return _run_landed(spark, tables_dir, "course_enrollment", out_dir)


def run_weekday_meetings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekday-meetings job over the landed files; returns the change report."""
    return _run_landed(spark, tables_dir, "weekday_meetings", out_dir)


def run_day_part_enrollment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Day-part job over the landed files; returns the change report."""
    return _run_landed(spark, tables_dir, "day_part_enrollment", out_dir)


def run_department_offerings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Department-offerings job over the landed files; returns the change report."""
    return _run_landed(spark, tables_dir, "department_offerings", out_dir)


def all_report_rows(schedule: DataFrame, yearly_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """``[report, key, value]`` for all ten yearly and change reports, as one table.

    ``value`` is the measure or delta as a double. Keys holding a tab or line break are kept.
    """
    parts = []
    for a in ANALYSES:
        yearly = (yearly_tables or {}).get(a.name)
        yearly = yearly if yearly is not None else a.yearly(schedule)
        change = a.change(yearly)
        parts.append(
            yearly.select(
                F.lit(a.yearly_name).alias("report"),
                reports.yearly_key(a.dims).alias("key"),
                F.col(a.measure).cast("double").alias("value"),
            )
        )
        parts.append(
            change.select(
                F.lit(a.change_name).alias("report"),
                reports.change_key(a.dims).alias("key"),
                F.col("delta").cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_all_schedule_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """All five analyses from one read of the landed files; ten ordered text reports.

    The parsed lines are written once as Parquet, and the five yearly tables are computed from
    that copy, so the raw lines are read a single time for all ten reports.
    """
    out_dir = out_dir or storage.new_run_folder(spark, "run_all_schedule_reports")
    storage.refuse_existing(spark, out_dir)
    schedule = _materialize(spark, landed_schedule(spark, tables_dir), "schedule")
    yearly_tables = stored_yearly_tables(spark, schedule)
    tables = {}
    for a in ANALYSES:
        yearly = yearly_tables[a.name]
        tables[a.yearly_name] = reports.labelled(yearly, a.dims, a.measure, change=False)
        tables[a.change_name] = reports.labelled(a.change(yearly), a.dims, "delta", change=True)
    publish_reports(spark, tables, out_dir)
    return all_report_rows(schedule, yearly_tables)


def _write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None, change: bool) -> DataFrame:
    kind = "change" if change else "yearly"
    out_dir = out_dir or storage.new_run_folder(spark, f"write_{kind}_reports")
    storage.refuse_existing(spark, out_dir)
    schedule = schedule_of(class_sections(spark, tables_dir))
    tables = {}
    for a in ANALYSES:
        name = a.change_name if change else a.yearly_name
        table = a.yearly(schedule)
        # Written once, then read for both the text report and the list of unwritable keys.
        table = _materialize(spark, a.change(table) if change else table, name)
        tables[name] = reports.labelled(table, a.dims, "delta" if change else a.measure, change)
    publish_reports(spark, tables, out_dir)
    written = [reports.read_text_report(spark, f"{out_dir}/{n}").select(F.lit(n).alias("report"), "key", "value") for n in tables]
    return reduce(DataFrame.unionByName, written)


def write_yearly_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five yearly tables of ``class_sections`` as text; returns the written lines."""
    return _write_reports(spark, tables_dir, out_dir, change=False)


def write_change_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the five change tables of ``class_sections`` as text; returns the written lines."""
    return _write_reports(spark, tables_dir, out_dir, change=True)


def read_yearly_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Typed ``[report, year, dim1, dim2, value]`` rows from the five written yearly reports."""
    parts = []
    for a in ANALYSES:
        text = reports.read_text_report(spark, f"{reports_dir}/{a.yearly_name}")
        typed = reports.parse_yearly_key(text, len(a.dims))
        parts.append(typed.select(F.lit(a.yearly_name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, parts)
