"""Landing raw schedule lines: parsing, quarantine of bad lines and exactly-once ingestion."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid import storage
from coursegrid.functions.text import term_year
from coursegrid.schema import SCHEDULE_FIELDS
from coursegrid.sources import lines as raw_lines
from coursegrid.sources.tables import read_table


def parse_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional text fields of every non-empty line of each file's latest delivery."""
    return raw_lines.parse_lines(read_table(spark, tables_dir, "schedule_lines"))


def split_good_and_bad(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from landed lines, latest delivery per file.

    ``quarantine`` is ``[file_name, line_no, reason, line]`` for structurally bad lines (too few
    or too many fields, a header, a term without a year); ``clean`` holds the good lines parsed.
    """
    flagged = raw_lines.flag_bad_lines(raw_lines.split_lines(raw_lines.latest_deliveries(lines)))
    bad = flagged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    good = flagged.filter(F.col("reason").isNull()).select("file_name", "line_no", *SCHEDULE_FIELDS)
    return good, bad


def quarantine_lines(
    spark: SparkSession, lines: DataFrame, clean_dir: str, quarantine_dir: str
) -> DataFrame:
    """Writes the clean and quarantine tables as Parquet; returns the quarantine table."""
    storage.refuse_existing(spark, clean_dir, quarantine_dir)
    good, bad = split_good_and_bad(lines)
    for df, path in ((good, clean_dir), (bad, quarantine_dir)):
        staged = storage.staging_path(path)
        df.write.mode("errorifexists").parquet(staged)
        storage.publish(spark, staged, path)
    return spark.read.parquet(quarantine_dir)


def quarantine_schedule_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sets aside structurally bad landed lines with a reason; good lines go to a clean table."""
    out_dir = out_dir or storage.new_run_folder(spark, "quarantine_schedule_lines")
    lines = read_table(spark, tables_dir, "schedule_lines")
    return quarantine_lines(spark, lines, f"{out_dir}/clean", f"{out_dir}/quarantine")


INGESTED_COLUMNS = ["file_name", "line_no", "landed_at", *SCHEDULE_FIELDS]
#: The folder in each run that lists its files; readers of the table skip names with an underscore.
FILES = "_files"
INGESTED_SCHEMA = (
    "file_name string, line_no long, landed_at timestamp, " + ", ".join(f"{c} string" for c in SCHEDULE_FIELDS) + ", run string, year int"
)


def ingested_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines of every committed run, with ``run`` and ``year`` (NULL: none), by which they are stored."""
    runs = f"{table_dir}/runs"
    if not storage.path_exists(spark, runs):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    return spark.read.schema(INGESTED_SCHEMA).parquet(runs)


def ingested_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The parsed schedule table built by :func:`ingest_landed_files` (every committed run)."""
    return ingested_runs(spark, table_dir).select(*INGESTED_COLUMNS)


def ingested_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """The file names that each committed run took lines from: file_name, run."""
    names = spark.read.schema("file_name string").parquet(f"{table_dir}/runs/run=*/{FILES}")
    return names.withColumn("run", F.regexp_extract(F.input_file_name(), r"/run=([^/]+)/", 1))


def ingest_landed_files(spark: SparkSession, landed: DataFrame, table_dir: str) -> DataFrame:
    """Appends every line not yet ingested, from its first delivery, to the table.

    Each run writes its parsed lines into a staging folder and commits them with a single rename
    into ``<table_dir>/runs``. A run that stops before the
    rename leaves nothing visible, so rerunning it neither loses nor repeats a file; a committed
    run's lines keep later runs from taking a redelivery, while further lines of the same file are
    still taken. Each run also lists its files, so that only runs which took a file that lands again
    are read. Returns the whole table.
    """
    fresh = landed
    if storage.path_exists(spark, f"{table_dir}/runs"):
        taken = ingested_runs(spark, table_dir).select("run", "file_name", "line_no")
        fresh = raw_lines.untaken_lines(landed, ingested_files(spark, table_dir), lambda runs: taken.where(F.col("run").isin(runs)).drop("run"))
    first = raw_lines.first_deliveries(fresh)
    parsed = raw_lines.split_lines(first, keep=["file_name", "line_no", "landed_at"])
    data = parsed.select(*INGESTED_COLUMNS, term_year("term").alias("year"))

    run_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    final = f"{table_dir}/runs/run={run_id}"
    staged = f"{table_dir}/_staging/run={run_id}"
    data.write.mode("errorifexists").partitionBy("year").parquet(staged)
    written = spark.read.schema("file_name string").parquet(staged)
    written.select("file_name").distinct().write.parquet(f"{staged}/{FILES}")
    storage.publish(spark, staged, final)
    return ingested_table(spark, table_dir)


def ingest_schedule_files(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingests all landed schedule files into a parsed table; returns the table."""
    table_dir = table_dir or storage.new_run_folder(spark, "ingest_schedule_files")
    landed = read_table(spark, tables_dir, "schedule_lines")
    return ingest_landed_files(spark, landed, table_dir)
