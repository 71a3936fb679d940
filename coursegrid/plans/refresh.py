"""Incremental refresh of the five stored yearly tables as schedule files land.

Each call ingests the newly landed files exactly once (see
:func:`coursegrid.plans.ingest.ingest_landed_files`), finds the calendar years that the new
lines touch, recomputes the five yearly tables for those years only from all ingested lines, and
replaces just those years' partitions of the stored tables. A stored year is always recomputed
whole, never incremented, so redoing a refresh is harmless: after a stop, the next call also
refreshes the years of every ingested run that has no refresh marker yet, and nothing is counted
twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid import storage
from coursegrid.operators.analyses import ANALYSES
from coursegrid.plans import ingest
from coursegrid.schema import SCHEDULE_FIELDS


def _refreshed(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/refreshed"
    if not storage.path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def refresh_yearly_tables(spark: SparkSession, landed: DataFrame, state_dir: str) -> DataFrame:
    """Ingests ``landed`` lines and refreshes the stored yearly tables; returns their rows."""
    ingest.ingest_landed_files(spark, landed, f"{state_dir}/schedule")
    done = _refreshed(spark, state_dir)
    known = set() if done is None else {r.run for r in done.collect()}
    # Runs not yet refreshed: normally just this one, a few more after a stop.
    runs = [name.removeprefix("run=") for name in storage.child_names(spark, f"{state_dir}/schedule/runs")]
    pending_runs = [r for r in runs if r not in known]
    lines = ingest.ingested_runs(spark, f"{state_dir}/schedule")
    # The touched years are a handful of calendar years, collected as a short list.
    touched = lines.where(F.col("run").isin(pending_runs)).select("year").distinct()
    years = [r.year for r in touched.where("year is not null").collect()]
    if years:
        # Lines are stored by year, so only those of the touched years are read.
        schedule = lines.where(F.col("year").isin(years)).select(*SCHEDULE_FIELDS)
        for a in ANALYSES:
            fresh = a.yearly(schedule).filter(F.col("year").isin(years))
            (
                fresh.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("year")
                .parquet(f"{state_dir}/yearly/{a.yearly_name}")
            )
    if pending_runs:
        spark.createDataFrame([(r,) for r in pending_runs], "run string").write.mode("append").parquet(
            f"{state_dir}/refreshed"
        )
    return stored_yearly_rows(spark, state_dir)


def stored_yearly_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """``[report, year, dim1, dim2, value]`` of the five stored yearly tables."""
    parts = []
    for a in ANALYSES:
        path = f"{state_dir}/yearly/{a.yearly_name}"
        if not storage.path_exists(spark, path):
            continue
        t = spark.read.parquet(path)
        dim2 = F.col(a.dims[1]) if len(a.dims) > 1 else F.lit(None).cast("string")
        parts.append(
            t.select(
                F.lit(a.yearly_name).alias("report"),
                F.col("year").cast("int").alias("year"),
                F.col(a.dims[0]).alias("dim1"),
                dim2.alias("dim2"),
                F.col(a.measure).cast("double").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
