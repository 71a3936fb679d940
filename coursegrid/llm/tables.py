"""Helpers shared by the corpus operators: stored intermediate tables and column selection."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid.storage import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder, and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation, and gives later
    joins a table of known size.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """The id, the text (NULL as empty) and the named columns of ``docs``, whatever else it has."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *columns)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column; Spark compares names without case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
