"""Loading the stored schedule tables.

Tables are Parquet datasets named ``<name>.parquet`` under one folder. Reads are lazy: Catalyst
prunes the columns a query does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursegrid.schema import SCHEDULE_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def class_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extracted schedule: eleven text fields and ``extracted_at``."""
    return read_table(spark, tables_dir, "class_sections")


def schedule_of(df: DataFrame) -> DataFrame:
    """Just the eleven positional schedule fields of a table that carries them."""
    return df.select(*SCHEDULE_FIELDS)
