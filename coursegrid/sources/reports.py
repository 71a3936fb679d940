"""Tab-separated text reports: labelling rows, writing them safely and reading them back.

A yearly row becomes the line ``year_dims<TAB>value`` (``2014_Monday_Alder``) and a change row
``Y-(Y+1)_dims<TAB>delta`` (``2014-2015_Monday_Alder``). A key holding a tab or line break would
corrupt the line format, so such rows are kept out of the text and listed in a side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegrid import storage

UNSAFE_KEY = r"[\t\r\n]"


def yearly_key(dims: Sequence[str]) -> Column:
    """``year`` and the dimensions joined by ``_``."""
    return F.concat_ws("_", F.col("year").cast("string"), *[F.col(d) for d in dims])


def change_key(dims: Sequence[str]) -> Column:
    """``year_from-year_to`` and the dimensions joined by ``_``."""
    years = F.concat_ws("-", F.col("year_from").cast("string"), F.col("year_to").cast("string"))
    return F.concat_ws("_", years, *[F.col(d) for d in dims])


def labelled(df: DataFrame, dims: Sequence[str], value: str, change: bool) -> DataFrame:
    """``[key, value]`` with the value as text: plain decimal for integers, and a decimal form
    that reads back to the same double for doubles."""
    key = change_key(dims) if change else yearly_key(dims)
    return df.select(key.alias("key"), F.col(value).cast("string").alias("value"))


def is_unsafe(key: Column) -> Column:
    return key.rlike(UNSAFE_KEY)


def write_text_report(
    spark: SparkSession, lines: DataFrame, path: str, rejected_path: str | None = None
) -> None:
    """Writes ``[key, value]`` rows as ``key<TAB>value`` lines ordered by the key's bytes.

    Refuses an existing ``path``. Rows whose key holds a tab or line break go to
    ``rejected_path`` as Parquet instead, when given. Both outputs appear only when complete.
    """
    targets = [path] + ([rejected_path] if rejected_path else [])
    storage.refuse_existing(spark, *targets)
    safe = lines.filter(~is_unsafe(F.col("key")))
    staged = storage.staging_path(path)
    (
        safe.orderBy("key")
        .select(F.concat_ws("\t", "key", "value").alias("value"))
        .write.mode("errorifexists")
        .text(staged)
    )
    if rejected_path:
        staged_rejected = storage.staging_path(rejected_path)
        lines.filter(is_unsafe(F.col("key"))).write.mode("errorifexists").parquet(staged_rejected)
        storage.publish(spark, staged_rejected, rejected_path)
    storage.publish(spark, staged, path)


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """``[key, value]`` text columns of a written report, split at each line's first tab."""
    raw = spark.read.text(path)
    return raw.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("substring(value, length(substring_index(value, '\t', 1)) + 2)").alias("value"),
    )


def parse_yearly_key(report: DataFrame, n_dims: int) -> DataFrame:
    """``[year, dim1, dim2, value]`` from yearly ``[key, value]`` lines.

    The year ends at the first ``_``; the rest splits on ``_`` into ``n_dims`` pieces, the last
    piece keeping any further underscores. ``dim2`` is NULL for one-dimension reports.
    """
    rest = F.expr("substring(key, length(substring_index(key, '_', 1)) + 2)")
    pieces = F.split(rest, "_", n_dims)
    dim2 = F.get(pieces, 1) if n_dims > 1 else F.lit(None).cast("string")
    return report.select(
        F.substring_index("key", "_", 1).try_cast("int").alias("year"),
        F.get(pieces, 0).alias("dim1"),
        dim2.alias("dim2"),
        F.col("value").try_cast("double").alias("value"),
    )
