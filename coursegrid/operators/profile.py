"""A profile of text fields: what is missing or malformed, how many values there are and which leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.text import is_digits

UNKNOWN_MARKERS = ("Unknown", "UNKWN")
PADDED = r"\A[ \t\r\n]|[ \t\r\n]\z"


def field_profile(texts: DataFrame) -> DataFrame:
    """One row for each column of ``texts``, all of which hold text; every row counts.

    All columns are turned into (field, value) pairs in one scan and counted together. Everything else
    is read from the counted values, so each check runs once per different value, and a value that
    most rows share is reduced before the shuffle. Lengths are in code points; of equally frequent
    values the first by code point leads.
    """
    fields = ", ".join(f"'{c}', `{c}`" for c in texts.columns)
    pairs = texts.selectExpr(f"stack({len(texts.columns)}, {fields}) AS (field, value)")
    counted = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    # A table without rows still has its fields.
    names = texts.sparkSession.createDataFrame([(c, None, 0) for c in texts.columns], "field string, value string, n long")
    value, n = F.col("value"), F.col("n")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("long")

    leading = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    return (
        counted.unionByName(names)
        .groupBy("field")
        .agg(
            rows_where(value.isNull()).alias("nulls"),
            rows_where(value == "").alias("empties"),
            rows_where(value.isin(*UNKNOWN_MARKERS)).alias("unknowns"),
            rows_where(value.rlike(PADDED)).alias("padded"),
            rows_where(is_digits(value)).alias("numeric"),
            F.count(value).alias("distinct_values"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            leading.alias("_top"),
        )
        .select("*", F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_count"))
        .drop("_top")
    )
