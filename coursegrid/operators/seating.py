"""How many sections a course needs to seat its students."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.operators import filters


def surplus_sections(records: DataFrame) -> DataFrame:
    """Sections each course could have saved in a term: [term, course_id, sections, students, seats, needed, surplus].

    ``needed`` is the smallest number of sections, largest first, that together hold all students, or
    all sections if even they are too small. Sections of equal capacity are counted together first, and
    each size then takes what the larger ones leave over, so no course's sections are sorted one by one.
    """
    course = ["term", "course_id"]
    sizes = filters.utilization_rows(records).groupBy(*course, "capacity_n").agg(F.count(F.lit(1)).alias("n"), F.sum("enrolled_n").alias("enrolled"))
    whole = Window.partitionBy(*course)
    larger = whole.orderBy(F.desc("capacity_n")).rowsBetween(Window.unboundedPreceding, -1)
    seats = F.col("n") * F.col("capacity_n")
    left = F.greatest(F.sum("enrolled").over(whole) - F.coalesce(F.sum(seats).over(larger), F.lit(0)), F.lit(0))
    sizes = sizes.withColumn("left", left)
    used = F.least(F.col("n"), F.expr("(left + capacity_n - 1) div capacity_n"))
    sums = sizes.groupBy(*course).agg(F.sum("n").alias("sections"), F.sum("enrolled").alias("students"), F.sum(seats).alias("seats"), F.sum(used).alias("needed"))
    return sums.withColumn("surplus", F.col("sections") - F.col("needed"))
