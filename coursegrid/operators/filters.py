"""Validity rules of the five schedule analyses.

Each analysis trusts different fields, so each has its own rule; one shared "clean" table would
give wrong answers. Every rule also needs a year read from the term. ``with_parsed`` adds the
derived columns (``year``, ``building``, ``day_part``, ``enrolled_n``, ``capacity_n``) and each
rule is a predicate over them; Catalyst drops the derived columns a query does not use and pushes
what it can of each predicate into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegrid.functions.text import building, day_part, digits_as_long, is_digits, nz, term_year


def with_year(df: DataFrame) -> DataFrame:
    """Adds ``year``: the term's second space-separated piece when it is ASCII digits."""
    return df.withColumn("year", term_year("term"))


def with_parsed(schedule: DataFrame) -> DataFrame:
    """Adds ``year``, ``building``, ``day_part``, ``enrolled_n`` and ``capacity_n``."""
    return schedule.withColumns(
        {
            "year": term_year("term"),
            "building": building("location"),
            "day_part": day_part("time_slot"),
            "enrolled_n": digits_as_long("enrolled"),
            "capacity_n": digits_as_long("capacity"),
        }
    )


def has_year() -> Column:
    return F.col("year").isNotNull()


def utilization_ok() -> Column:
    """Digit course id, enrollment and capacity, and a capacity above zero (``00`` is zero)."""
    return (
        has_year()
        & is_digits("course_id")
        & F.col("enrolled_n").isNotNull()
        & (F.col("capacity_n") > 0)
    )


def enrollment_ok() -> Column:
    """Digit enrollment and a non-empty course name."""
    return has_year() & F.col("enrolled_n").isNotNull() & (nz("course_name") != "")


def meeting_ok() -> Column:
    """Days not ``UNKWN``, location not ``Unknown`` and building not ``Arr``."""
    return (
        has_year()
        & (nz("days") != "UNKWN")
        & (nz("location") != "Unknown")
        & (F.col("building") != "Arr")
    )


def timed_ok() -> Column:
    """Digit enrollment, a time with a day part that is not ``Unknown``, building not ``Arr``.

    A location of ``Unknown`` is kept, as building ``Unknown``.
    """
    return (
        has_year()
        & F.col("enrolled_n").isNotNull()
        & (nz("time_slot") != "Unknown")
        & (F.col("building") != "Arr")
        & F.col("day_part").isNotNull()
    )


def department_ok() -> Column:
    """A non-empty department."""
    return has_year() & (nz("department") != "")


RULES = {
    "seat_utilization": utilization_ok,
    "course_enrollment": enrollment_ok,
    "weekday_meetings": meeting_ok,
    "day_part_enrollment": timed_ok,
    "department_offerings": department_ok,
}


def utilization_rows(schedule: DataFrame) -> DataFrame:
    """Rows for seat utilization, with the per-row ``utilization`` = enrolled / capacity.

    The ratio is not capped at 1 and not rounded.
    """
    rows = with_parsed(schedule).filter(utilization_ok())
    return rows.withColumn(
        "utilization", F.try_divide(F.col("enrolled_n").cast("double"), F.col("capacity_n"))
    )


def enrollment_rows(schedule: DataFrame) -> DataFrame:
    return with_parsed(schedule).filter(enrollment_ok())


def meeting_rows(schedule: DataFrame) -> DataFrame:
    """Rows for weekday meetings, kept whether or not their days yield a meeting."""
    return with_parsed(schedule).filter(meeting_ok())


def timed_rows(schedule: DataFrame) -> DataFrame:
    return with_parsed(schedule).filter(timed_ok())


def department_rows(schedule: DataFrame) -> DataFrame:
    return with_parsed(schedule).filter(department_ok())
