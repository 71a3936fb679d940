"""The five schedule analyses as data: their keys, measure and yearly computation.

Each analysis computes a measure per year and key, then the change in that measure between
consecutive years. Describing them once lets the jobs, the text reports and the incremental
refresh treat all five alike.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coursegrid.operators import filters, trends, yearly


@dataclass(frozen=True)
class Analysis:
    name: str
    dims: tuple[str, ...]
    measure: str
    measure_type: str
    compute_yearly: Callable[[DataFrame], DataFrame]
    keep_rows: Callable[[DataFrame], DataFrame]

    @property
    def yearly_name(self) -> str:
        return f"{self.name}_yearly"

    @property
    def change_name(self) -> str:
        return f"{self.name}_change"

    def yearly(self, schedule: DataFrame) -> DataFrame:
        """``[year, dims..., measure]`` from the raw schedule."""
        return self.compute_yearly(schedule)

    def change(self, yearly_table: DataFrame) -> DataFrame:
        """``[year_from, year_to, dims..., delta]`` from this analysis's yearly table."""
        return trends.year_over_year(yearly_table, self.dims, self.measure)


SEAT_UTILIZATION = Analysis(
    "seat_utilization", ("course_id",), "utilization", "double",
    yearly.seat_utilization_yearly, filters.utilization_rows,
)
COURSE_ENROLLMENT = Analysis(
    "course_enrollment", ("course_name",), "students", "bigint",
    yearly.course_enrollment_yearly, filters.enrollment_rows,
)
WEEKDAY_MEETINGS = Analysis(
    "weekday_meetings", ("weekday", "building"), "meetings", "bigint",
    yearly.weekday_meetings_yearly, filters.meeting_rows,
)
DAY_PART_ENROLLMENT = Analysis(
    "day_part_enrollment", ("day_part", "building"), "students", "bigint",
    yearly.day_part_enrollment_yearly, filters.timed_rows,
)
DEPARTMENT_OFFERINGS = Analysis(
    "department_offerings", ("department",), "offerings", "bigint",
    yearly.department_offerings_yearly, filters.department_rows,
)

ANALYSES: tuple[Analysis, ...] = (
    SEAT_UTILIZATION,
    COURSE_ENROLLMENT,
    WEEKDAY_MEETINGS,
    DAY_PART_ENROLLMENT,
    DEPARTMENT_OFFERINGS,
)

BY_NAME: dict[str, Analysis] = {a.name: a for a in ANALYSES}
