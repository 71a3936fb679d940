"""Plan shape of the five change reports: built-in expressions only, two shuffles at most."""

import pytest

from coursegrid.operators import changes
from coursegrid.plans import schedule_reports as reports
from coursegrid.schema import CHANGES_SCHEMA

CHANGES = [
    reports.seat_utilization_change,
    reports.course_enrollment_change,
    reports.weekday_meetings_change,
    reports.day_part_enrollment_change,
    reports.department_offerings_change,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CHANGES, ids=[q.__name__ for q in CHANGES])
def test_change_plan_shape(spark, sf_small, query):
    plan = _plan(query(spark, sf_small))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 2
    # The scan reads only the columns the analysis needs.
    assert "extracted_at" not in plan.split("ReadSchema:")[-1].split("\n")[0]


def _sections(spark):
    return spark.createDataFrame([], CHANGES_SCHEMA).withColumnRenamed("changed_at", "extracted_at")


def test_history_moves_each_version_once(spark):
    history = changes.record_history(_sections(spark), spark.createDataFrame([], CHANGES_SCHEMA))
    assert _plan(history).count("Exchange") == 1
