"""Revisions, reconciliation, drivers and profile of the yearly reports, and free rooms and surplus sections."""
from datetime import datetime

import pytest

from coursegrid.operators import profile, seating
from coursegrid.plans import records, records_sql, schedule_reports
from coursegrid.plans import schedule_reports_sql as sql
from coursegrid.schema import SCHEDULE_FIELDS
from tests.compare import assert_same_rows


def test_surplus_sections(spark, sf_mid):
    assert_same_rows(records.surplus_sections(spark, sf_mid), sf_mid, records_sql.SURPLUS_SECTIONS_SQL)


def test_sections_needed_by_hand(spark):
    def row(course, enrolled, capacity):
        return ("R", course, "A", "Fall 2014", "", "", "", "", "", str(enrolled), str(capacity))

    rows = [row("1", 10, 30), row("1", 15, 30), row("1", 6, 20), row("2", 0, 5), row("3", 50, 20), row("3", 1, 20)]
    got = seating.surplus_sections(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SCHEDULE_FIELDS))).collect()
    assert {r.course_id: (r.sections, r.students, r.seats, r.needed, r.surplus) for r in got} == {"1": (3, 31, 80, 2, 1), "2": (1, 0, 5, 0, 1), "3": (2, 51, 40, 2, 0)}


def test_profile_of_an_empty_table_and_of_one_scan(spark, odd_dir):
    empty = spark.createDataFrame([], "a string, b string")
    assert sorted(tuple(r) for r in profile.field_profile(empty).collect()) == [(c, 0, 0, 0, 0, 0, 0, None, None, None, 0) for c in "ab"]
    plan = schedule_reports.schedule_field_profile(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
