import pytest

from coursegrid.plans import ingest, jobs, schedule_reports
from coursegrid.plans import schedule_reports as reports
from coursegrid.plans import schedule_reports_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (reports.seat_utilization_yearly, sql.SEAT_UTILIZATION_YEARLY_SQL),
    (reports.course_enrollment_yearly, sql.COURSE_ENROLLMENT_YEARLY_SQL),
    (reports.weekday_meetings_yearly, sql.WEEKDAY_MEETINGS_YEARLY_SQL),
    (reports.day_part_enrollment_yearly, sql.DAY_PART_ENROLLMENT_YEARLY_SQL),
    (reports.department_offerings_yearly, sql.DEPARTMENT_OFFERINGS_YEARLY_SQL),
    (reports.seat_utilization_change, sql.SEAT_UTILIZATION_CHANGE_SQL),
    (reports.course_enrollment_change, sql.COURSE_ENROLLMENT_CHANGE_SQL),
    (reports.weekday_meetings_change, sql.WEEKDAY_MEETINGS_CHANGE_SQL),
    (reports.day_part_enrollment_change, sql.DAY_PART_ENROLLMENT_CHANGE_SQL),
    (reports.department_offerings_change, sql.DEPARTMENT_OFFERINGS_CHANGE_SQL),
    (reports.course_enrollment_pairs, sql.COURSE_ENROLLMENT_PAIRS_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), tables_dir, statement)



LANDED_CASES = [
    (ingest.parse_schedule_lines, sql.PARSED_LINES_SQL),
    (ingest.quarantine_schedule_lines, sql.QUARANTINE_SCHEDULE_LINES_SQL),
    (jobs.run_seat_utilization, sql.RUN_SEAT_UTILIZATION_SQL),
    (jobs.run_course_enrollment, sql.RUN_COURSE_ENROLLMENT_SQL),
    (jobs.run_weekday_meetings, sql.RUN_WEEKDAY_MEETINGS_SQL),
    (jobs.run_day_part_enrollment, sql.RUN_DAY_PART_ENROLLMENT_SQL),
    (jobs.run_department_offerings, sql.RUN_DEPARTMENT_OFFERINGS_SQL),
]


@pytest.mark.parametrize("query,statement", LANDED_CASES, ids=[q.__name__ for q, _ in LANDED_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_landed_jobs_match_sql(spark, request, which, query, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), tables_dir, statement)



ROW_CASES = [
    (schedule_reports.validity_summary, sql.VALIDITY_SUMMARY_SQL),
    (schedule_reports.meeting_expansion, sql.MEETING_EXPANSION_SQL),
    (schedule_reports.day_part_labels, sql.DAY_PART_LABELS_SQL),
    (schedule_reports.section_utilization, sql.SECTION_UTILIZATION_SQL),
    (schedule_reports.term_year_labels, sql.TERM_YEAR_LABELS_SQL),
    (jobs.run_all_schedule_reports, sql.RUN_ALL_SCHEDULE_REPORTS_SQL),
    (jobs.read_schedule, sql.READ_SCHEDULE_SQL),
    (schedule_reports.utilization_rows, sql.UTILIZATION_ROWS_SQL),
    (schedule_reports.enrollment_rows, sql.ENROLLMENT_ROWS_SQL),
    (schedule_reports.meeting_rows, sql.MEETING_ROWS_SQL),
    (schedule_reports.timed_rows, sql.TIMED_ROWS_SQL),
    (schedule_reports.department_rows, sql.DEPARTMENT_ROWS_SQL),
]


@pytest.mark.parametrize("query,statement", ROW_CASES, ids=[q.__name__ for q, _ in ROW_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_row_reports_match_sql(spark, request, which, query, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), tables_dir, statement)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_ordered_report_orders_by_key_bytes(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = schedule_reports.ordered_report(spark, tables_dir).collect()
    by_report = {}
    for r in got:
        by_report.setdefault(r.report, []).append(r)
    assert len(by_report) == 10
    for rows in by_report.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        keys = [r.key.encode("utf-8") for r in rows]
        assert keys == sorted(keys)
    # Same multiset of (report, key, value) as the independent statement.
    from tests.compare import duckdb_rows, normalized

    want = normalized((r[0], r[2], r[3]) for r in duckdb_rows(tables_dir, sql.ORDERED_REPORT_SQL))
    assert normalized((r.report, r.key, r.value) for r in got) == want
