import pytest

from coursegrid.plans import analytics
from coursegrid.plans import analytics_sql as sql
from coursegrid.schema import SCHEDULE_FIELDS, SCHEDULE_SCHEMA
from tests.compare import assert_same_rows

CASES = [
    (analytics.department_distinct_courses_yearly, sql.DEPARTMENT_DISTINCT_COURSES_YEARLY_SQL),
    (analytics.top_courses_by_enrollment, sql.TOP_COURSES_BY_ENROLLMENT_SQL),
    (analytics.top_enrollment_movers, sql.TOP_ENROLLMENT_MOVERS_SQL),
    (analytics.course_enrollment_running_total, sql.COURSE_ENROLLMENT_RUNNING_TOTAL_SQL),
    (analytics.enrollment_share_by_department, sql.ENROLLMENT_SHARE_BY_DEPARTMENT_SQL),
    (analytics.course_lifespan, sql.COURSE_LIFESPAN_SQL),
    (analytics.new_and_dropped_courses, sql.NEW_AND_DROPPED_COURSES_SQL),
    (analytics.enrollment_growth_streaks, sql.ENROLLMENT_GROWTH_STREAKS_SQL),
    (analytics.multi_year_enrollment_change, sql.MULTI_YEAR_ENROLLMENT_CHANGE_SQL),
    (analytics.department_year_gaps, sql.DEPARTMENT_YEAR_GAPS_SQL),
    (analytics.season_enrollment_yearly, sql.SEASON_ENROLLMENT_YEARLY_SQL),
    (analytics.enrollment_outliers, sql.ENROLLMENT_OUTLIERS_SQL),
    (analytics.cross_listed_courses, sql.CROSS_LISTED_COURSES_SQL),
    (analytics.full_sections_yearly, sql.FULL_SECTIONS_YEARLY_SQL),
    (analytics.building_utilization_yearly, sql.BUILDING_UTILIZATION_YEARLY_SQL),
    (analytics.utilization_quantiles_by_building, sql.UTILIZATION_QUANTILES_BY_BUILDING_SQL),
    (analytics.weekday_day_part_matrix, sql.WEEKDAY_DAY_PART_MATRIX_SQL),
    (analytics.enrollment_cube, sql.ENROLLMENT_CUBE_SQL),
    (analytics.department_code_matching, sql.DEPARTMENT_CODE_MATCHING_SQL),
    (analytics.department_offerings_rollup, sql.DEPARTMENT_OFFERINGS_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,statement", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables_dir), tables_dir, statement)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_forecast_matches_sql(spark, request, which):
    # The forecast subtracts terms far larger than itself for courses with huge totals, so the
    # two engines agree only up to a tolerance scaled by the slope.
    from tests.compare import duckdb_rows

    tables_dir = request.getfixturevalue(which)
    want = {r[0]: r[1:] for r in duckdb_rows(tables_dir, sql.ENROLLMENT_FORECAST_SQL)}
    got = {r.course_name: (r.last_year, r.slope, r.forecast) for r in analytics.enrollment_forecast(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (last, slope, forecast) in got.items():
        w_last, w_slope, w_forecast = want[k]
        assert last == w_last
        assert slope == pytest.approx(w_slope, rel=1e-9, abs=1e-9)
        assert forecast == pytest.approx(w_forecast, rel=1e-9, abs=1e-9 * max(1.0, abs(slope)) * 100)


def test_names_that_differ_in_form_only_are_merged(spark, tmp_path):
    names = ["Caf\u00e9 Talk", " CAFE\u0301\u00a0\t talk ", "caf\u00e9 talk", "Cafe Talk", "\u2003", None]
    row = {c: "" for c in SCHEDULE_FIELDS} | {"term": "Fall 2014", "enrolled": "3"}
    rows = [tuple((row | {"course_name": name})[c] for c in SCHEDULE_FIELDS) for name in [*names, names[0]]]
    spark.createDataFrame(rows, SCHEDULE_SCHEMA).write.parquet(f"{tmp_path}/class_sections.parquet")
    got = {tuple(r) for r in analytics.normalized_course_enrollment(spark, str(tmp_path)).collect()}
    assert got == {(2014, "caf\u00e9 talk", 12, 3), (2014, "cafe talk", 3, 1)}
