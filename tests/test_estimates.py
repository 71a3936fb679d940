import math

import pytest

from coursegrid.plans import analytics_sql, estimates
from coursegrid.plans.schedule_reports_sql import SCHEDULE_ROWS_SQL
from tests.compare import duckdb_rows


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_estimates_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(tables_dir, analytics_sql.DEPARTMENT_DISTINCT_COURSES_YEARLY_SQL)}
    got = {(r.year, r.department): r.courses_estimate for r in
           estimates.approx_distinct_courses_by_department(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k] - v) / v if v else abs(got[k]) for k, v in exact.items()]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_percentile_ranks_within_bounds(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    ratios = duckdb_rows(
        tables_dir,
        SCHEDULE_ROWS_SQL + "SELECT year, building, enrolled_n / capacity_n FROM s WHERE year IS NOT NULL "
        "AND regexp_full_match(course_id, '[0-9]+') AND enrolled_n IS NOT NULL AND capacity_n > 0",
    )
    groups = {}
    for y, b, v in ratios:
        groups.setdefault((y, b), []).append(v)
    got = {(r.year, r.building): (r.p50, r.p90) for r in
           estimates.approx_utilization_percentiles(spark, tables_dir).collect()}
    assert got.keys() == groups.keys()
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            first = vals.index(est) + 1
            last = n - vals[::-1].index(est)
            assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_heavy_hitters(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    totals = dict(duckdb_rows(
        tables_dir,
        SCHEDULE_ROWS_SQL + "SELECT course_name, sum(enrolled_n) FROM s WHERE year IS NOT NULL "
        "AND enrolled_n IS NOT NULL AND course_name <> '' GROUP BY 1",
    ))
    t = sum(totals.values())
    got = {r.course_name: r.students_estimate for r in estimates.approx_top_course_names(spark, tables_dir).collect()}
    must = {k for k, v in totals.items() if v >= 0.01 * t}
    may = {k for k, v in totals.items() if v >= 0.005 * t}
    assert must <= got.keys() <= may
    assert all(abs(got[k] - totals[k]) <= 0.0005 * t for k in got)


def test_sample_estimates(spark, sf_mid):
    rows = estimates.sampled_enrollment_estimate(spark, sf_mid, seed=7).collect()
    exact = dict(duckdb_rows(
        sf_mid,
        SCHEDULE_ROWS_SQL + "SELECT year, count(*) FROM s WHERE year IS NOT NULL AND enrolled_n IS NOT NULL GROUP BY 1",
    ))
    assert rows and all(r.year in exact for r in rows)
    assert all(r.sections_estimate == 100 * r.sample_rows for r in rows)
    # Pooled over all years the sample size is large enough for a loose check.
    assert abs(sum(r.sections_estimate for r in rows) - sum(exact.values())) < 0.2 * sum(exact.values())
