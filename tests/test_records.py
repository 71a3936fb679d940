import pytest

from coursegrid.plans import records
from coursegrid.plans import records_sql as sql
from tests.compare import assert_same_rows, duckdb_rows, normalized

TIED_COL0 = """
WITH m AS (SELECT col0, max(extracted_at) AS mx FROM class_sections GROUP BY col0)
SELECT cs.col0 FROM class_sections AS cs JOIN m ON cs.col0 = m.col0 AND cs.extracted_at = m.mx
GROUP BY cs.col0
HAVING count(DISTINCT (course_id, col2, term, department, location, days, time_slot,
                       course_name, enrolled, capacity)) > 1
"""

ANY_TIE = """
SELECT DISTINCT col0 FROM (
  SELECT col0, extracted_at FROM class_sections GROUP BY col0, extracted_at
  HAVING count(DISTINCT (course_id, col2, term, department, location, days, time_slot,
                         course_name, enrolled, capacity)) > 1)
"""

CASES = [
    (records.current_sections, sql.CURRENT_SECTIONS_SQL, TIED_COL0),
    (records.apply_section_changes, sql.APPLY_SECTION_CHANGES_SQL, TIED_COL0),
    (records.section_history, sql.SECTION_HISTORY_SQL, ANY_TIE),
    (records.change_base_asof, sql.CHANGE_BASE_ASOF_SQL, ANY_TIE),
    (records.orphan_section_changes, sql.ORPHAN_SECTION_CHANGES_SQL, None),
    (records.late_extractions_yearly, sql.LATE_EXTRACTIONS_YEARLY_SQL, None),
]


@pytest.mark.parametrize("query,statement,ties", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, query, statement, ties):
    tables_dir = request.getfixturevalue(which)
    df = query(spark, tables_dir)
    if ties is None:
        assert_same_rows(df, tables_dir, statement)
        return
    tied = {r[0] for r in duckdb_rows(tables_dir, ties)}
    col = df.columns.index("col0")
    got = normalized(tuple(r) for r in df.collect() if r[col] not in tied)
    want = normalized(r for r in duckdb_rows(tables_dir, statement) if r[col] not in tied)
    assert got == want, (len(got - want), len(want - got), list(got - want)[:2], list(want - got)[:2])


def test_current_seat_utilization(spark, sf_mid):
    assert_same_rows(
        records.current_seat_utilization_yearly(spark, sf_mid), sf_mid,
        sql.CURRENT_SEAT_UTILIZATION_YEARLY_SQL,
    )


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_full_section_alerts(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    tied = {r[0] for r in duckdb_rows(tables_dir, TIED_COL0)}
    got = normalized(tuple(r) for r in records.full_section_alerts(spark, tables_dir).collect() if r[0] not in tied)
    want = normalized(r for r in duckdb_rows(tables_dir, sql.FULL_SECTION_ALERTS_SQL) if r[0] not in tied)
    assert got == want
