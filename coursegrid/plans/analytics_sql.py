"""Independent SQL statements of the extended analytics, used to test the DataFrame plans."""

from __future__ import annotations

from coursegrid.plans.schedule_reports_sql import COURSE_ENROLLMENT_YEARLY_BODY, SCHEDULE_ROWS_SQL

_YEARLY = SCHEDULE_ROWS_SQL + f", y AS ({COURSE_ENROLLMENT_YEARLY_BODY})\n"

_UTIL = "year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+') AND enrolled_n IS NOT NULL AND capacity_n > 0"

_WEEKDAY_CASE = """CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
  WHEN 'H' THEN 'Thursday' WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday'
  WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' END"""

DEPARTMENT_DISTINCT_COURSES_YEARLY_SQL = SCHEDULE_ROWS_SQL + """
SELECT year, department, count(DISTINCT CASE WHEN course_id <> '' THEN course_id END) AS courses,
       count(*) AS sections
FROM s WHERE year IS NOT NULL AND department <> '' GROUP BY year, department
"""

TOP_COURSES_BY_ENROLLMENT_SQL = _YEARLY + """
SELECT year, course_name, students, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY students DESC) AS INTEGER) AS rank FROM y
) AS t WHERE rank <= 10
"""

TOP_ENROLLMENT_MOVERS_SQL = _YEARLY + """
, c AS (
  SELECT a.year AS year_from, b.year AS year_to, a.course_name, b.students - a.students AS delta
  FROM y AS a JOIN y AS b ON a.course_name = b.course_name AND b.year = a.year + 1
), d AS (
  SELECT *, CASE WHEN delta > 0 THEN 'gain' ELSE 'loss' END AS direction FROM c WHERE delta <> 0
)
SELECT year_from, year_to, direction, course_name, delta, rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year_from, year_to, direction ORDER BY abs(delta) DESC)
                 AS INTEGER) AS rank FROM d
) AS t WHERE rank <= 10
"""

COURSE_ENROLLMENT_RUNNING_TOTAL_SQL = _YEARLY + """
SELECT year, course_name, students,
       CAST(sum(students) OVER (PARTITION BY course_name ORDER BY year) AS BIGINT) AS cumulative_students
FROM y
"""

ENROLLMENT_SHARE_BY_DEPARTMENT_SQL = SCHEDULE_ROWS_SQL + """
, d AS (
  SELECT year, department, CAST(sum(enrolled_n) AS BIGINT) AS students FROM s
  WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND department <> '' GROUP BY 1, 2
)
SELECT year, department, students,
       CASE WHEN sum(students) OVER (PARTITION BY year) <> 0
            THEN students / sum(students) OVER (PARTITION BY year) END AS share
FROM d
"""

COURSE_LIFESPAN_SQL = SCHEDULE_ROWS_SQL + """
, c AS (SELECT DISTINCT course_id, year FROM s WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+'))
SELECT course_id, min(year) AS first_year, max(year) AS last_year,
       CAST(count(*) AS INTEGER) AS years_offered, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM (SELECT *, year - lag(year) OVER (PARTITION BY course_id ORDER BY year) - 1 AS gap FROM c) AS t
GROUP BY course_id
"""

NEW_AND_DROPPED_COURSES_SQL = SCHEDULE_ROWS_SQL + """
, c AS (SELECT DISTINCT course_id, year FROM s WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+')),
yrs AS (SELECT DISTINCT year FROM c)
SELECT cur.year, cur.course_id, 'new' AS status FROM c AS cur
WHERE cur.year - 1 IN (SELECT year FROM yrs)
  AND NOT EXISTS (SELECT 1 FROM c AS p WHERE p.course_id = cur.course_id AND p.year = cur.year - 1)
UNION ALL
SELECT p.year + 1, p.course_id, 'dropped' FROM c AS p
WHERE p.year + 1 IN (SELECT year FROM yrs)
  AND NOT EXISTS (SELECT 1 FROM c AS n WHERE n.course_id = p.course_id AND n.year = p.year + 1)
"""

ENROLLMENT_GROWTH_STREAKS_SQL = _YEARLY + """
, st AS (
  SELECT course_name, year,
         coalesce(lag(year) OVER w = year - 1 AND students > lag(students) OVER w, false) AS step
  FROM y WINDOW w AS (PARTITION BY course_name ORDER BY year)
), isl AS (
  SELECT *, sum(CASE WHEN step THEN 0 ELSE 1 END) OVER (PARTITION BY course_name ORDER BY year) AS island
  FROM st
), runs AS (
  SELECT course_name, island, count(*) AS len, max(year) AS end_year FROM isl WHERE step GROUP BY 1, 2
), best AS (
  SELECT course_name, max(len) AS len, max(end_year) FILTER (WHERE len = ml) AS end_year
  FROM (SELECT *, max(len) OVER (PARTITION BY course_name) AS ml FROM runs) AS r GROUP BY course_name
)
SELECT n.course_name, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak,
       CAST(b.end_year AS INTEGER) AS streak_end_year
FROM (SELECT DISTINCT course_name FROM y) AS n LEFT JOIN best AS b USING (course_name)
"""

MULTI_YEAR_ENROLLMENT_CHANGE_SQL = _YEARLY + """
, e AS (
  SELECT course_name, min(year) AS first_year, max(year) AS last_year,
         arg_min(students, year) AS students_first, arg_max(students, year) AS students_last
  FROM y GROUP BY course_name HAVING count(*) >= 2
)
SELECT course_name, first_year, last_year, students_first, students_last,
       students_last - students_first AS change,
       CASE WHEN students_first <> 0 THEN 100.0 * (students_last - students_first) / students_first END AS pct_change
FROM e
"""

DEPARTMENT_YEAR_GAPS_SQL = SCHEDULE_ROWS_SQL + """
, d AS (SELECT DISTINCT department, year FROM s WHERE year IS NOT NULL AND department <> ''),
b AS (SELECT department, min(year) AS lo, max(year) AS hi FROM d GROUP BY department)
SELECT b.department, CAST(g.missing_year AS INTEGER) AS missing_year
FROM b, LATERAL (SELECT unnest(range(b.lo + 1, b.hi)) AS missing_year) AS g
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.department = b.department AND d.year = g.missing_year)
"""

SEASON_ENROLLMENT_YEARLY_SQL = SCHEDULE_ROWS_SQL + """
SELECT year, string_split(term, ' ')[1] AS season, CAST(sum(enrolled_n) AS BIGINT) AS students,
       count(*) AS sections
FROM s WHERE year IS NOT NULL AND enrolled_n IS NOT NULL GROUP BY 1, 2
"""

ENROLLMENT_FORECAST_SQL = _YEARLY + """
SELECT course_name, max(year) AS last_year, regr_slope(students, year) AS slope,
       avg(students) + regr_slope(students, year) * (max(year) + 1 - avg(year)) AS forecast
FROM y GROUP BY course_name HAVING count(*) >= 3
"""

ENROLLMENT_OUTLIERS_SQL = SCHEDULE_ROWS_SQL + """
, r AS (SELECT * FROM s WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND course_name <> ''),
st AS (SELECT course_name, avg(enrolled_n) AS m, stddev_pop(enrolled_n) AS sd FROM r GROUP BY course_name)
SELECT r.col0, r.year, r.course_name, r.enrolled_n AS enrolled, (r.enrolled_n - st.m) / st.sd AS z
FROM r JOIN st USING (course_name)
WHERE st.sd > 0 AND abs(r.enrolled_n - st.m) > 3 * st.sd
"""

CROSS_LISTED_COURSES_SQL = SCHEDULE_ROWS_SQL + """
SELECT year, course_name, list_sort(list(DISTINCT department)) AS departments,
       CAST(count(DISTINCT department) AS INTEGER) AS n_departments
FROM s WHERE year IS NOT NULL AND course_name <> '' AND department <> ''
GROUP BY year, course_name HAVING count(DISTINCT department) >= 2
"""

FULL_SECTIONS_YEARLY_SQL = SCHEDULE_ROWS_SQL + f"""
SELECT year, department, count(*) AS sections,
       count(*) FILTER (WHERE enrolled_n = capacity_n) AS full_sections,
       count(*) FILTER (WHERE enrolled_n > capacity_n) AS over_capacity
FROM s WHERE {_UTIL} GROUP BY year, department
"""

BUILDING_UTILIZATION_YEARLY_SQL = SCHEDULE_ROWS_SQL + f"""
SELECT year, building, avg(enrolled_n / capacity_n) AS utilization, count(*) AS sections
FROM s WHERE {_UTIL} GROUP BY year, building
"""

UTILIZATION_QUANTILES_BY_BUILDING_SQL = SCHEDULE_ROWS_SQL + f"""
SELECT year, building, quantile_disc(enrolled_n / capacity_n, 0.5) AS p50,
       quantile_disc(enrolled_n / capacity_n, 0.9) AS p90
FROM s WHERE {_UTIL} GROUP BY year, building
"""

WEEKDAY_DAY_PART_MATRIX_SQL = SCHEDULE_ROWS_SQL + f"""
SELECT year, {_WEEKDAY_CASE} AS weekday, day_part, building,
       count(*) AS meetings, CAST(sum(enrolled_n) AS BIGINT) AS students
FROM (SELECT year, day_part, building, enrolled_n,
             unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter
      FROM s
      WHERE year IS NOT NULL AND days <> 'UNKWN' AND location <> 'Unknown' AND building <> 'Arr'
        AND enrolled_n IS NOT NULL AND time_slot <> 'Unknown' AND day_part IS NOT NULL) AS m
GROUP BY 1, 2, 3, 4
"""

ENROLLMENT_CUBE_SQL = SCHEDULE_ROWS_SQL + """
SELECT CAST(grouping(year, day_part, building) AS INTEGER) AS grouping_id, year, day_part, building,
       CAST(sum(enrolled_n) AS BIGINT) AS students
FROM s
WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND time_slot <> 'Unknown'
  AND building <> 'Arr' AND day_part IS NOT NULL
GROUP BY CUBE (year, day_part, building)
"""

DEPARTMENT_CODE_MATCHING_SQL = """
SELECT r.department, d.dept_code, r.sections
FROM (SELECT coalesce(department, '') AS department, count(*) AS sections
      FROM class_sections GROUP BY 1) AS r
LEFT JOIN departments AS d
  ON upper(regexp_replace(r.department, '^\\s+|\\s+$', '', 'g')) = d.dept_code
"""

DEPARTMENT_OFFERINGS_ROLLUP_SQL = SCHEDULE_ROWS_SQL + """
, r AS (
  SELECT s.year, d.college, d.dept_code FROM s
  LEFT JOIN departments AS d ON upper(regexp_replace(s.department, '^\\s+|\\s+$', '', 'g')) = d.dept_code
  WHERE s.year IS NOT NULL AND s.department <> ''
)
SELECT CAST(CASE grouping(year, college, dept_code) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END
            AS INTEGER) AS level,
       year, college, dept_code, count(*) AS offerings
FROM r GROUP BY ROLLUP (year, college, dept_code)
"""
