"""Independent SQL statements of the schedule reports, used to test the DataFrame plans.

The statements are written in a portable dialect that DuckDB runs over the same tables,
registered as views under their table names. Year pairs are formed by a self-join on
``year + 1`` here, rather than by the window the library uses, so the two sides share no logic.
"""

from __future__ import annotations

from coursegrid.schema import SCHEDULE_FIELDS

# Each file's latest delivery (the latest copy of each of its lines), one trailing carriage return removed, split on every comma.
SPLIT_LINES_CTES = """
l AS (
  SELECT file_name, line_no, regexp_replace(arg_max(line, landed_at), '\\r$', '') AS line
  FROM schedule_lines GROUP BY file_name, line_no
), p AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS pieces FROM l WHERE line <> ''
)
"""

PARSED_LINES_SQL = f"""
WITH {SPLIT_LINES_CTES}
SELECT file_name, line_no,
       pieces[1] AS col0, pieces[2] AS course_id, pieces[3] AS col2, pieces[4] AS term,
       pieces[5] AS department, pieces[6] AS location, pieces[7] AS days, pieces[8] AS time_slot,
       pieces[9] AS course_name, pieces[10] AS enrolled, pieces[11] AS capacity,
       CAST(len(pieces) AS INTEGER) AS n_fields
FROM p
"""


def _schedule_rows(source: str, extracted_at: str = "extracted_at") -> str:
    """Shared prefix over ``source``: NULL read as '', year, building, numbers and day part."""
    return f"""
WITH cs AS (
  SELECT col0,
         coalesce(course_id, '') AS course_id, coalesce(term, '') AS term,
         coalesce(department, '') AS department, coalesce(location, '') AS location,
         coalesce(days, '') AS days, coalesce(time_slot, '') AS time_slot,
         coalesce(course_name, '') AS course_name, coalesce(enrolled, '') AS enrolled,
         coalesce(capacity, '') AS capacity, {extracted_at} AS extracted_at
  FROM {source}
), s AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(string_split(term, ' ')[2], ''), '[0-9]+')
         THEN TRY_CAST(string_split(term, ' ')[2] AS INTEGER) END AS year,
    split_part(location, ' ', 1) AS building,
    CASE WHEN regexp_full_match(enrolled, '[0-9]+') THEN TRY_CAST(enrolled AS BIGINT) END AS enrolled_n,
    CASE WHEN regexp_full_match(capacity, '[0-9]+') THEN TRY_CAST(capacity AS BIGINT) END AS capacity_n,
    CASE WHEN lower(time_slot) LIKE '%before%' OR lower(time_slot) LIKE '%am%' THEN 'Morning'
         WHEN lower(time_slot) IN ('', '1', '2', '3') THEN NULL
         WHEN substr(lower(time_slot), 1, 2) IN ('12', '1:', '2:', '3:') THEN 'AfterNoon'
         ELSE 'Evening' END AS day_part
  FROM cs
)
"""


SCHEDULE_ROWS_SQL = _schedule_rows("class_sections")
LANDED_ROWS_SQL = _schedule_rows(f"({PARSED_LINES_SQL}) AS parsed", "NULL")

SEAT_UTILIZATION_YEARLY_BODY = """
SELECT year, course_id, avg(enrolled_n / capacity_n) AS utilization
FROM s
WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+')
  AND enrolled_n IS NOT NULL AND capacity_n > 0
GROUP BY year, course_id
"""

COURSE_ENROLLMENT_YEARLY_BODY = """
SELECT year, course_name, CAST(sum(enrolled_n) AS BIGINT) AS students
FROM s
WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND course_name <> ''
GROUP BY year, course_name
"""

WEEKDAY_MEETINGS_YEARLY_BODY = """
SELECT year,
       CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                   WHEN 'H' THEN 'Thursday' WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday'
                   WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' END AS weekday,
       building, CAST(count(*) AS BIGINT) AS meetings
FROM (SELECT year, building, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter
      FROM s
      WHERE year IS NOT NULL AND days <> 'UNKWN' AND location <> 'Unknown' AND building <> 'Arr') AS m
GROUP BY 1, 2, 3
"""

DAY_PART_ENROLLMENT_YEARLY_BODY = """
SELECT year, day_part, building, CAST(sum(enrolled_n) AS BIGINT) AS students
FROM s
WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND time_slot <> 'Unknown'
  AND building <> 'Arr' AND day_part IS NOT NULL
GROUP BY year, day_part, building
"""

DEPARTMENT_OFFERINGS_YEARLY_BODY = """
SELECT year, department, CAST(count(*) AS BIGINT) AS offerings
FROM s
WHERE year IS NOT NULL AND department <> ''
GROUP BY year, department
"""


def _change_sql(body: str, dims: list[str], measure: str, rows: str | None = None) -> str:
    on = " AND ".join([f"a.{d} = b.{d}" for d in dims] + ["b.year = a.year + 1"])
    cols = ", ".join(f"a.{d}" for d in dims)
    return (
        (rows or SCHEDULE_ROWS_SQL)
        + f", y AS ({body})\n"
        + f"SELECT a.year AS year_from, b.year AS year_to, {cols}, b.{measure} - a.{measure} AS delta\n"
        + f"FROM y AS a JOIN y AS b ON {on}\n"
    )


SEAT_UTILIZATION_YEARLY_SQL = SCHEDULE_ROWS_SQL + SEAT_UTILIZATION_YEARLY_BODY
COURSE_ENROLLMENT_YEARLY_SQL = SCHEDULE_ROWS_SQL + COURSE_ENROLLMENT_YEARLY_BODY
WEEKDAY_MEETINGS_YEARLY_SQL = SCHEDULE_ROWS_SQL + WEEKDAY_MEETINGS_YEARLY_BODY
DAY_PART_ENROLLMENT_YEARLY_SQL = SCHEDULE_ROWS_SQL + DAY_PART_ENROLLMENT_YEARLY_BODY
DEPARTMENT_OFFERINGS_YEARLY_SQL = SCHEDULE_ROWS_SQL + DEPARTMENT_OFFERINGS_YEARLY_BODY

SEAT_UTILIZATION_CHANGE_SQL = _change_sql(SEAT_UTILIZATION_YEARLY_BODY, ["course_id"], "utilization")
COURSE_ENROLLMENT_CHANGE_SQL = _change_sql(COURSE_ENROLLMENT_YEARLY_BODY, ["course_name"], "students")
WEEKDAY_MEETINGS_CHANGE_SQL = _change_sql(
    WEEKDAY_MEETINGS_YEARLY_BODY, ["weekday", "building"], "meetings"
)
DAY_PART_ENROLLMENT_CHANGE_SQL = _change_sql(
    DAY_PART_ENROLLMENT_YEARLY_BODY, ["day_part", "building"], "students"
)
DEPARTMENT_OFFERINGS_CHANGE_SQL = _change_sql(
    DEPARTMENT_OFFERINGS_YEARLY_BODY, ["department"], "offerings"
)

COURSE_ENROLLMENT_PAIRS_SQL = (
    SCHEDULE_ROWS_SQL
    + f", y AS ({COURSE_ENROLLMENT_YEARLY_BODY})\n"
    + "SELECT a.year AS year_from, b.year AS year_to, a.course_name,\n"
    + "       a.students AS students_from, b.students AS students_to\n"
    + "FROM y AS a JOIN y AS b ON a.course_name = b.course_name AND b.year = a.year + 1\n"
)

RUN_SEAT_UTILIZATION_SQL = _change_sql(
    SEAT_UTILIZATION_YEARLY_BODY, ["course_id"], "utilization", LANDED_ROWS_SQL
)
RUN_COURSE_ENROLLMENT_SQL = _change_sql(
    COURSE_ENROLLMENT_YEARLY_BODY, ["course_name"], "students", LANDED_ROWS_SQL
)
RUN_WEEKDAY_MEETINGS_SQL = _change_sql(
    WEEKDAY_MEETINGS_YEARLY_BODY, ["weekday", "building"], "meetings", LANDED_ROWS_SQL
)
RUN_DAY_PART_ENROLLMENT_SQL = _change_sql(
    DAY_PART_ENROLLMENT_YEARLY_BODY, ["day_part", "building"], "students", LANDED_ROWS_SQL
)
RUN_DEPARTMENT_OFFERINGS_SQL = _change_sql(
    DEPARTMENT_OFFERINGS_YEARLY_BODY, ["department"], "offerings", LANDED_ROWS_SQL
)

QUARANTINE_SCHEDULE_LINES_SQL = f"""
WITH {SPLIT_LINES_CTES}
SELECT file_name, line_no, reason, line
FROM (SELECT file_name, line_no, line,
        CASE WHEN len(pieces) < 11 THEN 'short'
             WHEN len(pieces) > 11 THEN 'long'
             WHEN pieces[4] = 'term' THEN 'header'
             WHEN NOT coalesce(regexp_full_match(string_split(pieces[4], ' ')[2], '[0-9]+'), false)
               THEN 'bad_term' END AS reason
      FROM p) AS j
WHERE reason IS NOT NULL
"""

VALIDITY_SUMMARY_SQL = SCHEDULE_ROWS_SQL + """
, c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+')
                     AND enrolled_n IS NOT NULL AND capacity_n > 0) AS seat_utilization,
    count(*) FILTER (WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND course_name <> '')
      AS course_enrollment,
    count(*) FILTER (WHERE year IS NOT NULL AND days <> 'UNKWN' AND location <> 'Unknown'
                     AND building <> 'Arr') AS weekday_meetings,
    count(*) FILTER (WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND time_slot <> 'Unknown'
                     AND building <> 'Arr' AND day_part IS NOT NULL) AS day_part_enrollment,
    count(*) FILTER (WHERE year IS NOT NULL AND department <> '') AS department_offerings
  FROM s
)
SELECT 'seat_utilization' AS analysis, seat_utilization AS kept, total - seat_utilization AS dropped FROM c
UNION ALL SELECT 'course_enrollment', course_enrollment, total - course_enrollment FROM c
UNION ALL SELECT 'weekday_meetings', weekday_meetings, total - weekday_meetings FROM c
UNION ALL SELECT 'day_part_enrollment', day_part_enrollment, total - day_part_enrollment FROM c
UNION ALL SELECT 'department_offerings', department_offerings, total - department_offerings FROM c
"""

MEETING_EXPANSION_SQL = SCHEDULE_ROWS_SQL + """
SELECT col0, year,
       CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
                   WHEN 'H' THEN 'Thursday' WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday'
                   WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' END AS weekday,
       building
FROM (SELECT col0, year, building, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter
      FROM s
      WHERE year IS NOT NULL AND days <> 'UNKWN' AND location <> 'Unknown' AND building <> 'Arr') AS m
"""

DAY_PART_LABELS_SQL = SCHEDULE_ROWS_SQL + """
SELECT time_slot, any_value(day_part) AS day_part, count(*) AS sections FROM s GROUP BY time_slot
"""

SECTION_UTILIZATION_SQL = SCHEDULE_ROWS_SQL + """
SELECT col0, year, course_id, enrolled_n AS enrolled, capacity_n AS capacity,
       enrolled_n / capacity_n AS utilization
FROM s
WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+')
  AND enrolled_n IS NOT NULL AND capacity_n > 0
"""

TERM_YEAR_LABELS_SQL = SCHEDULE_ROWS_SQL + """
SELECT term, string_split(term, ' ')[1] AS season, any_value(year) AS year,
       CAST(len(string_split(term, ' ')) AS INTEGER) AS pieces, count(*) AS sections
FROM s GROUP BY term
"""

_REPORT_ROWS_BODIES = [
    ("seat_utilization", SEAT_UTILIZATION_YEARLY_BODY, ["course_id"], "utilization"),
    ("course_enrollment", COURSE_ENROLLMENT_YEARLY_BODY, ["course_name"], "students"),
    ("weekday_meetings", WEEKDAY_MEETINGS_YEARLY_BODY, ["weekday", "building"], "meetings"),
    ("day_part_enrollment", DAY_PART_ENROLLMENT_YEARLY_BODY, ["day_part", "building"], "students"),
    ("department_offerings", DEPARTMENT_OFFERINGS_YEARLY_BODY, ["department"], "offerings"),
]


def _all_report_rows_sql(rows: str) -> str:
    ctes = []
    selects = []
    for name, body, dims, measure in _REPORT_ROWS_BODIES:
        ctes.append(f"y_{name} AS ({body})")
        ykey = " || '_' || ".join(["CAST(year AS VARCHAR)"] + dims)
        selects.append(
            f"SELECT '{name}_yearly' AS report, {ykey} AS key, CAST({measure} AS DOUBLE) AS value FROM y_{name}"
        )
        on = " AND ".join([f"a.{d} = b.{d}" for d in dims] + ["b.year = a.year + 1"])
        ckey = " || '_' || ".join(
            ["CAST(a.year AS VARCHAR) || '-' || CAST(b.year AS VARCHAR)"] + [f"a.{d}" for d in dims]
        )
        selects.append(
            f"SELECT '{name}_change', {ckey}, CAST(b.{measure} - a.{measure} AS DOUBLE)"
            f" FROM y_{name} AS a JOIN y_{name} AS b ON {on}"
        )
    return rows + ", " + ", ".join(ctes) + "\n, r AS (" + "\nUNION ALL ".join(selects) + ")\n"


RUN_ALL_SCHEDULE_REPORTS_SQL = _all_report_rows_sql(LANDED_ROWS_SQL) + "SELECT report, key, value FROM r"

ORDERED_REPORT_SQL = _all_report_rows_sql(SCHEDULE_ROWS_SQL) + """
SELECT report, row_number() OVER (PARTITION BY report ORDER BY encode(key)) AS pos, key, value
FROM r
"""

# Each file's first delivery (the earliest copy of each line), split with its landing time.
_FIRST_LINES_CTES = """
l AS (
  SELECT file_name, line_no, min(landed_at) AS landed_at,
         regexp_replace(arg_min(line, landed_at), '\\r$', '') AS line
  FROM schedule_lines GROUP BY file_name, line_no
), p AS (
  SELECT file_name, line_no, landed_at, line, string_split(line, ',') AS pieces FROM l WHERE line <> ''
)
"""

INGEST_SCHEDULE_FILES_SQL = f"""
WITH {_FIRST_LINES_CTES}
SELECT file_name, line_no, landed_at,
       pieces[1] AS col0, pieces[2] AS course_id, pieces[3] AS col2, pieces[4] AS term,
       pieces[5] AS department, pieces[6] AS location, pieces[7] AS days, pieces[8] AS time_slot,
       pieces[9] AS course_name, pieces[10] AS enrolled, pieces[11] AS capacity
FROM p
"""

STREAM_QUARANTINE_LINES_SQL = f"""
WITH {_FIRST_LINES_CTES}
SELECT file_name, line_no, landed_at, reason, line
FROM (SELECT file_name, line_no, landed_at, line,
        CASE WHEN len(pieces) < 11 THEN 'short'
             WHEN len(pieces) > 11 THEN 'long'
             WHEN pieces[4] = 'term' THEN 'header'
             WHEN NOT coalesce(regexp_full_match(string_split(pieces[4], ' ')[2], '[0-9]+'), false)
               THEN 'bad_term' END AS reason
      FROM p) AS j
WHERE reason IS NOT NULL
"""

STREAM_DEPARTMENT_OFFERINGS_SQL = LANDED_ROWS_SQL + DEPARTMENT_OFFERINGS_YEARLY_BODY
STREAM_WEEKDAY_MEETINGS_SQL = LANDED_ROWS_SQL + WEEKDAY_MEETINGS_YEARLY_BODY


def _yearly_rows_sql(rows: str) -> str:
    selects = []
    ctes = []
    for name, body, dims, measure in _REPORT_ROWS_BODIES:
        ctes.append(f"y_{name} AS ({body})")
        dim2 = dims[1] if len(dims) > 1 else "CAST(NULL AS VARCHAR)"
        selects.append(
            f"SELECT '{name}_yearly' AS report, year, {dims[0]} AS dim1, {dim2} AS dim2, "
            f"CAST({measure} AS DOUBLE) AS value FROM y_{name}"
        )
    return rows + ", " + ", ".join(ctes) + "\n" + "\nUNION ALL ".join(selects)


INCREMENTAL_YEARLY_REFRESH_SQL = _yearly_rows_sql(LANDED_ROWS_SQL)

# Raw fields kept as they are, next to the values the rules read from them.
_RAW_ROWS_SQL = """
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(string_split(coalesce(term, ''), ' ')[2], ''), '[0-9]+')
         THEN TRY_CAST(string_split(coalesce(term, ''), ' ')[2] AS INTEGER) END AS year,
    split_part(coalesce(location, ''), ' ', 1) AS building,
    CASE WHEN regexp_full_match(coalesce(enrolled, ''), '[0-9]+') THEN TRY_CAST(enrolled AS BIGINT) END AS enrolled_n,
    CASE WHEN regexp_full_match(coalesce(capacity, ''), '[0-9]+') THEN TRY_CAST(capacity AS BIGINT) END AS capacity_n,
    CASE WHEN lower(coalesce(time_slot, '')) LIKE '%before%' OR lower(coalesce(time_slot, '')) LIKE '%am%' THEN 'Morning'
         WHEN lower(coalesce(time_slot, '')) IN ('', '1', '2', '3') THEN NULL
         WHEN substr(lower(coalesce(time_slot, '')), 1, 2) IN ('12', '1:', '2:', '3:') THEN 'AfterNoon'
         ELSE 'Evening' END AS day_part
  FROM class_sections
)
"""


def _kept_rows_sql(condition: str) -> str:
    return _RAW_ROWS_SQL + f"""
SELECT col0, course_id, col2, term, department, location, days, time_slot, course_name,
       enrolled, capacity, year
FROM r WHERE {condition}
"""


UTILIZATION_ROWS_SQL = _kept_rows_sql(
    "year IS NOT NULL AND coalesce(regexp_full_match(course_id, '[0-9]+'), false) AND enrolled_n IS NOT NULL AND capacity_n > 0"
)
ENROLLMENT_ROWS_SQL = _kept_rows_sql("year IS NOT NULL AND enrolled_n IS NOT NULL AND coalesce(course_name, '') <> ''")
MEETING_ROWS_SQL = _kept_rows_sql(
    "year IS NOT NULL AND coalesce(days, '') <> 'UNKWN' AND coalesce(location, '') <> 'Unknown' AND building <> 'Arr'"
)
TIMED_ROWS_SQL = _kept_rows_sql(
    "year IS NOT NULL AND enrolled_n IS NOT NULL AND coalesce(time_slot, '') <> 'Unknown' AND building <> 'Arr' "
    "AND day_part IS NOT NULL"
)
DEPARTMENT_ROWS_SQL = _kept_rows_sql("year IS NOT NULL AND coalesce(department, '') <> ''")

READ_SCHEDULE_SQL = f"""
WITH {SPLIT_LINES_CTES}
SELECT pieces[1] AS col0, pieces[2] AS course_id, pieces[3] AS col2, pieces[4] AS term,
       pieces[5] AS department, pieces[6] AS location, pieces[7] AS days, pieces[8] AS time_slot,
       pieces[9] AS course_name, pieces[10] AS enrolled, pieces[11] AS capacity
FROM p
"""

# Every line of every report beside all rows extracted up to each year in which one of its rows was.
YEARLY_REPORT_REVISIONS_SQL = SCHEDULE_ROWS_SQL + """
, x AS (SELECT *, year(extracted_at) AS ao FROM s WHERE year IS NOT NULL),
c AS (
  SELECT 'seat_utilization_yearly' AS report, year, course_id AS dim1, NULL AS dim2, ao, enrolled_n / capacity_n AS v FROM x
  WHERE regexp_full_match(course_id, '[0-9]+') AND enrolled_n IS NOT NULL AND capacity_n > 0
  UNION ALL SELECT 'course_enrollment_yearly', year, course_name, NULL, ao, enrolled_n FROM x WHERE enrolled_n IS NOT NULL AND course_name <> ''
  UNION ALL SELECT 'weekday_meetings_yearly', year,
    CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday' WHEN 'F' THEN 'Friday'
      WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' ELSE 'Thursday' END, building, ao, 1
  FROM (SELECT *, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter FROM x
        WHERE days <> 'UNKWN' AND location <> 'Unknown' AND building <> 'Arr') AS y
  UNION ALL SELECT 'day_part_enrollment_yearly', year, day_part, building, ao, enrolled_n FROM x
  WHERE enrolled_n IS NOT NULL AND time_slot <> 'Unknown' AND building <> 'Arr' AND day_part IS NOT NULL
  UNION ALL SELECT 'department_offerings_yearly', year, department, NULL, ao, 1 FROM x WHERE department <> ''
), k AS (SELECT DISTINCT report, year, dim1, dim2, ao FROM c),
r AS (
  SELECT k.*, CASE WHEN k.report = 'seat_utilization_yearly' THEN avg(c.v) ELSE sum(c.v) END AS value
  FROM k JOIN c ON c.report = k.report AND c.year = k.year AND c.dim1 = k.dim1 AND c.dim2 IS NOT DISTINCT FROM k.dim2 AND c.ao <= k.ao
  GROUP BY k.report, k.year, k.dim1, k.dim2, k.ao
)
SELECT report, year, dim1, dim2, ao AS as_of_year, CAST(value AS DOUBLE) AS value,
       CAST(lag(value) OVER (PARTITION BY report, year, dim1, dim2 ORDER BY ao) AS DOUBLE) AS previous_value
FROM r
"""

_PROFILED = """
SELECT '{c}' AS field, count(*) FILTER ({c} IS NULL) AS nulls, count(*) FILTER ({c} = '') AS empties,
  count(*) FILTER ({c} IN ('Unknown', 'UNKWN')) AS unknowns,
  count(*) FILTER ({c}[1] IN (' ', chr(9), chr(10), chr(13)) OR {c}[-1] IN (' ', chr(9), chr(10), chr(13))) AS padded,
  count(*) FILTER (regexp_full_match({c}, '[0-9]+')) AS numeric, count(DISTINCT {c}) AS distinct_values,
  min(length({c})) AS min_length, max(length({c})) AS max_length,
  (SELECT {c} FROM class_sections WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, encode({c}) LIMIT 1) AS top_value,
  coalesce((SELECT count(*) FROM class_sections WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY 1 DESC LIMIT 1), 0) AS top_count
FROM class_sections"""

SCHEDULE_FIELD_PROFILE_SQL = " UNION ALL ".join(_PROFILED.format(c=c) for c in SCHEDULE_FIELDS)

ENROLLMENT_CHANGE_DRIVERS_SQL = SCHEDULE_ROWS_SQL + """
, c AS (
  SELECT department, course_name, year, count(*) AS n, sum(enrolled_n) AS st, avg(enrolled_n) AS m FROM s
  WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND course_name <> '' AND department <> '' GROUP BY ALL
), d AS (SELECT department, year, sum(st) AS st FROM c GROUP BY ALL)
SELECT a.year AS year_from, b.year AS year_to, a.department, CAST(b.st - a.st AS BIGINT) AS delta,
  CAST(coalesce((SELECT sum(st) FROM c WHERE c.department = a.department AND c.year = b.year AND NOT EXISTS (
    SELECT 1 FROM c AS o WHERE o.department = c.department AND o.course_name = c.course_name AND o.year = a.year)), 0) AS BIGINT) AS new_courses,
  CAST(-coalesce((SELECT sum(st) FROM c WHERE c.department = a.department AND c.year = a.year AND NOT EXISTS (
    SELECT 1 FROM c AS o WHERE o.department = c.department AND o.course_name = c.course_name AND o.year = b.year)), 0) AS BIGINT) AS dropped_courses,
  coalesce((SELECT sum((y.n - x.n) * (x.m + y.m) / 2) FROM c AS x JOIN c AS y USING (department, course_name)
            WHERE x.department = a.department AND x.year = a.year AND y.year = b.year), 0) AS section_effect,
  coalesce((SELECT sum((y.m - x.m) * (x.n + y.n) / 2) FROM c AS x JOIN c AS y USING (department, course_name)
            WHERE x.department = a.department AND x.year = a.year AND y.year = b.year), 0) AS size_effect
FROM d AS a JOIN d AS b ON a.department = b.department AND b.year = a.year + 1
"""
