"""Independent SQL statements of the record-level reports, used to test the DataFrame plans.

These replay each record's events in order with window functions over reset segments (and an
as-of join for change bases), a different formulation from the library's per-record aggregates.
"""

from __future__ import annotations

from coursegrid.plans.schedule_reports_sql import _schedule_rows

FIELDS = "course_id, col2, term, department, location, days, time_slot, course_name, enrolled, capacity"
_F = [f.strip() for f in FIELDS.split(",")]

CURRENT_SECTIONS_SQL = """
SELECT col0, course_id, col2, term, department, location, days, time_slot, course_name,
       enrolled, capacity, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY col0 ORDER BY extracted_at DESC) AS rn
      FROM class_sections) AS t
WHERE rn = 1
"""

_FIELD_VALUES = ",\n  ".join(
    f"coalesce(arg_max({f}, rn) FILTER (WHERE op = 'U' AND {f} IS NOT NULL), "
    f"max({f}) FILTER (WHERE op IN ('E', 'I'))) AS {f}"
    for f in _F
)

APPLY_SECTION_CHANGES_SQL = f"""
WITH base AS ({CURRENT_SECTIONS_SQL}),
ch AS (SELECT DISTINCT * FROM section_changes),
ev AS (
  SELECT col0, extracted_at AS t, 0 AS kind, CAST(0 AS BIGINT) AS cid, 'E' AS op, {FIELDS} FROM base
  UNION ALL
  SELECT c.col0, c.changed_at, 1, c.change_id, c.op,
         {", ".join("c." + f for f in _F)}
  FROM ch AS c LEFT JOIN base AS b ON b.col0 = c.col0
  WHERE b.col0 IS NULL OR c.changed_at > b.extracted_at
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY col0 ORDER BY t, kind, cid) AS rn,
         sum(CASE WHEN op IN ('E', 'I', 'D') THEN 1 ELSE 0 END)
           OVER (PARTITION BY col0 ORDER BY t, kind, cid ROWS UNBOUNDED PRECEDING) AS seg
  FROM ev
),
last_seg AS (SELECT col0, max(seg) AS seg FROM o GROUP BY col0),
s AS (SELECT o.* FROM o JOIN last_seg USING (col0, seg) WHERE o.seg > 0)
SELECT col0,
  {_FIELD_VALUES},
  max(t) AS updated_at
FROM s
GROUP BY col0
HAVING arg_min(op, rn) IN ('E', 'I')
"""

SECTION_HISTORY_SQL = f"""
WITH ext AS (
  SELECT col0, extracted_at, {", ".join(f"arg_max({f}, hash({FIELDS})) AS {f}" for f in _F)}
  FROM class_sections GROUP BY col0, extracted_at
),
ch AS (SELECT DISTINCT * FROM section_changes),
ev AS (
  SELECT col0, extracted_at AS t, 0 AS kind, CAST(0 AS BIGINT) AS cid, 'E' AS op, {FIELDS} FROM ext
  UNION ALL
  SELECT col0, changed_at, 1, change_id, op, {FIELDS} FROM ch
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY col0 ORDER BY t, kind, cid) AS rn,
         sum(CASE WHEN op IN ('E', 'I', 'D') THEN 1 ELSE 0 END)
           OVER (PARTITION BY col0 ORDER BY t, kind, cid ROWS UNBOUNDED PRECEDING) AS seg
  FROM ev
),
segs AS (SELECT col0, seg, arg_min(op, rn) AS seg_op FROM o WHERE seg > 0 GROUP BY col0, seg),
j AS (
  SELECT o.*, cur.seg_op AS cur_op, prev.seg_op AS prev_op
  FROM o LEFT JOIN segs AS cur ON cur.col0 = o.col0 AND cur.seg = o.seg
         LEFT JOIN segs AS prev ON prev.col0 = o.col0 AND prev.seg = o.seg - 1
),
a AS (
  SELECT *,
    CASE WHEN op IN ('E', 'I') THEN true
         WHEN op = 'D' THEN coalesce(prev_op IN ('E', 'I'), false)
         ELSE coalesce(cur_op IN ('E', 'I'), false) END AS acts
  FROM j
),
v AS (
  SELECT col0, t, kind, cid, op, rn,
    {", ".join(
        f"coalesce(last_value(CASE WHEN op = 'U' THEN {f} END IGNORE NULLS) OVER "
        f"(PARTITION BY col0, seg ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({f}) OVER (PARTITION BY col0, seg ORDER BY rn)) AS {f}"
        for f in _F)}
  FROM a WHERE acts
)
SELECT col0,
       CAST(row_number() OVER (PARTITION BY col0 ORDER BY rn) AS INTEGER) AS version,
       t AS valid_from,
       lead(t) OVER (PARTITION BY col0 ORDER BY rn) AS valid_to,
       op = 'D' AS deleted,
       {", ".join(f"CASE WHEN op = 'D' THEN NULL ELSE {f} END AS {f}" for f in _F)}
FROM v
"""

CHANGE_BASE_ASOF_SQL = """
WITH ch AS (SELECT DISTINCT * FROM section_changes)
SELECT ch.change_id, ch.col0, ch.op, ch.changed_at,
       cs.extracted_at AS base_extracted_at, cs.enrolled AS base_enrolled,
       ch.enrolled AS new_enrolled,
       CASE WHEN regexp_full_match(ch.enrolled, '[0-9]+') AND regexp_full_match(cs.enrolled, '[0-9]+')
            THEN TRY_CAST(ch.enrolled AS BIGINT) - TRY_CAST(cs.enrolled AS BIGINT) END AS enrolled_delta
FROM ch ASOF LEFT JOIN class_sections AS cs
  ON ch.col0 = cs.col0 AND ch.changed_at >= cs.extracted_at
"""

ORPHAN_SECTION_CHANGES_SQL = """
SELECT DISTINCT change_id, col0, op, changed_at, received_at
FROM section_changes AS c
WHERE op IN ('U', 'D')
  AND NOT EXISTS (SELECT 1 FROM class_sections AS s WHERE s.col0 = c.col0)
  AND NOT EXISTS (SELECT 1 FROM section_changes AS i WHERE i.op = 'I' AND i.col0 = c.col0)
"""

CURRENT_SEAT_UTILIZATION_YEARLY_SQL = _schedule_rows(
    f"({APPLY_SECTION_CHANGES_SQL}) AS cur", "updated_at"
) + """
SELECT year, course_id, avg(enrolled_n / capacity_n) AS utilization, count(*) AS sections
FROM s
WHERE year IS NOT NULL AND regexp_full_match(course_id, '[0-9]+')
  AND enrolled_n IS NOT NULL AND capacity_n > 0
GROUP BY year, course_id
"""

LATE_EXTRACTIONS_YEARLY_SQL = _schedule_rows("class_sections") + """
SELECT year, count(*) AS sections,
       count(*) FILTER (WHERE extracted_at >= make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) AS late_sections,
       max(extracted_at) AS last_extracted_at
FROM s WHERE year IS NOT NULL GROUP BY year
"""

HOURLY_CHANGE_COUNTS_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, count(DISTINCT change_id) AS changes
FROM section_changes GROUP BY 1, 2
"""

FULL_SECTION_ALERTS_SQL = f"""
WITH base AS ({CURRENT_SECTIONS_SQL}),
ch AS (SELECT DISTINCT * FROM section_changes),
ev AS (
  SELECT col0, extracted_at AS t, 0 AS kind, CAST(0 AS BIGINT) AS cid, 'E' AS op, enrolled, capacity FROM base
  UNION ALL
  SELECT c.col0, c.changed_at, 1, c.change_id, c.op,
         CASE WHEN c.op = 'D' THEN NULL ELSE c.enrolled END,
         CASE WHEN c.op = 'D' THEN NULL ELSE c.capacity END
  FROM ch AS c LEFT JOIN base AS b ON b.col0 = c.col0
  WHERE b.col0 IS NULL OR c.changed_at > b.extracted_at
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY col0 ORDER BY t, kind, cid) AS rn,
         sum(CASE WHEN op IN ('E', 'I', 'D') THEN 1 ELSE 0 END)
           OVER (PARTITION BY col0 ORDER BY t, kind, cid ROWS UNBOUNDED PRECEDING) AS seg
  FROM ev
),
st AS (
  SELECT *, first_value(op) OVER (PARTITION BY col0, seg ORDER BY rn) AS seg_op,
    coalesce(last_value(CASE WHEN op = 'U' THEN enrolled END IGNORE NULLS)
               OVER (PARTITION BY col0, seg ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(enrolled) OVER (PARTITION BY col0, seg ORDER BY rn)) AS e,
    coalesce(last_value(CASE WHEN op = 'U' THEN capacity END IGNORE NULLS)
               OVER (PARTITION BY col0, seg ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(capacity) OVER (PARTITION BY col0, seg ORDER BY rn)) AS c
  FROM o
),
f AS (
  SELECT *, coalesce(seg > 0 AND seg_op IN ('E', 'I') AND regexp_full_match(e, '[0-9]+')
                     AND regexp_full_match(c, '[0-9]+') AND TRY_CAST(c AS BIGINT) > 0
                     AND TRY_CAST(e AS BIGINT) >= TRY_CAST(c AS BIGINT), false) AS is_full
  FROM st
),
g AS (SELECT *, coalesce(lag(is_full) OVER (PARTITION BY col0 ORDER BY rn), false) AS was FROM f)
SELECT col0, arg_min(cid, rn) AS change_id, arg_min(t, rn) AS changed_at
FROM g WHERE kind = 1 AND is_full AND NOT was GROUP BY col0
"""

# One row per section of each course, largest first, with the seats of those before it.
SURPLUS_SECTIONS_SQL = f"""
WITH c AS (
  SELECT term, course_id, CAST(enrolled AS BIGINT) AS e, CAST(capacity AS BIGINT) AS c FROM ({CURRENT_SECTIONS_SQL}) AS t
  WHERE regexp_full_match(coalesce(string_split(term, ' ')[2], ''), '[0-9]+') AND regexp_full_match(course_id, '[0-9]+')
    AND regexp_full_match(enrolled, '[0-9]+') AND regexp_full_match(capacity, '[0-9]+') AND CAST(capacity AS BIGINT) > 0
), w AS (
  SELECT *, sum(e) OVER (PARTITION BY term, course_id) AS students,
    sum(c) OVER (PARTITION BY term, course_id ORDER BY c DESC ROWS UNBOUNDED PRECEDING) - c AS before
  FROM c
)
SELECT term, course_id, count(*) AS sections, CAST(sum(e) AS BIGINT) AS students, CAST(sum(c) AS BIGINT) AS seats,
       count(*) FILTER (before < students) AS needed, count(*) FILTER (before >= students) AS surplus
FROM w GROUP BY term, course_id
"""
