"""Independent SQL statements of the room reports, used to test the DataFrame plans."""

from __future__ import annotations

from coursegrid.plans.schedule_reports_sql import SCHEDULE_ROWS_SQL

# Minutes after midnight of a strict 'H:MMXM' clock text, NULL otherwise.
_CLOCK = """CASE WHEN regexp_full_match({t}, '(1[0-2]|[1-9]):[0-5][0-9](AM|PM)')
  THEN (CAST(split_part({t}, ':', 1) AS INTEGER) % 12
        + CASE WHEN suffix({t}, 'PM') THEN 12 ELSE 0 END) * 60
       + CAST(substr(split_part({t}, ':', 2), 1, 2) AS INTEGER) END"""

_SLOTS = SCHEDULE_ROWS_SQL + f"""
, sl AS (
  SELECT *, {_CLOCK.format(t="split_part(time_slot, ' - ', 1)")} AS st,
            {_CLOCK.format(t="split_part(time_slot, ' - ', 2)")} AS en,
         regexp_full_match(time_slot, '[0-9]{{1,2}}:[0-9]{{2}}[AP]M - [0-9]{{1,2}}:[0-9]{{2}}[AP]M') AS shaped
  FROM s
), t AS (SELECT * FROM sl WHERE shaped AND st IS NOT NULL AND en IS NOT NULL AND en > st)
"""

_WEEKDAY = """CASE letter WHEN 'M' THEN 'Monday' WHEN 'T' THEN 'Tuesday' WHEN 'W' THEN 'Wednesday'
  WHEN 'H' THEN 'Thursday' WHEN 'R' THEN 'Thursday' WHEN 'F' THEN 'Friday'
  WHEN 'S' THEN 'Saturday' WHEN 'U' THEN 'Sunday' END"""

_ROOMS = "(SELECT *, building || ' ' || room AS location FROM rooms)"

ROOM_CAPACITY_VIOLATIONS_SQL = SCHEDULE_ROWS_SQL + f"""
, seats AS (SELECT location, max(seats) AS seats FROM {_ROOMS} AS r WHERE seats IS NOT NULL GROUP BY location)
SELECT s.col0, s.term, s.location, s.enrolled_n AS enrolled, seats.seats
FROM s JOIN seats USING (location)
WHERE s.year IS NOT NULL AND s.enrolled_n IS NOT NULL AND s.enrolled_n > seats.seats
"""

ROOM_DOUBLE_BOOKINGS_SQL = _SLOTS + f"""
, r AS (
  SELECT DISTINCT col0, term, location, st, en, {_WEEKDAY} AS weekday
  FROM (SELECT *, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter FROM t
        WHERE year IS NOT NULL AND location NOT IN ('', 'Unknown', 'Online') AND building <> 'Arr') AS x
)
SELECT DISTINCT a.col0 AS col0_a, b.col0 AS col0_b, a.term, a.location
FROM r AS a JOIN r AS b
  ON a.term = b.term AND a.location = b.location AND a.weekday = b.weekday
 AND a.col0 < b.col0 AND a.st < b.en AND b.st < a.en
"""

UNUSED_ROOMS_SQL = SCHEDULE_ROWS_SQL + f"""
, yrs AS (SELECT DISTINCT year FROM s WHERE year IS NOT NULL)
SELECT yrs.year, r.room_id FROM yrs, {_ROOMS} AS r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.year = yrs.year AND s.location = r.location)
"""

ROOM_WEEKLY_HOURS_SQL = _SLOTS + f"""
, p AS (SELECT DISTINCT building, room, location FROM {_ROOMS} AS r)
SELECT t.year, p.building, p.room,
       CAST(sum((t.en - t.st) * len(regexp_extract_all(t.days, '[MTWHRFSU]'))) AS BIGINT) AS booked_minutes
FROM t JOIN p ON t.location = p.location
WHERE t.year IS NOT NULL
GROUP BY 1, 2, 3
"""

PEAK_HOUR_LOAD_SQL = _SLOTS + f"""
, d AS (
  SELECT DISTINCT col0, rid, year, building, st, en, enrolled_n, {_WEEKDAY} AS weekday
  FROM (SELECT *, row_number() OVER () AS rid, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter
        FROM t WHERE year IS NOT NULL AND enrolled_n IS NOT NULL AND building <> 'Arr') AS x
), h AS (SELECT unnest(range(0, 24)) AS hour)
SELECT d.year, d.weekday, d.building, CAST(h.hour AS INTEGER) AS hour, CAST(sum(d.enrolled_n) AS BIGINT) AS students
FROM d JOIN h ON h.hour * 60 < d.en AND (h.hour + 1) * 60 > d.st
GROUP BY 1, 2, 3, 4
"""

UNKNOWN_BUILDINGS_SQL = SCHEDULE_ROWS_SQL + """
SELECT building, count(*) AS sections,
       EXISTS (SELECT 1 FROM rooms AS r WHERE lower(r.building) = lower(s.building)) AS case_match
FROM s
WHERE year IS NOT NULL AND building NOT IN ('', 'Arr', 'Unknown', 'Online')
  AND NOT EXISTS (SELECT 1 FROM rooms AS r WHERE r.building = s.building)
GROUP BY building
"""

# A free stretch starts at midnight or where a class ends, if no class covers that minute, and lasts to
# the next start.
ROOM_FREE_PERIODS_SQL = _SLOTS + f"""
, p AS (SELECT DISTINCT building, room, location FROM {_ROOMS} AS r),
b AS (
  SELECT DISTINCT term, location, st, en, {_WEEKDAY} AS weekday
  FROM (SELECT *, unnest(regexp_extract_all(days, '[MTWHRFSU]')) AS letter FROM t WHERE year IS NOT NULL) AS x
  WHERE location IN (SELECT location FROM p)
), d AS (
  SELECT * FROM (SELECT DISTINCT term, location FROM b)
  CROSS JOIN (SELECT unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS weekday)
), f AS (SELECT term, location, weekday, 0 AS at FROM d UNION SELECT term, location, weekday, en FROM b)
SELECT f.term, p.building, p.room, f.weekday, f.at AS free_from,
       coalesce((SELECT min(st) FROM b WHERE b.term = f.term AND b.location = f.location AND b.weekday = f.weekday AND st > f.at), 1440) AS free_to
FROM f JOIN p USING (location)
WHERE f.at < 1440
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.term = f.term AND b.location = f.location AND b.weekday = f.weekday AND st <= f.at AND en > f.at)
"""

ROOM_UTILIZATION_YEARLY_SQL = SCHEDULE_ROWS_SQL + f"""
, p AS (SELECT building, room, location, max(seats) AS seats FROM {_ROOMS} AS r GROUP BY ALL HAVING max(seats) > 0)
SELECT s.year, p.building, p.room, p.seats, count(*) AS sections, CAST(sum(s.enrolled_n) AS BIGINT) AS students,
       avg(s.enrolled_n / p.seats) AS utilization
FROM s JOIN p ON s.location = p.location
WHERE s.year IS NOT NULL AND s.enrolled_n IS NOT NULL
GROUP BY ALL
"""
