"""Names and types shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven positional fields of a schedule line, in file order.
SCHEDULE_FIELDS: list[str] = [
    "col0",
    "course_id",
    "col2",
    "term",
    "department",
    "location",
    "days",
    "time_slot",
    "course_name",
    "enrolled",
    "capacity",
]

# The ten fields a registrar change can set (every schedule field but the record number).
RECORD_FIELDS: list[str] = SCHEDULE_FIELDS[1:]

SCHEDULE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SCHEDULE_FIELDS])

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), False),
        T.StructField("col0", T.StringType(), False),
        T.StructField("op", T.StringType(), False),
        *[T.StructField(c, T.StringType(), True) for c in RECORD_FIELDS],
        T.StructField("changed_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)
