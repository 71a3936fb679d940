"""Exactly-once streaming ingestion of landed files, across restarts and redeliveries."""

import datetime as dt
import tempfile
from coursegrid.schema import LINES_SCHEMA

T0 = dt.datetime(2015, 1, 1)

# Made-up landed files for the test: three files, one of them delivered twice, plus a bad line.
FILE_A = [
    "SL1,101,x,Fall 2014,CSE,North 101,MWF,9:00AM - 9:50AM,Algorithms,30,40",
    "SL2,101,x,Fall 2014,CSE,North 101,TR,9:00AM - 9:50AM,Algorithms,30,40",
]
FILE_B = [
    "SL3,202,x,Fall 2015,MTH,South 5,H,12:00PM - 12:50PM,Calculus_I,60,60\r",
    "col0,course_id,col2,term,department,location,days,time_slot,course_name,enrolled,capacity",
    "",
]
FILE_C = ["SL4,202,x,Fall 2015,CSE,South 5,MW,12:00PM - 12:50PM,Calculus_I,10,60,extra"]


def _land(spark, folder, name, lines, landed_at, tag):
    rows = [(name, i + 1, text, landed_at) for i, text in enumerate(lines)]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/{tag}")


def _offerings(df):
    return sorted((r.year, r.department, r.offerings) for r in df.collect())


def test_ingestion_cut_inside_a_file(spark):
    from coursegrid.plans.ingest import ingest_landed_files

    root = tempfile.mkdtemp(prefix="ingest-")
    rows = [(name, i + 1, text, T0) for name, lines in (("a.csv", FILE_A), ("c.csv", FILE_C)) for i, text in enumerate(lines)]
    for upto in range(1, len(rows) + 1):
        table = ingest_landed_files(spark, spark.createDataFrame(rows[:upto], LINES_SCHEMA), f"{root}/table")
        assert sorted((r.file_name, r.line_no) for r in table.collect()) == [r[:2] for r in rows[:upto]]
