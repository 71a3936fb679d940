import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursegrid.operators.analyses import ANALYSES
from coursegrid.plans import ingest, jobs, refresh
from coursegrid.plans import schedule_reports_sql as sql
from coursegrid.sources.tables import read_table
from tests.compare import duckdb_rows, normalized

YEARLY_SQL = {
    "seat_utilization_yearly": sql.SEAT_UTILIZATION_YEARLY_SQL,
    "course_enrollment_yearly": sql.COURSE_ENROLLMENT_YEARLY_SQL,
    "weekday_meetings_yearly": sql.WEEKDAY_MEETINGS_YEARLY_SQL,
    "day_part_enrollment_yearly": sql.DAY_PART_ENROLLMENT_YEARLY_SQL,
    "department_offerings_yearly": sql.DEPARTMENT_OFFERINGS_YEARLY_SQL,
}


def _unsafe(text):
    return any(ch in text for ch in "\t\r\n")


@pytest.mark.parametrize("which", ["odd_dir", "sf_mid"])
def test_yearly_reports_round_trip(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    out = tempfile.mkdtemp(prefix="reports-")
    written = jobs.write_yearly_reports(spark, tables_dir, out + "/r").collect()
    back = jobs.read_yearly_reports(spark, out + "/r").collect()
    got = normalized((r.report, r.year, r.dim1, r.dim2, r.value) for r in back)
    want_rows = []
    for a in ANALYSES:
        for row in duckdb_rows(tables_dir, YEARLY_SQL[a.yearly_name]):
            dims = [str(v) for v in row[1:-1]]
            if any(_unsafe(d) for d in dims):
                continue
            dim2 = dims[1] if len(dims) > 1 else None
            want_rows.append((a.yearly_name, row[0], dims[0], dim2, float(row[-1])))
    assert got == normalized(want_rows)
    assert len(written) == len(back)


def test_unwritable_keys_are_listed(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="reports-") + "/r"
    jobs.write_yearly_reports(spark, odd_dir, out).collect()
    listed = spark.read.parquet(out + "/course_enrollment_yearly_unwritable").collect()
    names = [r[0] for r in duckdb_rows(odd_dir, sql.COURSE_ENROLLMENT_YEARLY_SQL)]
    expected = sum(1 for r in duckdb_rows(odd_dir, sql.COURSE_ENROLLMENT_YEARLY_SQL) if _unsafe(r[1]))
    assert len(listed) == expected
    assert names  # the table is not empty


def test_existing_output_is_refused(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    os.makedirs(os.path.join(out, "seat_utilization_yearly"))
    with pytest.raises(FileExistsError):
        jobs.run_seat_utilization(spark, odd_dir, out)
    # Nothing else was written next to the existing folder.
    assert sorted(os.listdir(out)) == ["seat_utilization_yearly"]


def test_change_report_lines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="reports-") + "/c"
    rows = jobs.write_change_reports(spark, odd_dir, out).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append(r)
    assert set(by_report) == {a.change_name for a in ANALYSES}
    want = duckdb_rows(odd_dir, sql.DEPARTMENT_OFFERINGS_CHANGE_SQL)
    want_lines = {
        (f"{r[0]}-{r[1]}_{r[2]}", str(r[3])) for r in want if not _unsafe(r[2])
    }
    got = {(r.key, r.value) for r in by_report["department_offerings_change"]}
    assert got == want_lines
    # Lines in each written folder are in key-byte order, part by part.
    text = []
    for part in sorted(glob.glob(out + "/department_offerings_change/part-*")):
        with open(part, "rb") as file:
            text += [line.split(b"\t")[0] for line in file.read().splitlines()]
    assert text == sorted(text) and len(text) == len(want_lines)


@pytest.mark.parametrize("stop_at", range(3))
def test_a_stopped_job_can_run_again_into_its_folder(spark, odd_dir, monkeypatch, stop_at):
    out = tempfile.mkdtemp(prefix="reports-") + "/offerings"
    steps = {"left": stop_at}

    def stopping(function):
        def run(*args, **kwargs):
            if steps["left"] == 0:
                raise RuntimeError("stopped")
            steps["left"] -= 1
            return function(*args, **kwargs)

        return run

    with monkeypatch.context() as patched:
        patched.setattr(jobs.reports, "write_text_report", stopping(jobs.reports.write_text_report))
        patched.setattr(jobs.storage, "publish", stopping(jobs.storage.publish) if stop_at == 2 else jobs.storage.publish)
        with pytest.raises(RuntimeError):
            jobs.run_department_offerings(spark, odd_dir, out)
    assert not os.path.exists(out)
    jobs.run_department_offerings(spark, odd_dir, out)
    names = ["department_offerings_change", "department_offerings_yearly"]
    assert sorted(os.listdir(out)) == sorted(n + end for n in names for end in ("", "_unwritable"))


def test_all_reports_list_what_text_cannot_hold(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="reports-") + "/all"
    rows = Counter(r.report for r in jobs.run_all_schedule_reports(spark, odd_dir, out).select("report").collect())
    for name, expected in rows.items():
        assert spark.read.text(f"{out}/{name}").count() + spark.read.parquet(f"{out}/{name}_unwritable").count() == expected


def test_job_over_text_files(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    lines = [
        "SL1,10001,A,Fall 2014,CS,Alder 1,MWF,9:00AM - 9:50AM,Logic,10,20",
        "SL2,10001,A,Fall 2015,CS,Alder 1,MWF,9:00AM - 9:50AM,Logic,15,20,one more\r",
        "SL3,10001,A,Fall 2015",
        "",
        'SL4,10001,A,Fall 2015,CS,Alder 1,MWF,9:00AM - 9:50AM,"Logic, again",5,20',
    ]
    with open(folder + "/export.csv", "w", newline="") as file:
        file.write("\n".join(lines))
    fields = {r.col0: r for r in jobs.read_schedule_files(spark, folder).collect()}
    assert set(fields) == {"SL1", "SL2", "SL3", "SL4"}
    assert fields["SL2"].capacity == "20" and fields["SL3"].department == ""
    assert (fields["SL4"].course_name, fields["SL4"].enrolled, fields["SL4"].capacity) == ('"Logic', ' again"', "5")
    change = jobs.run_schedule_files(spark, folder, "seat_utilization", folder + "-out").collect()
    assert [(r.year_from, r.course_id, round(r.delta, 9)) for r in change] == [(2014, "10001", 0.25)]


def test_folder_import_reads_subfolders_and_all_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    out = tempfile.mkdtemp(prefix="import-") + "/schedule"
    os.makedirs(folder + "/2014/fall=1")
    files = {
        "a.csv": "R1,1,A,Fall 2014\r\rR2,2,A,Fall\r\n   \n\n",
        "2014/b.txt": 'R3,3,A,2014 Fall,CS,Alder 1,M,TBA,"Art, Modern",5,20,x',
        "2014/fall=1/c": "R1,1,A,Fall 2014\n,,,Fall 2015,\n",
    }
    for name, text in files.items():
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(text)
    rows = Counter(tuple(r) for r in jobs.import_schedule_folder(spark, folder, out).collect())
    empty = ("",) * 7
    assert rows == {
        ("R1", "1", "A", "Fall 2014", *empty, 2014): 2,
        ("R2", "2", "A", "Fall", *empty, None): 1,
        ("   ", "", "", "", *empty, None): 1,
        ("", "", "", "Fall 2015", *empty, 2015): 1,
        ("R3", "3", "A", "2014 Fall", "CS", "Alder 1", "M", "TBA", '"Art', ' Modern"', "5", None): 1,
    }
    with pytest.raises(FileExistsError):
        jobs.import_schedule_folder(spark, folder, out)


def test_lines_of_files_landed_once_are_not_shuffled(spark, odd_dir):
    parsed = ingest.parse_schedule_lines(spark, odd_dir)
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    once = plan[plan.index("Union") :].split("HashAggregate")[0].split("SortAggregate")[0]
    assert "LeftAnti" in once and "Exchange hashpartitioning" not in once


def test_ingestion_is_the_same_in_one_run_or_several(spark, odd_dir):
    lines = read_table(spark, odd_dir, "schedule_lines")
    starts = sorted(r[0] for r in lines.filter(F.col("line_no") == 1).select("landed_at").collect())
    cuts = [starts[len(starts) // 3], starts[2 * len(starts) // 3]]
    whole = tempfile.mkdtemp(prefix="ingest-")
    split = tempfile.mkdtemp(prefix="ingest-")
    once = ingest.ingest_landed_files(spark, lines, whole).collect()
    parts = [
        lines.filter(F.col("landed_at") < cuts[0]),
        lines.filter((F.col("landed_at") >= cuts[0]) & (F.col("landed_at") < cuts[1])),
        lines.filter(F.col("landed_at") >= cuts[1]),
    ]
    for part in parts:
        result = ingest.ingest_landed_files(spark, part, split)
    # Running the last part again (a restart after it committed) changes nothing.
    again = ingest.ingest_landed_files(spark, parts[-1], split).collect()
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, once))
    assert sorted(map(tuple, again)) == sorted(map(tuple, once))


def test_refresh_is_the_same_in_one_run_or_after_a_stop(spark, odd_dir, monkeypatch):
    lines = read_table(spark, odd_dir, "schedule_lines")
    once = refresh.refresh_yearly_tables(spark, lines, tempfile.mkdtemp(prefix="refresh-")).collect()
    state = tempfile.mkdtemp(prefix="refresh-")
    refresh.refresh_yearly_tables(spark, lines.where("line_no % 2 = 0"), state)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, "ANALYSES", [None])
        with pytest.raises(AttributeError):
            refresh.refresh_yearly_tables(spark, lines, state)
    again = refresh.refresh_yearly_tables(spark, lines, state).collect()
    assert normalized(map(tuple, again)) == normalized(map(tuple, once))
    year = ingest.ingested_runs(spark, f"{state}/schedule").where(F.col("year").isin(2014))
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
