"""Hand-worked results on a dozen schedule rows that pin each rule of the five analyses."""

import pytest
from pyspark.sql import functions as F

from coursegrid.operators.analyses import ANALYSES
from coursegrid.schema import SCHEDULE_SCHEMA
from coursegrid.sources import reports

# Made-up schedule lines for the test; each row exercises one rule (see the comments).
ROWS = [
    "r01,101,x,Fall 2014,CSE,North 101,MWF,9:00AM - 9:50AM,Algorithms,30,40",
    "r02,101,x,Spring 2014,CSE,North 102,TR,2:00PM - 3:20PM,Algorithms,5,20",  # seasons merge
    "r03,101,x,Fall 2015,CSE,North 101,MW,Before 8:00AM,Algorithms,50,40",  # ratio above 1
    "r04,101,x,Fall 2017,CSE,North 101,M,9:00AM - 9:50AM,Algorithms,20,40",  # 2015/2017 unpaired
    "r05,202,x,Fall 2014,MTH,South 5,H,12:00PM - 12:50PM,Calculus_I,60,60",
    "r06,202,x,Fall 2015,MTH,South 5,HR,1:00PM - 1:50PM,Calculus_I,15,60",  # H and R Thursday
    "r07,202,x,Spring 2015,MTH,South 7,SU,6:00PM - 8:40PM,Calculus_I,10,0",  # zero capacity
    "r08,303,x,Unknown,ART,North 101,M,9:00AM - 9:50AM,Drawing,9,10",  # no year
    "r09,303,x,Fall 2014,ART,Arr Arr,ARR,4:00PM - 4:50PM,Drawing,4,8",  # arranged
    "r10,303,x,Fall 2015,ART,Unknown,F,4:00PM - 4:50PM,Drawing,4,8",  # Unknown location
    "r11,X9,x,Fall 2015,,North 101,UNKWN,Unknown,,7,10",
    "r12,101,x,Spring 2015,CSE,North 103,M,10:00AM - 10:50AM,Algorithms,n/a,40",
]

EXPECTED = {
    "seat_utilization_yearly": "2014_101=0.5 2014_202=1.0 2014_303=0.5 2015_101=1.25 2015_202=0.25 2015_303=0.5 2017_101=0.5",
    "seat_utilization_change": "2014-2015_101=0.75 2014-2015_202=-0.75 2014-2015_303=0.0",
    "course_enrollment_yearly": "2014_Algorithms=35 2014_Calculus_I=60 2014_Drawing=4 2015_Algorithms=50 2015_Calculus_I=25 2015_Drawing=4 2017_Algorithms=20",
    "course_enrollment_change": "2014-2015_Algorithms=15 2014-2015_Calculus_I=-35 2014-2015_Drawing=0",
    "weekday_meetings_yearly": "2014_Friday_North=1 2014_Monday_North=1 2014_Thursday_North=1 2014_Thursday_South=1 2014_Tuesday_North=1 2014_Wednesday_North=1 2015_Monday_North=2 2015_Saturday_South=1 2015_Sunday_South=1 2015_Thursday_South=2 2015_Wednesday_North=1 2017_Monday_North=1",
    "weekday_meetings_change": "2014-2015_Monday_North=1 2014-2015_Thursday_South=1 2014-2015_Wednesday_North=0",
    "day_part_enrollment_yearly": "2014_AfterNoon_North=5 2014_AfterNoon_South=60 2014_Morning_North=30 2015_AfterNoon_South=15 2015_Evening_South=10 2015_Evening_Unknown=4 2015_Morning_North=50 2017_Morning_North=20",
    "day_part_enrollment_change": "2014-2015_AfterNoon_South=-45 2014-2015_Morning_North=20",
    "department_offerings_yearly": "2014_ART=1 2014_CSE=2 2014_MTH=1 2015_ART=1 2015_CSE=2 2015_MTH=2 2017_CSE=1",
    "department_offerings_change": "2014-2015_ART=0 2014-2015_CSE=0 2014-2015_MTH=1",
}


@pytest.fixture(scope="module")
def schedule(spark):
    return spark.createDataFrame([r.split(",") for r in ROWS], SCHEDULE_SCHEMA)


def _report(df, dims, measure, change):
    rows = reports.labelled(df, dims, measure, change).orderBy("key").collect()
    return " ".join(f"{r.key}={float(r.value) if '.' in r.value or 'E' in r.value else int(r.value)}" for r in rows)


@pytest.mark.parametrize("analysis", ANALYSES, ids=[a.name for a in ANALYSES])
def test_golden_yearly_and_change(schedule, analysis):
    yearly = analysis.yearly(schedule)
    assert _report(yearly, analysis.dims, analysis.measure, False) == EXPECTED[analysis.yearly_name]
    change = analysis.change(yearly)
    assert _report(change, analysis.dims, "delta", True) == EXPECTED[analysis.change_name]


def test_duplicated_rows_double_counts_and_keep_means(schedule):
    doubled = schedule.unionAll(schedule)
    for a in ANALYSES:
        once = {tuple(r[:-1]): r[-1] for r in a.yearly(schedule).collect()}
        twice = {tuple(r[:-1]): r[-1] for r in a.yearly(doubled).collect()}
        assert once.keys() == twice.keys()
        for k, v in once.items():
            assert twice[k] == (v if a.measure == "utilization" else 2 * v)


def test_result_independent_of_partitioning(schedule):
    for a in ANALYSES:
        base = sorted(a.change(a.yearly(schedule)).collect())
        shuffled = schedule.repartition(7, F.rand(seed=3))
        assert sorted(a.change(a.yearly(shuffled)).collect()) == base
