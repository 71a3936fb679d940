"""Runnable analytics that extend the five analyses: rankings, trends, shares, cubes and more.

Each function takes a ``SparkSession`` and the tables folder and returns a lazy DataFrame.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegrid.functions.text import WEEKDAYS, is_digits, nz, term_season
from coursegrid.operators import analyses, filters, graph, rankings, series, trends
from coursegrid.operators.yearly import weekday_counts
from coursegrid.sources.tables import class_sections, read_table, schedule_of

#: Runs of characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"


def _schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schedule_of(class_sections(spark, tables_dir))


def _course_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analyses.COURSE_ENROLLMENT.yearly(_schedule(spark, tables_dir))


def department_distinct_courses_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty course ids and sections per department and year."""
    rows = filters.department_rows(_schedule(spark, tables_dir))
    course = F.when(nz("course_id") != "", F.col("course_id"))
    return rows.groupBy("year", "department").agg(
        F.count_distinct(course).alias("courses"), F.count(F.lit(1)).alias("sections")
    )


@F.pandas_udf(StringType())
def _folded_name(names: pd.Series) -> pd.Series:
    """Names in one Unicode form (NFC), with single spaces and in lower case."""
    composed = names.map(lambda name: unicodedata.normalize("NFC", name))
    return composed.str.replace(WHITE_SPACE, " ", regex=True).str.strip(" ").map(str.lower)


def normalized_course_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students per year and course name, with names merged that differ only in case, spacing or Unicode form.

    Spark has no function for Unicode forms, so Python folds the names, once the rows are summed by
    year and raw name. ``name_variants`` counts the raw names merged; blank names are left out.
    """
    named = _course_yearly(spark, tables_dir).withColumn("course_name_norm", _folded_name("course_name"))
    merged = named.where("course_name_norm != ''").groupBy("year", "course_name_norm")
    return merged.agg(F.sum("students").alias("students"), F.count(F.lit(1)).cast("int").alias("name_variants"))


def top_courses_by_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten course names with the most students in each year, ties included."""
    yearly = _course_yearly(spark, tables_dir)
    top = rankings.top_k_with_ties(yearly, ["year"], "students", 10, salt_by=["course_name"])
    return top.select("year", "course_name", "students", "rank")


def top_enrollment_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course names with the ten largest gains and losses between consecutive years."""
    change = analyses.COURSE_ENROLLMENT.change(_course_yearly(spark, tables_dir))
    moves = change.filter(F.col("delta") != 0).withColumn(
        "direction", F.when(F.col("delta") > 0, "gain").otherwise("loss")
    )
    moves = moves.withColumn("_size", F.abs(F.col("delta")))
    top = rankings.top_k_with_ties(
        moves, ["year_from", "year_to", "direction"], "_size", 10, salt_by=["course_name"]
    )
    return top.select("year_from", "year_to", "direction", "course_name", "delta", "rank")


def course_enrollment_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative students per course name through each year it was offered."""
    yearly = _course_yearly(spark, tables_dir)
    return series.running_total(yearly, ["course_name"], "students", "cumulative_students").select(
        "year", "course_name", "students", "cumulative_students"
    )


def enrollment_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's share of all students enrolled in a year."""
    rows = filters.with_parsed(_schedule(spark, tables_dir)).filter(
        filters.has_year() & F.col("enrolled_n").isNotNull() & (nz("department") != "")
    )
    per_dept = rows.groupBy("year", "department").agg(F.sum("enrolled_n").alias("students"))
    # One row per calendar year: a table whose size is bounded by the years on record.
    totals = per_dept.groupBy("year").agg(F.sum("students").alias("_total"))
    joined = per_dept.join(F.broadcast(totals), "year")
    share = F.when(F.col("_total") != 0, F.col("students") / F.col("_total"))
    return joined.select("year", "department", "students", share.alias("share"))


def course_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last year of each course id, years offered and its longest break."""
    rows = filters.with_year(_schedule(spark, tables_dir)).filter(
        filters.has_year() & is_digits("course_id")
    )
    return series.year_span(rows.select("course_id", "year"), ["course_id"])


def new_and_dropped_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course ids that appear in, or vanish from, a year compared with the year before."""
    rows = filters.with_year(_schedule(spark, tables_dir)).filter(
        filters.has_year() & is_digits("course_id")
    )
    present = rows.select("course_id", "year").distinct()
    # One row per year on record; bounded by the calendar, so it is broadcast.
    active = present.select("year").distinct()
    w = Window.partitionBy("course_id").orderBy("year")
    marked = present.withColumns(
        {"_prev": F.lag("year").over(w), "_next": F.lead("year").over(w)}
    )
    new = marked.filter(F.coalesce(F.col("_prev"), F.lit(-1)) != F.col("year") - 1).join(
        F.broadcast(active.select((F.col("year") + 1).alias("year"))), "year", "left_semi"
    ).select("year", "course_id", F.lit("new").alias("status"))
    dropped = marked.filter(F.coalesce(F.col("_next"), F.lit(-1)) != F.col("year") + 1).select(
        (F.col("year") + 1).alias("year"), "course_id"
    ).join(F.broadcast(active), "year", "left_semi").select(
        "year", "course_id", F.lit("dropped").alias("status")
    )
    return new.unionByName(dropped)


def enrollment_growth_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive yearly growth in students per course name."""
    return series.growth_streaks(_course_yearly(spark, tables_dir), ["course_name"], "students")


def multi_year_enrollment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in students per course name between its first and last year offered."""
    ends = series.first_to_last(_course_yearly(spark, tables_dir), ["course_name"], "students")
    change = F.col("students_last") - F.col("students_first")
    pct = F.when(F.col("students_first") != 0, 100.0 * change / F.col("students_first"))
    return ends.select(
        "course_name", "first_year", "last_year", "students_first", "students_last",
        change.alias("change"), pct.alias("pct_change"),
    )


def department_year_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which a department offered nothing between years in which it did."""
    rows = filters.department_rows(_schedule(spark, tables_dir)).select("department", "year")
    return series.missing_years(rows, ["department"])


def season_enrollment_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students and sections per year and term season."""
    rows = filters.with_parsed(_schedule(spark, tables_dir)).filter(
        filters.has_year() & F.col("enrolled_n").isNotNull()
    )
    return rows.groupBy("year", term_season("term").alias("season")).agg(
        F.sum("enrolled_n").alias("students"), F.count(F.lit(1)).alias("sections")
    )


def enrollment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-year students per course name from a least-squares line over its yearly totals."""
    fit = series.linear_trend(_course_yearly(spark, tables_dir), ["course_name"], "students", 3)
    forecast = F.col("mean_value") + F.col("slope") * (F.col("last_year") + 1 - F.col("mean_year"))
    return fit.select("course_name", "last_year", "slope", forecast.alias("forecast"))


def enrollment_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose enrollment lies more than three standard deviations from the course name's
    mean over all its rows and years."""
    rows = filters.enrollment_rows(_schedule(spark, tables_dir))
    stats = rows.groupBy("course_name").agg(
        F.avg(F.col("enrolled_n").cast("double")).alias("_m"),
        F.stddev_pop(F.col("enrolled_n").cast("double")).alias("_s"),
    ).filter(F.col("_s") > 0)
    joined = rows.join(stats, "course_name")
    z = (F.col("enrolled_n") - F.col("_m")) / F.col("_s")
    return joined.filter(F.abs(F.col("enrolled_n") - F.col("_m")) > 3 * F.col("_s")).select(
        "col0", "year", "course_name", F.col("enrolled_n").alias("enrolled"), z.alias("z")
    )


def cross_listed_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course names offered under more than one department in the same year.

    The department list of a name is bounded by the number of departments, not by the data.
    """
    rows = filters.with_year(_schedule(spark, tables_dir)).filter(
        filters.has_year() & (nz("course_name") != "") & (nz("department") != "")
    )
    grouped = rows.groupBy("year", "course_name").agg(
        F.array_sort(F.collect_set("department")).alias("departments")
    )
    return grouped.withColumn("n_departments", F.size("departments").cast("int")).filter(
        F.col("n_departments") >= 2
    )


def full_sections_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections filled exactly to capacity and over capacity, per department and year."""
    rows = filters.utilization_rows(_schedule(spark, tables_dir))
    return rows.groupBy("year", nz("department").alias("department")).agg(
        F.count(F.lit(1)).alias("sections"),
        F.count_if(F.col("enrolled_n") == F.col("capacity_n")).alias("full_sections"),
        F.count_if(F.col("enrolled_n") > F.col("capacity_n")).alias("over_capacity"),
    )


def building_utilization_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seat utilization and sections per building and year."""
    rows = filters.utilization_rows(_schedule(spark, tables_dir))
    return rows.groupBy("year", "building").agg(
        F.avg("utilization").alias("utilization"), F.count(F.lit(1)).alias("sections")
    )


def utilization_quantiles_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of per-section utilization per building and year.

    Rows are first counted per distinct ratio (a map-side combined aggregation), and a running
    count over each group's distinct ratios finds the smallest ratio with at least ``q * n``
    ratios at or below it. Integer arithmetic keeps the ``q * n`` threshold exact.
    """
    rows = filters.utilization_rows(_schedule(spark, tables_dir))
    counted = rows.groupBy("year", "building", "utilization").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("year", "building").orderBy("utilization")
    cum = counted.withColumns(
        {
            "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "_n": F.sum("_c").over(Window.partitionBy("year", "building")),
        }
    )
    need50 = F.floor((F.col("_n") + 1) / 2)
    need90 = F.floor((F.col("_n") * 9 + 9) / 10)
    return cum.groupBy("year", "building").agg(
        F.min(F.when(F.col("_cum") >= need50, F.col("utilization"))).alias("p50"),
        F.min(F.when(F.col("_cum") >= need90, F.col("utilization"))).alias("p90"),
    )


def weekday_day_part_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meetings and students per weekday, day part and building per year."""
    rows = filters.with_parsed(_schedule(spark, tables_dir)).filter(
        filters.meeting_ok() & filters.timed_ok()
    )
    counted = rows.select("year", "day_part", "building", "enrolled_n", *weekday_counts("days"))
    sums = []
    for day, _ in WEEKDAYS:
        sums.append(F.sum(day).alias(day))
        sums.append(F.sum(F.col(day) * F.col("enrolled_n")).alias(f"{day}_students"))
    summed = counted.groupBy("year", "day_part", "building").agg(*sums)
    pairs = ", ".join(f"'{day}', `{day}`, `{day}_students`" for day, _ in WEEKDAYS)
    stacked = summed.selectExpr(
        "year", "day_part", "building", f"stack({len(WEEKDAYS)}, {pairs}) AS (weekday, meetings, students)"
    )
    return stacked.filter(F.col("meetings") > 0).select(
        "year", "weekday", "day_part", "building", "meetings", "students"
    )


def enrollment_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students totalled over every combination of year, day part and building."""
    yearly = analyses.DAY_PART_ENROLLMENT.yearly(_schedule(spark, tables_dir))
    cube = yearly.cube("year", "day_part", "building").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("students").alias("students")
    )
    return cube.select("grouping_id", "year", "day_part", "building", "students")


def clean_code(c: str) -> Column:
    return F.upper(F.regexp_replace(nz(c), r"(?U)^\s+|\s+$", ""))


def department_code_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw department text with the known department code it matches, if any.

    The department list is a small dimension table; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    cs = class_sections(spark, tables_dir)
    raw = cs.groupBy(nz("department").alias("department")).agg(F.count(F.lit(1)).alias("sections"))
    codes = read_table(spark, tables_dir, "departments").select("dept_code")
    matched = raw.join(codes, clean_code("department") == F.col("dept_code"), "left")
    return matched.select("department", "dept_code", "sections")


def department_offerings_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections per year rolled up from department to college to year to all."""
    rows = analyses.DEPARTMENT_OFFERINGS.yearly(_schedule(spark, tables_dir))
    depts = read_table(spark, tables_dir, "departments").select("dept_code", "college")
    coded = rows.join(depts, clean_code("department") == F.col("dept_code"), "left")
    rolled = coded.rollup("year", "college", "dept_code").agg(
        F.grouping_id().alias("_gid"), F.coalesce(F.sum("offerings"), F.lit(0)).alias("offerings")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "year", "college", "dept_code", "offerings")


def cross_listing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course ids linked through shared course names, grouped into connected clusters.

    Each name links its course ids to the smallest of them (a star per name rather than every
    pair), which keeps the edge count linear in the number of (name, course id) pairs.
    """
    rows = filters.with_year(_schedule(spark, tables_dir)).filter(
        filters.has_year() & is_digits("course_id") & (nz("course_name") != "")
    )
    named = rows.select("course_name", "course_id").distinct()
    hub = named.groupBy("course_name").agg(F.min("course_id").alias("_hub"))
    edges = named.join(hub, "course_name").select(
        F.col("course_id").alias("src"), F.col("_hub").alias("dst")
    )
    comps = graph.connected_components(edges)
    return comps.select(F.col("node").alias("course_id"), F.col("component").alias("cluster"), "size")


def enrollment_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What drove each department's change in students: new, dropped, more or larger courses."""
    rows = filters.enrollment_rows(_schedule(spark, tables_dir)).filter(nz("department") != "")
    return trends.change_drivers(rows)
