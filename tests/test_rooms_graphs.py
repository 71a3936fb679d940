import pytest

from coursegrid.operators import graph
from coursegrid.plans import analytics
from coursegrid.plans import rooms_sql as sql
from tests.compare import duckdb_rows


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        low = min(members)
        for n in members:
            out[n] = (low, len(members))
    return out


def test_components_match_union_find(spark):
    # Made-up edges: a long chain, a star, a cycle and a repeated edge.
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    edges += [("s000", f"s{i:03d}") for i in range(1, 30)]
    edges += [("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("c1", "c2"), ("z", "z")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: (r.component, r.size) for r in graph.connected_components(df).collect()}
    want = _union_find([e for e in edges if e[0] != e[1]])
    assert got == want


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_cross_listing_clusters(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    from coursegrid.plans.schedule_reports_sql import SCHEDULE_ROWS_SQL

    rows = duckdb_rows(
        tables_dir,
        SCHEDULE_ROWS_SQL
        + "SELECT DISTINCT course_name, course_id FROM s WHERE year IS NOT NULL "
        "AND regexp_full_match(course_id, '[0-9]+') AND course_name <> ''",
    )
    by_name = {}
    for name, cid in rows:
        by_name.setdefault(name, []).append(cid)
    edges = [(ids[0], i) for ids in by_name.values() for i in ids[1:]]
    want = {k: v for k, v in _union_find(edges).items() if v[1] >= 2}
    got = {r.course_id: (r.cluster, r.size) for r in analytics.cross_listing_clusters(spark, tables_dir).collect()}
    assert got == want


def _minutes(text):
    h, rest = text.split(":")
    m, half = int(rest[:2]), rest[2:]
    return (int(h) % 12 + (12 if half == "PM" else 0)) * 60 + m
