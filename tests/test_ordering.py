"""The balanced keyed scan and global positions against brute force, with one hot key."""

import random

import pytest
from pyspark.sql import functions as F

from coursegrid.operators import ordering
from coursegrid.operators.ordering import positions_within_groups, scan_by_key


def test_scan_by_key_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 50}"  # two thirds of the rows share one key
        rows.append((key, i, rng.choice([None, None, rng.randint(0, 9)]), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, t int, v int, a int")
    out = scan_by_key(
        df, "k", ["t"], last_before={"lb": "v"}, last_upto={"lu": "v"}, running_sum={"rs": "a"}, next_after={"na": "v"}
    ).collect()
    got = {r.t: (r.lb, r.lu, r.rs, r.na) for r in out}
    assert len(got) == len(rows)
    by_key = {}
    for k, t, v, a in rows:
        by_key.setdefault(k, []).append((t, v, a))
    for items in by_key.values():
        items.sort()
        for i, (t, v, _) in enumerate(items):
            before = [x[1] for x in items[:i] if x[1] is not None]
            lb = before[-1] if before else None
            after = [x[1] for x in items[i + 1:] if x[1] is not None]
            want = (lb, v if v is not None else lb, sum(x[2] for x in items[: i + 1]), after[0] if after else None)
            assert got[t] == want


def test_positions_within_groups(spark):
    rows = [("a" if i % 4 else "b", f"key{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "g string, key string")
    out = positions_within_groups(df, "g", "key").collect()
    for g in ("a", "b"):
        placed = sorted((r.pos, r.key) for r in out if r.g == g)
        assert [p for p, _ in placed] == list(range(1, len(placed) + 1))
        assert [k for _, k in placed] == sorted(k for gg, k in rows if gg == g)


@pytest.mark.parametrize("large_key", [200_000, 50])
def test_scans_chosen_by_the_number_of_rows_of_a_key(spark, monkeypatch, large_key):
    monkeypatch.setattr(ordering, "LARGE_KEY", large_key)
    rows = [("big" if i % 3 else None if i % 5 == 0 else f"k{i % 7}", i, i if i % 4 == 0 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, v int").withColumn("one", F.lit(1))
    out = ordering.scanned_by_size(
        df, "k", lambda part, scan: scan(part, "k", ["t"], last_before={"lb": "v"}, last_upto={"lu": "v"}, running_sum={"n": "one"}, next_after={"na": "v"})
    ).filter("k IS NOT NULL")
    want = set()
    for key in {k for k, _, _ in rows if k}:
        own = [(t, v) for k, t, v in rows if k == key]
        for i, (t, v) in enumerate(own):
            before, after = [x for _, x in own[:i] if x is not None], [x for _, x in own[i + 1 :] if x is not None]
            last = before[-1] if before else None
            want.add((key, t, last, last if v is None else v, i + 1, after[0] if after else None))
    assert {(r.k, r.t, r.lb, r.lu, r.n, r.na) for r in out.collect()} == want
