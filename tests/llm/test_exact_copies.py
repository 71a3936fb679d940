import hashlib
import random
from collections import defaultdict

import pytest

from coursegrid.llm.exact_copies import copy_groups, frequent_digests, with_digest, without_copies
from tests.llm.rows import SCHEMA, docs


def lowered(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_groups_match_brute_force(spark, counters):
    pick = random.Random(4)
    texts = [pick.choice(["same", "Same", "É", "é", None, "", " ", "x" * 100_000, f"own {i}"]) for i in range(300)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lowered(t)].append(i)
    got = {r.doc_id: r for r in copy_groups(docs(spark, texts), counters).collect()}
    assert len(got) == len(texts)
    for key, ids in groups.items():
        for i in ids:
            want = (max(ids), len(ids), i == max(ids), hashlib.sha256(key).hexdigest())
            assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


def test_frequent_digests_include_every_text_above_the_bound(spark):
    texts = ["a"] * 60 + ["b"] * 40 + [str(i) for i in range(100)]
    found = frequent_digests(with_digest(docs(spark, texts).repartition(7)), 5)
    got = {bytes(r.digest) for r in found.collect()}
    assert len(got) <= 5
    assert {hashlib.sha256(t).digest() for t in (b"a", b"b")} <= got


def test_one_row_of_each_text_stays_with_all_columns(spark):
    table = docs(spark, ["a", "A", "b", None, ""]).union(docs(spark, ["b", "c"], first=2)).union(docs(spark, ["b"], first=2))
    table = table.selectExpr("*", "1 as digest")
    left = without_copies(table)
    assert left.columns == table.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "A"), (2, "b"), (3, "c"), (4, "")]


def test_empty_table_and_missing_ids(spark):
    assert copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = copy_groups(spark.createDataFrame([(None, "a", None, None, None), (5, "a", None, None, None)], SCHEMA)).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {(None, 5, False), (5, 5, True)}
