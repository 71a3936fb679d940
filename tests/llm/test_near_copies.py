import random
import re

import numpy as np
import pytest

from coursegrid.llm import near_copies
from coursegrid.llm.near_copies import bucket_counts, most_common, near_copy_classes, without_near_copies
from tests.llm.rows import SCHEMA, docs


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in enumerate(sets)}


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        at = pick.randrange(len(words))
        words[at : at + pick.choice([0, 1])] = [pick.choice("abcdefgh") * 3]
    return words


def corpus(pick):
    vocabulary = [f"w{i}" for i in range(500)]
    passage = [pick.choice(vocabulary) for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "A B  C\td e", "a b c d e f", "x " * 5000]
    for family in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.randrange(5, 150))]
        for _ in range(90 if family == 0 else pick.randrange(1, 8)):
            texts.append(" ".join(edited(pick, base, pick.randrange(0, 5))))
        texts.append(" ".join(base + passage))
    return texts


@pytest.mark.parametrize(("hot", "frequent"), [(32, 100_000), (3, 100_000), (3, 50)])
def test_classes_match_brute_force(spark, monkeypatch, hot, frequent):
    monkeypatch.setattr(near_copies, "HOT", hot)
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    monkeypatch.setattr(near_copies, "PAIRS_HELD", frequent)
    texts = corpus(random.Random(hot + frequent))
    rows = near_copy_classes(docs(spark, texts).repartition(3)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)


def test_bucket_counts_bound_what_sets_have_in_common():
    pick = np.random.default_rng(5)
    pool = pick.integers(0, 1 << 63, 3000, np.uint64)
    for _ in range(200):
        a, b = (np.unique(pick.choice(pool, pick.integers(1, 2000))) for _ in range(2))
        bound = most_common(bucket_counts(a), bucket_counts(b))
        assert len(np.intersect1d(a, b)) <= bound <= min(len(a), len(b))


def test_one_document_of_each_class_stays(spark):
    base = " ".join(f"word{i}" for i in range(60))
    table = docs(spark, [base, base + " more", "other text", None, None]).selectExpr("*", "1 as set_key")
    left = without_near_copies(table)
    assert left.columns == table.columns or set(left.columns) == set(table.columns)
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 3, 4]


def test_empty_table(spark):
    assert near_copy_classes(spark.createDataFrame([], SCHEMA)).count() == 0
