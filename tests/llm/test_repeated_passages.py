import random
from collections import Counter

import pytest

from coursegrid.llm import repeated_passages
from coursegrid.llm.repeated_passages import without_repeats
from tests.llm.rows import SCHEMA, docs


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if times[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield len(d), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)


def corpus(pick):
    def words(n):
        return "".join(pick.choice("abcdé \n") for _ in range(n))

    passages = [words(n) for n in (150, 198, 205, 260, 700)]
    texts = [None, "", "a" * 199, "a" * 200, "b" * 201, "cd" * 3000, words(5000)]
    for _ in range(60):
        texts.append(words(pick.randrange(80)) + pick.choice(passages) + words(pick.randrange(300)) + pick.choice(passages)[pick.randrange(60) :])
    base = words(900)
    for _ in range(20):
        at = pick.randrange(900)
        texts.append(base[:at] + words(3) + base[at:])
    return texts + [texts[8], texts[8]]


@pytest.mark.parametrize("together", [64, 1, 4])
def test_what_is_left_matches_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "SORTED", together)
    texts = corpus(random.Random(together))
    rows = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in without_repeats(docs(spark, texts).repartition(3)).collect()}
    assert rows == dict(enumerate(brute_force(texts)))


def test_repeated_rows_are_documents_of_their_own(spark):
    text = "".join(random.Random(1).choice("abcdefgh") for _ in range(500))
    table = docs(spark, [text]).union(docs(spark, [text])).union(docs(spark, ["other " * 3]))
    assert sorted((r.doc_id, len(r.kept)) for r in without_repeats(table).collect()) == [(0, 0), (0, 0), (0, 18)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
