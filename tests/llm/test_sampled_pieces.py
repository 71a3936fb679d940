import math
import os
from collections import Counter

import pytest

from coursegrid.llm.sampled_pieces import SPACE, Lattices, Vocabulary, sampled, sampled_segmentations, words_of
from tests.llm.rows import SCHEMA, docs

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    with open(MODEL, "rb") as file:
        return Vocabulary(file.read())


def all_paths(word, vocabulary):
    """Every way to cut ``word``, with its log weight."""
    if not word:
        return [((), 0.0)]
    numbers = {data.decode(): i for i, data in enumerate(vocabulary.data) if data and i not in vocabulary.bytes.values()}
    return [
        ((numbers[word[:n]], *rest), vocabulary.weights[numbers[word[:n]]] + weight)
        for n in range(1, len(word) + 1)
        if word[:n] in numbers
        for rest, weight in all_paths(word[n:], vocabulary)
    ]


def test_samples_follow_the_law_of_draws_without_replacement(vocabulary):
    parts = [all_paths(SPACE + word, vocabulary) for word in ("the", "an")]
    lattices = Lattices(words_of("the an"), vocabulary)
    joint = {(*a, *b): math.exp(x + y) for a, x in parts[0] for b, y in parts[1]}
    total = sum(joint.values())
    chance = {path: p / total for path, p in joint.items()}
    runs, first, second = 6000, Counter(), Counter()
    for samples in sampled([lattices.roots] * runs, lattices, 2, range(runs)):
        one, two = (tuple(s.pieces.tolist()) for s in samples)
        assert one != two
        first[one] += 1
        second[two] += 1
    for path, p in chance.items():
        later = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        for seen, expected in ((first[path], p), (second[path], later)):
            assert abs(seen / runs - expected) < 5 * math.sqrt(expected * (1 - expected) / runs) + 1e-3


def test_runs_of_spaces_are_cut_in_all_ways(vocabulary):
    text = "if a:\n    b  c"
    assert "".join(words_of(text)) == SPACE + text.replace(" ", SPACE)
    lattices = Lattices(words_of("a    b"), vocabulary)
    paths = [((*a, *b), x + y) for a, x in all_paths(SPACE + "a", vocabulary) for b, y in all_paths(SPACE * 4 + "b", vocabulary)]
    total = math.log(sum(math.exp(x) for _, x in paths))
    chance = {path: x - total for path, x in paths}
    found = {tuple(s.pieces.tolist()): s.log_probability for s in sampled([lattices.roots], lattices, len(paths) + 1, [1])[0]}
    # Paths of less than about 1e-12 are never drawn.
    assert {path for path, x in chance.items() if x > math.log(1e-10)} <= set(found) <= set(chance)
    assert all(math.isclose(x, chance[path], rel_tol=1e-6) for path, x in found.items())


def test_whole_texts_come_back(spark):
    texts = [None, "", " ", "a", "Two  words\n and é, 中文, \U0001f600", "x" * 3000, "long " * 3000, "def f():\n    return  1", " " * 3000]
    rows = sampled_segmentations(docs(spark, texts), MODEL, 3).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts))) and all(r.restored for r in rows)
    for i in range(len(texts)):
        found = [tuple(r.ids) for r in rows if r.doc_id == i]
        assert len(found) == len(set(found)) <= 3
    again = sampled_segmentations(docs(spark, texts).repartition(3), MODEL, 3).collect()
    assert sorted((r.doc_id, r.sample, r.ids) for r in again) == sorted((r.doc_id, r.sample, r.ids) for r in rows)
    assert all(0 < r.inclusion <= 1 for r in rows)


def test_empty_table(spark):
    assert sampled_segmentations(spark.createDataFrame([], SCHEMA), MODEL).count() == 0
