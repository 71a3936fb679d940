import random
import zlib

import numpy as np

from coursegrid.llm.languages import predicted_languages, sampled
from coursegrid.llm.quality_model import isotonic, quality_scores
from tests.llm.rows import SCHEMA, docs


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def sentence(pick, letters, n=60):
    return " ".join("".join(pick.choice(letters) for _ in range(pick.randrange(1, 9))) for _ in range(n))


def test_quality_of_unseen_documents(spark):
    pick = random.Random(1)
    texts = [sentence(pick, "abcdefgh", pick.randrange(20, 200)) for _ in range(600)]
    texts = [t if i % 3 else t.replace(" ", "## ") for i, t in enumerate(texts)] + [None, "", "x" * 100_000]
    labels = spark.createDataFrame([(i, int(i % 3 > 0) if i % 50 else None, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in quality_scores(docs(spark, texts), labels).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows.values())
    unseen = [i for i in range(600) if held_out(i)]
    assert all(rows[i].held_out == held_out(i) for i in rows)
    assert np.mean([rows[i].predicted == (i % 3 > 0) for i in unseen]) > 0.98


def test_labels_of_held_out_documents_are_not_used(spark):
    texts = [sentence(random.Random(i), "abc") for i in range(100)]
    labels = [(i, i % 2) for i in range(100)]
    turned = [(i, 1 - q if held_out(i) else q) for i, q in labels]
    one, other = (quality_scores(docs(spark, texts), spark.createDataFrame(x, "doc_id long, quality int")).orderBy("doc_id").collect() for x in (labels, turned))
    assert np.allclose([r.score for r in one], [r.score for r in other])


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality_scores(docs(spark, ["a"]), none).collect()] == [0.5]
    assert quality_scores(spark.createDataFrame([], SCHEMA), none).count() == 0
    assert predicted_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [(r.lang_pred, r.score) for r in predicted_languages(docs(spark, ["a"], lang=None)).collect()] == [("und", 0.0)]


def test_isotonic_pools_falling_neighbours():
    values, means = isotonic(np.array([0.0, 1, 2, 3]), np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 1, 1]))
    assert np.allclose(values, [0, 1.5, 3]) and np.allclose(means, [0.1, 0.4, 0.9])


def test_language_of_unseen_documents(spark):
    pick = random.Random(2)
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "éèüabö"}
    table = docs(spark, [None, "", "12 !? 3", "²"], lang="aa", first=9000)
    for k, (lang, letters) in enumerate(alphabets.items()):
        table = table.union(docs(spark, [sentence(pick, letters) for _ in range(150)], lang=lang, first=1000 * k))
    rows = predicted_languages(table).collect()
    unseen = [r for r in rows if r.doc_id < 9000 and r.held_out]
    assert np.mean([r.lang_pred == list(alphabets)[r.doc_id // 1000] for r in unseen]) > 0.98
    assert {r.lang_pred for r in rows if r.doc_id >= 9000} == {"und"}
    assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)


def test_each_of_very_many_languages_is_learned(spark):
    """Made-up languages, each with words of its own; the last has 15 texts beside hundreds of the first."""
    pick = random.Random(3)
    letters = [chr(0x4E00 + i) for i in range(2000)]
    own = {f"l{k:03}": pick.sample(letters, 12) for k in range(300)}
    rows = [(lang, " ".join(pick.choices(words, k=30))) for k, (lang, words) in enumerate(own.items()) for _ in range(15 if k else 600)]
    table = spark.createDataFrame([(i, text, lang, "s", len(text)) for i, (lang, text) in enumerate(rows)], SCHEMA)
    unseen = [r for r in predicted_languages(table).collect() if r.held_out]
    right = [r.lang_pred == rows[r.doc_id][0] for r in unseen]
    assert np.mean(right) > 0.95
    assert len({r.lang_pred for r in unseen}) > 250


def test_samples_of_frequent_and_rare_languages(spark):
    table = spark.range(200_000).selectExpr("id as doc_id", "'' as text", "if(id % 10000 = 0, 'rare', 'common') as lang")
    # The table stands for one with 10^12 rows of which it holds a part, so the share is far below a millionth.
    counts = {"common": 10**12, "rare": 20}
    assert {r.lang: r["count"] for r in sampled(table, counts, 1000).groupBy("lang").count().collect()} == {"rare": 20}
    found = {r.lang: r["count"] for r in sampled(table, {"common": 199_980, "rare": 20}, 10_000).groupBy("lang").count().collect()}
    assert found["rare"] == 20 and 9_000 < found["common"] < 11_000
