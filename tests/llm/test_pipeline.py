import random

import corpus_pipeline
from tests.llm.rows import SCHEMA, docs


def prose(pick, words=120):
    """Made-up text whose words hardly repeat."""
    return " ".join("".join(pick.choices("abcdefghijklmnoprstu", k=pick.randint(3, 9))) for _ in range(words))


def stages_of(spark, table):
    """What each stage leaves, by its name."""
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        table = left[name] = stage(spark, table, "").cache()
    return left


def test_each_stage_takes_out_what_it_should(spark):
    pick = random.Random(11)
    good = [prose(pick) for _ in range(40)]
    changed = good[3].split(" ")
    changed[60] = "other"
    texts = [*good, good[0].upper(), " ".join(changed), "too short", None, "", good[5] + " password = hunter2hunter2hunter2"]
    table = docs(spark, texts).selectExpr("*", "doc_id as _id", "'x' as _text", "1 as digest", "'y' as _host", "2 as kept_id", "3 as Judged_ID")
    left = stages_of(spark, table)
    ids = {name: {r.doc_id for r in rows.select("doc_id").collect()} for name, rows in left.items()}
    clean = set(range(40))
    assert ids["quality rules"] == clean | {40, 41, 45}
    assert ids["exact copies"] == (clean - {0}) | {40, 41, 45}
    assert len(ids["near copies"]) == 40 and len(ids["near copies"] & {3, 41}) == len(ids["near copies"] & {5, 45}) == 1
    for name in ("quality rules", "exact copies", "near copies", "secrets"):
        assert left[name].columns == table.columns
    assert not left["secrets"].filter("text like '%hunter2%'").count()
    assert ids["packing"] == ids["near copies"]


def test_an_empty_table_goes_through_all_stages(spark):
    assert {name: rows.count() for name, rows in stages_of(spark, spark.createDataFrame([], SCHEMA)).items()} == {name: 0 for name, _ in corpus_pipeline.STAGES}
