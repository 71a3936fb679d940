import random
import re
from collections import Counter

from coursegrid.llm.host_rules import quality_verdicts, text_measures
from tests.llm.rows import SCHEMA, docs

GOOD = " ".join(f"word{i}" for i in range(80))


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_measures_match_brute_force(spark):
    pick = random.Random(7)
    texts = ["".join(pick.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", "|", "\x1c", " "]) for _ in range(pick.randrange(200))) for _ in range(200)]
    texts += [None, "", " ", "\n\n", "a b c a b c", "a a a a a", "x " * 30_000]
    got = {r[0]: tuple(r)[1:] for r in text_measures(docs(spark, texts)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert got == {i: measured(t) for i, t in enumerate(texts)}


def test_a_bad_host_takes_its_good_documents_along(spark):
    bad = docs(spark, ["too short"] * 300 + [GOOD], source="bad")
    fine = docs(spark, [GOOD] * 300 + ["too short"], source="fine", first=1000)
    small = docs(spark, ["too short", GOOD], source="small", first=5000)
    none = docs(spark, [GOOD] * 20, source=None, first=6000)
    kept = {r.doc_id: r.kept for r in quality_verdicts(bad.union(fine).union(small).union(none)).collect()}
    assert not kept[300] and kept[1000] and not kept[1300] and kept[6000]
    assert len(kept) == 301 + 301 + 2 + 20


def test_a_doubtful_document_needs_a_trusted_host(spark):
    table = GOOD.replace(" ", " | ")
    trusted = docs(spark, [GOOD] * 2000 + [table], source="trusted")
    plain = docs(spark, [GOOD] * 40 + ["short"] * 10 + [table], source="plain", first=9000)
    kept = {r.doc_id: r.kept for r in quality_verdicts(trusted.union(plain)).collect()}
    assert kept[2000] and not kept[9050]


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
