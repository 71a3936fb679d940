import random
import re
from collections import Counter, defaultdict

import numpy as np

from coursegrid.llm import collocations
from coursegrid.llm.word_tries import word_trie
from tests.llm.rows import SCHEMA, docs

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_phrases(rows, least, inside, most):
    """The same report by counting every word sequence in dictionaries."""
    counts, totals, report = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * frequent[q]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                cuts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            report.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(report)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_matches_plain_counting(spark, monkeypatch):
    pick = random.Random(7)
    words = ["new", "York", "city", "é", "the", "of", "x" * 300, "and,", "so.", "a\tb", "Straße", "\x00"]
    texts = [" ".join(pick.choices(words, weights=range(12, 0, -1), k=pick.randint(0, 60))) for _ in range(300)]
    texts += ["in as much as"] * 40 + [None, "", " ", "\n", "a a a a a a a a a a a a a", "long " * 20_000]
    table = docs(spark, texts[::2]).union(docs(spark, texts[1::2], lang=None)).union(docs(spark, texts[:50], lang="fr"))
    rows = [(r.text, r.lang) for r in table.collect()]
    assert rows_of(collocations.phrases(table)) == plain_phrases(rows, 10, 50, 2000)
    # Many small tries and several lists of hashes give the same result as one.
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    monkeypatch.setattr(collocations, "HASHES_AT_ONCE", 50)
    assert rows_of(collocations.phrases(table, 3, 70, 25)) == plain_phrases(rows, 3, 70, 25)


def test_tables_without_phrases_give_no_rows(spark):
    assert collocations.phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.phrases(docs(spark, [None, "", "once upon a time"])).count() == 0


def test_trie_finds_exactly_its_phrases():
    draw = np.random.default_rng(1)
    vocabulary = draw.integers(1, 2**63, 3000).astype(np.uint64)
    text = draw.choice(vocabulary, 20_000, p=np.arange(3000, 0, -1) / np.arange(3001).sum())
    pieces = np.arange(20_000) // 9
    phrases = {(int(a), int(b), 0) for a, b in zip(text[:6000], text[1:])} | {tuple(map(int, text[i : i + 3])) for i in range(0, 9000, 2)}
    phrases |= {(int(vocabulary[0]), int(v), 0) for v in vocabulary}
    trie = word_trie(np.array(sorted(phrases), np.uint64))
    got = Counter(tuple(p) for p in trie.phrases[trie.ends(text, pieces)].tolist())
    want = Counter()
    for i in range(20_000):
        for k in (2, 3):
            p = (*map(int, text[i : i + k]), 0)[:3]
            if i + k <= 20_000 and pieces[i + k - 1] == pieces[i] and p in phrases:
                want[p] += 1
    assert got == want
