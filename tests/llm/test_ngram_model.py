import random
import re
import zlib
from collections import Counter, defaultdict
from math import isclose, log10

import numpy as np
import pytest

from coursegrid.llm import ngram_model
from coursegrid.llm.ngram_model import Rising, Trie, counted_ngrams, text_scores, write_shard
from tests.llm.rows import SCHEMA, docs


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_rising_sequences(tmp_path):
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 5000)).astype(np.uint64)
    for bits in (16, 20, 33):
        Rising.write(str(tmp_path), f"r{bits}", values, bits)
        rising = Rising(str(tmp_path), f"r{bits}")
        assert (rising.find(values) == np.arange(len(values))).all()
        assert (rising[np.arange(len(values))] == values.astype(np.int64)).all()
        assert (rising.find(np.array([values[7] + 1, 1 << 60], np.uint64)) == -1).all()


@pytest.mark.parametrize("shard_rows", [4_000_000, 50])
def test_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(ngram_model, "SHARD_ROWS", shard_rows)
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["The cat", "sat on", "a mat", "É", f"w{pick.randrange(40)}"]) for _ in range(pick.randrange(60))) for _ in range(200)]
    texts += [None, "", " \n", "new words only", "a " * 50_000]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    words, follow = Counter(), defaultdict(Counter)
    for text, out in zip(texts, held, strict=True):
        if not out:
            row = [None, *tokens(text)]
            words.update(row[1:])
            for i in range(1, len(row)):
                follow[row[i - 1],][row[i]] += 1
                if i > 1:
                    follow[row[i - 2], row[i - 1]][row[i]] += 1
    total = sum(words.values())

    def smoothed(context, word, lower):
        seen = follow.get(context)
        return (max(seen[word] - 0.75, 0) + 0.75 * len(seen) * lower) / seen.total() if seen else lower

    rows = {r.doc_id: r for r in text_scores(docs(spark, texts).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        row, r = tokens(text), rows[i]
        base = [(words[t] + 0.1) / (total + 0.1 * (len(words) + 1)) for t in row]
        led, model = [None, *row], 0
        for j, p in enumerate(base, 1):
            p = smoothed((led[j - 1],), led[j], p)
            model += log10(smoothed((led[j - 2], led[j - 1]), led[j], p) if j > 1 else p)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(row), sum(words[t] > 0 for t in row), total)
        assert isclose(r.base_score, sum(map(log10, base)), rel_tol=1e-9)
        assert abs(r.score - model) <= 0.0005 * len(row)


def test_shares_after_a_very_frequent_word_add_up_to_one(tmp_path):
    following = np.arange(1, 100_001, dtype=np.uint32)
    times = np.ones(len(following), np.int64)
    times[0] = 200_000_000
    write_shard(str(tmp_path / "0"), np.full(len(following), 7, np.uint64), following, times)
    trie = Trie(str(tmp_path), 0, int(times.sum()), 1)
    counts, shares, rest = trie.look_up(np.full(len(following), 7, np.uint64), following.astype(np.uint64) << np.uint64(32))
    assert (counts == times.sum()).all()
    assert np.allclose(shares, (times - 0.75) / times.sum(), rtol=1e-3)
    assert isclose(shares.sum() + rest[0], 1, rel_tol=1e-3)


def test_ngrams_are_passed_on_in_few_small_blocks(spark):
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randrange(3000)}" for _ in range(500)) for _ in range(100)]
    blocks = counted_ngrams(docs(spark, texts).coalesce(1), 2).collect()
    assert len(blocks) == 8
    packed = sum(len(b[name]) for b in blocks for name in ("contexts", "sizes", "next", "n"))
    assert packed < 12 * sum(b.n_rows for b in blocks)


def test_empty_table(spark):
    assert text_scores(spark.createDataFrame([], SCHEMA)).count() == 0
