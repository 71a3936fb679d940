import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursegrid.llm.word_encoder import WordEncoder, decoded_texts, encoded_texts
from tests.llm.rows import SCHEMA, docs


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_merging(definition):
    tokenizer = Tokenizer.from_str(definition)
    pick = random.Random(3)
    letters = "aaabcdeeeefghiiijklmnnnoooprrssstttuuvwxyz"
    texts = ["".join(pick.choices(letters, k=pick.randint(1, 16))) for _ in range(5000)]
    texts += [pattern * n for pattern in ("a", "ha", "!", "é", "漢") for n in range(1, 70)]
    ranges = [(0, 0x2FF), (0x300, 0x36F), (0x370, 0xD7FF), (0xE000, 0x1FFFF)]
    texts += ["".join(chr(pick.randint(*pick.choice(ranges))) for _ in range(12)) for _ in range(3000)]
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(definition).encode(texts)] == want


def test_texts_are_encoded_and_decoded_as_by_the_tokenizer(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    texts = [None, "", " \n", "Don't  we'LL 'S", "T̈ H̱", "a<|endoftext|>B <|ENDOFTEXT|>", "z" * 50_000, "word " * 30_000, "a\x1cb\x85c　d"]
    table = docs(spark, texts).union(docs(spark, texts[3:5], first=3)).selectExpr("*", "'x' as ids", "'y' as decoded")
    got = decoded_texts(encoded_texts(table, definition), definition).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_empty_table(spark, definition):
    assert decoded_texts(encoded_texts(spark.createDataFrame([], SCHEMA), definition), definition).count() == 0
