import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from coursegrid.llm.packing import best_placing, packed_documents, place
from coursegrid.llm.word_tokens import WordTokenizer
from tests.llm.rows import SCHEMA, docs


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_those_of_whole_texts(definition):
    whole, ours, pick = Tokenizer.from_str(definition), WordTokenizer(definition), random.Random(1)
    parts = "aB 'sé É é İ ſ Σς <|endoftext|> <|ENDOFTEXT|> 12² ½ \x1c \x85 \xa0 　 中文 we'RE ...! ª × ŉ ǆ 😀 \x01".split(" ")
    for _ in range(3000):
        text = "".join(pick.choice(parts) + pick.choice(["", "", " ", "\n"]) for _ in range(8))
        assert ours.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_marks_after_capitals_are_composed_first(definition):
    whole, ours = Tokenizer.from_str(definition), WordTokenizer(definition)
    marks = [chr(c) for c in range(0x300, 0x346)]
    texts = [f"a{chr(c)}{m}b {chr(c)}{m}{m}" for c in range(ord("A"), ord("Z") + 1) for m in marks] + ["Said“X” A\u1dc0\u0308"]
    for text in texts:
        assert ours.encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_the_rule_minimizes_the_sum_of_squares():
    pick, size = random.Random(2), 12
    lengths = [pick.randint(1, size) for _ in range(400)]
    sequences, offsets = place(lengths, size)
    gaps: dict[int, int] = {}
    for length, sequence, offset in zip(lengths, sequences, offsets, strict=True):

        def squares(chosen, length=length):
            after = gaps | {chosen: gaps.get(chosen, size) - length}
            return sum(n * n for g, n in zip(*np.unique(list(after.values()), return_counts=True), strict=True) if g)

        choices = [s for s, g in gaps.items() if g >= length] + [len(gaps)]
        assert squares(sequence) == min(squares(s) for s in choices)
        assert offset == size - gaps.get(sequence, size)
        gaps[sequence] = gaps.get(sequence, size) - length


def test_packing_is_tight():
    pick = random.Random(3)
    lengths = [min(2048, int(pick.lognormvariate(6, 1)) + 1) for _ in range(20_000)]
    assert max(best_placing(lengths)[0]) + 1 <= 1.005 * sum(lengths) / 2048


def test_pieces_cover_documents_and_fill_sequences_without_gaps(spark, definition):
    texts = ["a", None, "", "one two three " * 3000, "x", "x"] + ["w " * n for n in range(1, 400, 7)]
    rows = packed_documents(docs(spark, texts)).collect()
    whole = Tokenizer.from_str(definition)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(k, 2048 * k) for k in range(-(-len(ids) // 2048))]
        for r in pieces:
            part = ids[r.start : r.start + 2048]
            assert (r.length, r.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], SCHEMA)).count() == 0
