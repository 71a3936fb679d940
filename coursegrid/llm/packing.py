"""Packing of tokenized documents into sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut. Pieces
are placed by the sum-of-squares rule: of all open sequences with room, and a new one, take the
place after which the squared numbers of open sequences per remaining gap add up to the least.
That keeps gaps of every size in stock, so later pieces find one that they fill exactly.

Placing needs only lengths, so texts are never shuffled: the piece table is dealt at random to
packers of about ``PIECES_PER_PACKER`` pieces, each of which leaves a few sequences part-filled.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.tables import slices, stored, texts
from coursegrid.llm.word_tokens import WordTokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES_PER_PACKER = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``size`` tokens, as lengths and checksums."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = tokenizer.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts(docs).mapInArrow(cut, PIECES)


def place(lengths: list[int], size: int = SEQUENCE_TOKENS) -> tuple[list[int], list[int]]:
    """The sequence and the offset there of each piece, placed in the order given."""
    open_by_gap = np.zeros(size + 1, np.int64)
    stacks: dict[int, list[int]] = defaultdict(list)
    sequences, offsets, used = [], [], 0
    for length in lengths:
        if length == size:
            gap = size
        else:
            # Change in the sum of squares by using a gap: one sequence leaves it, one joins the smaller.
            held = open_by_gap[length:size]
            change = 2 * (open_by_gap[: size - length] - held) + 2
            change[0] -= 1
            change[held == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
            gap = best + length if change[best] <= 2 * open_by_gap[size - length] + 1 else size
        if gap == size:
            sequence, used = used, used + 1
        else:
            sequence = stacks[gap].pop()
            open_by_gap[gap] -= 1
        sequences.append(sequence)
        offsets.append(size - gap)
        if gap > length:
            stacks[gap - length].append(sequence)
            open_by_gap[gap - length] += 1
    return sequences, offsets


def best_placing(lengths: list[int], size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequences and offsets for pieces in a random order, by the better of two orders of placing.

    Keeping the order given builds up gaps of every size, which the smallest pieces then fill,
    longest first. With few pieces there are too few gaps for that, and placing all by length
    may need fewer sequences.
    """
    found = np.array(lengths, np.int64)
    by_length = np.argsort(-found, kind="stable")
    small = found[by_length] < size // 10
    in_order = np.concatenate([np.flatnonzero(found >= size // 10), by_length[small]])
    tries = [(order, *place(found[order].tolist(), size)) for order in (in_order, by_length)]
    order, sequences, offsets = min(tries, key=lambda t: max(t[1]))
    placed = np.empty((2, len(found)), np.int64)
    placed[:, order] = sequences, offsets
    return placed[0], placed[1]


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence and offset that each one takes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        # Checksums put the pieces in an order that is random, and the same in every attempt.
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("ids_crc32", "doc_id", "start")])
        sequences, offsets = best_placing(table.column("length").to_pylist(), size)
        first = TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(first + sequences)).append_column("offset", pa.array(offsets))
        yield from table.combine_chunks().to_batches(10_000)

    packers = max(1, -(-pieces.count() // PIECES_PER_PACKER))
    dealt = pieces.repartition(packers, F.xxhash64("doc_id", "piece", "ids_crc32"))
    return dealt.mapInArrow(pack, f"{PIECES}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents packed into sequences of at most ``size`` tokens, one row per piece.

    Columns: doc_id, piece, start (tokens of the document before it), length, ids_crc32, sequence_id,
    offset. An empty or NULL text is its end id alone; repeated rows are packed each; an empty table
    gives an empty result. ``tokenizer_file`` defaults to the 49k word vocabulary in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(stored(token_pieces(docs, tokenizer_file, size), "token-pieces"), size)
