"""Passages of 200 or more bytes that occur more than once in a corpus, found by sorting suffixes.

Sorting every suffix of a large corpus would move all of it many times over, so a sparse set is
sorted. Of the 40-byte strings in any 200 bytes, the one with the smallest hash is their anchor.
Equal strings have equal anchors, so a passage can only repeat where an anchor does.

1. Each document is cut into stretches: runs of 200-byte strings with the same anchor. Stretches are
   counted by hash; one that occurs twice is repeated as a whole, which settles the inside of every
   copy without looking at its text.
2. What is left are stretches at the ends of copies, whose anchor recurs in other surroundings.
   For each anchor, the suffixes that start there are sorted by a mergesort. It compares two of
   them by binary search over prefix hashes for their common extension, which is then checked
   byte by byte. Suffixes with a common extension lie next to each other, and with what they
   have in common before the anchor, that gives the repeated part of each stretch.
3. An anchor in very many different surroundings would gather too much text in one task. Its
   200-byte strings are hashed and counted one by one instead, which spreads them evenly.
"""

from __future__ import annotations

import functools
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.hashing import between, mixed, prefix_hashes
from coursegrid.llm.tables import slices, stored, texts

LENGTH = 200
GRAM = 40
BEFORE = LENGTH - GRAM
#: Different surroundings of one anchor that are sorted together.
SORTED = 64

STRETCH = "row_key long, anchor long, whole long, first int, last int, at int"


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte strings with one anchor: its hash, that of the run, first and last start, its place."""
    text = np.frombuffer(data, np.uint8)
    prefixes = prefix_hashes(text)
    starts = np.arange(len(text) - GRAM + 1)
    grams = mixed(between(prefixes, starts, starts + GRAM))
    # The smallest hash in each window, and the leftmost of equal ones, with its place in the low bits.
    least, span = (grams >> np.uint64(32) << np.uint64(32)) | starts.astype(np.uint64), 1
    while 2 * span <= BEFORE + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = BEFORE + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    last = np.append(first[1:], len(places)) - 1
    at = places[first]
    shape = (at - first).astype(np.uint64) << np.uint64(16) | (last - first).astype(np.uint64)
    whole = mixed(between(prefixes, first, last + LENGTH) ^ mixed(shape))
    return grams[at].astype(np.int64), whole.astype(np.int64), first, last, at


def document_stretches(docs: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                data = text.encode()
                if len(data) >= LENGTH:
                    found = stretches(data)
                    parts.append((np.full(len(found[0]), key), *found))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns[:3], *(c.cast(pa.int32()) for c in columns[3:])], ["row_key", "anchor", "whole", "first", "last", "at"])

    return docs.select("row_key", "text").mapInArrow(cut, STRETCH)


class Suffix:
    """A stretch as seen from its anchor: the text before and from it on, with their prefix hashes."""

    def __init__(self, row_key: int, first: int, at: int, open_: bool, text: bytes):
        self.row_key, self.at, self.open = row_key, at, open_
        self.after, self.before = text[at - first :], text[: at - first][::-1]
        self.after_hashes = prefix_hashes(np.frombuffer(self.after, np.uint8)).tolist()
        self.before_hashes = prefix_hashes(np.frombuffer(self.before, np.uint8)).tolist()


def extension(a: bytes, b: bytes, hashes_a: list[int], hashes_b: list[int]) -> int:
    """How many first bytes ``a`` and ``b`` have in common."""
    most = min(len(a), len(b))
    n = bisect_left(range(1, most + 1), True, key=lambda i: hashes_a[i] != hashes_b[i])
    if a[:n] != b[:n]:  # two texts with one hash
        return next(i for i in range(n) if a[i] != b[i])
    return n


def compared(a: Suffix, b: Suffix) -> int:
    n = extension(a.after, b.after, a.after_hashes, b.after_hashes)
    x, y = a.after[n : n + 1], b.after[n : n + 1]
    return (x > y) - (x < y)


def repeated_parts(suffixes: list[Suffix]) -> Iterator[tuple[int, int, int]]:
    """For each open stretch, the part around its anchor that repeats, as (row_key, start, end).

    All repeats that count contain the anchor, so together they cover one unbroken part.
    """
    order = sorted(suffixes, key=functools.cmp_to_key(compared))
    common = [extension(a.after, b.after, a.after_hashes, b.after_hashes) for a, b in zip(order, order[1:], strict=False)]
    reach = [[0, 0] for _ in order]
    for i, a in enumerate(order):
        after = LENGTH
        for j in range(i + 1, len(order)):
            after = min(after, common[j - 1])
            if after < GRAM:
                break
            b = order[j]
            if not (a.open or b.open):
                continue
            before = extension(a.before, b.before, a.before_hashes, b.before_hashes)
            if before + after >= LENGTH:
                for k in (i, j):
                    reach[k] = [max(reach[k][0], before), max(reach[k][1], after)]
    for suffix, (before, after) in zip(order, reach, strict=True):
        if suffix.open and after:
            yield suffix.row_key, suffix.at - before, suffix.at + after


def sorted_parts(cuts: DataFrame) -> DataFrame:
    """Repeated parts of the open stretches in ``cuts``, by sorting the suffixes of each anchor."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in slices(batches) for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        found = []
        for _, group in groupby(rows, key=lambda r: r[0]):
            found += repeated_parts([Suffix(*r[1:]) for r in group])
            if len(found) > 10_000:
                yield spans(found)
                found = []
        yield spans(found)

    def spans(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row_key", "start", "end"])

    dealt = cuts.select("anchor", "row_key", "first", "at", "open", "text").repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(parts, "row_key long, start long, end long")


def counted_parts(cuts: DataFrame) -> DataFrame:
    """The same for anchors with many surroundings: every 200-byte string is hashed and counted."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for anchor, key, first, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = np.arange(len(text) - LENGTH + 1)
                found = mixed(between(prefix_hashes(np.frombuffer(text, np.uint8)), starts, starts + LENGTH)).astype(np.int64)
                n = len(starts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, anchor)), pa.array(found), pa.array(np.full(n, key)), pa.array(first + starts)], ["anchor", "string", "row_key", "start"])

    each = cuts.select("anchor", "row_key", "first", "text").mapInArrow(strings, "anchor long, string long, row_key long, start long")
    each = stored(each, "strings")
    twice = each.groupBy("anchor", "string").count().where("count > 1").select("anchor", "string")
    return each.join(twice, ["anchor", "string"]).select("row_key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Parts of each text covered by 200-byte strings that start anywhere else too; they may overlap."""
    every = stored(document_stretches(docs), "stretches")
    again = every.groupBy("anchor").count().where("count > 1").select("anchor")
    every = stored(every.join(again, "anchor"), "shared-stretches")
    kinds = every.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min(F.struct("row_key", "first", "last", "at")).alias("one"))
    kinds = stored(kinds, "stretch-kinds")
    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    again = kinds.where("times > 1").select("anchor", "whole")
    whole = every.join(again, ["anchor", "whole"]).select("row_key", F.col("first").cast("long").alias("start"), (F.col("last") + LENGTH).cast("long").alias("end"))

    varied = kinds.join(anchors, "anchor")
    wanted = varied.select("one.*", "anchor", "kinds", (F.col("times") == 1).alias("open"))
    held = docs.select("row_key", F.encode("text", "UTF-8").alias("data")).join(wanted, "row_key")
    text = F.substring("data", F.col("first") + 1, F.col("last") - F.col("first") + LENGTH)
    cuts = stored(held.select("anchor", "row_key", "first", "at", "open", "kinds", text.alias("text")).distinct(), "open-stretches")
    few, many = cuts.where(F.col("kinds") <= SORTED), cuts.where(F.col("kinds") > SORTED)
    return whole.union(sorted_parts(few)).union(counted_parts(many))


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text, as UTF-8 bytes, when all its repeated passages are taken out.

    Columns: doc_id, n_bytes, spans (start and end of each removed run, in bytes), kept (the bytes
    that stay, joined). Every copy of a passage goes, the first one too. A NULL text counts as
    empty; texts under 200 bytes stay whole; of repeated rows, each is a document of its own.
    """
    docs = texts(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, runs, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, gone = text.encode(), []
                for span in sorted((s["start"], s["end"]) for s in found or []):
                    if gone and span[0] <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], span[1])
                    else:
                        gone.append(list(span))
                edges = [0, *(x for run in gone for x in run), len(data)]
                sizes.append(len(data))
                runs.append(gone)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    joined = docs.join(spans, "row_key", "left").select("doc_id", "text", "found")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")
