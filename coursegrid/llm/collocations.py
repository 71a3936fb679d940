"""Phrases of two or three words that occur together more often than their parts suggest.

Counting every word sequence of a large corpus would shuffle more data than the corpus itself has.
Instead:

1. Words are counted per language, and word sequences by a hash only, as packed arrays. A phrase can
   only be frequent if its hash is, and if the phrases inside it are. What passes is a candidate.
2. Candidates are dealt to tries of bounded size. Each trie is broadcast, and all positions of the
   texts walk it together, one word at a time; the ends reached are counted in every task and summed.
3. Phrases are scored, and those that mostly occur inside a longer one are dropped.

Words are lower-cased in A-Z and parted by spaces and tabs; punctuation and line ends part pieces,
which no phrase crosses. Words are told apart by 64-bit hashes that include the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursegrid.llm.hashing import BASE, between, mixed, prefix_hashes
from coursegrid.llm.tables import slices, stored
from coursegrid.llm.word_tries import word_trie

LEAST = 10
LONGEST = 3
#: Candidates in one trie, and hashes held at once while they are looked for; bounds on memory.
TRIE_PHRASES = 1_000_000
HASHES_AT_ONCE = 4_000_000
#: Sequences counted in a task before their counts are passed on.
FLUSH = 4_000_000

SPACE, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = SPACE
KINDS[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK


@dataclass
class Words:
    """The words of several texts in a row, and a mark of 16 bits for each text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    marks: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where sequences of ``length`` words within a piece start, and their hashes."""
        n = max(0, len(self.hashes) - length + 1)
        starts = np.flatnonzero(self.pieces[:n] == self.pieces[length - 1 :][:n])
        found = np.full(len(starts), length, np.uint64)
        for i in range(length):
            found = mixed(found * np.uint64(BASE) + self.hashes[starts + i])
        return starts, found


def _language_hash(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of a few hundred texts at a time, with the language of each text."""
    for batch in slices(batches, 200):
        langs = batch.column("lang").to_pylist()
        encoded = [t.encode().lower() for t in batch.column("text").to_pylist()]
        joined = b"\n".join(encoded)
        data = np.frombuffer(joined, np.uint8)
        kinds = KINDS[data]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        row = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), starts, "right")
        own = np.array([_language_hash(lang) for lang in langs], np.uint64)
        hashes = mixed(mixed(between(prefix_hashes(data), starts, ends) + (ends - starts).astype(np.uint64)) ^ own[row])
        hashes[hashes == 0] = 1
        marks = np.array([crc32(t) & 0xFFFF for t in encoded], np.uint64)
        yield Words(joined, starts, ends, row, marks, hashes, np.cumsum(kinds == BREAK)[starts]), langs


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: (lang, word, hash, count)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, langs in words_of(batches):
            found, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
            texts = [words.data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            columns = [[langs[r] for r in words.row[first].tolist()], texts, found.view(np.int64), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "word", "hash", "count"])

    partial = docs.mapInArrow(counted, "lang string, word string, hash long, count long")
    return partial.groupBy("lang", "word", "hash").agg(F.sum("count").alias("count"))


def frequent_hashes(docs: DataFrame, least: int, part_bits: int) -> DataFrame:
    """Hashes of 32 + ``part_bits`` bits that at least ``least`` word sequences share, packed by part.

    Each comes with the smallest mark of a text that has it, so that later only such texts need to
    tell which words it stands for.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for words, _ in words_of(batches):
            for k in range(2, LONGEST + 1):
                starts, own = words.sequences(k)
                held.append((own >> np.uint64(32 - part_bits)) << np.uint64(16) | words.marks[words.row[starts]])
                n += len(starts)
            if n >= FLUSH:
                yield from parts(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from parts(np.concatenate(held))

    def parts(marked: np.ndarray) -> Iterator[pa.RecordBatch]:
        marked.sort()
        first = np.flatnonzero(np.diff(marked >> np.uint64(16), prepend=np.uint64(1 << 63)))
        counts = np.diff(first, append=len(marked))
        keys, marks = marked[first] >> np.uint64(16), marked[first].astype("<u2")
        found, starts = np.unique(keys >> np.uint64(32), return_index=True)
        for part, a, b in zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(keys)]):
            # A count is only compared with the threshold here, so more than that need not be told.
            columns = [keys[a:b].astype("<u4"), marks[a:b], np.minimum(counts[a:b], least).astype("<u2")]
            yield pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([c.tobytes()]) for c in columns)], ["part", "keys", "marks", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, marks, counts = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(c)]) for c, kind in (("keys", "<u4"), ("marks", "<u2"), ("counts", "<u2")))
        marked = keys.astype(np.uint64) << np.uint64(16) | marks
        order = np.argsort(marked)
        marked = marked[order]
        first = np.flatnonzero(np.diff(marked >> np.uint64(16), prepend=np.uint64(1 << 63)))
        marked = marked[first][np.add.reduceat(counts[order].astype(np.int64), first) >= least] + np.uint64(part << 48)
        return pa.table({"part": [part], "n": [len(marked)], "hashes": [marked.tobytes()]})

    sent = docs.mapInArrow(packed, "part long, keys binary, marks binary, counts binary")
    return sent.groupBy("part").applyInArrow(summed, "part long, n long, hashes binary")


def candidates(docs: DataFrame, least: int, total: int) -> DataFrame:
    """Phrases that may occur ``least`` times, as word hashes (first, second, third; 0: none)."""
    part_bits = min(max(2, (2 * total // FLUSH).bit_length()), 16)
    frequent = stored(frequent_hashes(docs, least, part_bits), "frequent-hashes")
    found = docs.sparkSession.createDataFrame([], "first long, second long, third long")
    for parts in _groups(frequent.filter("n > 0").select("part", "n").collect(), HASHES_AT_ONCE):
        packed = frequent.filter(F.col("part").isin(parts)).select("hashes").collect()
        hashes = np.sort(np.concatenate([np.frombuffer(r[0], np.uint64) for r in packed]))
        found = found.union(stored(_sequences_among(docs, hashes, part_bits).distinct(), "phrase-candidates"))
    pairs = found.filter("third = 0").select("first", "second")
    triples = found.filter("third != 0").join(pairs, ["first", "second"], "left_semi")
    ends = pairs.toDF("second", "third")
    return stored(found.filter("third = 0").unionByName(triples.join(ends, ["second", "third"], "left_semi")), "phrase-candidates")


def _groups(parts: list, most: int) -> list[list[int]]:
    """Parts (number, size) in runs of at most ``most`` members together, or of one part."""
    groups, held = [], 0
    for part, n in sorted(parts):
        if not groups or held + n > most:
            groups.append([])
            held = 0
        groups[-1].append(part)
        held += n
    return groups


def _sequences_among(docs: DataFrame, hashes: np.ndarray, part_bits: int) -> DataFrame:
    """The word sequences that stand for the given hashes, read from texts with the right mark."""
    sent = docs.sparkSession.sparkContext.broadcast(hashes)
    low = np.uint64((1 << 26) - 1)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, marks = sent.value >> np.uint64(16), sent.value & np.uint64(0xFFFF)
        sieve = np.zeros(1 << 26, bool)
        sieve[wanted & low] = True
        held, n = [], 0
        for words, _ in words_of(batches):
            for length in range(2, LONGEST + 1):
                starts, whole = words.sequences(length)
                short = whole >> np.uint64(32 - part_bits)
                likely = np.flatnonzero(sieve[short & low])
                at = np.minimum(np.searchsorted(wanted, short[likely]), len(wanted) - 1)
                likely = likely[(wanted[at] == short[likely]) & (marks[at] == words.marks[words.row[starts[likely]]])]
                whole, first = np.unique(whole[likely], return_index=True)
                starts = starts[likely][first]
                columns = [words.hashes[starts + i] if i < length else np.zeros(len(starts), np.uint64) for i in range(LONGEST)]
                held.append(np.array([whole, *columns]))
                n += len(starts)
            if n >= FLUSH:
                yield distinct(held)
                held, n = [], 0
        if n:
            yield distinct(held)

    def distinct(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(held, axis=1)
        every = every[1:, np.unique(every[0], return_index=True)[1]].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in every], ["first", "second", "third"])

    return docs.mapInArrow(found, "first long, second long, third long")


def phrase_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of ``phrases`` occurs: (first, second, third, count), without those that never do."""
    spark = docs.sparkSession
    tries = -(-phrases.count() // TRIE_PHRASES)
    dealt = stored(phrases.withColumn("trie", F.pmod(F.xxhash64("first", "second", "third"), F.lit(max(tries, 1)))), "dealt-phrases")
    found = spark.createDataFrame([], "first long, second long, third long, count long")
    for i in range(tries):
        rows = dealt.filter(F.col("trie") == i).select("first", "second", "third").toArrow()
        if rows.num_rows:
            trie = word_trie(np.stack([c.to_numpy().view(np.uint64) for c in rows.columns], axis=1))
            found = found.union(stored(_counted(docs, spark.sparkContext.broadcast(trie)), "phrase-counts"))
    return found


def _counted(docs: DataFrame, sent) -> DataFrame:
    """Sums the counts of a broadcast trie's phrases, sent in blocks of 65,536 phrases."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = sent.value
        counts = np.zeros(len(trie.phrases), np.int64)
        for words, _ in words_of(batches):
            counts += np.bincount(trie.ends(words.hashes, words.pieces), minlength=len(counts))
        for block in range(0, len(counts), 1 << 16):
            own = counts[block : block + (1 << 16)]
            at = np.flatnonzero(own)
            if len(at):
                packed = [at.astype("<u2").tobytes(), own[at].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed[0]]), pa.array([packed[1]])], ["block", "at", "counts"])

    def summed(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        phrases = sent.value.phrases[block : block + (1 << 16)].view(np.int64)
        counts = np.zeros(len(phrases), np.int64)
        for at, own in zip(table.column("at"), table.column("counts")):
            counts[np.frombuffer(at.as_py(), "<u2")] += np.frombuffer(own.as_py(), np.int64)
        return pa.table({name: column for name, column in zip(["first", "second", "third", "count"], [*phrases.T, counts])})

    sums = docs.mapInArrow(counted, "block long, at binary, counts binary")
    return sums.groupBy("block").applyInArrow(summed, "first long, second long, third long, count long")


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole^2 / (left * right)), computed exactly."""
    wide = "decimal(19,0)"
    square = (whole.cast(wide) * whole.cast(wide)).cast("decimal(38,0)")
    millions = (square * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")
    return F.call_function("div", millions, (left.cast(wide) * right.cast(wide)).cast("decimal(38,0)"))


def phrases(docs: DataFrame, least: int = LEAST, inside: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language, with their counts and scores.

    ``docs`` needs ``text`` and ``lang``; NULL texts are empty and NULL languages ``und``. Repeated rows
    count each time, an empty table gives an empty result. A phrase scores by its lowest-scoring cut
    into two parts: a * a / (l * r) in millionths, where a, l and r count the phrase and the parts.
    Phrases that occur inside a longer one in ``inside`` percent of all cases or more are left out.
    """
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(word_counts(docs), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = words.agg(F.sum("count")).first()[0] or 0
    words = words.filter(F.col("count") >= least)
    frequent = phrase_counts(docs, candidates(docs, least, total)).filter(F.col("count") >= least)

    def word(place: str) -> DataFrame:
        return words.select(F.col("hash").alias(place), F.col("word").alias(f"{place}_word"), F.col("count").alias(f"{place}_n"))

    pairs, triples = frequent.filter("third = 0"), frequent.filter("third != 0")
    inner = pairs.select("first", "second", F.col("count").alias("pair_n"))
    longer = (
        triples.select("first", "second", "count")
        .union(triples.select("second", "third", "count"))
        .groupBy("first", "second")
        .agg(F.max("count").alias("longer_n"))
    )
    pairs = (
        pairs.join(longer, ["first", "second"], "left")
        .filter(F.col("longer_n").isNull() | (100 * F.col("longer_n") < inside * F.col("count")))
        .join(word("first"), "first")
        .join(word("second"), "second")
        .select("first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "count", F.array(F.struct(_score(F.col("count"), F.col("first_n"), F.col("second_n")).alias("score"), F.lit(1).alias("cut"), F.col("first_n").alias("l"), F.col("second_n").alias("r"))).alias("cuts"))
    )
    triples = (
        triples.join(word("first"), "first")
        .join(word("second"), "second")
        .join(word("third"), "third")
        .join(inner.withColumnRenamed("pair_n", "left_n"), ["first", "second"])
        .join(inner.toDF("second", "third", "right_n"), ["second", "third"])
        .select(
            "first",
            F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"),
            "count",
            F.array(
                F.struct(_score(F.col("count"), F.col("first_n"), F.col("right_n")).alias("score"), F.lit(1).alias("cut"), F.col("first_n").alias("l"), F.col("right_n").alias("r")),
                F.struct(_score(F.col("count"), F.col("left_n"), F.col("third_n")).alias("score"), F.lit(2).alias("cut"), F.col("left_n").alias("l"), F.col("third_n").alias("r")),
            ).alias("cuts"),
        )
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        pairs.union(triples)
        .withColumn("cut", F.array_min("cuts"))
        .join(words.select(F.col("hash").alias("first"), "lang"), "first")
        .select("lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "cut.score")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= most)
        .join(F.broadcast(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
