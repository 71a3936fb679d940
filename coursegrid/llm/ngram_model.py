"""Likelihood of texts under a trigram model of the corpus, kept in a compact trie on disk.

The trie's first level holds every context, which is a word or a pair of neighbours, the second all
words seen after it, with their smoothed probabilities. What a pair leaves over goes to the
successors of its second word, and what those leave over to single words by their counts. Contexts
are sorted hashes and each one's successors are sorted, so keys and pointers only rise. Such a
sequence is stored as Elias and Fano proposed: low bits as they are, and for the high bits only
where each value starts. A pair lies where its own hash puts it, not below its first word, so what
follows a frequent word is spread over the whole trie.

How often n-grams occur is counted in sorted blocks, which tasks pack before they pass them on, so far
fewer bytes are shuffled than with one row for each n-gram.

The trie is cut by hash range into shards, which tasks write to the cluster's shared folder and map
into memory to read, so it takes no memory of its own however large the corpus is. That folder has
to be mounted on every machine.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegrid.llm.hashing import BASE, blocks, mixed, words_of_all
from coursegrid.llm.tables import slices, texts
from coursegrid.storage import new_run_folder

END = mixed(np.array([0x5E9D], np.uint64))[0]
ADDED = 0.1
DISCOUNT = 0.75
#: log10 of a share is rounded to steps of 1/LEVELS, so that scores stay comparable with earlier ones.
LEVELS = 4000
#: N-grams in a shard, about; there is one for every CHARACTERS of text or fewer.
SHARD_ROWS = 4_000_000
CHARACTERS = 8
#: Shards of the level of pairs are named with this before their number.
PAIRS = "pairs-"
TOKENS_AT_ONCE = 2_000_000
#: Characters looked up together; each lookup visits most shards.
SCORED_AT_ONCE = 1 << 20
BLOCKS = "shard long, pair boolean, n_contexts long, n_rows long, contexts binary, sizes binary, next binary, n binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def mapped(path: str) -> np.ndarray:
    """The array in a file as mapped memory. No file stays open, as a large trie has thousands."""
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, _, kind = np.lib.format.read_array_header_1_0(file)
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), kind, shape[0], file.tell())


class Rising:
    """A rising sequence of unsigned integers as low bits and, per value of the high bits, a start."""

    def __init__(self, folder: str, name: str):
        self.low = mapped(f"{folder}/{name}-low.npy")
        self.starts = mapped(f"{folder}/{name}-starts.npy")
        self.bits, self.first = np.load(f"{folder}/{name}-shape.npy").tolist()

    @staticmethod
    def write(folder: str, name: str, values: np.ndarray, bits: int) -> None:
        first = int(values[0]) >> bits if len(values) else 0
        high = (values >> np.uint64(bits)) - np.uint64(first)
        size = int(high[-1]) + 2 if len(values) else 1
        low = (values & np.uint64((1 << bits) - 1)).astype(np.uint8 if bits <= 8 else np.uint16 if bits <= 16 else np.uint32 if bits <= 32 else np.uint64)
        np.save(f"{folder}/{name}-low.npy", low)
        np.save(f"{folder}/{name}-starts.npy", np.searchsorted(high, np.arange(size, dtype=np.uint64)))
        np.save(f"{folder}/{name}-shape.npy", np.array([bits, first], np.uint64))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.starts, at, side="right") - 1 + self.first
        return (high.astype(np.int64) << self.bits) | self.low[at].astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        high = (values >> np.uint64(self.bits)).astype(np.int64) - self.first
        inside = (high >= 0) & (high < len(self.starts) - 1)
        high = np.where(inside, high, 0)
        if len(self.starts) < 2:
            return np.full(len(values), -1)
        begin, end = self.starts[high], np.where(inside, self.starts[np.minimum(high + 1, len(self.starts) - 1)], 0)
        return successor(self.low, begin, end, values & np.uint64((1 << self.bits) - 1))


def successor(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key among ``keys[begin:end]``, which rise, or -1."""
    low, high, limit = begin.astype(np.int64), end.astype(np.int64), len(keys) - 1
    if limit < 0:
        return np.full(len(wanted), -1)
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        less = keys[middle] < wanted[left]
        low[left[less]], high[left[~less]] = middle[less] + 1, middle[~less]
        left = left[low[left] < high[left]]
    return np.where((low < end) & (keys[np.minimum(low, limit)] == wanted), low, -1)


class Counts:
    """Counts of a byte each; the few larger ones lie apart, by place."""

    def __init__(self, folder: str, name: str):
        self.small, self.places, self.large = (mapped(f"{folder}/{name}-{part}.npy") for part in ("small", "places", "large"))

    @staticmethod
    def write(folder: str, name: str, values: np.ndarray) -> None:
        places = np.flatnonzero(values > 254)
        np.save(f"{folder}/{name}-small.npy", np.minimum(values, 255).astype(np.uint8))
        np.save(f"{folder}/{name}-places.npy", places)
        np.save(f"{folder}/{name}-large.npy", values[places])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        found = self.small[at].astype(np.int64)
        large = found == 255
        found[large] = self.large[np.searchsorted(self.places, at[large])]
        return found


def rounded(shares: np.ndarray) -> np.ndarray:
    return 10 ** (np.round(-LEVELS * np.log10(shares)) / -LEVELS)


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, all first bytes before all second ones, which leaves long runs of zeros."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    values = np.frombuffer(pa.decompress(data, size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(values.reshape(width, size).T).view(kind).ravel()


def token_runs(texts_: list[str | None], size: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts, the tokens of all in a row and the number of each; an end leads and closes a text."""
    for block in blocks(texts_, size):
        words, counts = words_of_all(block)
        yield led_and_closed(words, counts), counts + 2


def led_and_closed(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sizes = counts + 2
    ends = np.cumsum(sizes)
    tokens = np.full(int(ends[-1]), END, np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends - 1] = inner[ends - sizes] = False
    tokens[inner] = words
    return tokens


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """One hash for each token and the next one."""
    return mixed(tokens[:-1] * np.uint64(BASE) + mixed(tokens[1:]))


def counted(contexts: np.ndarray, following: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different contexts and next words, sorted, and how often each two occur; ``times`` are counts so far."""
    order = np.argsort(contexts)
    contexts = contexts[order]
    begin = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
    rank = np.repeat(np.arange(len(begin), dtype=np.uint64), np.diff(begin, append=len(contexts)))
    keys = rank << np.uint64(32) | following[order]
    if times is None:
        keys.sort()
    else:
        again = np.argsort(keys)
        keys, times = keys[again], times[order[again]]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n = np.diff(at, append=len(keys)) if times is None else np.add.reduceat(times, at) if len(at) else times
    keys = keys[at]
    return contexts[begin][keys >> np.uint64(32)], keys.astype(np.uint32), n


def dropped_bits(bits: int) -> int:
    """The low bits of a pair's hash that are not needed to tell the pairs of a shard apart."""
    return max(0, 36 - SHARD_ROWS.bit_length() - bits)


def counted_ngrams(docs: DataFrame, bits: int) -> DataFrame:
    """How often each word follows each context in a text, as packed blocks for each shard and level.

    Contexts and next words are sorted and stored as differences. A block counts what one task read, so
    a shard has several. Every word is followed by another or an end, so a word's count is the sum over
    its successors.
    """

    def blocks_of(pair: bool, contexts: np.ndarray, following: np.ndarray) -> Iterator[pa.RecordBatch]:
        contexts, following, n = counted(contexts, following)
        width = 64 - bits - (dropped_bits(bits) if pair else 0)
        shards = contexts >> np.uint64(width) if bits else np.zeros(len(contexts), np.uint64)
        edges = [*np.flatnonzero(np.diff(shards, prepend=~shards[:1])).tolist(), len(shards)]
        for a, b in zip(edges, edges[1:], strict=False):
            mine = contexts[a:b]
            begin = np.flatnonzero(np.diff(mine, prepend=~mine[:1]))
            sizes = np.diff(begin, append=b - a).astype(np.uint32)
            columns = np.diff(mine[begin], prepend=np.uint64(0)), sizes, np.diff(following[a:b], prepend=np.uint32(0)), n[a:b].astype(np.uint32)
            row = {"shard": int(shards[a]), "pair": pair, "n_contexts": len(begin), "n_rows": b - a}
            yield pa.RecordBatch.from_pylist([row | dict(zip(("contexts", "sizes", "next", "n"), map(packed, columns), strict=True))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[tuple[np.ndarray, np.ndarray]]] = {False: [], True: []}

        def summed() -> Iterator[pa.RecordBatch]:
            for pair, parts in held.items():
                if parts:
                    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                    parts.clear()
                    yield from blocks_of(pair, *columns)

        size = 0
        for batch in slices(batches):
            for tokens, sizes in token_runs(batch.column(0).to_pylist()):
                inside = np.ones(len(tokens), bool)
                inside[np.cumsum(sizes) - 1] = False
                following, both = (tokens >> np.uint64(32)).astype(np.uint32), inside[:-2] & inside[1:-1]
                held[False].append((tokens[:-1][inside[:-1]], following[1:][inside[:-1]]))
                held[True].append((pair_hashes(tokens)[:-1][both] >> np.uint64(dropped_bits(bits)), following[2:][both]))
                size += len(tokens)
            if size > TOKENS_AT_ONCE:
                yield from summed()
                size = 0
        yield from summed()

    return docs.select("text").mapInArrow(count, BLOCKS)


def write_shard(folder: str, contexts: np.ndarray, following: np.ndarray, times: np.ndarray, low_bits: int = 48) -> None:
    """Contexts and their successors for one range of hashes; the rows are sorted by context and next word."""
    os.makedirs(folder)
    begin = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
    Rising.write(folder, "contexts", contexts[begin], low_bits)
    Rising.write(folder, "pointers", np.append(begin, len(contexts)).astype(np.uint64), 8)
    Counts.write(folder, "counts", np.add.reduceat(times, begin))
    Counts.write(folder, "times", times)
    np.save(f"{folder}/successors.npy", following)


def written_trie(ngrams: DataFrame, folder: str, bits: int) -> tuple[int, int]:
    """Writes the trie in 2^``bits`` shards a level, each by one task; an attempt's files appear by one rename.

    Returns the number of tokens and of different words.
    """

    def write(blocks_: pa.Table) -> pa.Table:
        parts = []
        for block in blocks_.to_batches():
            for row in block.to_pylist():
                sizes = unpacked(row["sizes"], np.uint32, row["n_contexts"])
                contexts = np.cumsum(unpacked(row["contexts"], np.uint64, row["n_contexts"]), dtype=np.uint64)
                following = np.cumsum(unpacked(row["next"], np.uint32, row["n_rows"]), dtype=np.uint32)
                parts.append((np.repeat(contexts, sizes), following, unpacked(row["n"], np.uint32, row["n_rows"]).astype(np.int64)))
        contexts, following, n = counted(*(np.concatenate(c) for c in zip(*parts, strict=True)))
        pair, shard = row["pair"], row["shard"]
        attempt = f"{folder}/attempt-{os.urandom(8).hex()}"
        write_shard(attempt, contexts, following, n, 32 if pair else 48)
        final = f"{folder}/{PAIRS if pair else ''}{shard}"
        if not os.path.exists(final):
            os.rename(attempt, final)
        words = np.count_nonzero(np.diff(contexts)) + 1
        return pa.table({"total": pa.array([0 if pair else int(n.sum())], pa.int64()), "words": pa.array([0 if pair else words], pa.int64())})

    written = ngrams.repartition(2 << bits, "shard", "pair").groupBy("shard", "pair").applyInArrow(write, "total long, words long")
    return tuple(written.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first())


class Shard:
    """The mapped files of one range of hashes."""

    def __init__(self, folder: str):
        self.contexts, self.pointers = Rising(folder, "contexts"), Rising(folder, "pointers")
        self.counts, self.times = Counts(folder, "counts"), Counts(folder, "times")
        self.successors = mapped(f"{folder}/successors.npy")


class Trie:
    """Answers for a written trie over ``total`` tokens, ``words`` of them different."""

    def __init__(self, folder: str, bits: int, total: int, words: int):
        self.folder, self.bits, self.total, self.words = folder, bits, total, words
        self.shards: dict[str, Shard | None] = {}

    def shard(self, name: str) -> Shard | None:
        if name not in self.shards:
            folder = f"{self.folder}/{name}"
            self.shards[name] = Shard(folder) if os.path.exists(folder) else None
        return self.shards[name]

    def look_up(self, contexts: np.ndarray, following: np.ndarray, level: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each context's count, the share of the token after it among its successors, and what those leave over."""
        counts, shares, rest = np.zeros(len(contexts), np.int64), np.zeros(len(contexts)), np.ones(len(contexts))
        following = following >> np.uint64(32)
        order = np.argsort(contexts)
        numbers = (contexts[order] >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(contexts), np.int64)
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(contexts)]
        for a, b in zip(edges, edges[1:], strict=False):
            shard = self.shard(f"{level}{numbers[a]}") if a < b else None
            if shard is None:
                continue
            wanted = contexts[order[a:b]] >> np.uint64(dropped_bits(self.bits) if level else 0)
            place = shard.contexts.find(wanted)
            at, place = order[a:b][place >= 0], place[place >= 0]
            begin, end = shard.pointers[place], shard.pointers[place + 1]
            counts[at] = shard.counts[place]
            rest[at] = rounded(DISCOUNT * (end - begin) / counts[at])
            found = successor(shard.successors, begin, end, following[at])
            at, found = at[found >= 0], found[found >= 0]
            shares[at] = rounded((shard.times[found] - DISCOUNT) / counts[at])
        return counts, shares, rest

    def score(self, tokens: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Per text: its tokens, those known, and the log10 probability by counts alone and by the model."""
        counts, shares, rest = self.look_up(tokens, np.append(tokens[1:], END))
        base = (counts + ADDED) / (self.total + ADDED * (self.words + 1))
        model = shares[:-1] + rest[:-1] * base[1:]
        # The ends of two texts in a row are no known pair, so a first word is judged by the end before it.
        _, shares, rest = self.look_up(pair_hashes(tokens)[:-1], tokens[2:], PAIRS)
        model[1:] = shares + rest * model[1:]
        starts = np.cumsum(sizes) - sizes
        values = np.stack([counts > 0, np.log10(base), np.log10(np.append(1.0, model))])
        values[:, starts] = 0  # the end before a text is not one of its tokens
        known, by_count, by_model = np.add.reduceat(values, starts, axis=1)
        return [sizes - 1, known.astype(np.int64), by_count, by_model]


def text_scores(docs: DataFrame, folds: int = 10) -> DataFrame:
    """How likely each text is: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The fold of a document is the CRC-32 of its doc_id, written as text, modulo ``folds``; the model
    learns from all but fold 0. Tokens are lower-cased words and an end, so that a NULL or empty text
    is one token. base_score is the log10 probability of the text by smoothed word counts, score the
    one by the model. Rows without a doc_id are scored but not learned from.
    """
    spark = docs.sparkSession
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    learned = texts(docs).where(fold != 0)
    characters = learned.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    bits = (characters // CHARACTERS // SHARD_ROWS).bit_length()
    folder = new_run_folder(spark, "ngram-trie")
    scheme, _, path = folder.rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError(f"the trie is mapped into memory, which {folder} does not allow; name a mounted folder in spark.checkpoint.dir")
    path = "/" + path.lstrip("/")
    total, words = written_trie(counted_ngrams(learned, bits), path, bits)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(path, bits, total, words)
        for batch in slices(batches):
            parts = [trie.score(*run) for run in token_runs(batch.column(1).to_pylist(), SCORED_AT_ONCE)]
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = texts(docs).mapInArrow(score, SCORES)
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
