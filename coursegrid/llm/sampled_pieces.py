"""Several different segmentations of a text into SentencePiece pieces, sampled without replacement.

All ways to cut a text form a lattice, with a probability for each path. Adding Gumbel noise to the
log probability of every path and taking the k largest sums gives k different paths, drawn as if one
after the other without putting any back. They are found without listing paths: the largest sum
of a whole branch has a known distribution, so an A-star search draws it for branches first, and
opens only the branches that can still hold one of the k best.

No piece goes on with a space after another character, so the lattice is a row of small ones, one for
each word with all spaces before it. Those of all different words in a block of documents are built
together, as one graph in a few arrays, and the documents of a block draw their paths together.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from coursegrid.llm.hashing import BASE, blocks, mixed
from coursegrid.llm.tables import texts

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Bits that hold a code point.
CODE = 21
#: Bits of the hashes by which steps of the prefix tree are found.
SLOTS = 20
#: Characters whose words share one graph.
BLOCK = 1 << 21


class Vocabulary:
    """Pieces with log probabilities. A BPE file only ranks them, so they are taken to follow Zipf's law.

    A character that is no piece is spelled in bytes; its number is ``size`` plus its code point.
    """

    def __init__(self, model: bytes):
        file = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = n = file.get_piece_size()
        self.weights = -np.log(np.arange(1, n + 1)) - math.log(sum(1 / (i + 1) for i in range(n)))
        self.bytes = {int(file.id_to_piece(i)[3:5], 16): i for i in range(n) if file.is_byte(i)}
        pieces = {file.id_to_piece(i): i for i in range(n) if not (file.is_byte(i) or file.is_control(i) or file.is_unknown(i))}
        self.data = [b""] * n
        for data, i in [(p.encode(), i) for p, i in pieces.items()] + [(bytes([b]), i) for b, i in self.bytes.items()]:
            self.data[i] = data
        # A prefix tree: from a node and a character to the next node, and the piece that ends there.
        steps: dict[int, int] = {}
        ending = [-1]
        for piece, i in pieces.items():
            node = 0
            for character in piece:
                node = steps.setdefault(node << CODE | ord(character), len(ending))
                if node == len(ending):
                    ending.append(-1)
            ending[node] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[s] for s in self.steps.tolist()], np.int64)
        self.ending = np.array(ending, np.int64)
        # Where a step stands in ``steps``, by its hash; the few that share a hash are searched for.
        slots, times = np.unique(self.slot(self.steps), return_counts=True)
        self.places, self.crowded = np.zeros(1 << SLOTS, np.int32), np.zeros(1 << SLOTS, bool)
        self.places[self.slot(self.steps)] = np.arange(len(self.steps))
        self.crowded[slots[times > 1]] = True

    @staticmethod
    def slot(steps: np.ndarray) -> np.ndarray:
        return (steps.view(np.uint64) * np.uint64(BASE)) >> np.uint64(64 - SLOTS)

    def place(self, steps: np.ndarray) -> np.ndarray:
        """Where each step stands in ``steps``, or any place if it is not there."""
        slots = self.slot(steps)
        found = self.places[slots]
        others = np.flatnonzero(self.crowded[slots])
        found[others] = np.minimum(np.searchsorted(self.steps, steps[others]), len(self.steps) - 1)
        return found

    def spelled(self, number: int) -> list[int]:
        """The byte pieces of a character that is no piece."""
        return [self.bytes[b] for b in chr(number - self.size).encode()]

    def weights_of(self, numbers: np.ndarray) -> np.ndarray:
        found = self.weights[np.minimum(numbers, self.size - 1)]
        others = np.flatnonzero(numbers >= self.size)
        different, place = np.unique(numbers[others], return_inverse=True)
        found[others] = np.array([self.weights[self.spelled(x)].sum() for x in different.tolist()])[place] if len(others) else 0
        return found

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """``numbers`` with spelled characters as their bytes."""
        others = np.flatnonzero(numbers >= self.size)
        if not len(others):
            return numbers.astype(np.int32)
        lengths = np.ones(len(numbers), np.int64)
        different, place = np.unique(numbers[others], return_inverse=True)
        spelled = [self.spelled(x) for x in different.tolist()]
        lengths[others] = np.array(list(map(len, spelled)))[place]
        found = np.repeat(numbers, lengths).astype(np.int32)
        found[np.repeat(numbers >= self.size, lengths)] = [i for x in place.tolist() for i in spelled[x]]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for, however it was cut."""
        return b"".join(map(self.data.__getitem__, ids)).decode().replace(SPACE, " ")[1:]


class Lattices:
    """All ways to cut each of some words, as one graph.

    A node is a place in a word, an arc a piece from there. Nodes are numbered from the words' ends
    to their beginnings, ``end`` is behind all words, and a node's arcs stand together.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lengths = np.array([len(w) for w in words], np.int64)
        self.end = size = len(codes)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
        number = np.empty(size, np.int64)
        number[np.argsort(left)] = np.arange(size)
        self.roots = number[np.cumsum(lengths) - lengths]

        start, long, piece = self._pieces(codes, left, vocabulary)
        begin = number[start]
        # A node's long pieces come first, as they are the likeliest.
        order = np.argsort(begin * (long.max(initial=0) + 1) - long)
        begin, start, long, self.piece = begin[order], start[order], long[order], piece[order]
        inside = long < left[start]
        self.to = np.where(inside, number[np.where(inside, start + long, 0)], size)
        self.first = np.searchsorted(begin, np.arange(size + 1))

        # The log of the total weight from each node to the end of its word.
        weights = vocabulary.weights_of(self.piece)
        rest = np.zeros(size + 1)
        for low, high in pairwise(np.cumsum(np.bincount(left)).tolist()):
            if low < high:
                a, b = self.first[low], self.first[high]
                rest[low:high] = np.logaddexp.reduceat(weights[a:b] + rest[self.to[a:b]], self.first[low:high] - a)
        self.log_share = weights + rest[self.to] - rest[begin]
        # Node n's arcs divide the stretch from n to n + 1 by their shares.
        bounds = np.minimum(np.cumsum(np.exp(self.log_share)), begin + 1.0)
        bounds[self.first[1:] - 1] = np.arange(1, size + 1)
        self.bounds = np.maximum.accumulate(bounds)

    @staticmethod
    def _pieces(codes: np.ndarray, left: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
        """Where each piece begins that fits into a word, its length and its number."""
        at, node, long = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        found = []
        while len(at):
            step = node << CODE | codes[at + long]
            place = vocabulary.place(step)
            known = vocabulary.steps[place] == step
            at, node, long = at[known], vocabulary.nodes[place[known]], long + 1
            piece = vocabulary.ending[node]
            whole = piece >= 0
            found.append((at[whole], np.full(int(whole.sum()), long), piece[whole]))
            if long == 1:
                spelled = np.ones(len(codes), bool)
                spelled[at[whole]] = False
                spelled = np.flatnonzero(spelled)
                found.append((spelled, np.ones(len(spelled), np.int64), vocabulary.size + codes[spelled]))
            more = left[at] > long
            at, node = at[more], node[more]
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))

    def draw(self, roots: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A path for each word by its probability: all arcs in a row, and where each word's begin.

        A word's random ``key`` settles its path.
        """
        word, at, steps = np.arange(len(roots)), roots, []
        lengths = np.zeros(len(roots), np.int64)
        while len(at):
            # Just under 1, so that a sum with a large node number is not rounded up to the next node.
            aim = at + (mixed(keys) >> np.uint64(11)) * (2.0**-53 * (1 - 1e-8))
            arc = self.first[at]
            # Long pieces are the likeliest and stand first, so few steps lead to the arc.
            short = np.flatnonzero(self.bounds[arc] <= aim)
            while len(short):
                arc[short] += 1
                short = short[self.bounds[arc[short]] <= aim[short]]
            steps.append((word, arc))
            lengths[word] += 1
            at = self.to[arc]
            on = at < self.end
            word, at, keys = word[on], at[on], keys[on] + np.uint64(BASE)
        begins = np.cumsum(lengths) - lengths
        arcs = np.empty(int(lengths.sum()), np.int64)
        for i, (word, arc) in enumerate(steps):
            arcs[begins[word] + i] = arc
        return arcs, begins

    def draw_other(self, root: int, out: list[list[int]], noise: np.random.Generator) -> list[int]:
        """A path for one word that is not in ``out``, by its share among those."""
        taken = [(other, math.exp(self.log_share[other].sum())) for other in out]
        at, path = root, []
        while at < self.end:
            low, high = self.first[at], self.first[at + 1]
            shares = np.exp(self.log_share[low:high])
            rest = shares.copy()
            for other, share in taken:
                rest[other[len(path)] - low] -= share
            sums = np.cumsum(np.maximum(rest, 0))
            pick = min(int(np.searchsorted(sums, noise.random() * sums[-1], side="right")), int(high - low) - 1)
            taken = [(other, share / shares[pick]) for other, share in taken if other[len(path)] == low + pick]
            path.append(int(low + pick))
            at = self.to[path[-1]]
        return path


class Sample(NamedTuple):
    """One segmentation. ``inclusion`` is the chance that a sample of this size would hold it."""

    pieces: np.ndarray
    log_probability: float
    perturbed: float
    inclusion: float


def below(limit: float, locations: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Gumbel variables at ``locations``, given that they are under ``limit``; noise is uniform."""
    return -np.logaddexp(-limit, np.log(-np.log(noise)) - locations)


def words_of(text: str) -> list[str]:
    """The words of ``text``, each with the spaces before it; the text itself has one in front."""
    return WORD.findall(SPACE + text.replace(" ", SPACE))


class Search:
    """The search for the likeliest perturbed segmentations of one text, whose words have their lattices at ``roots``."""

    def __init__(self, roots: np.ndarray, seed: int):
        self.roots, self.noise = roots, np.random.default_rng(seed)
        self.order = count()
        # A branch: all paths that begin with the arcs ``chosen``, and at the next word take none of ``out``.
        top = float(np.log(-np.log(1 - self.noise.random())))
        self.queue = [(top, next(self.order), np.zeros(0, np.int64), 0, 0.0, [], 1.0)]
        self.found: list[tuple[np.ndarray, float, float]] = []

    def open(self, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
        """Takes the best branch and returns the words that it leaves free, with a random key for each."""
        self.branch = heapq.heappop(self.queue)
        begin, out = self.branch[3], self.branch[5]
        self.other = lattices.draw_other(int(self.roots[begin]), out, self.noise) if out else []
        free = self.roots[begin + bool(out) :]
        return free, self.noise.integers(0, 1 << 64, len(free), np.uint64)

    def close(self, arcs: np.ndarray, begins: np.ndarray, lattices: Lattices, more: int) -> None:
        """Adds the path with ``arcs`` in the free words, and up to ``more`` branches that turn off from it."""
        top, _, chosen, begin, before, out, left = self.branch
        if out:
            arcs, begins = np.concatenate([self.other, arcs]).astype(np.int64), np.concatenate([[0], begins + len(self.other)])
        shares = np.add.reduceat(lattices.log_share[arcs], begins)
        reached = before + np.cumsum(shares)
        self.found.append((np.concatenate([chosen, arcs]), float(reached[-1]), -top))
        # At each word, all paths that turn off there form a branch of their own.
        others = -np.expm1(shares)
        others[0] = left - math.exp(shares[0])
        turns = np.flatnonzero(others > 1e-12)
        starts = (reached - shares)[turns]
        values = below(-top, starts + np.log(others[turns]), 1 - self.noise.random(len(turns)))
        best = np.argpartition(-values, more)[:more] if len(values) > more else np.arange(len(values))
        for i in best.tolist():
            turn = int(turns[i])
            stop = begins[turn + 1] if turn + 1 < len(begins) else len(arcs)
            without = [*(out if turn == 0 else []), arcs[begins[turn] : stop].tolist()]
            onward = np.concatenate([chosen, arcs[: begins[turn]]])
            heapq.heappush(self.queue, (-float(values[i]), next(self.order), onward, begin + turn, float(starts[i]), without, float(others[turn])))

    def samples(self, lattices: Lattices) -> list[Sample]:
        bar = -self.queue[0][0] if self.queue else -math.inf
        return [Sample(lattices.piece[arcs], p, g, -math.expm1(-math.exp(min(700.0, p - bar)))) for arcs, p, g in self.found]


def sampled(texts_: list[np.ndarray], lattices: Lattices, k: int, seeds: list[int]) -> list[list[Sample]]:
    """Up to ``k`` different segmentations of each text, fewer if there are fewer; the same for the same seed.

    A text is given by the roots of its words. All texts draw their next paths together.
    """
    searches = [Search(roots, seed) for roots, seed in zip(texts_, seeds, strict=True)]
    for more in range(k, 0, -1):
        going = [s for s in searches if s.queue]
        if not going:
            break
        roots, keys = zip(*(s.open(lattices) for s in going), strict=True)
        arcs, begins = lattices.draw(np.concatenate(roots), np.concatenate(keys))
        begins = np.append(begins, len(arcs))
        at = 0
        for search, free in zip(going, roots, strict=True):
            first, at = at, at + len(free)
            search.close(arcs[begins[first] : begins[at]], begins[first:at] - begins[first], lattices, more)
    return [s.samples(lattices) for s in searches]


def segmented(doc_ids: list[int], texts_: list[str], vocabulary: Vocabulary, k: int) -> pa.RecordBatch:
    """The rows of :func:`sampled_segmentations` for some documents."""
    split = [words_of(text) for text in texts_]
    places = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    lattices = Lattices(list(places), vocabulary)
    roots = [lattices.roots[list(map(places.__getitem__, words))] for words in split]
    seeds = [zlib.crc32(str(doc_id).encode()) for doc_id in doc_ids]
    rows = []
    for doc_id, text, samples in zip(doc_ids, texts_, sampled(roots, lattices, k, seeds), strict=True):
        for i, s in enumerate(samples):
            ids = vocabulary.ids(s.pieces)
            rows.append((doc_id, i, ids, s.log_probability, s.inclusion, vocabulary.decode(ids.tolist()) == text))
    types = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64(), pa.bool_())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "ids", "log_probability", "inclusion", "restored"])


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2) -> DataFrame:
    """``k`` different segmentations of each whole text, seeded by its doc_id.

    Columns: doc_id, sample (from 0, by perturbed log probability), ids, log_probability, inclusion,
    restored (whether decoding gives the text back; only a text with U+2581 itself does not). A text
    that can be cut in fewer ways has fewer rows; a NULL text counts as empty, which is one space piece.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for block in blocks(batch.column(1).to_pylist(), BLOCK):
                yield segmented(list(islice(doc_ids, len(block))), block, vocabulary, k)

    return texts(docs).mapInArrow(sample, "doc_id long, sample int, ids array<int>, log_probability double, inclusion double, restored boolean")
