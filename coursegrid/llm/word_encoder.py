"""Byte-pair encoding of texts by a trie over their distinct words, and decoding.

A word's encoding is fixed by the last token of each of its beginnings: the encoding of a beginning is
the one of what stands before its last token, and that token. The last token is the one that ends
there and that merging would never have joined with the token before it. So the distinct words of many
texts are put into a trie, and one depth-first walk finds the last token at every node. Words that
begin alike share that work, and no merges are carried out at all.

The tokenizer file must be a word-level BPE: it lower-cases, drops white space and marks the ends of
words. Its own normaliser and splitter read the few chunks that are not plain ASCII.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursegrid.llm.tables import slices

ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

#: Chunks of text whose ids are remembered, and characters put into one trie; bounds on memory only.
REMEMBERED = 500_000
TRIE_CHARACTERS = 200_000


class MergeTable:
    """The tokens of a BPE vocabulary and which of them can stand next to each other."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        #: Length of the longest token with the same two last symbols.
        self.reach: dict[str, int] = {}
        for t in sorted(self.ids, key=len):
            symbols = len(t.removesuffix(self.end))
            self.reach[t[symbols - 2 :] if symbols > 1 else t] = symbols
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self.known: dict[tuple[int, int], bool] = {}

    def separate(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` followed by ``right`` as these two tokens."""
        found = self.known[left, right] = self._separate(left, right)
        return found

    def _separate(self, left: int, right: int) -> bool:
        # Undo merges, the latest first, and see whether the tokens that then touched would have been
        # merged before the next merge on either side. Of equal ranks, the left one comes first.
        never = len(self.rank)
        before = never, 0
        while True:
            joined = self.rank.get((left, right), never)
            if (joined, 0.5) < before:
                return False
            left_rank = self.parts[left][2] if left in self.parts else -1
            right_rank = self.parts[right][2] if right in self.parts else -1
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank > right_rank:
                before = left_rank, 0
                left = self.parts[left][1]
            else:
                before = right_rank, 1
                right = self.parts[right][0]

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each of several distinct words, found in one walk over their trie."""
        children: list[dict[str, int]] = [{}]
        last = []
        for word in words:
            node = 0
            for symbol in (*word[:-1], word[-1] + self.end):
                child = children[node].get(symbol)
                if child is None:
                    child = children[node][symbol] = len(children)
                    children.append({})
                node = child
            last.append(node)

        ids_of, reach, known = self.ids.get, self.reach, self.known
        token, before = [-1] * len(children), [0] * len(children)
        path, text = [0], ""
        waiting = [(child, 1, symbol) for symbol, child in children[0].items()]
        while waiting:
            node, depth, symbol = waiting.pop()
            del path[depth:]
            path.append(node)
            text = text[: depth - 1] + symbol
            longest = reach.get(text[depth - 2 :], 1) if depth > 1 else 1
            for start in range(depth - longest if depth > longest else 0, depth):
                found = ids_of(text[start:])
                if found is not None:
                    left = token[path[start]]
                    if start == 0 or (known[left, found] if (left, found) in known else self.separate(left, found)):
                        token[node], before[node] = found, path[start]
                        break
            if children[node]:
                waiting += [(child, depth + 1, s) for s, child in children[node].items()]

        for node in last:
            ids = []
            while node:
                ids.append(token[node])
                node = before[node]
            yield ids[::-1]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids and remembers the chunks already seen."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = MergeTable(definition)
        special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.around_special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.chunks: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        cut = [t.encode().split() for t in texts]
        self._learn(sorted({c for chunks in cut for c in chunks if c not in self.chunks}))
        known = self.chunks
        return [b"".join([known[c] for c in chunks]) for chunks in cut]

    def _learn(self, chunks: list[bytes]) -> None:
        pieces = [self._pieces(c.decode()) for c in chunks]
        words = sorted({p for own in pieces for p in own if p not in self.special})
        ids, held, n = {}, [], 0
        for word in [*words, None]:
            if held and (word is None or n + len(word) > TRIE_CHARACTERS):
                ids.update(zip(held, [np.array(found, "<u4").tobytes() for found in self.merges.encode(held)]))
                held, n = [], 0
            if word is not None:
                held.append(word)
                n += len(word)
        for chunk, own in zip(chunks, pieces):
            self.chunks[chunk] = b"".join([self.special.get(p) or ids[p] for p in own])

    def _pieces(self, chunk: str) -> list[str]:
        """The words of a chunk as the vocabulary writes them, and special tokens."""
        if self.around_special and self.around_special.search(chunk):
            return [p for part in self.around_special.split(chunk) if part for p in ([part] if part in self.special else self._pieces(part))]
        if chunk.isascii() and chunk.isprintable():
            return ASCII_WORDS.findall(chunk.lower())
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(chunk))
        return [word for word, _ in split]


def encoded_texts(docs: DataFrame, definition: str) -> DataFrame:
    """The token ids of every text: (doc_id, ids), little-endian unsigned 32-bit numbers in a row.

    ``definition`` is the content of a tokenizer file. NULL and empty texts have no ids; repeated rows
    are encoded each, and an empty table gives an empty result.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in slices(batches):
            ids = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary")


def decoded_texts(encoded: DataFrame, definition: str) -> DataFrame:
    """Adds to rows of ``encoded_texts`` the tokens in ``decoded``, as a word-level vocabulary writes them."""
    wide = encoded.select("doc_id", "ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition)
        written = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab(True).values()) + 1)]
        for batch in slices(batches):
            texts = [" ".join([written[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return wide.mapInArrow(decoded, "doc_id long, ids binary, decoded string")
