"""Tries over phrases of words, stored as double arrays that many text positions can walk at once.

A trie is two arrays. From state s, symbol c leads to slot ``base[s] + c`` if ``check`` of that slot
is s; the slot is the next state. One step of a million positions is therefore a few array reads.
A word is its place in the trie's own sorted vocabulary, read as two symbols, which keeps the rows of
the double array short.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Random places tried for a state before it gets a stretch of its own.
ATTEMPTS = 12
#: Bits of a word's hash by which most words outside the vocabulary are ruled out early.
SIEVE_BITS = 22


@dataclass
class WordTrie:
    """Phrases, each a row of word hashes filled up with 0, and the double array that finds them."""

    phrases: np.ndarray
    vocabulary: np.ndarray
    sieve: np.ndarray
    radix: int
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, -1 for others."""
        found = np.full(len(words), -1, np.int64)
        likely = np.flatnonzero(self.sieve[words >> np.uint64(64 - SIEVE_BITS)])
        at = np.searchsorted(self.vocabulary, words[likely])
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == words[likely]
        found[likely[known]] = at[known]
        return found

    def ends(self, words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """The phrase found at every place where one occurs; phrases stay within one piece of text."""
        symbols = self.symbols(words)
        start = np.flatnonzero(symbols >= 0)
        state = np.zeros(len(start), np.int64)
        found = []
        for depth in range(self.phrases.shape[1]):
            go_on = start + depth < len(words)
            start, state = start[go_on], state[go_on]
            go_on = (pieces[start + depth] == pieces[start]) & (symbols[start + depth] >= 0)
            start, state = start[go_on], state[go_on]
            for high in (True, False):
                symbol = symbols[start + depth]
                slot = self.base[state] + (symbol // self.radix if high else symbol % self.radix)
                go_on = self.check[slot] == state
                start, state = start[go_on], slot[go_on]
            found.append(self.accepts[state])
        every = np.concatenate(found)
        return every[every >= 0]


def word_trie(phrases: np.ndarray) -> WordTrie:
    """The trie of distinct ``phrases``: rows of word hashes, shorter ones filled up with 0."""
    vocabulary = np.unique(phrases[phrases != 0])
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[vocabulary >> np.uint64(64 - SIEVE_BITS)] = True
    radix = max(1, int(np.ceil(np.sqrt(len(vocabulary)))))

    # Nodes are numbered level by level; each but the root is one edge (parent, symbol).
    node, alive, made = np.zeros(len(phrases), np.int64), np.arange(len(phrases)), 1
    parents, symbols = [], []
    for depth in range(phrases.shape[1]):
        alive = alive[phrases[alive, depth] != 0]
        word = np.searchsorted(vocabulary, phrases[alive, depth])
        for symbol in (word // radix, word % radix):
            edges, which = np.unique(node[alive] * radix + symbol, return_inverse=True)
            parents.append(edges // radix)
            symbols.append(edges % radix)
            node[alive] = made + which
            made += len(edges)
    slots, base = _placed(np.concatenate(parents), np.concatenate(symbols), made, radix)

    size = int(slots.max(initial=0)) + radix + 1
    state = np.concatenate([[0], slots])
    trie = WordTrie(phrases, vocabulary, sieve, radix, np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32))
    trie.base[state] = base
    trie.check[slots] = state[np.concatenate(parents)]
    trie.accepts[state[node]] = np.arange(len(phrases))
    return trie


def _placed(parents: np.ndarray, symbols: np.ndarray, nodes: int, radix: int) -> tuple[np.ndarray, np.ndarray]:
    """A slot for each edge and a base for each node, so that no two edges share a slot.

    Nodes with many edges get a stretch of ``radix`` slots each. The others are put at random
    places, those with most edges first, and where edges collide, again at others. Slot 0 is the root.
    """
    order = np.argsort(parents, kind="stable")
    owners, first, sizes = np.unique(parents[order], return_index=True, return_counts=True)
    base = np.zeros(nodes, np.int64)
    wide = sizes * 8 >= radix
    small = np.flatnonzero(~wide)
    room = 4 * int(sizes[small].sum()) + radix
    taken = np.zeros(room + radix + 1, bool)
    taken[0] = True
    alone = [np.flatnonzero(wide)]
    draw = np.random.default_rng(0)
    size_class = np.frexp(sizes[small].astype(float))[1]
    for chosen in np.unique(size_class)[::-1]:
        left = small[size_class == chosen]
        for _ in range(ATTEMPTS):
            if not len(left):
                break
            begins = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
            edge = order[np.repeat(first[left] - begins, sizes[left]) + np.arange(sizes[left].sum())]
            at = draw.integers(1, room, len(left))
            slot = np.repeat(at, sizes[left]) + symbols[edge]
            mine = np.repeat(np.arange(len(left)), sizes[left])
            last = np.zeros(len(taken), np.int32)
            last[slot] = mine
            clash = np.logical_or.reduceat(taken[slot] | (last[slot] != mine), begins)
            base[owners[left[~clash]]] = at[~clash]
            taken[slot[~clash[mine]]] = True
            left = left[clash]
        alone.append(left)
    apart = np.concatenate(alone)
    base[owners[apart]] = len(taken) + radix * np.arange(len(apart))
    return base[parents] + symbols, base
