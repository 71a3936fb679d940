"""Token ids of a whole text by a word-level BPE tokenizer, remembering words already seen.

The tokenizer file lower-cases, drops white space and never joins tokens across it, so a text's
ids are those of its white-space separated chunks in a row. Most chunks repeat, which makes
looking them up some ten times faster than encoding whole texts.
"""

from __future__ import annotations

import re

from tokenizers import Tokenizer

LETTERS = "a-zß-öø-ɏ"
SIMPLE = re.compile(f"[!-&(-~{LETTERS}]+")
PARTS = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")

#: A capital letter before a character from U+0300 on, where marks that change letters begin.
CAPITAL_BEFORE_MARK = re.compile(rb"[A-Z][\xcc-\xff]")

#: Chunks and parts of chunks that are remembered at once; a bound on memory, not on the result.
REMEMBERED = 1_000_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    own = {b for b in range(256) if chr(b).isprintable() and b != 0x20}
    others = iter(range(256, 512))
    return {b: chr(b if b in own else next(others)) for b in range(256)}


class WordTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab(True).values()) + 1)]
        self.chunks: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        data = text.encode()
        # Special tokens are matched before lower-casing, and letters are composed with marks after them
        # before it, so chunks with either must stay as they are.
        as_written = b"<|" in data or (not data.isascii() and CAPITAL_BEFORE_MARK.search(data))
        chunks = data.split() if as_written else data.lower().split()
        known = self.chunks
        try:
            return b"".join([known[c] for c in chunks])
        except KeyError:
            if len(known) + len(self.parts) > REMEMBERED:
                known.clear()
                self.parts.clear()
            parts = self.parts
            for c in chunks:
                if c not in known:
                    chunk = c.decode()
                    known[c] = parts.get(chunk) or self._encode_chunk(chunk)
            return b"".join([known[c] for c in chunks])

    def _encode_chunk(self, chunk: str) -> bytes:
        low = chunk.lower()
        if "<|" in chunk or not SIMPLE.fullmatch(low):
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            return b"".join([self.id_bytes[i] for i in ids])
        if low.isalpha() and low.isascii():
            return self._encode_part(low)
        return b"".join([self.parts.get(p) or self._encode_part(p) for p in PARTS.findall(low)])

    def _encode_part(self, part: str) -> bytes:
        written = part if part.isascii() else "".join([self.characters[b] for b in part.encode()])
        found = self.parts[part] = b"".join([self.id_bytes[t.id] for t in self.model.tokenize(written)])
        return found
