"""Secrets in texts: known formats, and strings that nothing around them explains.

Known formats are found by pattern. Beyond them, a secret is a long string on a line with a word such
as "auth" or "key" that cannot be predicted from its surroundings: compressed by zstandard with the
text around it and common identifiers as dictionary, it costs about as much as a random string of its
length and alphabet, and is less likely as a row of words and numbers than as random characters.
Names, paths and titles fail one of the two and are left alone. Other occurrences of the string do not
count as its surroundings, so a secret that is repeated is still one.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from math import log2
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegrid.llm.tables import slices, texts

KINDS = ("assign", "access", "hex", "novel")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: Words that make the long strings on their line worth measuring.
SENSITIVE = (
    "apikey", "auth", "authentication", "authorization", "bearer", "credential", "key", "passphrase", "passwd",
    "password", "private", "pwd", "secret", "signature", "token",
)


def whole_words(words: tuple[str, ...]) -> re.Pattern:
    """Finds the words, or more than one of each, in small, large or capital letters and in names such as apiKey."""
    small, capital, large = ("|".join(map(form, words)) for form in (str.lower, str.capitalize, str.upper))
    return re.compile(
        f"(?<![A-Za-z])(?:{small}|{capital})s?(?![a-z])|(?<=[a-z])(?:{capital})s?(?![a-z])|(?<![A-Za-z])(?:{large})S?(?![A-Za-z])"
    )


CONTEXT = whole_words(SENSITIVE)
#: An equals sign parts a name from its value, except as padding at the end.
LONG = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?")
#: The name in NAME=value, which is no secret itself.
NAME = re.compile(r"(?:[a-z_-]+|[A-Z_-]+)=")

#: Words that code is full of; a string made of them is a name, not a secret.
IDENTIFIERS = (
    "access account address application argument authorization bearer buffer cache certificate class client "
    "config connection content context control credential database default description development directory "
    "document element encoding environment example exception factory function handler header identifier import "
    "instance interface internal language length library listener manager message method module number object "
    "option output package parameter password private process production project property provider public "
    "reference release request resource response return schema secret security server service session signature "
    "source static storage string system template token transaction update username value variable version "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef"
).encode()
AROUND = 500

#: What random strings are written in, from the fewest characters to the most, and signs that can join them.
ALPHABETS = (digits + "ABCDEF", digits + "abcdef", ascii_uppercase + "234567", digits + ascii_uppercase, digits + ascii_lowercase, digits + ascii_letters)
SIGNS = set("+/_-=")


#: What names consist of: words by capital letters, numbers and signs.
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+|[^A-Za-z0-9]")


def letter_bits(words: list[str]) -> dict[str, float]:
    """The bits that tell each letter after another one, or after a space at the beginning, in ``words``."""
    pairs = Counter(pair for word in words for pair in map("".join, pairwise(" " + word)))
    before, letters = Counter(), Counter()
    for pair, n in pairs.items():
        before[pair[0]] += n
        letters[pair[1]] += n
    share = {b: (letters[b] + 1) / (letters.total() + 26) for b in ascii_lowercase}
    return {a + b: -log2((pairs[a + b] + 5 * share[b]) / (before[a] + 5)) for a in " " + ascii_lowercase for b in ascii_lowercase}


LETTER_BITS = letter_bits([w for w in IDENTIFIERS.decode().split() if w.isalpha() and len(w) < 20])


def name_bits(string: str) -> float:
    """The bits that tell ``string`` as words, numbers and signs; each one takes two more to say which it is."""
    bits = 0.0
    for part in PART.findall(string):
        bits += 2
        if part.isalpha():
            bits += sum(LETTER_BITS[pair] for pair in map("".join, pairwise(" " + part.lower())))
        else:
            bits += len(part) * log2(10) if part.isdigit() else 2
    return bits


class Span(NamedTuple):
    """A finding from ``start`` up to ``end``, in code points."""

    start: int
    kind: str
    end: int


def cost(string: str, around: str = "") -> int:
    """Bytes that ``string`` adds when compressed after ``around``."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(string.encode())) - len(compressor.compress(b""))


@lru_cache(maxsize=10_000)
def random_cost(alphabet: str, length: int) -> int:
    """What a random string costs, always the same one for an alphabet and a length."""
    return cost("".join(random.Random(length).choices(alphabet, k=length)))


def alphabet_of(string: str) -> str:
    """The smallest set of characters that a random string like this one is written in."""
    signs = set(string)
    return next(a for a in ALPHABETS if signs - SIGNS <= set(a)) + "".join(sorted(signs & SIGNS - {"="}))


def novelty(candidate: str, around: str) -> float:
    """What ``candidate`` costs after ``around``, as a share of what a random string like it costs."""
    return cost(candidate, around) / random_cost(alphabet_of(candidate), len(candidate))


def is_name(string: str) -> bool:
    """Whether ``string`` is likelier as a row of words and numbers than as random characters.

    Random strings hold signs other than dashes only if they are written in 64 characters.
    """
    characters = 64 if set(string) & set("+/_") else len(alphabet_of(string))
    return name_bits(string) < len(string) * log2(characters)


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a string, without other occurrences of the string."""
    # Wide enough to hold an occurrence whole that reaches into the part that is kept.
    value, reach = text[start:end].rstrip("="), AROUND + end - start
    before = text[max(0, start - reach) : start].replace(value, " ")
    return before[-AROUND:] + " " + text[end : end + reach].replace(value, " ")[:AROUND]


def known_spans(text: str) -> list[Span]:
    """Assigned secrets of 12 or more characters, access keys, and runs of 16 or more hex digits."""
    low = text.lower()
    found = []
    if any(word in low for word in KEYWORDS):
        found += [Span(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [Span(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def candidates(text: str) -> Iterator[re.Match]:
    """All long strings on the lines that have a sensitive word."""
    low, at = text.lower(), 0
    if not any(word in low for word in SENSITIVE):
        return
    while word := CONTEXT.search(text, at):
        end = text.find("\n", word.end())
        at = len(text) if end < 0 else end
        yield from LONG.finditer(text, text.rfind("\n", 0, word.start()) + 1, at)


def novel_spans(text: str, known: list[Span], least: float = 0.8) -> list[Span]:
    """Strings in a sensitive context, no names and not only digits or letters, whose novelty is ``least`` or more."""
    starts, ends = [s.start for s in known], list(accumulate((s.end for s in known), max))
    found = []
    for m in candidates(text):
        start, end = m.span()
        value = m[0]
        before = bisect_right(starts, start)
        plain = value.isdigit() or value.isalpha() or (value[-1] != "=" and NAME.fullmatch(text, start, end + 1))
        if plain or (before and ends[before - 1] >= end):
            continue
        if not is_name(value) and novelty(value, surroundings(text, start, end)) >= least:
            found.append(Span(start, "novel", end))
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def secret_spans(docs: DataFrame) -> DataFrame:
    """What each row's whole text gives away; a NULL or empty text gives an empty list.

    Columns: doc_id, n_assign, n_access, n_hex (findings by pattern), base_sha256 (digest of those
    findings), spans (all findings as kind:start:end, comma-joined, in order of start).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for text in batch.column(1).to_pylist():
                known = known_spans(text)
                kinds = [s.kind for s in known]
                everything = sorted(known + novel_spans(text, known), key=lambda s: (s.start, KINDS.index(s.kind)))
                for kind in KINDS[:3]:
                    rows[f"n_{kind}"].append(kinds.count(kind))
                rows["base_sha256"].append(hashlib.sha256(written(known).encode()).hexdigest())
                rows["spans"].append(written(everything))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **rows})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return texts(docs).mapInArrow(scan, f"doc_id {ids}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def masked(text: str, mask: str = "[SECRET]") -> str:
    """``text`` with every finding replaced; findings that overlap are replaced together."""
    known = known_spans(text)
    parts, at = [], 0
    for start, _, end in sorted(known + novel_spans(text, known)):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with their secrets masked; all rows and columns stay, and ``n_chars`` follows the text."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = [text and masked(text) for text in batch.column("text").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))

    clean = docs.withColumn("text", F.col("text").cast(StringType())).mapInArrow(mask, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
