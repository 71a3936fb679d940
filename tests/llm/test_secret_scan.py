"""All credentials in these tests are made up."""

import errno
import hashlib
import locale
import os
import random
import re
import signal
import socket
import ssl
import string
import tokenize
from unittest import mock

from coursegrid.llm.secret_scan import LONG, masked, novelty, secret_spans, without_secrets
from tests.llm.rows import SCHEMA, docs

ACCESS_KEY = "AKIA" + "Q7ZLM2XP9RT4WB8C"
RANDOM = "q8Zt-x2LmV9_kR4wNc7Yp0Ds"


def plain_findings(text):
    """The three patterns as they read, with matches that are too short dropped afterwards."""
    patterns = {
        "assign": (r"""(?:(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 1),
        "access": (r"AKIA[A-Z0-9]+", 18, 0),
        "hex": (r"[0-9a-f]+", 16, 0),
    }
    order = list(patterns)
    found = [(m.start(), order.index(k), k, m.end()) for k, (p, least, g) in patterns.items() for m in re.finditer(p, text) if len(m[g]) >= least]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


def test_patterns_match_a_plain_search(spark):
    pick = random.Random(5)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", ":", "=", " ", '"', "'", "abcdef", "0123456789", "AKIA", "QWERTY12", "é", "ſecret", "\n", "/.-"]
    texts = ["".join(pick.choice(parts) for _ in range(30)) for _ in range(400)] + [None, "", "x" * 200_000]
    for r in secret_spans(docs(spark, texts)).collect():
        want = plain_findings(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [want.count(k + ":") for k in ("assign", "access", "hex")]
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))


def test_only_unpredictable_strings_are_novel(spark):
    name = "database_connection_string_1"
    texts = [f"Authorization: Bearer {RANDOM}", f"auth uses {name}", f"{RANDOM} is the id; the private id is {RANDOM}", f"nothing of note {RANDOM}"]
    got = {r.doc_id: r.spans for r in secret_spans(docs(spark, texts)).collect()}
    assert got[0] == f"novel:22:{22 + len(RANDOM)}"
    assert got[1] == got[3] == ""
    second = texts[2].rindex(RANDOM)
    assert got[2] == f"novel:0:{len(RANDOM)},novel:{second}:{second + len(RANDOM)}"
    assert novelty(RANDOM, "") >= 0.8 > novelty(name, "")


def test_every_long_string_on_a_sensitive_line_is_measured():
    pick = random.Random(8)
    one, two, three = ("".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789+/", k=40)) for _ in range(3))
    for text, left in {
        f"aws_secret_access_key={one}": "aws_secret_access_key=[SECRET]",
        f"DB_PWD={one}==\nAUTH_KEY={two}": "DB_PWD=[SECRET]\nAUTH_KEY=[SECRET]",
        f"GET /file?id=7&signature={one}&part=2": "GET /file?id=7&signature=[SECRET]&part=2",
        f"Authorization: Bearer {one}.{two}.{three}": "Authorization: Bearer [SECRET].[SECRET].[SECRET]",
        f"key for database_connection_string is {one}": "key for database_connection_string is [SECRET]",
        f"{one} is the private id\nand {two} is not": f"[SECRET] is the private id\nand {two} is not",
        f"key 0123456789abcdef{one}": "key [SECRET]",
    }.items():
        assert masked(text) == left


def test_precision_and_recall():
    """Random keys against names of the standard library, paths and titles, all beside the word key."""
    names = {n for module in (socket, ssl, os, errno, signal, locale, tokenize, mock) for n in dir(module) if len(n) >= 16 and not n.isalpha() and LONG.fullmatch(n)}
    harmless = [*names, "/usr/share/X11/xkb/symbols/keypad_extra_2", "state-of-the-art-machine-learning-2020", "MAX_RETRY_COUNT_FOR_DB2_CONNECTION"]
    pick = random.Random(4)
    letters = string.ascii_letters + string.digits
    secrets = ["".join(pick.choices(a, k=k)) for a in ("0123456789ABCDEF", letters, letters + "-_", letters + "+/") for k in (20, 32, 40) for _ in range(50)]
    reported = {s: masked(f"the key is {s} here") == "the key is [SECRET] here" for s in secrets + harmless}
    assert len(harmless) > 200 and not any(reported[s] for s in harmless[-3:])
    assert sum(reported[s] for s in secrets) / len(secrets) >= 0.95
    assert sum(reported[s] for s in harmless) / len(harmless) <= 0.1


def test_sensitive_words_are_whole():
    for word in ("key", "KEYS", "Authorization:", "api_key", "clientSecret", "authToken", "MY_AUTH"):
        assert masked(f"{word} {RANDOM}") == f"{word} [SECRET]"
    for word in ("monkey", "author", "AUTHORS", "Keyboard", "turkey"):
        assert masked(f"{word} {RANDOM}") == f"{word} {RANDOM}"


def test_long_and_repeated_secrets_are_novel():
    pick = random.Random(9)
    for alphabet in ("0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"):
        for length in (40, 64, 100, 300, 1000, 4000):
            key = "".join(pick.choices(alphabet, k=length))
            for gap in (0, 400, 480, 700):
                text = f"private key: {key}\n{'and so on ' * (gap // 10)}\nprivate key: {key}"
                assert masked(text).count("[SECRET]") == 2 and key[:20] not in masked(text)
    rows = "key " + "-" * 70 + " " + "0000-" * 30 + " " + "/usr/share/library/version/" * 4
    assert masked(rows) == rows


def test_masking_leaves_nothing_to_find_and_clean_texts_alone(spark):
    texts = ["A clean text.", f"id {ACCESS_KEY}, token = 'abcdefabcdefabcdef12' end", None, ""]
    table = docs(spark, texts).selectExpr("*", "'mine' as spans")
    clean = without_secrets(table)
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == table.columns
    assert [rows[i].text for i in (0, 2, 3)] == ["A clean text.", None, ""]
    assert rows[1].text == "id [SECRET], [SECRET]' end" and rows[1].n_chars == len(rows[1].text)
    assert masked(rows[1].text) == rows[1].text


def test_empty_table(spark):
    assert secret_spans(spark.createDataFrame([], SCHEMA)).count() == 0
