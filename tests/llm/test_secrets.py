"""The combined automaton against plain regular expressions.  All credentials here are made up for the tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.secrets import KEY_BODY, RULES, find_secrets, mask_secrets, masked, scanner

WORDS = {
    "assign": re.compile(
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY, re.A),
    "code_host": re.compile(r"gh[oprsu]_[A-Za-z0-9]+"),
}
LEAST = {"access": 20, "hex": 24, "private_key": 0, "code_host": 40}


def by_expression(text: str) -> list[tuple[int, str, int]]:
    order = [r.kind for r in RULES]
    found = []
    for kind, pattern in WORDS.items():
        for m in pattern.finditer(text):
            if len(m[1]) >= 6 if kind == "assign" else len(m[0]) >= LEAST[kind]:
                found.append((m.start(), order.index(kind), m.end()))
    return [(a, order[n], b) for a, n, b in sorted(found)]


PIECES = st.sampled_from(
    "password passwd PassWord secret secretoken token api_key apikey APIKEY = : := == \" ' - _ é ß 日本 \n AKIA AKIAAKIA "
    "ABCDEF0123456789 0123456789abcdef abcdef a f 00 ghp_ gho_ abcDEF123 -----BEGIN RSA PRIVATE KEY----- PRIVATE ſecret".split(" ")
    + [" ", "  ", "x" * 40]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=30).map("".join))
def test_spans_match_expressions(text):
    got = [(a, RULES[n].kind, b) for a, n, b in scanner(RULES).spans(text.encode())]
    assert [g for g in got if g[1] in WORDS] == by_expression(text)


def test_short_first_value_still_takes_its_place():
    assert scanner(RULES).spans(b"secret=token = abcdefgh") == []


def test_nothing_of_a_private_key_stays(spark):
    lines = [f"{i:04}Qx/+" * 8 for i in range(20)] + ["Tm4w=="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C", "", *lines]
    for body in (lines, locked):
        for between in ("\n", "\r\n", "\\n", "\\r\\n", "\n    ", '\\n" +\n  "', "\n# ", "\n+", "\n-", " "):
            assert masked(f"é {between.join([head, *body, end])} é".encode()).decode() == "é [private_key] é"
            assert masked(f"é {between.join([head, *body])}\né".encode()).decode() == "é [private_key]\né"
    cut = "\n".join([head, *lines])
    assert masked(f"{cut}\n{cut}\n{end}\n-----BEGIN CERTIFICATE-----".encode()) == b"[private_key]\n[private_key]\n-----BEGIN CERTIFICATE-----"
    assert masked(f"The line {head} opens a key.".encode()) == b"The line [private_key] opens a key."
    docs = spark.createDataFrame([(1, f"a\n{cut}\n{end}\nb")], "doc_id long, text string")
    assert mask_secrets(docs).first().text == "a\n[private_key]\nb"


def test_many_key_headers_take_little_time():
    head = "-----BEGIN PRIVATE KEY-----"
    for filler in ("/", "+ ", "a ", "- ", "\n", "A" * 20 + "\n", "\nDEK-Info: a"):
        assert len(scanner(RULES).spans((head + filler * 30).encode() * 2000 + filler.encode() * 200_000)) >= 2000


def test_rows_with_odd_texts(spark):
    key = "AKIA" + "Q7" * 10
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, f"é {key}", None), (4, "x" * 300_000 + f" token='{key}'", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = {r.doc_id: r.secrets for r in find_secrets(docs.drop("secrets"), ["doc_id"]).collect()}
    assert found[1] == found[2] == []
    assert [(s.kind, s.start, s.end) for s in found[None]] == [("access", 2, 26)]
    assert [s.kind for s in found[4]] == ["assign", "access"]
    clean = mask_secrets(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[None] == "é [access]" and texts[1] is None and texts[4].endswith(" [assign]'")
    assert find_secrets(docs.where("false").drop("secrets"), ["doc_id"]).count() == 0
