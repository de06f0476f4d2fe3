"""Token alignment against a plain walk over both token lists of the whole text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from carelake.llm import alignment, corpus_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RULES, MODEL = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def contents():
    with open(RULES, encoding="utf-8") as rules, open(MODEL, "rb") as model:
        return rules.read(), model.read()


def plain_alignment(texts):
    """Per text: tokens of A and B, groups, links; found token by token."""
    a_side, b_side = Tokenizer.from_file(RULES), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    a_side.encode_special_tokens = True
    out = []
    for text in texts:
        if not text:
            out.append(([], [], [], []))
            continue
        whole = f" {text}".encode()
        found = a_side.encode(f" {text}", add_special_tokens=False)
        a, at = [], 0
        letters = {c: bytes([i]) for i, c in enumerate(alignment.byte_letters())}
        for i, token in zip(found.ids, found.tokens):
            at += len(b"".join(letters[c] for c in token))
            a.append((i, at))
        b, at, spelt = [], 0, b""
        for i in b_side.encode(text):
            name = b_side.id_to_piece(i)
            piece = bytes([int(name[3:5], 16)]) if b_side.is_byte(i) else name.replace("▁", " ").encode()
            spelt, at = spelt + piece, at + len(piece)
            b.append((i, at))
        if spelt != whole:
            out.append(([], [], [], []))
            continue
        links, groups, side_a, side_b = [], [], [], []
        i = j = 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = a[i][1], b[j][1]
            if end_a <= end_b:
                side_a.append(a[i][0])
                i += 1
            if end_b <= end_a:
                side_b.append(b[j][0])
                j += 1
            if end_a == end_b:
                groups.append((side_a, side_b))
                side_a, side_b = [], []
        out.append(([t for t, _ in a], [t for t, _ in b], groups, links))
    return out


def plain_rows(rows):
    found = plain_alignment([t for _, t in rows])
    docs = Counter(pair for *_, links in found for pair in set(links))
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    out = []
    for (name, _), (a, b, groups, links) in zip(rows, found):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        top = sum(docs[p] == best[p[0]] for p in links)
        out.append((name, len(a), len(b), len(groups), len(links), top, sum(docs[p] for p in links), digest))
    return out


ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a\nb \n c", "it's we'll 'tis", "</s> <|endoftext|> <unk> <0x41>",
    "tab\tand\x0bother\x1cseparators\x85 \xa0here", "日本語のテキスト 中文", "new \U0001fae9 sign", "▁ looks like a space", "a▁b c",
    "é combining ​ zero", "﻿mark", "x" * 300, "12345 6,789.00", "a　b", "\x00 nul", "naïve Straße ÉTÉ", "ﬁ ligature ½",
]


def random_text(rng):
    signs = "abc  \n\t'’sé日🙂12.,-_▁ \xa0"
    return "".join(rng.choices(signs, k=rng.randrange(60)))


@pytest.mark.parametrize("limits", [(1 << 16, 1 << 22), (7, 200)])
def test_alignment_matches_a_plain_walk(spark, monkeypatch, contents, limits):
    """With small limits every text of more than 7 characters is joined from ranges."""
    monkeypatch.setattr(alignment, "RANGE", limits[0])
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", limits[1])
    rng = random.Random(4)
    rows = list(enumerate(ODD + [random_text(rng) for _ in range(60)])) + [(3, "  "), (None, "it's a")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_a int").repartition(2)
    got = [tuple(r) for r in alignment.align_texts(df, *contents).collect()]
    assert sorted(got, key=str) == sorted(plain_rows(rows), key=str)


def test_fragments_join_in_any_order(contents):
    """Ranges of one text, joined from the left, from the right and as a tree, give the same groups."""
    known = alignment.vocabularies(*contents)
    rng = random.Random(7)
    for _ in range(30):
        text = random_text(rng) + "a b" + random_text(rng)
        parts = [alignment.Fragment.of(text[i : i + 5], known) for i in range(0, len(text), 5)]
        left = parts[0]
        for part in parts[1:]:
            left = left.join(part, known)
        right = parts[-1]
        for part in parts[-2::-1]:
            right = part.join(right, known)
        want = alignment.Closed.of(text, known)
        for found in (left.whole(known), right.whole(known)):
            if want.sizes[3]:
                assert found.sizes[3]
            else:
                assert (found.groups, found.sizes.tolist()) == (want.groups, want.sizes.tolist())
                assert dict(zip(found.keys, found.times)) == dict(zip(want.keys, want.times))


def test_empty_table(spark, contents):
    df = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_texts(df, *contents).count() == 0
