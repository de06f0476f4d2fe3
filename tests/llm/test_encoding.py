"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm.encoding import REMEMBERED_LENGTH, Vocabulary, _Encoded, decode_ids, encode_texts
from carelake.llm.lexicon import Lexicon, packed_lexicon
from corpus_pipeline import encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, encoding="utf-8") as _file:
    OWN = _Encoded(Vocabulary(_file.read()), None)


def expected(text: str) -> bytes:
    return np.array(LIBRARY.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.text(max_size=8),
            st.sampled_from(["<|endoftext|>", "<|startoftext|>", "don't", "ΟΔΟΣ", "İ", " \t\n", "é", "über", "!!!", "12", "'S"]),
            st.text("abcdefgh", min_size=30, max_size=60),
        ),
        max_size=12,
    ).map("".join)
)
def test_ids_equal_the_library(text):
    assert OWN.text(text) == expected(text)


def test_very_long_word():
    text = "thequickbrownfox" * 5_000
    assert OWN.text(text) == expected(text)


def test_text_without_spaces_is_not_remembered():
    """Many long texts of one piece each: what stays in memory does not grow with them."""
    fresh = _Encoded(OWN.rules, None)
    for i in range(200):
        text = f"{i}" + "中文" * 500 + "x" * 2_000
        assert fresh.text(text) == expected(text) if i % 50 == 0 else fresh.text(text)
    held = [*fresh, *fresh.words]
    assert max(map(len, held), default=0) <= REMEMBERED_LENGTH and sum(map(len, held)) < 2_000


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.binary(min_size=1, max_size=6), st.lists(st.integers(0, 49_000), max_size=4), max_size=60), st.binary(max_size=6))
def test_lexicon_holds_its_words_only(tmp_path_factory, entries, other):
    path = tmp_path_factory.mktemp("lexicon") / "words"
    path.write_bytes(packed_lexicon(entries) + b"\n")
    lexicon = Lexicon(str(path))
    for word in {*entries, other}:
        assert lexicon.get(word) == (np.array(entries[word], "<u4").tobytes() if word in entries else None)


def test_round_trip_of_odd_rows(spark):
    texts = [None, "", "The the THE them", "The the THE them", "x" * 70 + " é", "word " * 50_000, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = decode_ids(encode_texts(docs, PATH, ["doc_id"]), PATH).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert hashlib.sha256(row.token_ids).digest() == hashlib.sha256(expected(text)).digest()
        assert row.decoded == LIBRARY.decode(LIBRARY.encode(text, add_special_tokens=False).ids, skip_special_tokens=False)
    both = encode_texts(docs, PATH, ["doc_id"], decode=True).collect()
    assert {(r.doc_id, r.token_ids, r.decoded) for r in both} == {(r.doc_id, r.token_ids, r.decoded) for r in rows}
    assert encode_texts(docs.where("false"), PATH, ["doc_id"]).count() == 0


def test_training_text_is_encoded_and_decoded(spark):
    docs = spark.createDataFrame([(1, "Don't stop, über!", "en", "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    for row, text in zip(encode(spark, docs, "").orderBy("doc_id").collect(), ("Don't stop, über!", "")):
        tokens = LIBRARY.encode(text, add_special_tokens=False).tokens
        assert row.token_ids == expected(text)
        assert row.decoded_sha256 == hashlib.sha256(" ".join(tokens).encode()).hexdigest()
