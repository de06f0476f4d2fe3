"""The backoff model against plain Python, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from carelake.llm import corpus_counts, scoring

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = object()


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), END]


def plain_scores(rows, order):
    """Probabilities by their recursive definition, without any automaton."""
    seen = Counter()
    for _, text, learn in rows:
        own = tokens(text)
        if learn:
            seen.update(tuple(own[i - n : i]) for n in range(1, order + 1) for i in range(n, len(own) + 1))
    single = {g: c for g, c in seen.items() if len(g) == 1}
    total, distinct = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / (total + distinct + 1)
        return (seen[gram] + scoring.PRIOR * chance(gram[1:])) / (seen[gram[:-1]] + scoring.PRIOR)

    out = {}
    for name, text, _ in rows:
        own = tokens(text)
        grams = [tuple(own[max(0, i + 1 - order) : i + 1]) for i in range(len(own))]
        out[name] = (
            len(own), sum((w,) in single for w in own), total,
            sum(math.log10(chance((w,))) for w in own), sum(math.log10(chance(g)) for g in grams),
        )
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("block", [300, 1 << 20])
def test_scores_match_plain_python(spark, monkeypatch, order, block):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", block)
    rng = random.Random(order)
    words = ["the", "The", "of", "é", "É", "x\x0by", "a b", *map(str, range(20))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 30))), rng.random() < 0.8) for i in range(60)]
    rows += [(100, None, True), (101, "", False), (102, " \n\t ", True), (103, "never heard of", False),
             (104, "the of " * 2000, None), (105, rows[3][1], True)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, learn boolean, score double")
    got = scoring.score_texts(df.repartition(3), "learn", ["doc_id"], order).collect()
    want = plain_scores(rows, order)
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == pytest.approx(want[r.doc_id], rel=1e-9), r


def test_empty_tables_and_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    assert scoring.score_texts(df.limit(0), "learn", ["doc_id"]).count() == 0
    (row,) = scoring.score_texts(df, "learn", ["doc_id"]).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_held_out_texts_gain_from_longer_contexts(spark):
    """Made-up sentences with fixed phrases: word pairs predict unseen sentences better than single words."""
    rng = random.Random(1)
    phrases = [" ".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(12)]
    rows = [(i, " ".join(rng.choices(phrases, k=10)), i % 5 > 0) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scored = scoring.score_texts(df, "learn", ["doc_id", "learn"]).where("NOT learn").selectExpr("avg(score - base_score)")
    assert scored.first()[0] > 5
