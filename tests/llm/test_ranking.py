"""Ranked search against plain Python, on small made-up texts."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from carelake.llm import ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n, total = len(held), sum(len(t) for _, t in held)
    df = {}
    for _, own in held:
        for term in set(own):
            df[term] = df.get(term, 0) + 1
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, query in wanted.items():
        found = []
        for name, own in held:
            m = 100 - 50 + 50 * len(own) * n // total
            score = 0
            for term in query & set(own):
                tf = own.count(term)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score > 0:
                found.append((-score, name))
        out += [(item, rank, name, -score) for rank, (score, name) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def made_up(seed, size):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Über", "été", "X9", "naïve"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for i in range(size)]
    docs += [(size + 1, None), (size + 2, ""), (size + 3, "...!"), (None, "w1 w2"), (size + 4, docs[0][1]), (size + 5, "w5, " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 12)))) for i in range(8)]
    return docs, items + [(1, "w59 unheard"), (20, None), (21, "unheard"), (None, "w1")]


@pytest.mark.parametrize("step", [3, 1024])
def test_ranking_matches_plain_python(spark, monkeypatch, step):
    monkeypatch.setattr(ranking, "STEP", step)
    docs, items = made_up(step, 700)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    got = ranking.rank_documents(df, spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items, 10)


def test_small_steps_skip_without_loss():
    """The shard search alone, with few documents at a time so that lists become skippable."""
    rng = np.random.default_rng(5)
    for trial in range(60):
        size = int(rng.integers(5, 400))
        lists = []
        for share in rng.random(6) ** 3:
            docs = np.flatnonzero(rng.random(size) < share)
            if len(docs):
                lists.append((docs, rng.integers(1, 50, len(docs))))
        if not lists:
            continue
        full = np.zeros(size, np.int64)
        for docs, scores in lists:
            full[docs] += scores
        ranking_step, ranking.STEP = ranking.STEP, 4
        try:
            found = {d: s for part in ranking.best_of_shard(lists, size, 1, 5) for d, s in zip(*(x.tolist() for x in part))}
        finally:
            ranking.STEP = ranking_step
        assert all(full[d] == s for d, s in found.items())
        fifth = np.sort(full)[-5:][0]
        assert {d for d in range(size) if full[d] >= max(fifth, 1)} <= found.keys()


def test_text_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "w1 w2"), ("a", "W1 w2"), ("c", "w3")], "doc_id string, text string")
    items = spark.createDataFrame([("q", "w1")], "item_id string, text string")
    assert [r.doc_id for r in ranking.rank_documents(docs, items).orderBy("rank").collect()] == ["a", "b"]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
