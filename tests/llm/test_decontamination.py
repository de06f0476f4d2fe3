"""Benchmark leaks against an exhaustive search, on made-up word sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carelake.llm import decontamination
from carelake.llm.decontamination import find_leaks


def pairs(spark, docs, items, item_type="long"):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, f"item_id {item_type}, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_short_items_count_word_for_word(spark):
    rng = random.Random(1)
    common = [" ".join(f"c{rng.randrange(5)}" for _ in range(80)).replace("c1 c2", "c1 c3") for _ in range(30)]
    docs = [(i, t) for i, t in enumerate(common)] + [(90, "x zeta, YOTA y"), (91, "zeta x yota"), (92, "c1 c2"), (93, "x zeta"), (94, "yota")]
    assert pairs(spark, docs, [("a", "zeta yota")], "string") == {(90, "a")}
    assert pairs(spark, docs, [(1, "zeta yota"), (2, "c1 c2"), (3, "unheard of")]) == {(90, 1), (92, 2)}


@pytest.mark.parametrize("at_once", [256, 9])
def test_reworded_items_are_found(spark, monkeypatch, at_once):
    """Every item is reworded in one document; nearly all that a full comparison finds must be found."""
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    rng = random.Random(2)

    def words(n):
        return [f"w{int(rng.paretovariate(0.3)) % 3000}" for _ in range(n)]

    items = [words(rng.randrange(8, 40)) for _ in range(40)]
    texts = [words(rng.randrange(60, 400)) for _ in range(120)]
    for i, item in enumerate(items):
        reworded = [w if rng.random() > 0.1 else f"new{rng.randrange(99)}" for w in item]
        texts[i][20:20] = reworded
    texts.append(words(60_000) + items[0] + words(60_000))
    numbers: dict[str, int] = {}
    places = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in t]) for t in texts + items]
    want = set()
    for d, text in enumerate(places[: len(texts) - 1]):
        for i, item in enumerate(places[len(texts) :]):
            reach = 2 * len(item)
            windows = (text[s : s + reach] for s in range(0, len(text), max(1, len(item) // 2)))
            if max(decontamination.common_share(item, w) for w in windows) >= decontamination.CLOSE:
                want.add((d, i))
    found = pairs(spark, [(i, " ".join(t)) for i, t in enumerate(texts)], [(i, " ".join(t)) for i, t in enumerate(items)])
    assert len(want) > 20 and len(want & found) >= 0.9 * len(want)
    assert (len(texts) - 1, 0) in found
