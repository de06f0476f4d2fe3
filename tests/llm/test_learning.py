"""Learning samples and what models make of them, against plain counts.  All texts and labels are made up."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm.languages import WINDOW, identify_languages, learn_languages, train, windows
from carelake.llm.learning import labelled_sample
from carelake.llm.toxicity import judge_toxicity, learn_toxicity


def test_sample_holds_whole_texts_within_its_size(spark):
    texts = {i: "é" * (50 * i) for i in range(1, 21)} | {30: "long " * 100_000, 31: None}
    docs = spark.createDataFrame([*texts.items(), (1, "é" * 10)], "doc_id long, text string")
    labels = docs.select("doc_id").distinct()
    everything = {row.doc_id: text for row, text in labelled_sample(docs, labels, 100)}
    assert everything == {i: t for i, t in texts.items() if t is not None} | {1: "é" * 10}
    some = labelled_sample(docs, labels, 100, size=6_000)
    assert all(text == everything[row.doc_id] for row, text in some)
    held = sum(len(text.encode()) for _, text in some)
    left_out = [len(t.encode()) for i, t in everything.items() if i not in {row.doc_id for row, _ in some}]
    assert 0 < held <= 6_000 < held + min(left_out) + 100
    assert len(labelled_sample(docs, labels, 5)) <= 5


def test_languages_learn_from_every_window_of_a_text():
    """The second language shows only in one window, far inside long texts of the first one's letters."""
    rnd = random.Random(8)
    plain = ["".join(rnd.choice("abcd ") for _ in range(WINDOW * 9)).encode() for _ in range(40)]
    marked = [t[: WINDOW * 5] + b"zyx wvu " * (WINDOW // 8) + t[WINDOW * 6 :] for t in plain]
    network = train(plain + marked, ["aa"] * 40 + ["bb"] * 40)
    rows, _ = windows([b"zyx wvu " * 40])
    assert network.languages[int(network.probabilities(rows[:1]).argmax())] == "bb"


def test_languages_of_long_and_repeated_texts(spark):
    rnd = random.Random(9)
    tongues = {"aa": ["the", "thing", "wharf"], "bb": ["óla", "cuyo", "que"]}
    rows = [(i, " ".join(rnd.choices(tongues[("aa", "bb")[i % 2]], k=60)), ("aa", "bb")[i % 2]) for i in range(120)]
    rows += [(500, "óla que " * 100_000, None), (501, "the wharf " * 100_000, None), *rows[:2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs), ["doc_id"]).collect()
    assert len(found) == len(rows)
    named = {r.doc_id: r.lang_pred for r in found}
    assert (named[500], named[501]) == ("bb", "aa")
    assert len({(r.doc_id, r.lang_pred, r.score) for r in found}) == len(rows) - 2


def test_toxicity_in_given_categories(spark):
    rnd = random.Random(10)
    texts, labels = [], []
    for i in range(400):
        words = rnd.choices(["plain", "words", "about", "nothing", "much"], k=40)
        insult, threat = i % 5 == 0, i % 8 == 0
        words[3:3] = ["dunceword"] * insult + ["harmword"] * threat
        texts.append((i, " ".join(words), "clash"))
        labels.append((i, int(insult or threat), int(insult) or None, int(threat)))
    texts += [texts[0], (900, "plain words " * 100_000 + "harmword", None), (901, None, None), (902, "", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxicity string")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int, insult int, threat int")
    chain = learn_toxicity(docs, marks, categories=["insult", "threat"])
    assert chain.categories == ["insult", "threat", "toxic"]
    rows = judge_toxicity(docs, chain).collect()
    assert len(rows) == len(texts)
    judged = {r.doc_id: {k: v >= 0.5 for k, v in r.toxicity.items()} for r in rows}
    right = [judged[i] == {"insult": bool(a), "threat": bool(b), "toxic": bool(t)} for i, t, a, b in labels]
    assert np.mean(right) > 0.98
    assert judged[900] == {"insult": False, "threat": True, "toxic": True}
    assert not any(judged[901].values()) and not any(judged[902].values())
