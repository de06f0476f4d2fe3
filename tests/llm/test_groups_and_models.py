"""Groups against all-pairs comparison, and models on documents they have not learned from.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from carelake.llm.decontamination import find_leaks
from carelake.llm.languages import identify_languages, learn_languages
from carelake.llm.near_copies import bands_and_rows, near_copy_groups
from carelake.llm.near_vectors import near_vector_groups
from carelake.llm.quality import rate_documents
from carelake.llm.toxicity import judge_toxicity, learn_toxicity
from corpus_pipeline import drop_leaks, drop_near_copies

DOCS = "doc_id long, text string, lang string, clash string"


def least_reachable(ids, linked) -> dict:
    label = {i: i for i in ids}
    while True:
        moved = {i: min([label[i], *(label[j] for j in ids if linked(i, j))]) for i in ids}
        if moved == label:
            return label
        label = moved


def test_near_copies_equal_all_pairs(spark):
    rnd = random.Random(2)
    base = [[rnd.choice("abcdefghijklmnop") * 2 + str(rnd.randrange(99)) for _ in range(90)] for _ in range(6)]
    texts = {1: None, 2: "", 3: "One two", 4: "one  TWO", 5: " \n"}
    for i in range(6, 90):
        words = list(rnd.choice(base))
        for _ in range(rnd.choice((0, 1, 1, 2, 3))):
            words[rnd.randrange(90)] = f"new{rnd.randrange(5)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    wanted = least_reachable(sets, lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()] + [(None, "one two", None, None)], DOCS)
    rows = near_copy_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**wanted, None: None}
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (wanted[r.doc_id] == r.doc_id) for r in rows if r.doc_id)
    assert near_copy_groups(docs.where("false")).count() == 0


def test_bands_find_pairs_at_any_least_similarity():
    for percent in (50, 70, 80, 85, 95, 100):
        bands, rows = bands_and_rows(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 5e-6
    assert bands_and_rows(85) == (32, 7)


def test_training_text_keeps_one_of_documents_four_fifths_alike(spark):
    words = [f"w{i}" for i in range(104)]
    texts = {1: words, 2: [*words[:93], *(f"v{i}" for i in range(11))], 3: [*words[:80], *(f"u{i}" for i in range(24))]}
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in texts.items()], DOCS)
    assert sorted(r.doc_id for r in drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_near_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(1)
    centres = random_.normal(size=(8, 16))
    vectors = {i: (centres[i % 8] + random_.normal(size=16) * 0.2).tolist() for i in range(120)}
    vectors |= {200: vectors[0], 201: vectors[0], 202: None, 203: [0.0] * 16, 204: [float("nan")] * 16, 205: [None] * 16}
    labels = {i: None if i == 201 else i % 2 for i in vectors}
    fine = [i for i in vectors if labels[i] is not None and i < 202]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in fine}

    def linked(i, j):
        return i != j and i in unit and j in unit and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93

    wanted = least_reachable(vectors, linked)
    shape = "vec_id long, embedding array<double>, label int"
    rows = near_vector_groups(spark.createDataFrame([(i, v, labels[i]) for i, v in vectors.items()], shape)).collect()
    links = sum(r.n_links for r in rows)
    true = sum(linked(i, j) for i in vectors for j in vectors)
    assert len(rows) == len(vectors) and 0.99 * true <= links <= true > 100
    assert all(r.component_id >= wanted[r.vec_id] for r in rows)
    assert all(r.n_links == 0 and r.kept for r in rows if r.vec_id > 200)


def test_models_on_unseen_documents(spark):
    rnd = random.Random(3)
    tongues = {"aa": ["the", "thing", "with", "wharf"], "bb": ["óla", "ñazo", "cuyo", "que"]}
    rows, labels = [], []
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        words = [rnd.choice(tongues[lang]) + rnd.choice(("", "s", "er")) for _ in range(60)]
        good, toxic = i % 5 > 0, i % 7 == 0
        if not good:
            words = [w.upper() + "!!" for w in words]
        if toxic:
            words[7:9] = ["nastyword", "vileword"]
        rows.append((i, " ".join(words), lang, None))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "", "aa", None), (902, "12 !", "bb", None)], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in identify_languages(docs, learn_languages(docs), ["doc_id"]).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    rated = {r.doc_id: r for r in rate_documents(docs, marks).collect()}
    assert np.mean([rated[i].predicted == good for i, good, _ in labels if rated[i].held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in rated.values())
    judged = {r.doc_id: r.toxicity["toxic"] for r in judge_toxicity(docs, learn_toxicity(docs, marks)).collect()}
    assert np.mean([(judged[i] >= 0.5) == toxic for i, _, toxic in labels]) > 0.98 and judged[900] == 0


def test_leaks_verbatim_and_reworded(spark):
    rnd = random.Random(5)

    def words(n: int) -> list[str]:
        return [f"w{rnd.randrange(4000)}" for _ in range(n)]

    items = [words(30) for _ in range(12)]
    reworded = [w if i % 8 else "other" for i, w in enumerate(items[1])]
    texts = [words(300) for _ in range(60)]
    texts[3][100:130], texts[4][200:230], texts[5][0:30] = items[0], reworded, [w.upper() for w in items[2]]
    docs = spark.createDataFrame([(i, " ".join(t), None, None) for i, t in enumerate(texts)] + [(70, None, None, None), (None, "x", None, None)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(3, 0), (4, 1), (5, 2)}
    assert find_leaks(docs, benchmark.where("false")).count() == 0
    assert find_leaks(docs.where("false"), benchmark).count() == 0


def test_training_stages_treat_each_row_by_itself(spark, scratch):
    words = [f"w{i}" for i in range(400)]
    item, other, third = (" ".join(words[i : i + 60]) for i in (0, 100, 200))
    rows = [(None, other), (None, other), (5, item), (5, third), (6, f"{other} more"), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    kept = [(r.doc_id, r.text) for r in drop_near_copies(spark, docs, scratch).collect()]
    assert sorted(kept, key=str) == sorted([*rows[2:]], key=str)
    spark.createDataFrame([(1, item), (2, other)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(r.doc_id, r.text) for r in drop_leaks(spark, docs, scratch).collect()]
    assert sorted(clean, key=str) == sorted([rows[3], *rows[5:]], key=str)


def test_models_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None), (2, None, None, None)], DOCS)
    marks = spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")
    for texts, labels in ((docs, marks.where("false")), (docs.where("false"), marks), (docs.where("false"), marks.where("false"))):
        ids = [r.doc_id for r in texts.collect()]
        judged = judge_toxicity(texts, learn_toxicity(texts, labels)).collect()
        assert [(r.doc_id, r.toxicity) for r in judged] == [(i, {"toxic": 0.0}) for i in ids]
        found = identify_languages(texts, learn_languages(texts), ["doc_id"]).collect()
        assert [tuple(r) for r in found] == [(i, "und", 0.0) for i in ids]
        assert sorted((r.doc_id, r.score) for r in rate_documents(texts, labels).collect()) == [(i, 0.5) for i in ids]
