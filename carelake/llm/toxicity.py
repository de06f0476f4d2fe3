"""Toxicity by a chain of classifiers.

The categories are those that the labels mark, such as insults and threats, or one
per language where they mark none; toxicity as such comes last.  Each category has a linear model over the words a text contains.  The models stand in
a row: each also sees the probabilities of the categories before it.  While
learning, those come from models that have not seen the document, so that later
models do not trust them more than they deserve.

Words count by themselves and by their first four and five bytes, which also
catches their inflected forms.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.learning import labelled_sample
from carelake.llm.words import PUNCTUATION_BREAKS, blocks, hashed_words, positions, text_blocks

#: Labelled documents to learn from, and signs (words and word beginnings) that the models weigh.
SAMPLE, SIGNS = 4_000, 256
BEGINNINGS = (4, 5)
FOLDS = 3
#: Penalty on squared weights.
PENALTY = 0.3


def _signs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text that each stands in."""
    words, counts, *parts = hashed_words(texts, PUNCTUATION_BREAKS, BEGINNINGS)
    owner = np.repeat(np.arange(len(texts)), counts)
    marked = [words, *(p ^ np.uint64(n) for n, p in zip(BEGINNINGS, parts))]
    return np.concatenate(marked), np.tile(owner, len(marked))


def _present(texts: list[bytes], known: np.ndarray) -> np.ndarray:
    """Which of the ``known`` signs each text contains."""
    signs, owner = _signs(texts)
    place = positions(known, signs)
    found = np.zeros((len(texts), len(known)), np.float32)
    found[owner[place > 0], place[place > 0] - 1] = 1
    return found


def _fitted(inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last input is the constant."""
    weights = np.zeros(inputs.shape[1])
    penalty = np.full(len(weights), PENALTY)
    penalty[-1] = 1e-3
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - target) + penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        move = np.linalg.solve(curve + np.diag(penalty), slope)
        weights -= move
        if np.abs(move).max() < 1e-3:
            break
    return weights


def _chance(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


@dataclass(frozen=True)
class Chain:
    """``weights[i]`` covers the signs, the probabilities of categories before ``i``, and a constant.

    A chain without weights has learned nothing and gives 0 throughout.
    """

    categories: list[str]
    signs: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per category."""
        if not self.weights:
            return np.zeros((len(texts), len(self.categories)))
        inputs = _present(texts, self.signs)
        earlier = np.zeros((len(texts), 0))
        for weights in self.weights:
            row = np.column_stack((inputs, earlier, np.ones(len(texts))))
            earlier = np.column_stack((earlier, _chance(row, weights)))
        return earlier


def train_chain(texts: list[bytes], categories: dict[str, np.ndarray]) -> Chain:
    """Fit the chain in the order of ``categories``; each value holds one 0 or 1 per text.

    Signs are chosen by how much more often than by chance they occur with the last category.
    """
    last = list(categories.values())[-1]
    seen: dict[bool, tuple[np.ndarray, np.ndarray]] = {}
    for toxic in (False, True):
        hashes = []
        own = [t for t, y in zip(texts, last) if bool(y) == toxic]
        for start, end in blocks(own):
            signs, owner = _signs(own[start:end])
            order = np.lexsort((signs, owner))
            signs, owner = signs[order], owner[order]
            fresh = np.ones(len(signs), bool)
            fresh[1:] = (signs[1:] != signs[:-1]) | (owner[1:] != owner[:-1])
            hashes.append(signs[fresh])
        seen[toxic] = np.unique(np.concatenate(hashes), return_counts=True) if hashes else (np.zeros(0, np.uint64), np.zeros(0, int))
    (clean, clean_n), (signs, n) = seen[False], seen[True]
    place = positions(clean, signs)
    other = np.where(place > 0, np.concatenate(([0], clean_n))[place], 0)
    expected = (n + other) * last.mean()
    gain = np.where(n > expected, n * np.log(np.maximum(n, 1) / np.maximum(expected, 1e-9)) - (n - expected), 0)
    chosen = np.sort(signs[np.argsort(-gain, kind="stable")[:SIGNS]])
    inputs = np.concatenate([_present(texts[start:end], chosen) for start, end in blocks(texts)])
    fold = np.arange(len(texts)) % FOLDS
    earlier, weights = np.zeros((len(texts), 0)), []
    for target in categories.values():
        rows = np.column_stack((inputs, earlier, np.ones(len(texts))))
        weights.append(_fitted(rows, target))
        unseen = np.zeros(len(texts))
        for f in range(FOLDS):
            unseen[fold == f] = _chance(rows[fold == f], _fitted(rows[fold != f], target[fold != f]))
        earlier = np.column_stack((earlier, unseen))
    return Chain(list(categories), chosen, weights)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, categories: Sequence[str] = ()) -> Chain:
    """Learn from at most ``sample`` documents that ``labels`` marks with ``toxic`` 0 or 1.

    ``categories`` names further columns of ``labels`` with 0 or 1 (null: 0), in the
    order in which the chain predicts them.  Without any, toxic documents fall into
    categories by their language, the column ``lang`` of ``docs``.

    Where there are none, no text counts as toxic: all get probability 0.
    """
    marked = labels.where("toxic IN (0, 1)").select("doc_id", "toxic", *categories)
    if not categories:
        marked = marked.join(docs.select("doc_id", "lang"), "doc_id")
    picked = labelled_sample(docs, marked, sample)
    if not picked:
        return Chain(["toxic"], np.zeros(0, np.uint64), [])
    toxic = np.array([row.toxic for row, _ in picked], float)
    if categories:
        earlier = {name: np.array([row[name] or 0 for row, _ in picked], float) for name in categories}
    else:
        spoken = np.array([row.lang or "" for row, _ in picked])
        names = [x for x in np.unique(spoken).tolist() if x and toxic[spoken == x].any()]
        earlier = {f"toxic_{x}": toxic * (spoken == x) for x in names}
    return train_chain([text.encode() for _, text in picked], earlier | {"toxic": toxic})


def judge_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """The rows with ``toxicity``, a map from category to probability for the whole ``text``.

    Null and empty texts get 0 throughout.  An existing column ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            chances = chain.probabilities(texts) * np.array([[bool(t)] for t in texts])
            offsets = np.arange(0, chances.size + 1, len(chain.categories), dtype=np.int32)
            maps = pa.MapArray.from_arrays(offsets, pa.array(chain.categories * len(texts)), pa.array(chances.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, maps], [*batch.schema.names, "toxicity"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, toxicity map<string,double>")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents judged toxic: id, probability, and that of each language's category."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chain = learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    judged = judge_toxicity(docs.select("doc_id", "text"), chain)
    return judged.where(F.col("toxicity")["toxic"] >= 0.5).select("doc_id", F.col("toxicity")["toxic"].alias("score"), "toxicity")
