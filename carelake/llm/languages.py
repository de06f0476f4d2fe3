"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of fixed length.  Filters of several widths slide
over each window's bytes; every filter keeps its strongest response, and a
softmax over these responses gives the languages.  A filter is a table with one
weight per position and byte, so sliding it is a look-up.  A document's score is
the mean over all of its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.learning import held_out, labelled_sample
from carelake.llm.words import _LOWER, text_blocks

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Documents to learn from; all windows of their texts are used.
SAMPLE = 4_000
#: Windows to learn from in all: small samples are gone through several times, up to ``PASSES``, large ones once.
STEPS, PASSES = 96_000, 6


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, filled up with zeros, and the text that each belongs to; empty texts have none."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // WINDOW)
    data = b"".join(t.translate(_LOWER).ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


@dataclass
class ByteNetwork:
    """``filters[w]`` has shape (width, 256, FILTERS); ``weights`` maps all responses and a constant to languages.

    A network without languages has learned nothing.
    """

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window, at least 0, and where it lies."""
        best, places = [], []
        for table in self.filters:
            span = rows.shape[1] - len(table) + 1
            response = table[0][rows[:, :span]]
            for k in range(1, len(table)):
                response += table[k][rows[:, k : k + span]]
            places.append(response.argmax(axis=1))
            best.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
        return np.maximum(np.concatenate(best, axis=1), 0), places

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        best = np.concatenate([self._highest(rows[i : i + 64]) for i in range(0, len(rows), 64)])
        return softmax(np.column_stack((best, np.ones(len(best), np.float32))) @ self.weights)

    def _highest(self, rows: np.ndarray) -> np.ndarray:
        """As ``strongest`` without places; bytes are looked up in pairs."""
        pairs = rows[:, :-1].astype(np.intp) << 8 | rows[:, 1:]
        best = []
        for table, twins in zip(self.filters, self._pairs()):
            span = rows.shape[1] - len(table) + 1
            response = twins[0].take(pairs[:, :span], axis=0)
            for k, twin in enumerate(twins[1:], 1):
                response += twin.take(pairs[:, 2 * k : 2 * k + span], axis=0)
            if len(table) % 2:
                response += table[-1].take(rows[:, len(table) - 1 :], axis=0)
            best.append(response.max(axis=1))
        return np.maximum(np.concatenate(best, axis=1), 0)

    def _pairs(self) -> list[list[np.ndarray]]:
        if not hasattr(self, "_twins"):
            self._twins = [
                [(t[k][:, None] + t[k + 1][None]).reshape(65536, -1) for k in range(0, len(t) - 1, 2)] for t in self.filters
            ]
        return self._twins


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(texts: list[bytes], languages: list[str], rate: float = 0.01) -> ByteNetwork:
    """Fit the network by gradient steps (Adam) on all windows of labelled texts; each language weighs the same."""
    names = sorted(set(languages))
    rows, owner = windows(texts)
    target = np.array([names.index(x) for x in languages])[owner]
    passes = min(PASSES, -(-STEPS // len(rows)))
    weight = (len(target) / len(names) / np.maximum(1, np.bincount(target, minlength=len(names))))[target]
    random = np.random.default_rng(5)
    filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    network = ByteNetwork(names, filters, random.normal(0, 0.1, (FILTERS * len(WIDTHS) + 1, len(names))).astype(np.float32))
    values = [*network.filters, network.weights]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    turn = 0
    for _ in range(passes if len(names) > 1 else 0):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 64):
            some = order[start : start + 64]
            best, places = network.strongest(rows[some])
            inputs = np.column_stack((best, np.ones(len(some), np.float32)))
            error = softmax(inputs @ network.weights)
            error[np.arange(len(some)), target[some]] -= 1
            error *= weight[some, None] / len(some)
            back = (error @ network.weights[:-1].T) * (best > 0)
            slopes = []
            for i, (table, place) in enumerate(zip(network.filters, places)):
                slope = np.zeros_like(table)
                for k in range(len(table)):
                    seen = np.take_along_axis(rows[some], place + k, axis=1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)[None]), back[:, i * FILTERS : (i + 1) * FILTERS])
                slopes.append(slope)
            slopes.append(inputs.T @ error)
            turn += 1
            for value, slope, (first, second) in zip(values, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                value -= rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-6)
    return network


def _predicted(network: ByteNetwork, kept: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = network.languages or ["und"]
        for batch, texts in text_blocks(batches):
            rows, owner = windows(texts)
            total = np.zeros((len(texts), len(languages)))
            if len(rows) and network.languages:
                np.add.at(total, owner, network.probabilities(rows) * (rows != 0).sum(axis=1, keepdims=True))
            share = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)
            lettered = [any(map(str.isalpha, t.decode())) for t in texts]
            names = [languages[i] if ok else "und" for i, ok in zip(share.argmax(axis=1).tolist(), lettered)]
            scores = np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names), pa.array(scores)], [*kept, "lang_pred", "score"]
            )

    return run


def identify_languages(docs: DataFrame, network: ByteNetwork, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, the language of its whole ``text``, and the network's share for it.

    Null texts and texts without a letter are ``und`` with score 0, and so are
    all texts if the network has learned no language.
    """
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    columns = list(dict.fromkeys([*keep, "text"]))
    return docs.select(*columns).mapInArrow(_predicted(network, keep), f"{fields}, lang_pred string, score double")


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """Train on at most ``sample`` documents with a known ``lang`` that are not held out; without any, it knows no language."""
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang")
    picked = [(row.lang, text.encode()) for row, text in labelled_sample(docs, known, sample) if text]
    if not picked:
        return ByteNetwork([], [], np.zeros((0, 0), np.float32))
    return train([text for _, text in picked], [lang for lang, _ in picked])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs), ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
