"""Document quality from writing statistics.

A Gaussian kernel compares documents by their statistics; random cosines stand in
for it, so that fitting needs only sums.  Every task adds up its part of the
normal equations, the parts are summed by row, and a small ridge system gives the
weights.  Scores then become probabilities through isotonic regression, on
predictions of documents that the respective weights have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.learning import held_out
from carelake.llm.staging import staged
from carelake.llm.words import hashed_words, text_blocks

#: Bytes whose share of a text is one statistic each.
SIGNS = (
    *(bytes(range(a, b)) for a, b in ((65, 91), (97, 123), (48, 58), (128, 256))),
    *(b" ", b"\n", b".,", b"!", b"|", b"#$%&*@^~+=<>", b"\"'()-:;?/\\_[]{}`"),
)
#: Cosines that stand in for the kernel, and the ridge penalty per document.
COSINES, PENALTY = 128, 1e-3
#: Scores are counted in so many steps before the isotonic fit.
STEPS = 2_000


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text; zeros for an empty one."""
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    seen = np.bincount(owner * 256 + np.frombuffer(b"".join(texts), np.uint8), minlength=256 * len(texts)).reshape(-1, 256)
    share = seen / np.maximum(sizes, 1)[:, None]
    surprise = -(share * np.log(np.where(share > 0, share, 1))).sum(axis=1)
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    holder = np.repeat(np.arange(len(texts)), counts)
    repeated = np.bincount(holder[1:][(words[1:] == words[:-1]) & (holder[1:] == holder[:-1])], minlength=len(texts))
    distinct = [len(np.unique(words[a - n : a])) for a, n in zip(ends.tolist(), counts.tolist())]
    some = np.maximum(counts, 1)
    return np.column_stack(
        [
            *(share[:, list(signs)].sum(axis=1) for signs in SIGNS),
            surprise,
            np.log1p(sizes),
            np.minimum(sizes / some, 50),
            np.array(distinct) / some,
            np.log(some) * (np.array(distinct) / some),
            repeated / some,
        ]
    )


N_STATISTICS = len(SIGNS) + 6


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of each whole ``text``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            values = statistics(texts)
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, values.ravel())], ["doc_id", "statistics"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """``raw`` scores come from ``weights``; ``steps`` and ``levels`` turn them into probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def cosines(self, values: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        width = values.shape[1]
        lines = random.normal(0, 1 / np.sqrt(width), (width, COSINES - 1 - width))
        shifts = random.uniform(0, 2 * np.pi, lines.shape[1])
        scaled = np.clip((values - self.mean) / self.spread, -8, 8)
        return np.column_stack((np.ones(len(values)), scaled / np.sqrt(width), np.sqrt(2 / lines.shape[1]) * np.cos(scaled @ lines + shifts)))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.cosines(values) @ self.weights, self.steps, self.levels), 0, 1)


def isotonic(scores: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to good / total over ascending scores: first and last score and level of each step."""
    steps: list[list[float]] = []
    for score, hits, n in zip(scores.tolist(), good.tolist(), total.tolist()):
        steps.append([hits, n, score, score])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            hits, n, _, last = steps.pop()
            steps[-1] = [steps[-1][0] + hits, steps[-1][1] + n, steps[-1][2], last]
    ends = np.array([[first, last] for _, _, first, last in steps]).ravel()
    return ends, np.repeat([(hits + 0.5) / (n + 1) for hits, n, _, _ in steps], 2)


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on all rows of ``statistics``, ``quality`` (0 or 1) and ``half`` (0 or 1, for calibration).

    Without rows, the model gives every document the score 0.5.
    """
    places = range(N_STATISTICS)
    moments = rows.agg(
        F.count("*"), *(f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in places)
    ).first()
    if not moments[0]:
        return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(COSINES), np.zeros(1), np.full(1, 0.5))
    spread = np.array(moments[1 + N_STATISTICS :], float)
    blank = QualityModel(
        np.array(moments[1 : 1 + N_STATISTICS], float), np.where(spread > 1e-9, spread, 1), np.zeros(COSINES), np.zeros(0), np.zeros(0)
    )

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, COSINES, COSINES + 1))
        for batch in batches:
            inputs = blank.cosines(_vectors(batch))
            target, half = batch.column("quality").to_numpy(), batch.column("half").to_numpy()
            for side in (0, 1):
                own = inputs[half == side]
                sums[side] += own.T @ np.column_stack((own, target[half == side]))
        lines = sums.reshape(2 * COSINES, -1)
        offsets = np.arange(0, lines.size + 1, lines.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(lines))), pa.ListArray.from_arrays(offsets, lines.ravel())], ["line", "part"]
        )

    def summed(table: pa.Table) -> pa.Table:
        parts = np.array([p for p in table.column("part").to_pylist()])
        return pa.table({"line": table.column("line")[:1], "part": pa.array([parts.sum(axis=0).tolist()])})

    shape = "line long, part array<double>"
    lines = rows.mapInArrow(part, shape).groupBy("line").applyInArrow(summed, shape).orderBy("line").collect()
    sums = np.array([r.part for r in lines]).reshape(2, COSINES, COSINES + 1)

    def solved(system: np.ndarray) -> np.ndarray:
        penalty = PENALTY * max(system[0, 0], 1) * np.eye(COSINES)
        penalty[0, 0] = 1e-9
        return np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    unseen = np.array([solved(sums[1]), solved(sums[0])])  # for each half, the weights of the other

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column("half").to_numpy()
            raw = (blank.cosines(_vectors(batch)) * unseen[half]).sum(axis=1)
            step = np.round(np.clip(raw, -1, 2) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("quality")], ["step", "quality"])

    steps = (
        rows.mapInArrow(scored, "step long, quality int").groupBy("step").agg(F.sum("quality").alias("good"), F.count("*").alias("n")).orderBy("step").collect()
    )
    ends, levels = isotonic(*(np.array([r[i] for r in steps], float) for i in range(3)))
    return QualityModel(blank.mean, blank.spread, solved(sums.sum(axis=0)), ends / STEPS, levels)


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for rows of ``doc_id`` and ``statistics``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.probabilities(_vectors(batch)))], ["doc_id", "score"])

    return measured.select("doc_id", "statistics").mapInArrow(run, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")


def rate_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality: ``doc_id, held_out, score, predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; others are ignored).  The
    held-out third of the documents is scored like the rest but never learned from.
    """
    measured = staged(document_statistics(docs))
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    rows = measured.join(known, "doc_id").where(~held_out(F.col("doc_id")))
    half = (F.pmod(F.xxhash64("doc_id"), F.lit(2))).cast("int")
    model = fit_quality(staged(rows.select("statistics", "quality", half.alias("half"))))
    return score_quality(measured, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    return rate_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
