"""Benchmark decontamination by latent semantic retrieval.

Documents are cut into overlapping passages, and each passage becomes a TF-IDF
vector over the benchmark's words (other words cannot match an item).  A
randomised singular value decomposition of all passages gives a small latent
space: a random test matrix runs through the passages twice, each task sums up
its part, and only matrices of words x dimensions leave the tasks.  Passages
whose latent vector lies close to an item's are candidates.

A candidate is then read word by word.  It contains the item if their longest
common subsequence covers nearly all of the item; a looser cover, as in a
paraphrase, also needs the item's answer word for word.

Items of a few words only count where they stand word for word: any two common words
follow each other somewhere near.  A large benchmark is searched in groups of items,
so that the latent space keeps its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.staging import staged
from carelake.llm.words import PUNCTUATION_BREAKS, blocks, hashed_words, positions, text_blocks

#: Words by which passages advance; a passage has twice as many.
STRIDE = 24
#: Dimensions of the latent space beyond one per item, and the least cosine of a candidate.
MORE_DIMENSIONS, COSINE = 24, 0.4
#: Items with fewer words must stand in a text as they are.
SHORT_ITEM = 6
#: Items searched together.
ITEMS_AT_ONCE = 256
#: Telling words that a passage needs to resemble an item.
LEAST_WORDS = 3
#: The rarest words of each item, which always tell.
ITEM_WORDS = 8
#: The items are passages too, and each counts as much as a passage of so many rare words.
ITEM_WEIGHT = 50
#: Words in a larger share of passages than this, and in more than so many, tell nothing about a passage.
COMMON, COMMON_AT_LEAST = 0.0005, 20
#: Least share of an item's words in the common subsequence: by itself, and together with the answer.
CLOSE, LOOSE = 0.85, 0.6
#: Closing words that count as the answer of an item that has none of its own.
ANSWER_WORDS = 5


@dataclass(frozen=True)
class Benchmark:
    """``vocabulary`` holds sorted word hashes; items and answers are lists of 1 + place in it."""

    ids: list
    vocabulary: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]


def read_benchmark(items: DataFrame) -> Benchmark:
    """Load the items: ``item_id``, ``text`` and, if present, ``answer``.

    Items without an id or a word are left out.  The benchmark is a stated set
    that does not grow with the documents; every task holds it.
    """
    columns = ["item_id", "text", *(["answer"] if "answer" in items.columns else [])]
    rows = items.select(*columns).where("item_id IS NOT NULL AND text IS NOT NULL").distinct().collect()
    words, counts = hashed_words([r.text.lower().encode() for r in rows] or [b""], PUNCTUATION_BREAKS)
    texts = np.split(words, np.cumsum(counts)[:-1])
    own = [hashed_words([(r.answer or "").lower().encode()], PUNCTUATION_BREAKS)[0] if len(columns) > 2 else words[:0] for r in rows]
    kept = [i for i in range(len(rows)) if len(texts[i])]
    answers = [own[i] if len(own[i]) else texts[i][-ANSWER_WORDS:] for i in kept]
    vocabulary = np.unique(np.concatenate([words, *answers]))
    return Benchmark(
        [rows[i].item_id for i in kept],
        vocabulary,
        [positions(vocabulary, texts[i]) for i in kept],
        [positions(vocabulary, a) for a in answers],
    )


def _numbered(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id`` and ``words``: each whole text as places in the vocabulary, 0 for other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            words, counts = hashed_words([t.decode().lower().encode() for t in texts], PUNCTUATION_BREAKS)
            places = positions(vocabulary, words).astype(np.int32)
            packed = [p.tobytes() for p in np.split(places, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, f"doc_id {id_type}, words binary")


class Passages:
    """The passages of several documents as sparse rows: each is two consecutive pieces of STRIDE words.

    Only words that ``wanted`` marks count, and passages with fewer than
    LEAST_WORDS of them are left out: they resemble no item.
    """

    def __init__(self, packed: list[bytes], wanted: np.ndarray | None = None) -> None:
        words = [np.frombuffer(p, np.int32) for p in packed]
        pieces = np.array([max(1, -(-len(w) // STRIDE)) for w in words])
        self.owner = np.repeat(np.arange(len(words)), pieces)
        first = np.cumsum(pieces) - pieces
        self.nth = np.arange(len(self.owner)) - first[self.owner]
        flat = np.concatenate(words)
        sizes = np.array([len(w) for w in words])
        holder = np.repeat(np.arange(len(words)), sizes)
        piece = first[holder] + (np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[holder]) // STRIDE
        known = flat > 0
        if wanted is not None:
            known &= np.concatenate(([False], wanted))[flat]
        word, piece = flat[known] - 1, piece[known]
        paired = self.owner[1:] == self.owner[:-1]
        held = np.bincount(piece, minlength=len(self.owner))
        both = held.copy()
        both[:-1] += held[1:] * paired
        rows = np.flatnonzero(both >= LEAST_WORDS)
        self.owner, self.nth = self.owner[rows], self.nth[rows]
        starts = np.cumsum(held) - held
        sizes = both[rows]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.word = word[np.repeat(starts[rows], sizes) + inner]
        self.row = np.repeat(np.arange(len(rows)), sizes)
        self.starts = np.cumsum(sizes) - sizes

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The passages' rows multiplied by ``matrix``, which has a row for each word."""
        if not len(self.word):
            return np.zeros((0, matrix.shape[1]), np.float32)
        return np.add.reduceat(matrix[self.word], self.starts, axis=0)

    def back(self, values: np.ndarray, size: int) -> np.ndarray:
        """The transposed rows multiplied by ``values``, which has a row for each passage."""
        total = np.zeros((size, values.shape[1]))
        if len(self.word):
            order = np.argsort(self.word, kind="stable")
            word = self.word[order]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            total[word[starts]] = np.add.reduceat(values[self.row[order]], starts, axis=0)
        return total


def _summed(numbered: DataFrame, size: int, width: int, part) -> np.ndarray:
    """The sum over all tasks of the (size, width) matrices that ``part`` returns for groups of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for batch in batches:
            packed = batch.column("words").to_pylist()
            for start, end in blocks(packed):
                total += part(packed[start:end])
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(total[used, i]) for i in range(width))], ["line", *(f"v{i}" for i in range(width))]
        )

    shape = ", ".join(["line long", *(f"v{i} double" for i in range(width))])
    lines = numbered.select("words").mapInArrow(run, shape).groupBy("line").agg(*(F.sum(f"v{i}") for i in range(width))).collect()
    total = np.zeros((size, width))
    for line, *values in lines:
        total[line] = values
    return total


def latent_space(numbered: DataFrame, size: int, items: list[np.ndarray]) -> np.ndarray:
    """Rows that map each word, weighted by its rarity, to the passages' leading singular directions.

    The weight is one over the root of the word's frequency: single words then
    weigh the same, and the leading directions are groups of rare words that keep
    company, which is what a repeated passage is.
    """

    def seen(packed: list[bytes]) -> np.ndarray:
        words = np.frombuffer(b"".join(packed), np.int32)
        return np.column_stack((np.bincount(words, minlength=size + 1)[1:], np.full(size, len(words) / STRIDE)))

    found, total = _summed(numbered, size, 2, seen).T
    telling = found <= COMMON_AT_LEAST + COMMON * total.max()
    for item in items:
        own = np.unique(item) - 1
        telling[own[np.argsort(found[own], kind="stable")[:ITEM_WORDS]]] = True
    rarity = np.where(telling, 1 / np.sqrt(np.maximum(found, 1)), 0).astype(np.float32)[:, None]
    width = min(len(items) + MORE_DIMENSIONS, size)
    test = np.random.default_rng(3).standard_normal((size, width)).astype(np.float32)

    def through(matrix: np.ndarray) -> np.ndarray:
        weighted = rarity * np.where(np.abs(matrix) < 1e-9, 0, matrix).astype(np.float32)

        def part(packed: list[bytes]) -> np.ndarray:
            rows = Passages(packed, rarity[:, 0] > 0)
            return rows.back(rows.times(weighted), size)

        total = _summed(numbered, size, width, part)
        for item in items:
            words = np.unique(item) - 1
            weights = rarity[words] / max(np.sqrt((rarity[words] ** 2).sum()), 1e-9)
            total[words] += ITEM_WEIGHT * weights / np.maximum(rarity[words], 1e-9) * (weights.T @ matrix[words])
        return rarity * total

    basis, _ = np.linalg.qr(through(test))
    directions, _, _ = np.linalg.svd(through(basis), full_matrices=False)
    return (rarity * directions).astype(np.float32)


def common_share(item: np.ndarray, words: np.ndarray) -> float:
    """Length of the longest common subsequence of the two, as a share of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in words.tolist():
        here = places.get(word)
        if here:
            taken = free & here
            free = (free + taken | free - taken) & full
    return (len(item) - free.bit_count()) / len(item)


def _contains(words: np.ndarray, answer: np.ndarray) -> bool:
    return answer.astype(np.int32).tobytes() in {words[i : i + len(answer)].tobytes() for i in range(len(words) - len(answer) + 1)}


def _stand_in_text(packed: list[bytes], items: dict[int, np.ndarray]) -> Iterator[tuple[int, int]]:
    """Which of the documents hold which short items word for word: pairs of their numbers."""
    words = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
    ends = np.cumsum([len(p) // 4 for p in packed])
    for number, item in items.items():
        at = np.flatnonzero(words[: max(0, len(words) - len(item) + 1)] == item[0])
        for k in range(1, len(item)):
            at = at[words[at + k] == item[k]]
        doc = np.searchsorted(ends, at, "right")
        yield from ((d, number) for d in np.unique(doc[at + len(item) <= ends[doc]]).tolist())


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that documents contain: ``doc_id, item_id, share``, one row per pair.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id``, ``text`` and
    perhaps ``answer``; ids may be of any simple type.  ``share`` is the part of the
    item's words that the best passage repeats in order.  Items of fewer than
    SHORT_ITEM words count only where they stand word for word.  Null and empty
    texts contain nothing; rows without an id are passed over; documents that share
    an id are reported as one.
    """
    known = read_benchmark(items)
    shape = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, share double"
    item_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    found = [docs.sparkSession.createDataFrame([], shape)]
    for start in range(0, len(known.ids), ITEMS_AT_ONCE):
        group = slice(start, start + ITEMS_AT_ONCE)
        used = np.unique(np.concatenate(known.items[group] + known.answers[group]))
        renumbered = [[np.searchsorted(used, i) + 1 for i in part[group]] for part in (known.items, known.answers)]
        found.append(_find_group(docs, Benchmark(known.ids[group], known.vocabulary[used - 1], *renumbered), shape, item_type))
    return reduce(DataFrame.union, found[1:] or found).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _find_group(docs: DataFrame, benchmark: Benchmark, shape: str, item_type: pa.DataType) -> DataFrame:
    """The leaks of one group of items; pairs may repeat."""
    numbered = staged(_numbered(docs, benchmark.vocabulary))
    short = {n: item for n, item in enumerate(benchmark.items) if len(item) < SHORT_ITEM}
    long = [n for n in range(len(benchmark.items)) if n not in short]

    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)

    if long:
        space = latent_space(numbered, len(benchmark.vocabulary), [benchmark.items[n] for n in long])
        telling = space.any(axis=1)
        wanted = unit(np.array([space[benchmark.items[n] - 1].sum(axis=0) for n in long]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, float] = {}
            packed, names = batch.column("words").to_pylist(), batch.column("doc_id").to_pylist()
            for start, end in blocks(packed):
                if short:
                    for doc, number in _stand_in_text(packed[start:end], short):
                        found[names[start + doc], benchmark.ids[number]] = 1.0
                if not long:
                    continue
                rows = Passages(packed[start:end], telling)
                near = unit(rows.times(space)) @ wanted.T >= COSINE
                for passage, place in zip(*(x.tolist() for x in np.nonzero(near))):
                    doc, number = start + int(rows.owner[passage]), long[place]
                    item, answer = benchmark.items[number], benchmark.answers[number]
                    pair = (names[doc], benchmark.ids[number])
                    if found.get(pair, 0) == 1:
                        continue
                    first = int(rows.nth[passage]) * STRIDE
                    words = np.frombuffer(packed[doc], np.int32)[max(0, first - len(item)) : first + 2 * STRIDE + len(item)]
                    share = common_share(item, words)
                    if share >= CLOSE or share >= LOOSE and _contains(words, answer):
                        found[pair] = max(share, found.get(pair, 0))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d for d, _ in found], batch.schema.field("doc_id").type),
                    pa.array([i for _, i in found], item_type),
                    pa.array(list(found.values()), pa.float64()),
                ],
                ["doc_id", "item_id", "share"],
            )

    return numbered.mapInArrow(run, shape)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
