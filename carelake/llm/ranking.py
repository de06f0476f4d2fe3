"""Ranked search: the documents that match each item of a stated query set best.

Documents are indexed in shards of a few megabytes of text.  A shard's index holds
the postings of the items' terms only, so it is small, and no shard ever needs
another one.  Frequencies are summed over all shards before anything is scored.

Within a shard an item is searched in two ways at once.  Its short posting lists
are merged term by term into summed accumulators.  These then act as one more
posting list with a known largest score, next to the long lists, and all of them
are read document by document.  Lists that together cannot lift a document among
the best are only looked up for documents found elsewhere, which skips most of
them.  Each task passes its best scores on from shard to shard, so that later
shards skip more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.staging import staged
from carelake.llm.words import PUNCTUATION_BREAKS, hashed_words, positions, text_blocks

#: Bytes of text in one shard.
SHARD_BYTES = 8 << 20
#: A list is short if at most one of so many documents of the shard is in it.
SHORT_SHARE = 64
#: Documents that are looked at together.
STEP = 1024
#: Documents returned for each item.
BEST = 50


def item_terms(items: DataFrame) -> tuple[np.ndarray, dict]:
    """The sorted hashes of all terms, and each item's terms as places among them.

    The items are a stated query set that does not grow with the documents.
    """
    rows = items.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct().collect()
    words, counts = hashed_words([r.text.encode() for r in rows] or [b""], PUNCTUATION_BREAKS)
    vocabulary = np.unique(words)
    terms: dict = {}
    for row, own in zip(rows, np.split(words, np.cumsum(counts)[:-1])):
        terms[row.item_id] = np.union1d(terms.get(row.item_id, []), np.searchsorted(vocabulary, own)).astype(np.int64)
    return vocabulary, {item: t for item, t in terms.items() if len(t)}


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per shard: its documents with terms, their ids and lengths, and the postings of the vocabulary.

    Postings are sorted by term and document: ``term``, ``doc`` (a place among
    ``ids``) and ``times`` are 32-bit integers, ``lengths`` 64-bit ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def shard() -> pa.RecordBatch:
            lengths = np.concatenate([h[1] for h in held])
            before = np.cumsum([0, *(len(h[1]) for h in held)])
            pairs = np.concatenate([h[2] + b for h, b in zip(held, before)])
            pairs.sort()
            fresh = np.flatnonzero(np.diff(pairs, prepend=-1))
            times = np.diff(fresh, append=len(pairs))
            ids = pa.concat_arrays([h[0] for h in held])
            values = [
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                *(
                    pa.array([part.tobytes()], pa.binary())
                    for part in (
                        lengths,
                        (pairs[fresh] >> 32).astype(np.int32),
                        (pairs[fresh] & 0xFFFFFFFF).astype(np.int32),
                        times.astype(np.int32),
                    )
                ),
            ]
            held.clear()
            return pa.RecordBatch.from_arrays(values, ["ids", "lengths", "term", "doc", "times"])

        for batch, texts in text_blocks(batches):
            words, counts = hashed_words(texts, PUNCTUATION_BREAKS)
            some = np.flatnonzero(counts)
            place = positions(vocabulary, words)
            doc = np.repeat(np.arange(len(some)), counts[some])
            known = place > 0
            ids = batch.column("doc_id").take(pa.array(some))
            held.append((ids, counts[some].astype(np.int64), (place[known] - 1 << 32) + doc[known]))
            size += sum(map(len, texts))
            if size >= SHARD_BYTES:
                yield shard()
                size = 0
        if held:
            yield shard()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    shape = f"ids array<{id_type}>, lengths binary, term binary, doc binary, times binary"
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(run, shape)


def _frequencies(index: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """The number of documents with terms, that of all their terms, and how many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for lengths, term in zip(*(batch.column(c).to_pylist() for c in ("lengths", "term"))):
                lengths = np.frombuffer(lengths, np.int64)
                total[:2] += len(lengths), lengths.sum()
                total[2:] += np.bincount(np.frombuffer(term, np.int32), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["line", "n"])

    counted = index.select("lengths", "term").mapInArrow(run, "line long, n long").groupBy("line").agg(F.sum("n"))
    total = np.zeros(size + 2, np.int64)
    for line, n in counted.collect():  # one line per term of the items
        total[line] = n
    return int(total[0]), int(total[1]), total[2:]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The accumulators of several posting lists: each document once, with the sum of its scores."""
    docs, scores = (np.concatenate(part) for part in zip(*lists))
    order = np.argsort(docs, kind="stable")
    docs = docs[order]
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    return docs[first], np.add.reduceat(scores[order], first)


def _looked_up(docs: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The scores that a posting list gives some documents, 0 where it lacks them."""
    place = np.minimum(np.searchsorted(found[0], docs), len(found[0]) - 1)
    return np.where(found[0][place] == docs, found[1][place], 0)


def best_of_shard(
    lists: list[tuple[np.ndarray, np.ndarray]], size: int, least: int, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of a shard that may be among the ``k`` best, and their full scores.

    ``lists`` are posting lists (sorted documents, positive scores), ``size`` is the
    number of documents in the shard and ``least`` the score below which nothing
    counts any more.  Documents with that very score still do, as ids decide ties.
    """
    short = [part for part in lists if len(part[0]) * SHORT_SHARE <= size]
    lists = [part for part in lists if len(part[0]) * SHORT_SHARE > size]
    if short:
        lists.append(_summed(short))
    lists.sort(key=lambda part: part[1].max())
    most = np.cumsum([part[1].max() for part in lists])  # what a list and all before it add at most
    best = np.zeros(0, np.int64)
    start = 0
    while True:
        # Documents that only the first lists hold stay below the least score.
        needed = int(np.searchsorted(most, least))
        ahead = [part[0][np.searchsorted(part[0], start) :] for part in lists[needed:]]
        ahead = [docs for docs in ahead if len(docs)]
        if not ahead:
            return
        end = min((docs[STEP - 1] for docs in ahead if len(docs) > STEP), default=size)
        docs = np.unique(np.concatenate([docs[: np.searchsorted(docs, end, "right")] for docs in ahead]))
        scores = np.zeros(len(docs), np.int64)
        for i in range(len(lists) - 1, -1, -1):
            if i < needed:
                hopeful = scores + most[i] >= least
                docs, scores = docs[hopeful], scores[hopeful]
            scores = scores + _looked_up(docs, lists[i])
        kept = scores >= least
        yield docs[kept], scores[kept]
        best = np.sort(np.concatenate((best, scores[kept])))[-k:]
        if len(best) == k:
            least = max(least, int(best[0]))
        start = end + 1


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased.  Scores are whole numbers that grow with a term's rarity and its
    frequency in a document, and shrink with the document's length.  Documents
    with equal scores come in order of their ids.

    Rows without an id are left out on both sides, texts without terms match
    nothing, and items that share an id are one item with all their terms.
    Documents that share an id are ranked one by one.
    """
    vocabulary, terms = item_terms(items)
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    shape = f"item_id {item_type}, doc_id {id_type}, score long"
    index = staged(postings(docs, vocabulary))
    n_docs, n_terms, held_by = _frequencies(index, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict = {item: [] for item in terms}  # (-score, doc_id), the best first
        id_field = None
        for batch in batches:
            id_field = batch.schema.field("ids").type.value_type
            for row in range(batch.num_rows):
                ids = batch.column("ids")[row].values
                lengths = np.frombuffer(batch.column("lengths")[row].as_py(), np.int64)
                term, doc, times = (np.frombuffer(batch.column(c)[row].as_py(), np.int32) for c in ("term", "doc", "times"))
                times = times.astype(np.int64)
                size = 100 - 50 + 50 * lengths * n_docs // n_terms
                scores = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * size[doc]))
                border = np.searchsorted(term, np.arange(len(vocabulary) + 1))
                for item, own in terms.items():
                    lists = [
                        (doc[a:b], scores[a:b]) for a, b in zip(border[own], border[own + 1]) if b > a and scores[a:b].any()
                    ]
                    if not lists:
                        continue
                    known = best[item]
                    least = -known[-1][0] if len(known) == k else 1
                    for found, values in best_of_shard(lists, len(lengths), least, k):
                        if len(values) > k:
                            high = values >= np.partition(values, -k)[-k]
                            found, values = found[high], values[high]
                        names = ids.take(pa.array(found)).to_pylist()
                        known = sorted(chain(known, zip((-values).tolist(), names)))[:k]
                    best[item] = known
        if id_field is not None:
            rows = [(item, name, -value) for item, known in best.items() for value, name in known]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], item_field), pa.array(columns[1], id_field), pa.array(columns[2], pa.int64())],
                ["item_id", "doc_id", "score"],
            )

    item_field = items.select("item_id").limit(0).toArrow().schema.field(0).type
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = index.mapInArrow(run, shape).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    tables = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(*tables)
