"""Near-duplicate documents by word shingles.

1. One pass hashes each document's distinct word shingles and condenses them to
   a similarity sketch.  Sketching works in rounds: each round throws every
   shingle into a hashed coordinate, later rounds only matter where earlier ones
   left a gap, and after as many rounds as coordinates each gap is filled
   outright.  So no coordinate stays empty, however short the text, and sketches
   agree in a share of coordinates close to the sets' similarity.
2. Documents with equal shingle sets form one class; only its smallest id goes on.
3. Bands of coordinates are the buckets of candidate pairs.  Buckets that share a
   document form one cluster (ids only, no pairs).
4. Each cluster's texts meet once and are compared on their full shingle sets.  A
   component grows from one text; every text it reaches is compared only with
   those not reached yet.  Clusters beyond a task's memory are cut into blocks,
   and each pair of blocks is compared in a task of its own.
5. The confirmed links' components give the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.staging import staged
from carelake.llm.words import mix, shingle_sets, text_blocks
from carelake.operators.graph import components_of_edges

#: How likely two documents at the least similarity may share no band, and the coordinates a sketch may have for that.
MISSED, COORDINATES = 5e-6, 256
#: Shingles that one side of a comparison task holds; each text counts as TEXT_WEIGHT more.
BLOCK_SHINGLES, TEXT_WEIGHT = 1_000_000, 250

_EMPTY = np.uint64(2**64 - 1)


def bands_and_rows(percent: int) -> tuple[int, int]:
    """Number of bands and coordinates per band for a least similarity of ``percent``.

    Longer bands bring fewer unlike texts together but need more bands; the
    longest that fit the sketch are taken.
    """
    share = min(percent, 99) / 100

    def bands(rows: int) -> int:
        return math.ceil(math.log(MISSED) / math.log1p(-(share**rows)))

    rows = 1
    while bands(rows + 1) * (rows + 1) <= COORDINATES:
        rows += 1
    return bands(rows), rows


def similarity_sketches(values: np.ndarray, counts: np.ndarray, coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` hashes per set; ``values`` holds the sets one after the other.

    Rows of empty sets hold the largest integer throughout.
    """
    sketch = np.full(len(counts) * coordinates, _EMPTY)
    owner = np.repeat(np.arange(len(counts)), counts)
    for i in range(2 * coordinates):
        hashed = mix(values ^ mix(np.array([i + 1], np.uint64)))
        if i < coordinates:
            place = ((hashed >> np.uint64(48)) * np.uint64(coordinates) >> np.uint64(16)).astype(np.int64)
        else:
            place = i - coordinates
        ranked = (hashed & np.uint64(2**48 - 1)) | np.uint64(i << 48)
        np.minimum.at(sketch, owner * coordinates + place, ranked)
        gaps = (sketch.reshape(len(counts), coordinates) == _EMPTY).any(axis=1)[owner]
        if not gaps.any():
            break
        if not gaps.all():
            values, owner = values[gaps], owner[gaps]
    return sketch.reshape(len(counts), coordinates)


def _sketched(width: int, percent: int):
    n_bands, n_rows = bands_and_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, n_rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch, texts in text_blocks(batches):
            values, counts = shingle_sets(texts, width)
            sketch = similarity_sketches(values, counts, n_bands * n_rows)
            bands = (mix(sketch).reshape(-1, n_bands, n_rows) * weights).sum(axis=2, dtype=np.uint64)
            bands = mix(bands + np.arange(n_bands, dtype=np.uint64))
            ends = np.cumsum(counts)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(v))) for v in (values, mix(values ^ _EMPTY))]
            offsets = np.arange(0, (len(texts) + 1) * n_bands, n_bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts.astype(np.int64)),
                    *(pa.array((s[ends] - s[ends - counts]).view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(offsets, bands.ravel().view(np.int64)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of the first set of its component.

    Two sets are linked if 100 * intersection >= percent * union.
    """
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    numbers, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    wanted = np.zeros(len(numbers), np.int64)
    rest, held = np.arange(len(sets)), flat
    while len(rest) > 1:
        first = rest[0]
        reached, held, rest = [first], held[sizes[first] :], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            own = flat[ends[one] - sizes[one] : ends[one]]
            wanted[own] = 1
            shared = np.add.reduceat(wanted[held], np.cumsum(sizes[rest]) - sizes[rest])
            wanted[own] = 0
            near = 100 * shared >= percent * (sizes[one] + sizes[rest] - shared)
            if near.any():
                root[rest[near]] = first
                reached.extend(rest[near])
                held, rest = held[np.repeat(~near, sizes[rest])], rest[~near]
    return root


def _compared(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        found: list[tuple[int, int]] = []

        def close() -> None:
            if len(ids) > 1:
                root = linked_sets(sets, percent)
                found.extend((ids[i], ids[r]) for i, r in enumerate(root.tolist()) if i != r)
            ids.clear()
            sets.clear()

        def links() -> pa.RecordBatch:
            columns = [pa.array([f[i] for f in found], ids_type) for i in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch, texts in text_blocks(batches):
            ids_type = batch.schema.field("doc_id").type
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("cluster", "left", "right"))))
            names = batch.column("doc_id").to_pylist()
            values, counts = shingle_sets(texts, width)
            for own, name, stop, count in zip(keys, names, np.cumsum(counts).tolist(), counts.tolist()):
                if own != key:
                    close()
                    key = own
                if count:
                    ids.append(name)
                    sets.append(values[stop - count : stop].copy())
            yield links()
        if key is not None:
            close()
            yield links()

    return run


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by ``percent`` of their union.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id, n_shingles, component_id`` (the smallest id
    reachable over links, itself included) and ``kept`` (it is that smallest id).
    Texts shorter than ``width`` words form one shingle.  Null texts and texts
    without words link with nothing.  Rows that share an id count as one
    document.  A row without an id is kept and has no group.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = staged(
        docs.mapInArrow(
            _sketched(width, percent), f"doc_id {id_type}, n_shingles long, set_a long, set_b long, bands array<long>"
        )
    )
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = staged(
        known.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    )

    buckets = classes.select("first_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
    shared = shared.where("low < high").select("bucket", "low")
    clusters = components_of_edges(buckets.join(shared, "bucket").select("first_id", "low"))

    members = clusters.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    loads = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + TEXT_WEIGHT) / BLOCK_SHINGLES).cast("int").alias("n_blocks")
    )
    own = F.pmod(F.xxhash64("node"), "n_blocks").cast("int")
    tasks = (
        clusters.join(loads, "component")
        .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
        .select("doc_id", "cluster", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    keys = ["cluster", "left", "right"]
    links = (
        docs.join(tasks, "doc_id")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compared(width, percent), f"a {id_type}, b {id_type}")
    )
    groups = components_of_edges(links)

    named = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of ``folder``."""
    return near_copy_groups(spark.read.parquet(f"{folder}/documents.parquet"))
