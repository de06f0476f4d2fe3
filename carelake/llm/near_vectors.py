"""Near-duplicate embeddings by Euclidean hashing.

Vectors are scaled to length 1, where a small distance means a high cosine.  A
hash table projects them on random normal directions and cuts each projection
into equal steps; the steps together name a bucket.  Close vectors share a
bucket in at least one of several tables.  How many directions and tables there
are follows from the number of vectors, so that buckets stay small as it grows.

Equal vectors form one class with a weight.  The classes of a bucket meet in one
task and are compared exactly, by their cosines in double precision.  Large
buckets are cut into blocks, and each pair of blocks has a task of its own.  A
pair counts only in the first table that both share.  A task returns the number
of links and one edge per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.staging import staged
from carelake.llm.words import mix
from carelake.operators.graph import components_of_edges

#: Length of a step along a direction.
STEP = 2.0
#: Share of pairs at the least cosine that no table may find.
MISSED = 0.001
#: Unrelated vectors that a bucket holds on average.
BUCKET = 16
#: Vectors that one side of a comparison task holds.
BLOCK = 2_048


def same_step(distance: float) -> float:
    """Probability that two points so far apart fall into one step of a random direction."""
    x = STEP / distance
    tail = math.erfc(x / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def hash_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """Tables, and directions per table, for so many vectors with one label."""
    directions = max(4, math.ceil(math.log(max(vectors, 1) / BUCKET) / -math.log(same_step(math.sqrt(2)))))
    together = same_step(math.sqrt(2 - 2 * cosine)) ** directions
    return math.ceil(math.log(MISSED) / math.log(1 - together)), directions


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _hashed(tables: int, directions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector").to_pylist()
            keys = np.zeros((len(lists), tables), np.int32)
            sizes = np.array([len(v) for v in lists])
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                random = np.random.default_rng([size, tables, directions])
                lines = random.standard_normal((size, tables * directions))
                shifts = random.uniform(0, STEP, tables * directions)
                steps = np.floor((_unit(np.array([lists[i] for i in rows])) @ lines + shifts) / STEP).astype(np.int64)
                steps = mix(steps.view(np.uint64)).reshape(-1, tables, directions)
                weights = mix(np.arange(1, directions + 1, dtype=np.uint64)) | np.uint64(1)
                keys[rows] = (mix((steps * weights).sum(axis=2, dtype=np.uint64) + np.uint64(size)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            column = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "keys"])

    return run


def compare(vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, sides: np.ndarray, cosine: float):
    """Links of each vector (copies counted) and the first vector of its local component.

    ``sides`` is 0 and 1 for the two blocks, whose cross pairs are compared, or 0 throughout for all pairs.
    """
    links, root = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    right = np.flatnonzero(sides == sides.max())
    across = sides.max() > 0
    for start in range(0, len(vectors), 256):
        left = np.arange(start, min(start + 256, len(vectors)))
        left = left[sides[left] == 0]
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
        a, b = left[a], right[b]
        if not across:
            a, b = a[a < b], b[a < b]
        if table and len(a):
            fresh = np.ones(len(a), bool)
            for earlier in range(table):
                fresh &= keys[a, earlier] != keys[b, earlier]
            a, b = a[fresh], b[fresh]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            for side in (a, b):
                np.minimum.at(root, root[side], low)
                np.minimum.at(root, side, low)
    while (root[root] != root).any():
        root = root[root]
    return links, root


def _compared(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []

        def closed() -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                ids, vectors, copies, keys, own = zip(*rows)
                sides = (np.array(own) != task[3]).astype(int)
                links, root = compare(_unit(np.array(vectors, float)), np.array(copies), np.array(keys), task[1], sides, cosine)
                hit = np.flatnonzero(links)
                if len(hit):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i] for i in hit], id_type), pa.array([ids[i] for i in root[hit]], id_type), pa.array(links[hit])],
                        ["a", "b", "links"],
                    )
            rows.clear()

        for batch in batches:
            id_type = batch.schema.field("first_id").type
            columns = [batch.column(c).to_pylist() for c in ("label", "table", "key", "left", "right")]
            values = [batch.column(c).to_pylist() for c in ("first_id", "vector", "copies", "keys", "own")]
            for key, row in zip(zip(*columns), zip(*values)):
                if key != task:
                    yield from closed()
                    task = key
                rows.append(row)
        yield from closed()

    return run


def near_vector_groups(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``;
    other columns are ignored.  Returns one row per row: ``vec_id, n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable over
    links, itself included) and ``kept`` (it is that smallest id).  Vectors without
    a label, and those that are null, empty, zero or hold null or non-finite
    numbers, link with nothing; so do vectors of different length.  A row without
    an id is kept and has no group.
    """
    number = F.col("embedding")
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(number, lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select("vec_id", "label", F.when(usable, number.cast("array<double>")).alias("vector"))
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    classes = staged(
        rows.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    hashed = staged(
        classes.mapInArrow(
            _hashed(*hash_shape(most, cosine)),
            f"label {label_type}, vector array<double>, first_id {id_type}, copies long, keys array<int>",
        )
    )
    places = hashed.select("label", "first_id", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    sizes = places.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("first_id", F.lit(7)), "n_blocks").cast("int")
    tasks = (
        places.join(sizes.where("n > 1"), bucket)
        .select(*bucket, "first_id", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
        .select(*bucket, "first_id", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )
    keys = [*bucket, "left", "right"]
    links = staged(
        tasks.join(hashed.drop("label"), "first_id")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(_compared(cosine), f"a {id_type}, b {id_type}, links long")
    )
    groups = components_of_edges(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        classes.join(counts, F.col("first_id") == F.col("a"), "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings of ``folder``."""
    return near_vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))
