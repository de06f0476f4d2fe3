"""Statistics over the whole corpus, brought to the texts that need them.

What a model learns from all documents can outgrow every executor, so it is never
held in one place.  Documents are dealt into *blocks* of a few megabytes.  Each
block asks for the keys that its own texts use, such as their n-grams, and says how
often it holds them.  Keys are dealt into *ranges*, each of which adds up what all
blocks say about its keys and answers every block.  A block then has all it needs
to finish its documents.

A key crosses the cluster once per block in each direction, however often the
block uses it.  Keys of one block and range travel together in one row.

:func:`with_corpus_counts` reads a block's texts again for the end, which moves the
least data.  :func:`with_summaries` reads them once and lets a summary travel with the
questions, which is faster where reading a text costs much and leaves little.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one block.
BLOCK_BYTES = 4 << 20

_QUESTIONS = "__block long, range long, keys binary, counts binary"
_ANSWERS = "__block long, range long, answers binary"


def packed(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte: first all lowest bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _in_blocks(docs: DataFrame, text_bytes: int) -> tuple[DataFrame, int]:
    """The documents with the number of their block, and how many blocks and ranges there are."""
    parts = max(1, -(-text_bytes // BLOCK_BYTES))
    # Rows are dealt by number, so that copies and missing ids spread like all others.
    return docs.withColumn("__block", F.monotonically_increasing_id() % parts), parts


def _questions(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> pa.Table:
    """What a block asks: one row for each range that holds some of its keys."""
    ranges = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(ranges, np.arange(parts + 1, dtype=np.uint64))
    held = np.flatnonzero(np.diff(cuts))
    steps = [np.diff(keys[cuts[r] : cuts[r + 1]].view(np.int64), prepend=np.int64(0)) for r in held]
    return pa.table(
        {
            "__block": pa.array(np.full(len(held), block)),
            "range": pa.array(held),
            "keys": pa.array(list(map(packed, steps)), pa.binary()),
            "counts": pa.array([packed(counts[cuts[r] : cuts[r + 1]]) for r in held], pa.binary()),
        }
    )


def _replies(table: pa.Table, answer: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.Table:
    """The answers of one range to all blocks that asked it."""
    asked = [np.cumsum(unpacked(k)) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c) for c in table["counts"].to_pylist()])
    keys, place = np.unique(np.concatenate(asked).view(np.uint64), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, place, counts)
    answers = np.split(answer(keys, sums)[place], np.cumsum([len(a) for a in asked])[:-1])
    return pa.table(
        {"__block": table["__block"], "range": table["range"], "answers": pa.array(list(map(packed, answers)), pa.binary())}
    )


def _values(answers: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *map(unpacked, answers)])


def with_corpus_counts(
    docs: DataFrame,
    text_bytes: int,
    prepare: Callable[[pa.Table], tuple[np.ndarray, Any]],
    count: Callable[[pa.Table, Any], np.ndarray],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[pa.Table, Any, np.ndarray], pa.Table],
    shape: str,
) -> DataFrame:
    """Finish every block of documents with answers about its keys from the whole corpus.

    ``prepare`` takes the documents of a block and returns its distinct keys
    (sorted, unsigned 64-bit) and whatever the next two need.  ``count`` tells how
    often each key counts in the block.  ``answer`` takes distinct keys and their sums over all blocks and
    returns an integer for each; keys with equal upper 32 bits always come
    together.  ``finish`` takes the documents, what ``prepare`` returned, and the
    answers in order of the keys, and returns rows of ``shape``.

    ``text_bytes`` is the size of all texts, which sets the number of blocks.
    """
    blocks, parts = _in_blocks(docs, text_bytes)

    def ask(table: pa.Table) -> pa.Table:
        docs = table.drop_columns("__block")
        keys, state = prepare(docs)
        return _questions(table["__block"][0].as_py(), keys, count(docs, state), parts)

    def end(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.drop_columns("__block")
        keys, state = prepare(table)
        values = _values(answers.sort_by("range")["answers"].to_pylist())
        if len(values) != len(keys):
            raise RuntimeError("a block changed between its question and the answer")
        return finish(table, state, values)

    asked = blocks.groupBy("__block").applyInArrow(ask, _QUESTIONS)
    answers = asked.groupBy("range").applyInArrow(lambda table: _replies(table, answer), _ANSWERS)
    return blocks.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(end, shape)


def with_summaries(
    docs: DataFrame,
    text_bytes: int,
    summarize: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, pa.Table]],
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    shape: str,
) -> DataFrame:
    """Like :func:`with_corpus_counts`, but every text is read once.

    ``summarize`` takes the documents of a block and returns its distinct keys
    (sorted, unsigned 64-bit), how often each counts in the block, and a table with
    all that ``finish`` needs besides the answers.
    """
    blocks, parts = _in_blocks(docs, text_bytes)

    def ask(table: pa.Table) -> pa.Table:
        block = table["__block"][0].as_py()
        keys, counts, summary = summarize(table.drop_columns("__block"))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, summary.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(summary)
        # The summary has a range of its own, below all others, which hands it on.
        own = {"__block": [block], "range": [-1 - block], "keys": [sink.getvalue().to_pybytes()], "counts": [b""]}
        questions = _questions(block, keys, counts, parts)
        return pa.concat_tables([pa.table(own, questions.schema), questions])

    def reply(table: pa.Table) -> pa.Table:
        if table["range"][0].as_py() < 0:
            return table.select(["__block", "range", "keys"]).rename_columns(["__block", "range", "answers"])
        return _replies(table, answer)

    def end(table: pa.Table) -> pa.Table:
        summary, *answers = table.sort_by("range")["answers"].to_pylist()
        with pa.ipc.open_stream(summary) as stream:
            return finish(stream.read_all(), _values(answers))

    asked = blocks.groupBy("__block").applyInArrow(ask, _QUESTIONS)
    answers = asked.groupBy("range").applyInArrow(reply, _ANSWERS)
    return answers.groupBy("__block").applyInArrow(end, shape)
