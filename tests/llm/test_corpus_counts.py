"""Corpus-wide counts brought back to blocks of documents."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa

from carelake.llm import corpus_counts


def test_summaries_read_every_document_once(spark, scratch, monkeypatch):
    """Each document gets the corpus-wide count of its text, and no block is read a second time."""
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 4)
    rows = [(i, "ab"[i % 2] if i % 5 else "c") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)

    def summarize(table):
        for doc in table["doc_id"].to_pylist():
            open(os.path.join(scratch, f"{doc}-{uuid.uuid4().hex}"), "w").close()
        letters = np.array([ord(t) for t in table["text"].to_pylist()], np.uint64) << np.uint64(40)
        keys, place, counts = np.unique(letters, return_inverse=True, return_counts=True)
        return keys, counts, pa.table({"doc_id": table["doc_id"], "place": place})

    def finish(kept, values):
        return pa.table({"doc_id": kept["doc_id"], "n": values[kept["place"].to_numpy()]})

    found = corpus_counts.with_summaries(docs, 20, summarize, lambda keys, sums: sums, finish, "doc_id long, n long")
    texts = [t for _, t in rows]
    assert sorted(map(tuple, found.collect())) == [(i, texts.count(t)) for i, t in rows]
    assert sorted(int(name.split("-")[0]) for name in os.listdir(scratch)) == list(range(20))
