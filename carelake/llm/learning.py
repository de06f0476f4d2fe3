"""Which documents classifiers may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a learning sample may hold, as it is collected to the driver.
SAMPLE_BYTES = 32 << 20


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents that no classifier learns from; rows without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, size: int = SAMPLE_BYTES) -> list:
    """At most ``rows`` labelled documents with their whole texts, ``size`` bytes in all, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and further columns, and should hold only documents
    that may be learned from.  Ids are chosen first, then the lengths of their texts
    decide which fit, so that texts are fetched for the sample only.  A document that
    no longer fits is passed over for the next one.  Of texts that share an id, the
    first in sorting order counts.
    """
    picked = labels.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()
    if not picked:
        return []
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")

    def of(ids: list) -> DataFrame:
        return texts.where(F.col("doc_id").isin(ids)).groupBy("doc_id")

    lengths = dict(of([r.doc_id for r in picked]).agg(F.max(F.octet_length("text"))).collect())
    fitting, held = [], 0
    for row in picked:
        length = lengths.get(row.doc_id)
        if length is not None and held + length <= size:
            fitting.append(row)
            held += length
    known = dict(of([r.doc_id for r in fitting]).agg(F.min("text")).collect()) if fitting else {}
    return [(r, known[r.doc_id]) for r in fitting]
