"""The digests of found secrets.  All credentials here are made up for the tests."""

from hashlib import sha256

from carelake.llm.secrets import document_secrets


def test_counts_and_digest(spark, scratch):
    key = "AKIA" + "Q7" * 10
    texts = [(1, None), (2, f"é token='{key}' " + "0a" * 12)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    empty, full = document_secrets(spark, scratch).orderBy("doc_id").collect()
    spans = "assign:2:33,access:9:33,hex:35:59"
    assert (empty.n_assign, empty.n_access, empty.n_hex, empty.spans) == (0, 0, 0, "")
    assert (full.n_assign, full.n_access, full.n_hex, full.spans) == (1, 1, 1, spans)
    assert full.base_sha256 == sha256(spans.encode()).hexdigest() and empty.base_sha256 == sha256(b"").hexdigest()
