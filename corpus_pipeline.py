"""Prepare a document table for training: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the documents that the one before it kept.  Between stages the
rows are written to shared storage, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontamination import find_leaks
from carelake.llm.encoding import encode_texts
from carelake.llm.near_copies import near_copy_groups
from carelake.llm.secrets import mask_secrets
from carelake.llm.staging import staged
from carelake.llm.toxicity import judge_toxicity, learn_toxicity

#: Documents that share this percentage of their word shingles are near copies.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    chain = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_toxicity(docs, chain).where(F.col("toxicity")["toxic"] < 0.5).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number of their own in ``_row``, as ids may be missing or shared; written once, so that it stays."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    groups = near_copy_groups(rows.select(F.col("_row").alias("doc_id"), "text"), percent=NEAR_COPY_PERCENT)
    named = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    rows = numbered(docs)
    leaks = find_leaks(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and a digest of what they decode to.

    The vocabulary is in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(docs, tokenizer, ["doc_id", "lang", "source"], decode=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
