"""Tables kept on the cluster's shared storage between the steps of a job."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new path below the checkpoint directory (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root}/{uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Write the rows once and read them back.

    Later steps neither repeat the work nor depend on the executors that did it.
    The files stay with the session's other checkpoints.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
