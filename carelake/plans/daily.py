"""The daily ETL run as one Spark application.

Steps, in order:

1. Read the six raw sources once (CSV, workbook, Parquet; see ``SourceSpec``).
2. Conform patients, conditions, medications, encounters and symptoms, and
   stage them as Parquet in the run's staging folder.  Staging cuts the
   lineage: every later step reads the staged tables, so the sources are read
   once, and a lost executor re-reads staged files instead of re-running the
   conforming joins.
3. Run the patient check suite on the staged patients and store the results
   under the run name; failing rules are reported and the load continues
   (``on_failure="raise"`` stops before any table is written).
4. Append the five conformed tables to the warehouse in the fixed order
   patients, conditions, medications, encounters, symptoms.
5. Build the wide patient table from the staged tables and append it last.

Appends are not idempotent: rerunning a day appends its rows again, as the
warehouse tables are append-only logs.  The check results, by contrast, are
replaced per run name.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.symptoms import TRACKED_SYMPTOMS
from carelake.operators.quality import run_name, store_check_results
from carelake.plans.checks import PATIENTS_SUITE, validate_patients
from carelake.plans.conform import (
    SYMPTOM_KEY_NAMES,
    conform_conditions,
    conform_encounters,
    conform_medications,
    conform_patients,
    conform_symptoms,
    pivot_symptom_rows,
    symptom_score_rows,
)
from carelake.plans.wide import wide_table
from carelake.sources.files import SourceSpec, read_sources
from carelake.sources.warehouse import publish_tables

log = logging.getLogger(__name__)

# Warehouse schema and the order in which the daily run appends its tables.
WAREHOUSE_SCHEMA = "presentation_layer"
PUBLISH_ORDER = ("patients", "conditions", "medications", "encounters", "symptoms", "wide_table")


class ChecksFailed(RuntimeError):
    pass


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's checkpoint directory.

    The checkpoint directory (``spark.checkpoint.dir``) is the shared storage
    every executor can reach; it must be set by the cluster or the caller.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for staging")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def conform_all(raw: Mapping[str, DataFrame], pathologies: Sequence[str | None] | None = None) -> dict[str, DataFrame]:
    """The five conformed tables from the raw bundle."""
    return {
        "patients": conform_patients(raw["patients"], raw["patient_gender"]),
        "conditions": conform_conditions(raw["conditions"]),
        "medications": conform_medications(raw["medications"]),
        "encounters": conform_encounters(raw["encounters"]),
        "symptoms": conform_symptoms(raw["symptoms"], pathologies),
    }


def _stage(spark: SparkSession, raw: Mapping[str, DataFrame], staging: str, pathologies) -> dict[str, DataFrame]:
    """Write the conformed tables to the staging folder, reading each source once.

    Symptom reports are staged as parsed score rows first, so discovering the
    pathologies and pivoting both read the staged rows, not the source.
    """
    for name, df in (
        ("patients", conform_patients(raw["patients"], raw["patient_gender"])),
        ("conditions", conform_conditions(raw["conditions"])),
        ("medications", conform_medications(raw["medications"])),
        ("encounters", conform_encounters(raw["encounters"])),
        ("symptom_rows", symptom_score_rows(raw["symptoms"])),
    ):
        df.write.mode("overwrite").parquet(f"{staging}/{name}")
    rows = spark.read.parquet(f"{staging}/symptom_rows")
    pivot_symptom_rows(rows, pathologies).write.mode("overwrite").parquet(f"{staging}/symptoms")
    return {n: spark.read.parquet(f"{staging}/{n}") for n in PUBLISH_ORDER[:5]}


def symptom_groups_from_rows(rows: DataFrame) -> DataFrame:
    """Per report group, each tracked symptom's largest score over all
    pathologies, whether or not the pivoted symptom table has a column for them."""
    scores = [F.max(f"__{suffix}").alias(suffix) for suffix in TRACKED_SYMPTOMS.values()]
    return rows.groupBy(*SYMPTOM_KEY_NAMES).agg(*scores)


def run_daily_etl(
    spark: SparkSession,
    sources: Mapping[str, SourceSpec],
    warehouse,
    run_time: datetime,
    results_path: str,
    *,
    schema: str = WAREHOUSE_SCHEMA,
    tables: Sequence[str] = PUBLISH_ORDER,
    pathologies: Sequence[str | None] | None = None,
    on_failure: str = "report",
    staging: str | None = None,
) -> DataFrame:
    """Run one day's load; returns ``table_name, rows_written`` per table written.

    ``tables`` selects which outputs to append (always in the fixed order);
    ``staging`` is the run's scratch folder in shared storage (a fresh folder
    under the checkpoint directory by default, removed at the end).
    """
    if on_failure not in ("report", "raise"):
        raise ValueError("on_failure must be 'report' or 'raise'")
    made_staging = staging is None
    staging = staging or shared_folder(spark, "daily-staging")
    try:
        staged = _stage(spark, read_sources(spark, sources), staging, pathologies)

        results = store_check_results(validate_patients(staged["patients"], PATIENTS_SUITE), results_path, run_time)
        failing = results.where(~F.col("success")).select("rule", "column_name")
        failed = [(r["rule"], r["column_name"]) for r in failing.collect()]
        if failed:
            message = f"run {run_name(run_time, PATIENTS_SUITE.name)}: failing rules {failed}"
            if on_failure == "raise":
                raise ChecksFailed(message)
            log.warning(message)

        order = [t for t in PUBLISH_ORDER if t in set(tables)]
        written = publish_tables(staged, warehouse, schema, [t for t in order if t in staged])
        # Building the wide table counts its rows per patient first, so a run that
        # does not append it does not begin it either.
        if "wide_table" in order:
            wide = wide_table(
                staged["patients"], staged["conditions"], staged["medications"],
                symptom_groups_from_rows(spark.read.parquet(f"{staging}/symptom_rows")),
            )
            written += publish_tables({"wide_table": wide}, warehouse, schema)
        return spark.createDataFrame(written, "table_name string, rows_written bigint")
    finally:
        if made_staging:
            _delete(spark, staging)


def warehouse_row_counts(spark: SparkSession, warehouse, tables: Sequence[str] = PUBLISH_ORDER,
                         schema: str = WAREHOUSE_SCHEMA) -> DataFrame:
    """``table_name, rows_present`` for each warehouse table (0 if absent)."""
    rows = []
    for t in tables:
        name = f"{schema}.{t}"
        present = warehouse.exists(spark, name) if hasattr(warehouse, "exists") else True
        rows.append((t, warehouse.read(spark, name).count() if present else 0))
    return spark.createDataFrame(rows, "table_name string, rows_present bigint")
