"""Physical-plan properties: no Python in the hot path, single-shuffle pivots,
pruned scans, and results independent of the number of shuffle partitions."""

from __future__ import annotations

import pytest

from carelake import jobs
from table_checks import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

TABLE_JOBS = [
    "conform_patients", "conform_medications", "conform_encounters", "conform_symptoms_fixed_pathologies",
    "race_sex_distribution", "deduplicate_patients", "symptom_threshold_share", "medications_over_time",
    "medication_time_span", "distinct_medications_per_day", "validate_patients", "failing_patient_rows",
    "orphan_records", "patient_id_case_report", "wide_fanout_per_patient", "typed_medications",
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_no_python_evaluation(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_fixed_symptom_pivot_shuffles_once(spark):
    plan = executed_plan(jobs.conform_symptoms_fixed_pathologies(spark, data_dir("sf0.001")))
    assert plan.count("Exchange") == 1


def test_scans_read_only_needed_columns(spark):
    plan = executed_plan(jobs.race_sex_distribution(spark, data_dir("sf0.001")))
    schemas = [line for line in plan.split("\n") if "FileScan" in line]
    patients = [s for s in schemas if "patients.parquet" in s]
    assert patients and all("FIRST" not in s and "ADDRESS" not in s for s in patients)


@pytest.mark.parametrize("name", ["deduplicate_patients", "medication_time_span", "symptom_max_by_name", "build_wide_table"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        rows_one = sorted(map(repr, getattr(jobs, name)(spark, folder).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        rows_many = sorted(map(repr, getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_one == rows_many
