"""Round trips through the warehouse and the check-result store, and the
symptom pivot with discovered pathologies."""

from __future__ import annotations

import pytest

from carelake import jobs
from carelake.plans import conform, daily
from carelake.sources import load_tables
from table_checks import data_dir


def same_multiset(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scores_do_not_depend_on_the_pivoted_pathologies(spark):
    rows = conform.symptom_score_rows(load_tables(spark, data_dir("sf0.001"))["symptoms"])
    groups = daily.symptom_groups_from_rows(rows)
    every = conform.pivot_symptom_rows(rows)
    rashes = [c for c in every.columns if c.endswith("_rash")]
    scored = every.where(" OR ".join(f"`{c}` IS NOT NULL" for c in rashes)).count()
    assert groups.where("rash IS NOT NULL").count() == scored > 0


def test_append_twice_gives_every_row_twice(spark):
    folder = data_dir("odd")
    back = jobs.append_table_to_database(spark, folder)
    once = jobs.conform_encounters(spark, folder)
    assert back.schema == once.schema
    assert same_multiset(back, once.unionAll(once))


def test_publish_jobs_report_conformed_sizes(spark):
    folder = data_dir("sf0.001")
    rows = {r["table_name"]: r["rows_written"] for r in jobs.publish_conformed_tables(spark, folder).collect()}
    assert rows["patients"] == jobs.conform_patients(spark, folder).count()
    assert rows["symptoms"] == jobs.conform_symptoms(spark, folder).count()
    wide = jobs.publish_wide_table(spark, folder).first()
    assert (wide["table_name"], wide["rows_written"]) == ("wide_table", jobs.build_wide_table(spark, folder).count())


def test_stored_check_results_are_this_run(spark):
    stored = jobs.store_check_results(spark, data_dir("odd"))
    rows = stored.collect()
    assert stored.columns[:2] == ["run_name", "run_time"]
    assert {r["run_name"] for r in rows} == {"20261231-230000-patients_suite"}
    fresh = {(r["rule"], r["column_name"]): r for r in jobs.validate_patients(spark, data_dir("odd")).collect()}
    for r in rows:
        assert r["unexpected_count"] == fresh[(r["rule"], r["column_name"])]["unexpected_count"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discovered_pivot_extends_the_fixed_one(spark, folder):
    path = data_dir(folder)
    symptoms = load_tables(spark, path, ("symptoms",))["symptoms"]
    found = conform.discover_pathologies(symptoms)
    discovered = conform.conform_symptoms(symptoms)
    fixed = conform.conform_symptoms(symptoms, conform.PATHOLOGIES)
    shared = [c for c in discovered.columns if c in fixed.columns]
    assert same_multiset(discovered.select(*shared), fixed.select(*shared))
    others = [p for p in found if p not in conform.PATHOLOGIES]
    extra = [c for c in discovered.columns if c not in fixed.columns]
    assert extra == conform.pathology_column_names(others)
    if others:
        only_others = conform.conform_symptoms(symptoms, others)
        keys = list(conform.SYMPTOM_KEY_NAMES)
        assert same_multiset(discovered.select(*keys, *extra), only_others.select(*keys, *extra))


def test_colliding_pathologies_raise(spark):
    # Made-up reports whose pathology names normalise to the same prefix.
    df = spark.createDataFrame(
        [("p", "F", "r", "e", "1", None, "a b", "1", "Rash:1"), ("p", "F", "r", "e", "1", None, "a-b", "1", "Rash:2")],
        "PATIENT string, GENDER string, RACE string, ETHNICITY string, AGE_BEGIN string, AGE_END string, "
        "PATHOLOGY string, NUM_SYMPTOMS string, SYMPTOMS string",
    )
    with pytest.raises(ValueError):
        conform.conform_symptoms(df)
