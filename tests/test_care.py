"""Care summaries, condition statistics and the research release, on made-up rows and the test tables."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans.care import patient_care_summary
from carelake.plans.conditions import comorbidity_pairs, episode_length_summaries, length_quantiles
from carelake.plans.release import RELEASED_PATIENTS_SQL, Pseudonyms, write_release
from table_checks import data_dir, normalize

CONDITIONS = "START date, STOP date, PATIENT string, ENCOUNTER string, CODE bigint, DESCRIPTION string"


def made_up_conditions():
    """Episodes of a few patients: repeated rows, ids in both cases, and a patient with a single code."""
    codes = {"a": [1, 2, 3, 3], "B": [2, 3], "b": [2], "c": [9], "d": [1, 3], "D": [3, 2]}
    rows = [(date(2020, 1, 1 + i), None, p, "e", c, "x") for p, held in codes.items() for i, c in enumerate(held)]
    return rows + rows[:4]


def test_comorbidity_matches_plain_counts(spark):
    rows = made_up_conditions()
    held = defaultdict(set)
    for r in rows:
        held[r[2].lower()].add(r[4])
    single = Counter(c for codes in held.values() for c in codes)
    both = Counter(p for codes in held.values() for p in combinations(sorted(codes), 2))
    want = {(a, b): (single[a], single[b], n, n * len(held) / (single[a] * single[b])) for (a, b), n in both.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in comorbidity_pairs(spark.createDataFrame(rows, CONDITIONS)).collect()}
    assert got.keys() == want.keys()
    for pair, values in want.items():
        assert got[pair] == pytest.approx(values)
    assert comorbidity_pairs(spark.createDataFrame([], CONDITIONS)).count() == 0


def test_quantiles_of_merged_summaries_keep_their_error(spark):
    """A code with 60,000 episodes over 20 years, and one with three."""
    many = spark.range(60_000).selectExpr(
        "date_add(date'2000-01-01', cast(id % 7300 as int)) AS START", "cast(pow(id % 1000, 2) / 100 as int) AS n", "id"
    ).selectExpr("START", "date_add(START, n) AS STOP", "'p' AS PATIENT", "string(id) AS ENCOUNTER", "7L AS CODE", "'x' AS DESCRIPTION")
    few = spark.createDataFrame(
        [(date(2020, 1, 1), date(2020, 1, 3), "p", "e", 8, "y"), (date(2020, 1, 5), date(2020, 1, 4), "p", "e", 8, "y"),
         (date(2026, 12, 1), None, "P", "e", 8, "y"), (date(2026, 12, 1), None, "p", "E", 8, "y")], CONDITIONS)
    rows = many.unionByName(few)
    summaries = episode_length_summaries(rows, jobs.RUN_DATE)
    assert summaries.where("condition_code = 7").count() == 20
    got = {r.condition_code: r for r in length_quantiles(summaries).collect()}
    assert tuple(got[8])[1:] == (3, 1, 2, 30, 30)
    lengths = [r[0] for r in many.select(F.datediff("STOP", "START")).collect()]
    for value, q in zip(tuple(got[7])[3:], (0.5, 0.9, 0.99)):
        assert value in lengths
        assert sum(v < value for v in lengths) / len(lengths) <= q + 0.01
        assert sum(v <= value for v in lengths) / len(lengths) >= q - 0.01


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_keep_their_error_on_tables(spark, folder):
    path = data_dir(folder)
    lengths = defaultdict(list)
    for code, days in duckdb.sql(
        f"SELECT CODE, date_diff('day', START, coalesce(STOP, DATE '2026-12-31')) FROM (SELECT DISTINCT * REPLACE "
        f"(lower(PATIENT) AS PATIENT, lower(ENCOUNTER) AS ENCOUNTER) FROM '{path}/conditions.parquet')"
    ).fetchall():
        lengths[code].append(days)
    got = {r.condition_code: r for r in jobs.condition_duration_quantiles(spark, path).collect()}
    assert got.keys() == lengths.keys()
    for code, held in lengths.items():
        assert got[code].episodes == len(held)
        for value, q in zip(tuple(got[code])[3:], (0.5, 0.9, 0.99)):
            assert value in held
            assert sum(v < value for v in held) <= (q + 0.01) * len(held)
            assert sum(v <= value for v in held) >= (q - 0.01) * len(held)


def test_care_summary_adds_each_record_once(spark):
    """Two made-up patients, one without records; repeated rows and ids in both cases."""
    at = datetime(2020, 5, 1, tzinfo=timezone.utc)
    patients = spark.createDataFrame([("P1",), ("p1",), ("p2",)], "PATIENT_ID string")
    visits = [("v1", at, "p1", 10.5), ("V1", at, "P1", 10.5), ("v2", at, "p1", None), ("v3", at, "stranger", 7.0)]
    encounters = spark.createDataFrame(visits, "Id string, START timestamp, PATIENT string, TOTAL_CLAIM_COST double")
    conditions = spark.createDataFrame(made_up_conditions() + [(at.date(), at.date(), "p1", "v1", 5, "x"), (at.date(), None, "P1", "v2", 5, "x"), (at.date(), at.date(), "P1", "v2", 6, "x")], CONDITIONS)
    drugs = [("p1", "v1", "A", "2.50"), ("P1", "V1", "A", "2.50"), ("p1", "v2", "A", "2.50"), ("p1", "v2", "B", "free")]
    medications = spark.createDataFrame(drugs, "PATIENT string, ENCOUNTER string, DESCRIPTION string, TOTALCOST string")
    symptoms = spark.createDataFrame([("p1", "Lupus"), ("P1", "Lupus"), ("p1", None)], "PATIENT string, PATHOLOGY string")
    rows = patient_care_summary(patients, encounters, conditions, medications, symptoms)
    got = {r.patient_id: r.asDict() for r in rows.collect()}
    assert got.keys() == {"p1", "p2"}
    one, two = got["p1"], got["p2"]
    assert (one["visits"], one["visit_cost"], one["conditions"], one["ongoing_conditions"]) == (2, 10.5, 2, 1)
    assert (one["medications"], float(one["medication_cost"]), one["pathologies"]) == (2, 5.0, 1)
    assert (two["visits"], two["visit_cost"], two["first_visit"], two["medication_cost"]) == (0, 0.0, None, 0)
    joins = rows._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in joins


def test_pseudonyms_are_keyed_digests_and_hide_their_secret(spark, capsys):
    secret = "made-up secret for this test"
    for key in (secret, secret * 5):
        df = spark.createDataFrame([("id-1",), (None,)], "id string").select(Pseudonyms(spark, key).of("visit", "id").alias("p"))
        assert [r.p for r in df.collect()] == [hmac.new(key.encode(), b"visit:id-1", hashlib.sha256).hexdigest(), None]
        df.explain(True)
        plan = capsys.readouterr().out + str(df._jdf.queryExecution())
        pad = bytes(b ^ 0x36 for b in key.encode()[:8])
        assert "Scan" in plan and key[:8] not in plan and pad.hex().upper() not in plan.upper().replace(" ", "")
    with pytest.raises(ValueError):
        Pseudonyms(spark, "")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_names_nobody(spark, scratch, folder):
    from carelake.plans import daily
    from carelake.sources.files import load_tables

    path = data_dir(folder)
    conformed = daily.conform_all(load_tables(spark, path))
    write_release(conformed, scratch + "/r", "made-up secret")
    out = {t: spark.read.parquet(f"{scratch}/r/{t}") for t in conformed}
    con = duckdb.connect()
    conformed_patients = conformed["patients"].toArrow()
    con.register("conformed_patients", conformed_patients)
    want = normalize(con.execute(RELEASED_PATIENTS_SQL).fetchall())
    assert normalize(out["patients"].drop("pseudonym").collect()) == want
    pairs = conformed["patients"].select("patient_id").distinct().count()
    assert out["patients"].select("pseudonym").distinct().count() == pairs
    known = out["patients"].select("pseudonym").distinct()
    for table in ("conditions", "medications", "encounters", "symptoms"):
        matched = conformed[table].join(conformed["patients"], "patient_id", "left_semi").select("patient_id").distinct()
        assert out[table].join(known, "pseudonym", "left_semi").select("pseudonym").distinct().count() == matched.count()
        for column, kind in out[table].dtypes:
            assert kind not in ("date", "timestamp")
            if kind == "string":
                looks_like_id = F.col(column).rlike("^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-")
                assert out[table].where(looks_like_id).isEmpty()
    visits = out["encounters"].select("visit").distinct()
    assert not out["conditions"].join(visits, "visit", "left_semi").isEmpty()
    assert out["symptoms"].where("observations_age_start > 89 OR observations_age_end > 89").isEmpty()
