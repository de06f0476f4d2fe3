"""Jobs without a SQL statement, checked against exact answers or brute force."""

from __future__ import annotations

import itertools

import duckdb
import pytest

from carelake import jobs
from table_checks import data_dir


def exact(sql: str, folder: str):
    con = duckdb.connect()
    for t in ("patients", "patient_gender", "conditions", "medications", "symptoms", "encounters"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_patients_within_bound(spark, folder):
    path = data_dir(folder)
    got = {r["table_name"]: r["estimate"] for r in jobs.approx_distinct_patients(spark, path).collect()}
    cols = {"patients": "PATIENT_ID", "patient_gender": "Id", "conditions": "PATIENT",
            "medications": "PATIENT", "symptoms": "PATIENT", "encounters": "PATIENT"}
    for table, col in cols.items():
        (n,), = exact(f"SELECT count(DISTINCT lower({col})) FROM {table}", path)
        assert (got[table] == n) if n < 1000 else abs(got[table] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_medications_per_day_within_bound(spark, folder):
    path = data_dir(folder)
    want = {r["day"]: r["distinct_medications"] for r in jobs.distinct_medications_per_day(spark, path).collect()}
    got = {r["day"]: r["estimate"] for r in jobs.approx_distinct_medications_per_day(spark, path).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert (got[day] == n) if n < 100 else abs(got[day] - n) <= 0.05 * n


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r in rows:
        pid = r[0]
        parent.setdefault(pid, pid)
        for kind, value in (("ssn", r[1]), ("passport", r[2]), ("drivers", r[3])):
            if value is not None:
                groups.setdefault((kind, value), []).append(pid)
        groups.setdefault(("identity", r[4], r[5], r[6], r[7]), []).append(pid)
    for members in groups.values():
        for a, b in itertools.pairwise(members):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    out = {}
    for p in parent:
        out.setdefault(find(p), []).append(p)
    return {p: (min(c), len(c)) for c in out.values() for p in c}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    path = data_dir(folder)
    conformed = jobs.conform_patients(spark, path).select(
        "patient_id", "social_security_number", "passport_number", "drivers_name_plate",
        "first_name", "last_name", "marital_status", "sex",
    )
    want = union_find_clusters([tuple(r) for r in conformed.collect()])
    got = {r["patient_id"]: (r["cluster_id"], r["cluster_size"]) for r in jobs.patient_identity_clusters(spark, path).collect()}
    assert got == want
