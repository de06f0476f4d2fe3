"""Interval operators and the analyses on them against plain Python, on made-up histories."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from carelake.operators.intervals import next_start, peak_overlap, uncovered_gaps
from carelake.plans.treatment import concurrent_medications, medication_gaps
from carelake.plans.visits import readmission_rates

DAY0 = datetime(2019, 12, 1, tzinfo=timezone.utc)
FOREVER = datetime.max.replace(tzinfo=timezone.utc)
SHAPE = "who string, what string, start timestamp, stop timestamp"


def day(n: float) -> datetime:
    return DAY0 + timedelta(days=n)


def made_up_intervals(seed: int) -> list[tuple]:
    """Intervals over several years: nested, touching, open-ended, backwards and repeated ones."""
    rng = random.Random(seed)
    rows = []
    for who in ("a", "b", "c"):
        for _ in range(40):
            start = rng.randrange(0, 1500, 5)
            stop = rng.choice([start + rng.randrange(0, 60, 5), start - 5, None if rng.random() < 0.1 else start])
            rows.append((who, rng.choice("xyz"), day(start), None if stop is None else day(stop)))
    return rows + rows[:20] + [("a", "x", None, day(3)), ("d", "x", day(1), day(2))]


def covered(rows):
    return [(w, i, s, FOREVER if e is None else max(s, e)) for w, i, s, e in rows if s is not None]


def plain_gaps(rows):
    out = set()
    for who, what in {r[:2] for r in rows}:
        reach = None
        for _, _, s, e in sorted(r for r in covered(rows) if r[:2] == (who, what)):
            if reach is not None and reach < s:
                out.add((who, what, reach, s))
            reach = e if reach is None else max(reach, e)
    return out


def plain_peaks(rows):
    out = {}
    spans = covered(rows)
    for who in {r[0] for r in spans}:
        own = [r for r in spans if r[0] == who]
        counts = {t: len({i for _, i, s, e in own if s <= t <= e}) for _, _, t, _ in own}
        best = max(counts.values())
        out[who] = (best, min(t for t, n in counts.items() if n == best))
    return out


def aware(value):
    return value if value is None else value.astimezone(timezone.utc)


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_and_peaks(spark, seed):
    rows = made_up_intervals(seed)
    df = spark.createDataFrame(rows, SHAPE)
    gaps = uncovered_gaps(df, ["who", "what"], "start", "stop").collect()
    assert sorted((*r[:2], *map(aware, r[2:])) for r in gaps) == sorted(plain_gaps(rows))
    peaks = peak_overlap(df, ["who"], "what", "start", "stop").collect()
    assert {r.who: (r.peak, aware(r.peak_start)) for r in peaks} == plain_peaks(rows)
    assert len(peaks) == 4


def test_next_start_keeps_both_ends_of_the_limit(spark):
    second = timedelta(seconds=1)
    rows = [
        ("a", "x", day(0), day(1)),
        ("a", "x", day(1), day(1)),  # starts with the first one's end: not after it
        ("a", "x", day(31), day(31)),  # exactly 30 days after both ends
        ("a", "x", day(61) + second, None),  # a second too late
        ("a", "y", day(62), day(61)),  # ends before it starts
        ("b", "x", day(340), day(355)),
        ("b", "x", day(370), day(380)),
        (None, "x", day(0), day(1)),
        (None, "x", day(2), day(3)),
    ]
    got = next_start(spark.createDataFrame(rows, SHAPE), ["who", "what"], "start", "stop", 30).collect()
    found = {(r.who, aware(r.start)): aware(r.next_start) for r in got}
    assert found == {
        ("a", day(0)): day(31),
        ("a", day(1)): day(31),
        ("a", day(31)): None,
        ("b", day(340)): day(370),
        ("b", day(370)): None,
        (None, day(0)): None,
        (None, day(2)): None,
    }


def test_next_start_matches_a_plain_search(spark):
    rows = made_up_intervals(3)
    got = next_start(spark.createDataFrame(rows, SHAPE), ["who"], "start", "stop", 30).collect()
    want = []
    for who, what, s, e in rows:
        if s is not None and e is not None and e >= s:
            later = [o[2] for o in rows if o[0] == who and o[2] is not None and e < o[2] <= e + timedelta(days=30)]
            want.append((who, what, s, e, min(later, default=None)))
    as_text = lambda r: tuple(str(v) for v in r)
    assert sorted(as_text((*r[:2], *map(aware, r[2:]))) for r in got) == sorted(map(as_text, want))


def test_a_heavy_key_is_spread_over_its_years(spark):
    """One patient holds all rows: the long windows still run in one task per year."""
    df = spark.range(3650).selectExpr(
        "'a' AS who", "'x' AS what", "timestamp_seconds(1.5e9 + id * 86400) AS start",
        "timestamp_seconds(1.5e9 + id * 86400 + 3600) AS stop",
    )
    gaps = uncovered_gaps(df, ["who", "what"], "start", "stop")
    assert gaps.count() == 3649
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, False)
    try:
        most = gaps.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.unset(setting)
    assert most <= 3649 / 2


MEDICATION = "START STOP PATIENT PAYER ENCOUNTER CODE DESCRIPTION BASE_COST PAYER_COVERAGE DISPENSES TOTALCOST REASONCODE REASONDESCRIPTION"


def dispensing(start, stop, patient="P1", drug="Drug"):
    given = {"START": start, "STOP": stop, "PATIENT": patient, "DESCRIPTION": drug}
    return tuple(given.get(c) for c in MEDICATION.split())


def test_medications_ignore_id_case_and_repeats(spark):
    """Made-up dispensings of two drugs to one patient, whose id differs in case."""
    rows = [
        dispensing("2020-01-01", "2020-01-11"),
        dispensing("2020-01-03", "2020-01-05", "p1"),  # nested
        dispensing("2020-01-11", "2020-01-20", "p1"),  # touches
        dispensing("2020-01-21T12:00:00Z", None),  # still running
        dispensing("2021-01-01", "2021-02-01"),
        dispensing("2020-01-20", "2020-01-20", drug="Other"),
        dispensing("unknown", "2020-01-20", "P2"),
    ]
    df = spark.createDataFrame(rows + rows[:3], ", ".join(f"{c} string" for c in MEDICATION.split()))
    (gap,) = medication_gaps(df).collect()
    assert (gap.patient_id, gap.medication, gap.gap_days) == ("p1", "Drug", 1.5)
    (peak,) = concurrent_medications(df).collect()
    assert (peak.patient_id, peak.peak_medications) == ("p1", 2)
    assert aware(peak.peak_start) == datetime(2020, 1, 20, tzinfo=timezone.utc)
    assert medication_gaps(df.limit(0)).count() == concurrent_medications(df.limit(0)).count() == 0


def test_readmissions_count_each_discharge_once(spark):
    """Made-up visits: one stay followed by two returns elsewhere, and a repeated row with other id case."""
    shape = (
        "Id string, START timestamp, STOP timestamp, PATIENT string, ORGANIZATION string, PROVIDER string, "
        "PAYER string, ENCOUNTERCLASS string, CODE bigint, DESCRIPTION string, BASE_ENCOUNTER_COST double, "
        "TOTAL_CLAIM_COST double, PAYER_COVERAGE double, REASONCODE double, REASONDESCRIPTION string"
    )

    def visit(name, start, stop, patient="p", facility="f", kind="inpatient"):
        return (name, day(start), None if stop is None else day(stop), patient, facility, None, None, kind) + (None,) * 7

    rows = [visit("v1", 0, 2), visit("V1", 0, 2, "P"), visit("v2", 10, 12, "P", "g"), visit("v3", 20, None),
            visit("v4", 21, 22, kind="home"), visit("v5", 0, 1, "q", None)]
    got = {(r[0], r[1]): tuple(r[2:]) for r in readmission_rates(spark.createDataFrame(rows, shape)).collect()}
    assert got == {
        ("f", "inpatient"): (1, 1, 100.0), ("g", "inpatient"): (1, 1, 100.0),
        ("f", "home"): (1, 0, 0.0), (None, "inpatient"): (1, 0, 0.0),
    }
