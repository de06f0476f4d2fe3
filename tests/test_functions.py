"""Column functions and symptom parsing on small rows, odd values included."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.functions import (
    category_label,
    column_prefix,
    normalize_name,
    parse_utc_timestamp,
    percent_text,
    percentage,
    row_symptom_max,
    strip_digits,
    to_bigint_code,
    to_whole_number,
    utc_day,
)
from carelake.functions.columns import double_to_bigint, to_double
from carelake.functions.symptoms import item_name, item_value


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_strip_digits_removes_runs_only(spark):
    df = one_column(spark, ["Ann12e3", "123", None, " Zoë9 "])
    got = [r[0] for r in df.select(strip_digits("v")).collect()]
    assert got == ["Anne", "", None, " Zoë "]


def test_bigint_codes_truncate_and_reject(spark):
    values = ["12.0", "12.7", "-12.7", "3000000000", "10939881000119105.0", "NaN", "", "abc", "1e3", None]
    got = [r[0] for r in one_column(spark, values).select(to_bigint_code("v")).collect()]
    assert got == [12, 12, -12, 3000000000, 10939881000119105, None, None, None, 1000, None]


def test_doubles_outside_the_bigint_range_give_null(spark):
    values = [2.0**63, -(2.0**63), -(2.0**64), float("nan"), 12.7, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(double_to_bigint("v")).collect()] == [None, -(2**63), None, None, 12, None]


def test_number_text_has_no_type_suffix(spark):
    values = ["12", "1.5e3", "12d", "1.F", "0x1p3", "", None]
    assert [r[0] for r in one_column(spark, values).select(to_double("v")).collect()] == [12.0, 1500.0] + [None] * 5


def test_timestamps_accept_two_forms(spark):
    values = ["2020-01-02T03:04:05Z", "2020-01-02", "bad", "01/02/2020 03:04", "2021-02-30", "2020-01-02T24:00:00Z", None]
    df = one_column(spark, values).select(parse_utc_timestamp("v").alias("t"), utc_day("v").alias("d"))
    rows = df.collect()
    assert rows[0]["t"] == datetime(2020, 1, 2, 3, 4, 5)
    assert rows[1]["t"] == datetime(2020, 1, 2)
    assert [r["t"] for r in rows[2:]] == [None] * 5
    assert str(rows[0]["d"]) == "2020-01-02" and rows[2]["d"] is None


def test_whole_numbers(spark):
    got = [r[0] for r in one_column(spark, ["12", "12.0", "-3", "x", None]).select(to_whole_number("v")).collect()]
    assert got == [12, None, -3, None, None]


def test_percentage_label_and_text(spark):
    df = spark.createDataFrame([(4047, 9992, "white", "F"), (1, 0, None, None), (1, 8, "a", None)], "c long, t long, r string, s string")
    rows = df.select(
        percentage("c", "t").alias("p"), category_label("r", "s").alias("l"), percent_text(percentage("c", "t")).alias("x")
    ).collect()
    assert abs(rows[0]["p"] - 40.50240192153723) < 1e-12
    assert rows[0]["l"] == "white - F" and rows[0]["x"] == "40.5%"
    assert rows[1]["p"] is None and rows[1]["x"] is None and rows[1]["l"] == "None - None"
    assert rows[2]["x"] == "12.5%" and rows[2]["l"] == "a - None"


def test_item_parsing(spark):
    items = ["Rash:12.5", "Rash: 12", "junk", "", "a:b:3", " Fever:7", "Rash:99999999999999999999"]
    rows = one_column(spark, items).select(item_name(F.col("v")), item_value(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        ("Rash", "12"), ("", ""), ("", ""), ("", ""), ("b", "3"), (" Fever", "7"), ("Rash", "99999999999999999999"),
    ]


def test_row_symptom_max_numeric_and_text(spark):
    df = one_column(spark, ["Rash:9;Rash:100;Fever:3", "Cough:5", "", None, "rash:50;Rash:99999999999999999999"])
    rows = df.select(row_symptom_max("v", "Rash").alias("n"), row_symptom_max("v", "Rash", numeric=False).alias("t")).collect()
    assert [(r["n"], r["t"]) for r in rows] == [
        (100, "9"), (None, None), (None, None), (None, None), (None, "99999999999999999999"),
    ]


def test_column_prefix_matches_python_rule(spark):
    values = ["Anemia (Type-B)", "Lupus", "a b", "a-b", None]
    got = [r[0] for r in one_column(spark, values).select(column_prefix("v")).collect()]
    assert got == [normalize_name(v) for v in values] == ["anemia_type_b", "lupus", "a_b", "a_b", "null"]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(alphabet="ab1 2-()", max_size=8), max_size=6))
def test_normalize_name_is_idempotent(names):
    for n in names:
        assert normalize_name(normalize_name(n)) == normalize_name(n)


# Published race and sex counts of a 10,000-patient run (race, F, M).
PUBLISHED_GROUPS = [
    ("asian", 268, 247),
    ("black", 628, 623),
    ("hawaiian", 52, 44),
    ("native", 47, 64),
    ("other", 48, 47),
    ("white", 4047, 3885),
]


def test_race_sex_shares_reproduce_the_published_table(spark):
    from carelake.plans.patients import race_sex_distribution

    # Made-up patient rows expanded from the published counts.
    rows = [(race, sex) for race, f, m in PUBLISHED_GROUPS for sex, n in (("F", f), ("M", m)) for _ in range(n)]
    assert len(rows) == 10000
    df = spark.createDataFrame(rows, "race string, sex string")
    got = {(r["race"], r["sex"]): r for r in race_sex_distribution(df, adjustment=8).collect()}
    assert len(got) == 12
    assert got[("white", "F")]["percentage"] == 40.50240192153723
    assert got[("white", "F")]["percent_text"] == "40.5%" and got[("white", "F")]["label"] == "white - F"
    for race, f, m in PUBLISHED_GROUPS:
        for sex, n in (("F", f), ("M", m)):
            assert got[(race, sex)]["count"] == n
            assert abs(got[(race, sex)]["percentage"] - n / 9992 * 100) < 1e-9
    assert abs(sum(r["percentage"] for r in got.values()) - 1000000 / 9992) < 1e-9


def test_symptom_lists_are_split_once(spark):
    """All four scores of a report come from one pass over its packed text."""
    from carelake.plans.conform import symptom_score_rows

    shape = "PATIENT string, GENDER string, RACE string, ETHNICITY string, AGE_BEGIN string, AGE_END string, PATHOLOGY string, SYMPTOMS string"
    plan = symptom_score_rows(spark.createDataFrame([], shape))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_distinct_sketches_count_empty_text(spark):
    from carelake.plans.medications import approx_distinct_medications_per_day

    df = spark.createDataFrame([("2020-01-01", d) for d in ("", "a", "a", None)], "START string, DESCRIPTION string")
    assert [r.estimate for r in approx_distinct_medications_per_day(df).collect()] == [2.0]
