"""Medication dispensings: duplicates, history over time and typed values.

The raw export repeats some rows exactly (re-sent batches).  Analyses that
need one copy per dispensing group by all thirteen columns, which Spark reduces
inside each map task before the shuffle, so even a row repeated millions of
times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import (
    lower_key,
    parse_utc_timestamp,
    to_double,
    to_money,
    to_whole_number,
    utc_day,
    value_hash,
)
from carelake.operators.summaries import distinct_values, group_count, repeated_rows
from carelake.plans.conform import conform_medications

RAW_MEDICATION_COLUMNS = (
    "START", "STOP", "PATIENT", "PAYER", "ENCOUNTER", "CODE", "DESCRIPTION",
    "BASE_COST", "PAYER_COVERAGE", "DISPENSES", "TOTALCOST", "REASONCODE", "REASONDESCRIPTION",
)

# Export timestamps in SQL: an ISO instant ending in Z, or a bare date at midnight UTC.
def utc_timestamp_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%SZ') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') END"
    )


_DISTINCT_ROWS_SQL = "d AS (SELECT DISTINCT * FROM medications)"

MEDICATION_DUPLICATE_COUNTS_SQL = f"""
WITH {_DISTINCT_ROWS_SQL}
SELECT CAST((SELECT count(*) FROM medications) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM medications) - (SELECT count(*) FROM d) AS BIGINT) AS duplicate_rows,
  CAST((SELECT count(*) FROM d) AS BIGINT) AS rows_after_removal,
  CAST(0 AS BIGINT) AS duplicates_after_removal
"""

REPEATED_MEDICATION_ROWS_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM medications GROUP BY ALL HAVING count(*) > 1
"""

DEDUPLICATED_MEDICATIONS_SQL = "SELECT DISTINCT * FROM medications"

DISTINCT_MEDICATIONS_SQL = "SELECT DISTINCT DESCRIPTION AS medication FROM medications"

MEDICATIONS_OVER_TIME_SQL = f"""
WITH {_DISTINCT_ROWS_SQL}
SELECT {utc_timestamp_sql('START')} AS start, DESCRIPTION AS medication, CAST(count(*) AS BIGINT) AS dispensings
FROM d GROUP BY ALL
"""

DISTINCT_MEDICATIONS_PER_DAY_SQL = f"""
WITH {_DISTINCT_ROWS_SQL}, t AS (SELECT CAST({utc_timestamp_sql('START')} AS DATE) AS day, DESCRIPTION FROM d)
SELECT day, CAST(count(DISTINCT DESCRIPTION) AS BIGINT) AS distinct_medications,
  CAST(count(*) AS BIGINT) AS dispensings
FROM t WHERE day IS NOT NULL GROUP BY day
"""

MEDICATION_TIME_SPAN_SQL = f"""
WITH {_DISTINCT_ROWS_SQL}
SELECT DESCRIPTION AS medication, min({utc_timestamp_sql('START')}) AS first_start,
  max({utc_timestamp_sql('START')}) AS last_start, CAST(count(*) AS BIGINT) AS dispensings,
  CAST(count(DISTINCT lower(PATIENT)) AS BIGINT) AS patients
FROM d GROUP BY DESCRIPTION
"""

CONFORMED_MEDICATIONS_SQL = """
SELECT START AS dispensing_date, STOP AS medication_stop_date, lower(PATIENT) AS patient_id,
  PAYER AS provider_id, lower(ENCOUNTER) AS encounter_id, CODE AS medication_source_code,
  DESCRIPTION AS medication_source_description, BASE_COST AS base_cost, PAYER_COVERAGE AS payer_coverage,
  DISPENSES AS quantity, TOTALCOST AS total_cost,
  TRY_CAST(trunc(TRY_CAST(REASONCODE AS DECIMAL(38,18))) AS BIGINT) AS medication_reason_code,
  REASONDESCRIPTION AS medication_reason_description
FROM medications
"""

MOST_DISPENSED_DRUG_ROWS_SQL = f"""
WITH c AS ({CONFORMED_MEDICATIONS_SQL}),
top AS (SELECT medication_source_description AS m FROM c WHERE medication_source_description IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, m LIMIT 1)
SELECT c.* FROM c WHERE medication_source_description = (SELECT m FROM top)
"""

TYPED_MEDICATIONS_SQL = f"""
SELECT {utc_timestamp_sql('START')} AS dispensing_date, {utc_timestamp_sql('STOP')} AS medication_stop_date,
  lower(PATIENT) AS patient_id, PAYER AS provider_id, lower(ENCOUNTER) AS encounter_id,
  CODE AS medication_source_code, DESCRIPTION AS medication_source_description,
  TRY_CAST(BASE_COST AS DECIMAL(12,2)) AS base_cost, TRY_CAST(PAYER_COVERAGE AS DECIMAL(12,2)) AS payer_coverage,
  CASE WHEN regexp_full_match(trim(DISPENSES), '[+-]?[0-9]+') THEN TRY_CAST(trim(DISPENSES) AS BIGINT) END
    AS quantity,
  TRY_CAST(TOTALCOST AS DECIMAL(12,2)) AS total_cost,
  TRY_CAST(trunc(TRY_CAST(REASONCODE AS DECIMAL(38,18))) AS BIGINT) AS medication_reason_code,
  REASONDESCRIPTION AS medication_reason_description
FROM medications
"""

UNPARSED_MEDICATION_DATES_SQL = f"""
WITH cells AS (SELECT 'START' AS column_name, START AS value FROM medications
               UNION ALL SELECT 'STOP', STOP FROM medications)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS row_count FROM cells
WHERE value IS NOT NULL AND ({utc_timestamp_sql('value')}) IS NULL GROUP BY column_name, value
"""


def _raw(medications: DataFrame) -> DataFrame:
    return medications.select(*[F.col(c) for c in RAW_MEDICATION_COLUMNS])


def deduplicated_medications(medications: DataFrame) -> DataFrame:
    """One row per distinct raw row (all 13 columns, null equal to null)."""
    return _raw(medications).dropDuplicates()


def medication_duplicate_counts(medications: DataFrame) -> DataFrame:
    """Rows, copies beyond the first, distinct rows, and copies left after
    removal (always 0).

    One shuffle: rows are grouped by all columns once; the copies left after
    removal are counted by grouping those groups again, which needs no new
    exchange because the data is already partitioned by the same columns.
    """
    raw = _raw(medications)
    cols = list(raw.columns)
    copies = group_count(raw, cols, "__n")
    regrouped = copies.groupBy(*cols).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__m"))
    return regrouped.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("rows_after_removal"),
        F.coalesce(F.sum(F.col("__m") - 1), F.lit(0)).cast("bigint").alias("duplicates_after_removal"),
    )


def repeated_medication_rows(medications: DataFrame) -> DataFrame:
    """Every raw row present more than once, with its number of copies."""
    return repeated_rows(_raw(medications), "copies")


def distinct_medications(medications: DataFrame) -> DataFrame:
    """The distinct medications ever dispensed."""
    return distinct_values(medications, "DESCRIPTION", "medication")


def medications_over_time(medications: DataFrame) -> DataFrame:
    """(start time, medication) points after removing repeated rows, with the
    number of dispensings at each point."""
    dedup = deduplicated_medications(medications)
    points = dedup.select(parse_utc_timestamp("START").alias("start"), F.col("DESCRIPTION").alias("medication"))
    return group_count(points, ["start", "medication"], "dispensings")


def _deduplicated_days(medications: DataFrame) -> DataFrame:
    dedup = deduplicated_medications(medications)
    return dedup.select(utc_day("START").alias("day"), "DESCRIPTION").where(F.col("day").isNotNull())


def distinct_medications_per_day(medications: DataFrame) -> DataFrame:
    """Per UTC day: distinct medications and dispensings, after removing
    repeated rows.  Two-level aggregation: (day, medication) first, so a busy
    day is reduced before it reaches one reducer."""
    per_drug = group_count(_deduplicated_days(medications), ["day", "DESCRIPTION"], "n")
    return per_drug.groupBy("day").agg(
        F.count("DESCRIPTION").alias("distinct_medications"),
        F.sum("n").cast("bigint").alias("dispensings"),
    )


def approx_distinct_medications_per_day(medications: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day, an estimate of the distinct medications dispensed.

    Uses a mergeable HLL sketch per day (relative standard error about
    ``1.04 / sqrt(2 ** lg_config_k)``, 0.8% by default); small counts are kept
    exactly by the sketch's list and set modes.  Repeated rows cannot change a
    distinct count, so no de-duplication pass is needed.
    """
    days = medications.select(utc_day("START").alias("day"), "DESCRIPTION").where(F.col("day").isNotNull())
    return days.groupBy("day").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(value_hash("DESCRIPTION"), lg_config_k))).cast("double").alias("estimate")
    )


def medication_time_span(medications: DataFrame) -> DataFrame:
    """Per medication: first and last dispensing, dispensings and patients."""
    dedup = deduplicated_medications(medications)
    rows = dedup.select(
        F.col("DESCRIPTION").alias("medication"),
        parse_utc_timestamp("START").alias("start"),
        lower_key("PATIENT").alias("patient"),
    )
    return rows.groupBy("medication").agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.count(F.lit(1)).alias("dispensings"),
        F.count_distinct("patient").alias("patients"),
    )


def most_dispensed(conformed: DataFrame) -> DataFrame:
    """One-row table naming the medication with the most conformed rows
    (ties to the smallest name; null never chosen)."""
    counts = group_count(
        conformed.where(F.col("medication_source_description").isNotNull()),
        ["medication_source_description"],
        "n",
    )
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("medication_source_description").alias("m"))).alias("b"))
    return best.select(F.col("b.m").alias("medication"))


def medication_rows_for_drug(medications: DataFrame, medication: str | None = None) -> DataFrame:
    """Conformed dispensings of one medication; by default the most dispensed.

    The chosen name is a scalar subquery, evaluated once and inlined into the
    filter, so no table is broadcast or collected.
    """
    conformed = conform_medications(medications)
    chosen = F.lit(medication) if medication is not None else most_dispensed(conformed).scalar()
    return conformed.where(F.col("medication_source_description") == chosen)


def typed_medications(medications: DataFrame) -> DataFrame:
    """Conformed medications with times, money and quantities typed; values
    that do not read become null."""
    conformed = conform_medications(medications)
    return conformed.select(
        parse_utc_timestamp("dispensing_date").alias("dispensing_date"),
        parse_utc_timestamp("medication_stop_date").alias("medication_stop_date"),
        "patient_id",
        "provider_id",
        "encounter_id",
        "medication_source_code",
        "medication_source_description",
        to_money("base_cost").alias("base_cost"),
        to_money("payer_coverage").alias("payer_coverage"),
        to_whole_number("quantity").alias("quantity"),
        to_money("total_cost").alias("total_cost"),
        "medication_reason_code",
        "medication_reason_description",
    )


def unparsed_medication_dates(medications: DataFrame) -> DataFrame:
    """START and STOP texts that are not accepted timestamps, with counts."""
    cells = medications.select(
        F.explode(
            F.array(
                F.struct(F.lit("START").alias("column_name"), F.col("START").alias("value")),
                F.struct(F.lit("STOP").alias("column_name"), F.col("STOP").alias("value")),
            )
        ).alias("c")
    ).select("c.column_name", "c.value")
    bad = cells.where(F.col("value").isNotNull() & parse_utc_timestamp(F.col("value")).isNull())
    return group_count(bad, ["column_name", "value"], "row_count")


def typed_medication_export(raw: DataFrame) -> DataFrame:
    """The raw export with its columns typed, bound by name.

    START and STOP become timestamps (ISO instant in UTC or a bare date at
    midnight UTC), the three money columns ``decimal(12,2)``, DISPENSES a
    bigint and REASONCODE a double; the rest stay text.  Unreadable values
    become null.
    """
    return raw.select(
        parse_utc_timestamp("START").alias("START"),
        parse_utc_timestamp("STOP").alias("STOP"),
        "PATIENT",
        "PAYER",
        "ENCOUNTER",
        "CODE",
        "DESCRIPTION",
        to_money("BASE_COST").alias("BASE_COST"),
        to_money("PAYER_COVERAGE").alias("PAYER_COVERAGE"),
        to_whole_number("DISPENSES").alias("DISPENSES"),
        to_money("TOTALCOST").alias("TOTALCOST"),
        to_double("REASONCODE").alias("REASONCODE"),
        "REASONDESCRIPTION",
    )


def read_typed_medications(spark, path: str, **csv_options) -> DataFrame:
    """Read headed medication CSV files into typed columns, each file by its own header."""
    from carelake.sources.files import read_csv_by_name

    return typed_medication_export(read_csv_by_name(spark, path, **csv_options))


TYPED_MEDICATION_EXPORT_SQL = f"""
SELECT {utc_timestamp_sql('START')} AS START, {utc_timestamp_sql('STOP')} AS STOP, PATIENT, PAYER, ENCOUNTER,
  CODE, DESCRIPTION, TRY_CAST(BASE_COST AS DECIMAL(12,2)) AS BASE_COST,
  TRY_CAST(PAYER_COVERAGE AS DECIMAL(12,2)) AS PAYER_COVERAGE,
  CASE WHEN regexp_full_match(trim(DISPENSES), '[+-]?[0-9]+') THEN TRY_CAST(trim(DISPENSES) AS BIGINT) END
    AS DISPENSES,
  TRY_CAST(TOTALCOST AS DECIMAL(12,2)) AS TOTALCOST, TRY_CAST(REASONCODE AS DOUBLE) AS REASONCODE,
  REASONDESCRIPTION
FROM medications
"""
