"""Visits and condition episodes: cost per payer, visit mix per facility,
dispensing cost per visit class, episode lengths and return visits.

The analyses first drop exactly repeated rows (re-sent records), then reduce
with grouped aggregates that combine map-side, so a payer carrying a third of
all visits is summed inside each task before the shuffle.  Calendar years are
taken in the session time zone; the jobs run them in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import percentage
from carelake.operators.intervals import next_start
from carelake.plans.conform import CONFORMED_ENCOUNTERS_SQL, conform_encounters

#: Days within which a return counts against the visit before.
RETURN_DAYS = 30


def encounter_cost_by_payer(encounters: DataFrame) -> DataFrame:
    """Per payer and year of the visit start: visits, claimed and covered cost,
    the cost left to the patient, and the payer's share of that year's visits.

    The share divides by the year's visits with a window over the already
    aggregated (payer, year) rows, so each year's window holds one row per
    payer, never the visits themselves.
    """
    visits = encounters.dropDuplicates().select(
        F.col("PAYER").alias("payer"),
        F.year("START").alias("year"),
        F.col("TOTAL_CLAIM_COST").alias("claim"),
        F.col("PAYER_COVERAGE").alias("covered"),
    )
    per_payer = visits.groupBy("payer", "year").agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("claim").alias("claim_cost"),
        F.sum("covered").alias("covered_cost"),
    )
    year_visits = F.sum("visits").over(Window.partitionBy("year"))
    return per_payer.select(
        "payer",
        "year",
        "visits",
        F.round("claim_cost", 2).alias("claim_cost"),
        F.round("covered_cost", 2).alias("covered_cost"),
        F.round(F.col("claim_cost") - F.col("covered_cost"), 2).alias("uncovered_cost"),
        percentage("visits", year_visits).alias("visit_share"),
    )


def condition_episode_lengths(conditions: DataFrame) -> DataFrame:
    """Per condition code and description: episodes, ongoing episodes (no
    stop date), and the average and longest length in days of ended ones."""
    episodes = conditions.dropDuplicates().select(
        F.col("CODE").alias("code"),
        F.col("DESCRIPTION").alias("description"),
        F.col("STOP").isNull().alias("ongoing"),
        F.datediff("STOP", "START").alias("days"),
    )
    return episodes.groupBy("code", "description").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if("ongoing").alias("ongoing"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
    )


def visit_class_mix_per_facility(encounters: DataFrame) -> DataFrame:
    """Per facility and visit class: visits, the facility's visits, the class's
    share of them, and whether it is the facility's busiest class (ties go to
    the smallest class name).

    Two-level aggregation: visits are counted per (facility, class) with
    map-side combining, so a heavily used facility is reduced before the
    shuffle; the per-facility window then sees one row per class only.
    """
    per_class = encounters.dropDuplicates().groupBy(
        F.col("ORGANIZATION").alias("facility_id"), F.col("ENCOUNTERCLASS").alias("encounter_type")
    ).agg(F.count(F.lit(1)).alias("visits"))
    facility = Window.partitionBy("facility_id")
    rank = Window.partitionBy("facility_id").orderBy(F.col("visits").desc(), F.col("encounter_type").asc_nulls_first())
    facility_visits = F.sum("visits").over(facility)
    return per_class.select(
        "facility_id",
        "encounter_type",
        "visits",
        facility_visits.alias("facility_visits"),
        percentage("visits", facility_visits).alias("share"),
        (F.row_number().over(rank) == 1).alias("busiest"),
    )


def medication_cost_by_visit_class(medications: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per visit class: dispensings, distinct medications, distinct patients
    and total dispensing cost, after dropping repeated dispensing rows.

    Dispensings find their visit by lower-cased id; visits are first reduced
    to one class per id, so the join never multiplies dispensings.  A
    dispensing whose visit is missing counts under a null class.  The
    dispensings are the streamed, preserved side of the join, so AQE may split
    a visit with very many dispensings.
    """
    visit_class = (
        encounters.where(F.col("Id").isNotNull())
        .groupBy(F.lower("Id").alias("visit"))
        .agg(F.min("ENCOUNTERCLASS").alias("encounter_type"))
    )
    dispensings = medications.dropDuplicates().select(
        F.lower("ENCOUNTER").alias("visit"),
        F.col("DESCRIPTION").alias("medication"),
        F.lower("PATIENT").alias("patient"),
        F.col("TOTALCOST").try_cast("decimal(12,2)").alias("cost"),
    )
    joined = dispensings.join(visit_class, "visit", "left")
    return joined.groupBy("encounter_type").agg(
        F.count(F.lit(1)).alias("dispensings"),
        F.count_distinct("medication").alias("medications"),
        F.count_distinct("patient").alias("patients"),
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"),
    )


def discharges(encounters: DataFrame, within_days: int = RETURN_DAYS) -> DataFrame:
    """Conformed visits that ended, and ``next_start``: when the patient's next visit of the same class starts.

    A visit ended if its end is neither null nor before its start.  The next visit
    may be at any facility; it counts if it starts after the end and at most
    ``within_days`` days of 24 hours later.  Equal rows count once.
    """
    visits = conform_encounters(encounters).dropDuplicates()
    needed = visits.select(
        "encounter_id", "patient_id", "facility_id", "encounter_type", "encounter_start_date", "encounter_end_date"
    )
    return next_start(
        needed, ["patient_id", "encounter_type"], "encounter_start_date", "encounter_end_date", within_days
    )


def readmission_rates(encounters: DataFrame) -> DataFrame:
    """Per facility and visit class, the share of ended visits after which the patient soon returns."""
    counted = discharges(encounters).groupBy("facility_id", "encounter_type").agg(
        F.count(F.lit(1)).alias("discharges"), F.count("next_start").alias("returned")
    )
    return counted.withColumn("return_percent", percentage("returned", "discharges"))


def facility_daily_census(encounters: DataFrame) -> DataFrame:
    """Per facility and day with inpatients: distinct patients, admissions and discharges.

    A stay covers all calendar days from its start to its end.  Without an end, or
    with one before the start, it covers the first day only and has no discharge.
    Repeated visit rows count once.  Each patient is reduced to one row per facility
    and day first, so a busy facility is spread over its patients and days.
    """
    start, end = F.to_date("encounter_start_date"), F.to_date("encounter_end_date")
    ended = F.coalesce(F.col("encounter_end_date") >= F.col("encounter_start_date"), F.lit(False))
    stays = conform_encounters(encounters).where("encounter_type = 'inpatient' AND encounter_start_date IS NOT NULL")
    days = stays.dropDuplicates().select(
        "facility_id",
        "patient_id",
        start.alias("first"),
        F.when(ended, end).alias("last"),
        F.explode(F.sequence(start, F.when(ended, end).otherwise(start))).alias("day"),
    )
    per_patient = days.groupBy("facility_id", "day", "patient_id").agg(
        F.count_if(F.col("day") == F.col("first")).alias("admissions"),
        F.count_if(F.col("day") == F.col("last")).alias("discharges"),
    )
    return per_patient.groupBy("facility_id", "day").agg(
        F.count("patient_id").alias("patients"),
        F.sum("admissions").alias("admissions"),
        F.sum("discharges").alias("discharges"),
    )


FACILITY_DAILY_CENSUS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({CONFORMED_ENCOUNTERS_SQL}) WHERE encounter_type = 'inpatient'),
d AS (SELECT facility_id, patient_id, CAST(encounter_start_date AS DATE) AS first,
        CASE WHEN encounter_end_date >= encounter_start_date THEN CAST(encounter_end_date AS DATE) END AS last FROM s),
c AS (SELECT *, CAST(unnest(generate_series(first, coalesce(last, first), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT facility_id, day, count(DISTINCT patient_id) AS patients,
  count(*) FILTER (WHERE day = first) AS admissions, count(*) FILTER (WHERE day = last) AS discharges
FROM c GROUP BY facility_id, day
"""

READMISSION_RATES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({CONFORMED_ENCOUNTERS_SQL})),
d AS (SELECT *, EXISTS (SELECT 1 FROM v n WHERE n.patient_id = v.patient_id AND n.encounter_type = v.encounter_type
        AND n.encounter_start_date > v.encounter_end_date
        AND n.encounter_start_date <= v.encounter_end_date + INTERVAL {RETURN_DAYS * 24} HOUR) AS back
      FROM v WHERE encounter_end_date >= encounter_start_date)
SELECT facility_id, encounter_type, CAST(count(*) AS BIGINT) AS discharges,
  CAST(count(*) FILTER (WHERE back) AS BIGINT) AS returned,
  CAST(count(*) FILTER (WHERE back) * 100 AS DOUBLE) / count(*) AS return_percent
FROM d GROUP BY facility_id, encounter_type
"""

ENCOUNTER_COST_BY_PAYER_SQL = """
WITH v AS (SELECT DISTINCT * FROM encounters),
p AS (SELECT PAYER AS payer, CAST(year(START) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS visits,
        sum(TOTAL_CLAIM_COST) AS claim_cost, sum(PAYER_COVERAGE) AS covered_cost
      FROM v GROUP BY ALL)
SELECT payer, year, visits, round(claim_cost, 2) AS claim_cost, round(covered_cost, 2) AS covered_cost,
  round(claim_cost - covered_cost, 2) AS uncovered_cost,
  CAST(visits * 100 AS DOUBLE) / sum(visits) OVER (PARTITION BY year) AS visit_share
FROM p
"""

CONDITION_EPISODE_LENGTHS_SQL = """
WITH e AS (SELECT DISTINCT * FROM conditions)
SELECT CODE AS code, DESCRIPTION AS description, CAST(count(*) AS BIGINT) AS episodes,
  CAST(count(*) FILTER (WHERE STOP IS NULL) AS BIGINT) AS ongoing,
  avg(date_diff('day', START, STOP)) AS mean_days, max(date_diff('day', START, STOP)) AS longest_days
FROM e GROUP BY CODE, DESCRIPTION
"""

VISIT_CLASS_MIX_SQL = """
WITH v AS (SELECT DISTINCT * FROM encounters),
c AS (SELECT ORGANIZATION AS facility_id, ENCOUNTERCLASS AS encounter_type, CAST(count(*) AS BIGINT) AS visits
      FROM v GROUP BY ALL)
SELECT facility_id, encounter_type, visits,
  CAST(sum(visits) OVER (PARTITION BY facility_id) AS BIGINT) AS facility_visits,
  CAST(visits * 100 AS DOUBLE) / sum(visits) OVER (PARTITION BY facility_id) AS share,
  row_number() OVER (PARTITION BY facility_id ORDER BY visits DESC, encounter_type ASC NULLS FIRST) = 1 AS busiest
FROM c
"""

MEDICATION_COST_BY_VISIT_CLASS_SQL = """
WITH vc AS (SELECT lower(Id) AS visit, min(ENCOUNTERCLASS) AS encounter_type FROM encounters
            WHERE Id IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT * FROM medications)
SELECT vc.encounter_type, CAST(count(*) AS BIGINT) AS dispensings,
  CAST(count(DISTINCT d.DESCRIPTION) AS BIGINT) AS medications,
  CAST(count(DISTINCT lower(d.PATIENT)) AS BIGINT) AS patients,
  CAST(sum(TRY_CAST(d.TOTALCOST AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_cost
FROM d LEFT JOIN vc ON lower(d.ENCOUNTER) = vc.visit
GROUP BY vc.encounter_type
"""
