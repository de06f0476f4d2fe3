"""Treatment over time: interrupted medication, drugs taken at once, and the order in which drugs are tried.

A dispensing covers the time from its start to its stop, both included; without
a stop it is still running, and a stop before the start counts as equal to it.
Dispensings without a readable start are left out.  All analyses group equal
rows before they look along the time line, so repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import percentage
from carelake.operators.intervals import peak_overlap, uncovered_gaps
from carelake.plans.medications import TYPED_MEDICATIONS_SQL, typed_medications


def _dispensings(medications: DataFrame) -> DataFrame:
    return typed_medications(medications).select(
        "patient_id",
        F.col("medication_source_description").alias("medication"),
        F.col("dispensing_date").alias("start"),
        F.col("medication_stop_date").alias("stop"),
    )


def medication_gaps(medications: DataFrame) -> DataFrame:
    """Per patient and drug, every stretch between two dispensings that none covers.

    ``gap_start`` is the last covered moment, ``gap_end`` the next dispensing and
    ``gap_days`` the time between them in days of 24 hours.
    """
    gaps = uncovered_gaps(_dispensings(medications), ["patient_id", "medication"], "start", "stop")
    micros = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.withColumn("gap_days", micros / F.lit(86_400_000_000))


def concurrent_medications(medications: DataFrame) -> DataFrame:
    """Per patient, the most different drugs taken at one moment, and the earliest such moment."""
    peaks = peak_overlap(_dispensings(medications), ["patient_id"], "medication", "start", "stop")
    return peaks.select("patient_id", F.col("peak").alias("peak_medications"), "peak_start")


def treatment_pathways(medications: DataFrame) -> DataFrame:
    """Per reason code, the orders in which patients first got its drugs, and how many patients followed each.

    A pathway lists different drugs by their first dispensing, drugs of the same
    moment by name.  Dispensings without a readable time or a reason are left out.
    Each patient is first reduced to one row per reason and drug, so pathways are
    bounded by the drug list, not by the number of dispensings.
    """
    firsts = (
        typed_medications(medications)
        .where("dispensing_date IS NOT NULL AND medication_reason_code IS NOT NULL AND patient_id IS NOT NULL")
        .groupBy("patient_id", F.col("medication_reason_code").alias("reason_code"), "medication_source_description")
        .agg(F.min("dispensing_date").alias("since"))
    )
    steps = F.array_sort(F.collect_list(F.struct("since", "medication_source_description")))
    followed = firsts.groupBy("patient_id", "reason_code").agg(steps["medication_source_description"].alias("pathway"))
    counts = followed.groupBy("reason_code", "pathway").agg(F.count(F.lit(1)).alias("patients"))
    totals = counts.groupBy("reason_code").agg(F.sum("patients").alias("treated"))
    return counts.join(totals, "reason_code").select(
        "reason_code", "pathway", "patients", percentage("patients", "treated").alias("share_percent")
    )


TREATMENT_PATHWAYS_SQL = f"""
WITH t AS ({TYPED_MEDICATIONS_SQL}),
f AS (SELECT patient_id, medication_reason_code AS reason_code, medication_source_description AS drug,
        min(dispensing_date) AS since
      FROM t WHERE dispensing_date IS NOT NULL AND medication_reason_code IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT patient_id, reason_code, list(drug ORDER BY since, drug) AS pathway FROM f GROUP BY 1, 2)
SELECT reason_code, pathway, count(*) AS patients,
  CAST(count(*) * 100 AS DOUBLE) / sum(count(*)) OVER (PARTITION BY reason_code) AS share_percent
FROM p GROUP BY reason_code, pathway
"""

_COVERING_SQL = f"""
WITH t AS ({TYPED_MEDICATIONS_SQL}),
d AS (SELECT DISTINCT patient_id, medication_source_description AS medication, dispensing_date AS start,
        greatest(coalesce(medication_stop_date, TIMESTAMP '9999-12-31'), dispensing_date) AS stop
      FROM t WHERE dispensing_date IS NOT NULL)
"""

MEDICATION_GAPS_SQL = f"""{_COVERING_SQL},
r AS (SELECT *, max(stop) OVER (PARTITION BY patient_id, medication ORDER BY start, stop
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d)
SELECT patient_id, medication, reach AS gap_start, start AS gap_end,
  epoch_us(start - reach) / 86400000000.0::DOUBLE AS gap_days
FROM r WHERE reach < start
"""

CONCURRENT_MEDICATIONS_SQL = f"""{_COVERING_SQL},
n AS (SELECT a.patient_id, a.start, count(DISTINCT b.medication) AS n
      FROM (SELECT DISTINCT patient_id, start FROM d) a JOIN d b
        ON a.patient_id = b.patient_id AND a.start BETWEEN b.start AND b.stop
      GROUP BY 1, 2)
SELECT patient_id, CAST(max(n) AS BIGINT) AS peak_medications,
  first(start ORDER BY n DESC, start) AS peak_start
FROM n GROUP BY patient_id
"""
