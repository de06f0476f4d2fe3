"""One row per patient: visits, conditions, medications, reported pathologies and costs.

Joining the record tables on the patient pairs every condition with every
medication, so costs add up several times.  Here nothing is joined: the rows of
all tables take one common shape and are summed together.  They are first grouped
by patient and item (a condition code, a drug, a pathology), which gives distinct
counts and lets each map task reduce a heavy patient before the shuffle, and then
by patient alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import lower_key, to_money

#: The common shape: what kind of record, which item, and what it adds.
_FACTS = {
    "patient_id": "string",
    "kind": "string",
    "item": "string",
    "n": "bigint",
    "ongoing": "int",
    "first_visit": "timestamp",
    "last_visit": "timestamp",
    "visit_cost": "double",
    "medication_cost": "decimal(22,2)",
}


def _facts(rows: DataFrame, patient: str, kind: str, **values: Column) -> DataFrame:
    """The rows in the common shape; values that a table lacks are null.  Rows without a patient are left out."""
    given = {"patient_id": lower_key(patient), "kind": F.lit(kind), "n": F.lit(1), **values}
    columns = [given.get(name, F.lit(None)).cast(kind_of).alias(name) for name, kind_of in _FACTS.items()]
    return rows.where(F.col(patient).isNotNull()).select(*columns)


def _distinct(rows: DataFrame, *ids: str) -> DataFrame:
    """The rows with lower-cased ids, equal ones once."""
    return rows.withColumns({i: lower_key(i) for i in ids}).dropDuplicates()


def patient_care_summary(
    patients: DataFrame, encounters: DataFrame, conditions: DataFrame, medications: DataFrame, symptoms: DataFrame
) -> DataFrame:
    """Counts, costs and visit times of every patient; records of unknown patients are ignored.

    Equal rows of one table count once, ids compared without regard to case.
    Conditions, medications and pathologies are numbers of different codes, drug
    names and pathology names.  Without records, counts and sums are 0 and times null.
    """
    facts = [
        _facts(patients, "PATIENT_ID", "patient"),
        _facts(
            _distinct(encounters, "Id", "PATIENT"),
            "PATIENT",
            "visit",
            first_visit=F.col("START"),
            last_visit=F.col("START"),
            visit_cost=F.col("TOTAL_CLAIM_COST"),
        ),
        _facts(conditions, "PATIENT", "condition", item=F.col("CODE"), ongoing=F.col("STOP").isNull().cast("int")),
        _facts(
            _distinct(medications, "PATIENT", "ENCOUNTER"),
            "PATIENT",
            "medication",
            item=F.col("DESCRIPTION"),
            medication_cost=to_money("TOTALCOST"),
        ),
        _facts(symptoms, "PATIENT", "pathology", item=F.col("PATHOLOGY")),
    ]
    items = reduce(DataFrame.unionByName, facts).groupBy("patient_id", "kind", "item").agg(
        F.sum("n").alias("n"),
        F.max("ongoing").alias("ongoing"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.sum("visit_cost").alias("visit_cost"),
        F.sum("medication_cost").cast("decimal(22,2)").alias("medication_cost"),
    )

    def items_of(kind: str) -> Column:
        return F.count_if((F.col("kind") == kind) & F.col("item").isNotNull())

    summed = items.groupBy("patient_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "visit", F.col("n"))), F.lit(0)).alias("visits"),
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.coalesce(F.sum("visit_cost"), F.lit(0.0)).alias("visit_cost"),
        items_of("condition").alias("conditions"),
        F.count_if((F.col("ongoing") == 1) & F.col("item").isNotNull()).alias("ongoing_conditions"),
        items_of("medication").alias("medications"),
        F.coalesce(F.sum("medication_cost"), F.lit(0)).cast("decimal(22,2)").alias("medication_cost"),
        items_of("pathology").alias("pathologies"),
        F.bool_or(F.col("kind") == "patient").alias("known"),
    )
    return summed.where("known").drop("known")


PATIENT_CARE_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT lower(PATIENT_ID) AS patient_id FROM patients),
e AS (SELECT DISTINCT * REPLACE (lower(Id) AS Id, lower(PATIENT) AS PATIENT) FROM encounters),
v AS (SELECT PATIENT AS patient_id, count(*) AS visits, min(START) AS first_visit, max(START) AS last_visit,
        sum(TOTAL_CLAIM_COST) AS visit_cost FROM e GROUP BY 1),
c AS (SELECT lower(PATIENT) AS patient_id, count(DISTINCT CODE) AS conditions,
        count(DISTINCT CASE WHEN STOP IS NULL THEN CODE END) AS ongoing FROM conditions GROUP BY 1),
d AS (SELECT DISTINCT * REPLACE (lower(PATIENT) AS PATIENT, lower(ENCOUNTER) AS ENCOUNTER) FROM medications),
m AS (SELECT PATIENT AS patient_id, count(DISTINCT DESCRIPTION) AS medications,
        sum(TRY_CAST(TOTALCOST AS DECIMAL(12,2))) AS medication_cost FROM d GROUP BY 1),
s AS (SELECT lower(PATIENT) AS patient_id, count(DISTINCT PATHOLOGY) AS pathologies FROM symptoms GROUP BY 1)
SELECT p.patient_id, CAST(coalesce(visits, 0) AS BIGINT) AS visits, first_visit, last_visit,
  coalesce(visit_cost, 0.0::DOUBLE) AS visit_cost, CAST(coalesce(conditions, 0) AS BIGINT) AS conditions,
  CAST(coalesce(ongoing, 0) AS BIGINT) AS ongoing_conditions,
  CAST(coalesce(medications, 0) AS BIGINT) AS medications,
  CAST(coalesce(medication_cost, 0) AS DECIMAL(22,2)) AS medication_cost,
  CAST(coalesce(pathologies, 0) AS BIGINT) AS pathologies
FROM p LEFT JOIN v USING (patient_id) LEFT JOIN c USING (patient_id) LEFT JOIN m USING (patient_id)
  LEFT JOIN s USING (patient_id)
"""
