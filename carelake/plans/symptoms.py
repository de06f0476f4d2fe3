"""Symptom reports: unpacking, pivoting, severity thresholds and data faults.

A report row packs ``Name:score`` items for one pathology (see
:mod:`carelake.functions.symptoms`).  Grouping keys are the lower-cased patient
and the raw gender, race, ethnicity and age columns, null equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import column_prefix, lower_key, percentage
from carelake.functions.symptoms import (
    TRACKED_SYMPTOMS,
    item_matches,
    item_name,
    item_value,
    item_pairs,
    pairs_max,
    score_as_number,
    split_items,
)
from carelake.operators.frames import all_at_least
from carelake.plans.conform import PATHOLOGIES, SYMPTOM_KEY_NAMES, symptom_groups, symptom_scores

_SCORES = list(TRACKED_SYMPTOMS.values())

# Symptom items in SQL: one row per ';'-separated item of a non-null list.
SYMPTOM_ITEMS_SQL = r"""
WITH s AS (SELECT *, string_split(SYMPTOMS, ';') AS items FROM symptoms WHERE SYMPTOMS IS NOT NULL),
i AS (SELECT lower(PATIENT) AS patient_id, PATHOLOGY AS pathology,
        CAST(gs.i - 1 AS INTEGER) AS item_index, items[gs.i] AS item
      FROM s, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i) gs)
SELECT patient_id, pathology, item_index, item,
  regexp_extract(item, '([^:]+):([0-9]+)', 1) AS symptom_name,
  regexp_extract(item, '([^:]+):([0-9]+)', 2) AS symptom_value
FROM i
"""

_GROUP_ITEMS_SQL = r"""
WITH s AS (SELECT lower(PATIENT) AS patient_id, GENDER AS gender, RACE AS race, ETHNICITY AS ethnicity,
             AGE_BEGIN AS observations_age_start, AGE_END AS observations_age_end, PATHOLOGY AS pathology,
             unnest(string_split(SYMPTOMS, ';')) AS item
           FROM symptoms WHERE SYMPTOMS IS NOT NULL),
p AS (SELECT *, regexp_extract(item, '([^:]+):([0-9]+)', 1) AS symptom_name,
        TRY_CAST(regexp_extract(item, '([^:]+):([0-9]+)', 2) AS BIGINT) AS score,
        regexp_extract(item, '([^:]+):([0-9]+)', 2) AS score_text,
        regexp_matches(item, '([^:]+):([0-9]+)') AS matched
      FROM s)
"""

_KEYS_SQL = "patient_id, gender, race, ethnicity, observations_age_start, observations_age_end"

SYMPTOM_MAX_BY_NAME_SQL = (
    _GROUP_ITEMS_SQL
    + f"""SELECT {_KEYS_SQL}, pathology, symptom_name, max(score) AS max_score
FROM p WHERE matched GROUP BY ALL"""
)


def _pivot_sql(numeric: bool) -> str:
    value = "score" if numeric else "score_text"
    names = {"Rash": "rash", "Joint Pain": "joint_pain", "Fatigue": "fatigue", "Fever": "fever"}
    cols = []
    for p in PATHOLOGIES:
        prefix = p.lower().replace(" ", "_").replace("-", "_").replace("(", "").replace(")", "")
        for s, suffix in names.items():
            cols.append(
                f"max(CASE WHEN pathology = '{p}' AND matched AND symptom_name = '{s}' THEN {value} END) "
                f"AS {prefix}_{suffix}"
            )
    return _GROUP_ITEMS_SQL + f"SELECT {_KEYS_SQL},\n  " + ",\n  ".join(cols) + f"\nFROM p GROUP BY {_KEYS_SQL}"


CONFORMED_SYMPTOMS_SQL = _pivot_sql(True)
CONFORMED_SYMPTOMS_TEXT_SQL = _pivot_sql(False)

_GROUP_SCORES_SQL = (
    _GROUP_ITEMS_SQL
    + f""", g AS (SELECT {_KEYS_SQL},
  max(CASE WHEN matched AND symptom_name = 'Rash' THEN score END) AS rash,
  max(CASE WHEN matched AND symptom_name = 'Joint Pain' THEN score END) AS joint_pain,
  max(CASE WHEN matched AND symptom_name = 'Fatigue' THEN score END) AS fatigue,
  max(CASE WHEN matched AND symptom_name = 'Fever' THEN score END) AS fever
FROM p GROUP BY {_KEYS_SQL})
"""
)

SYMPTOMS_ALL_AT_LEAST_30_SQL = (
    _GROUP_SCORES_SQL
    + "SELECT * FROM g WHERE rash >= 30 AND joint_pain >= 30 AND fatigue >= 30 AND fever >= 30"
)

_PATIENT_SCORES_SQL = (
    _GROUP_ITEMS_SQL
    + """, ps AS (SELECT patient_id,
  max(CASE WHEN matched AND symptom_name = 'Rash' THEN score END) AS rash,
  max(CASE WHEN matched AND symptom_name = 'Joint Pain' THEN score END) AS joint_pain,
  max(CASE WHEN matched AND symptom_name = 'Fatigue' THEN score END) AS fatigue,
  max(CASE WHEN matched AND symptom_name = 'Fever' THEN score END) AS fever
FROM p GROUP BY patient_id)
"""
)

SYMPTOM_THRESHOLD_SHARE_SQL = (
    _PATIENT_SCORES_SQL
    + """, ids AS (SELECT DISTINCT lower(PATIENT_ID) AS patient_id FROM patients WHERE PATIENT_ID IS NOT NULL),
q AS (SELECT patient_id FROM ps WHERE rash >= 30 AND joint_pain >= 30 AND fatigue >= 30 AND fever >= 30)
SELECT CAST(count(*) AS BIGINT) AS patients,
  CAST(count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM q)) AS BIGINT) AS qualifying,
  CASE WHEN count(*) = 0 THEN NULL ELSE
    CAST(count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM q)) * 100 AS DOUBLE) / count(*) END
    AS percentage
FROM ids
"""
)

SYMPTOM_THRESHOLD_BY_PATHOLOGY_SQL = (
    _GROUP_ITEMS_SQL
    + """, pp AS (SELECT pathology, patient_id,
  max(CASE WHEN matched AND symptom_name = 'Rash' THEN score END) AS rash,
  max(CASE WHEN matched AND symptom_name = 'Joint Pain' THEN score END) AS joint_pain,
  max(CASE WHEN matched AND symptom_name = 'Fatigue' THEN score END) AS fatigue,
  max(CASE WHEN matched AND symptom_name = 'Fever' THEN score END) AS fever
FROM p GROUP BY pathology, patient_id)
SELECT pathology, CAST(count(*) AS BIGINT) AS patients,
  CAST(count(*) FILTER (WHERE rash >= 30 AND joint_pain >= 30 AND fatigue >= 30 AND fever >= 30) AS BIGINT)
    AS qualifying,
  CAST(count(*) FILTER (WHERE rash >= 30 AND joint_pain >= 30 AND fatigue >= 30 AND fever >= 30) * 100
    AS DOUBLE) / count(*) AS percentage
FROM pp GROUP BY pathology
"""
)

MALFORMED_SYMPTOM_ITEMS_SQL = """
WITH s AS (SELECT unnest(string_split(SYMPTOMS, ';')) AS item FROM symptoms WHERE SYMPTOMS IS NOT NULL)
SELECT item, CAST(count(*) AS BIGINT) AS occurrences FROM s
WHERE NOT regexp_matches(item, '([^:]+):([0-9]+)') GROUP BY item
"""

SYMPTOM_OUTPUT_COLUMNS_SQL = r"""
WITH v AS (SELECT DISTINCT PATHOLOGY AS pathology FROM symptoms WHERE SYMPTOMS IS NOT NULL),
n AS (SELECT pathology,
        coalesce(regexp_replace(regexp_replace(lower(pathology), '[ -]', '_', 'g'), '[()]', '', 'g'), 'null')
          AS column_prefix FROM v)
SELECT pathology, column_prefix, count(*) OVER (PARTITION BY column_prefix) > 1 AS collides FROM n
"""


def symptom_items(symptoms: DataFrame) -> DataFrame:
    """One row per packed item, with its position, name and score text."""
    rows = symptoms.where(F.col("SYMPTOMS").isNotNull()).select(
        lower_key("PATIENT").alias("patient_id"),
        F.col("PATHOLOGY").alias("pathology"),
        F.posexplode(split_items("SYMPTOMS")).alias("item_index", "item"),
    )
    return rows.select(
        "patient_id",
        "pathology",
        F.col("item_index").cast("int"),
        "item",
        item_name(F.col("item")).alias("symptom_name"),
        item_value(F.col("item")).alias("symptom_value"),
    )


def _group_items(symptoms: DataFrame) -> DataFrame:
    return symptom_groups(symptoms).select(
        *SYMPTOM_KEY_NAMES, "pathology", F.explode(split_items("symptoms")).alias("item")
    )


def symptom_max_by_name(symptoms: DataFrame) -> DataFrame:
    """Largest score per symptom name, report group and pathology, long form."""
    items = _group_items(symptoms).where(item_matches(F.col("item")))
    return (
        items.select(
            *SYMPTOM_KEY_NAMES,
            "pathology",
            item_name(F.col("item")).alias("symptom_name"),
            score_as_number(item_value(F.col("item"))).alias("score"),
        )
        .groupBy(*SYMPTOM_KEY_NAMES, "pathology", "symptom_name")
        .agg(F.max("score").alias("max_score"))
    )


def symptoms_all_at_least(symptoms: DataFrame, threshold: int = 30) -> DataFrame:
    """Report groups whose four symptom maxima (any pathology) all reach the
    threshold; a missing score fails."""
    return symptom_scores(symptoms).where(all_at_least(_SCORES, threshold))


def _patient_scores(symptoms: DataFrame, by_pathology: bool = False) -> DataFrame:
    keys = ["patient_id"] + (["pathology"] if by_pathology else [])
    rows = symptom_groups(symptoms).withColumn("symptoms", item_pairs("symptoms")).select(
        *keys, *[pairs_max("symptoms", s).alias(c) for s, c in TRACKED_SYMPTOMS.items()]
    )
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in _SCORES])


def symptom_threshold_share(patients: DataFrame, symptoms: DataFrame, threshold: int = 30) -> DataFrame:
    """Share of patients whose four symptom maxima all reach the threshold.

    The denominator is the distinct lower-cased patient ids of the patient
    export; one output row.
    """
    ids = patients.where(F.col("PATIENT_ID").isNotNull()).select(lower_key("PATIENT_ID").alias("patient_id")).distinct()
    qualifying = (
        _patient_scores(symptoms)
        .where(all_at_least(_SCORES, threshold))
        .select("patient_id", F.lit(True).alias("q"))
    )
    counts = ids.join(qualifying, "patient_id", "left").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("q").isNotNull()).alias("qualifying")
    )
    return counts.select("patients", "qualifying", percentage("qualifying", "patients").alias("percentage"))


def symptom_threshold_by_pathology(symptoms: DataFrame, threshold: int = 30) -> DataFrame:
    """Per pathology: patients reporting it and the share whose four symptom
    maxima for that pathology all reach the threshold."""
    scores = _patient_scores(symptoms, by_pathology=True)
    return (
        scores.groupBy("pathology")
        .agg(
            F.count(F.lit(1)).alias("patients"),
            F.count_if(all_at_least(_SCORES, threshold)).alias("qualifying"),
        )
        .select("pathology", "patients", "qualifying", percentage("qualifying", "patients").alias("percentage"))
    )


def malformed_symptom_items(symptoms: DataFrame) -> DataFrame:
    """Distinct packed items that yield no name and score, with their counts."""
    items = symptoms.where(F.col("SYMPTOMS").isNotNull()).select(F.explode(split_items("SYMPTOMS")).alias("item"))
    return items.where(~item_matches(F.col("item"))).groupBy("item").agg(F.count(F.lit(1)).alias("occurrences"))


def symptom_output_columns(symptoms: DataFrame) -> DataFrame:
    """Pathologies the pivot would discover, their column prefixes, and
    whether a prefix collides with another pathology's."""
    values = symptoms.where(F.col("SYMPTOMS").isNotNull()).select(F.col("PATHOLOGY").alias("pathology")).distinct()
    named = values.select("pathology", column_prefix("pathology").alias("column_prefix"))
    per_prefix = named.groupBy("column_prefix").agg(F.count(F.lit(1)).alias("__n"))
    return named.join(per_prefix, "column_prefix").select(
        "pathology", "column_prefix", (F.col("__n") > 1).alias("collides")
    )
