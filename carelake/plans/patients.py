"""Questions about patient records: duplicates, demographics, identifiers.

Inputs are the conformed patients (see :func:`carelake.plans.conform.conform_patients`)
unless a function says it reads the raw export.  Every function returns a lazy
DataFrame; the ``*_SQL`` constants state the same results in SQL over the raw
tables, as an independent statement of what each function computes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import category_label, lower_key, percent_text, percentage
from carelake.operators.graph import connected_components
from carelake.operators.summaries import (
    deduplicate_by,
    duplicate_groups,
    group_count,
    grand_total,
    identity_counts,
)
from carelake.plans.conform import IDENTITY_COLUMNS, conform_patients

# Conformed patients stated in SQL over the raw tables; the building block of
# the statements below.
CONFORMED_PATIENTS_SQL = """
SELECT lower(p.PATIENT_ID) AS patient_id, p.BIRTHDATE AS birth_date, p.DEATHDATE AS death_date,
  p.SSN AS social_security_number, p.DRIVERS AS drivers_name_plate, p.PASSPORT AS passport_number,
  p.PREFIX AS prefix, regexp_replace(p.FIRST, '[0-9]+', '', 'g') AS first_name,
  regexp_replace(p.LAST, '[0-9]+', '', 'g') AS last_name, p.SUFFIX AS suffix,
  regexp_replace(p.MAIDEN, '[0-9]+', '', 'g') AS maiden_name, p.MARITAL AS marital_status,
  p.RACE AS race, p.ETHNICITY AS ethnicity, g.GENDER AS sex, p.BIRTHPLACE AS birthplace,
  p.ADDRESS AS address, p.CITY AS city, p.STATE AS state, p.COUNTY AS county,
  TRY_CAST(trunc(TRY_CAST(p.FIPS AS DECIMAL(38,18))) AS BIGINT) AS fips, p.ZIP AS zip_code,
  p.LAT AS latitude, p.LON AS longitude, p.HEALTHCARE_EXPENSES AS healthcare_expenses,
  p.HEALTHCARE_COVERAGE AS healthcare_coverage, p.INCOME AS income
FROM patients p LEFT JOIN patient_gender g ON lower(p.PATIENT_ID) = lower(g.Id)
"""

CONFORMED_PATIENTS_EXACT_KEYS_SQL = CONFORMED_PATIENTS_SQL.replace(
    "ON lower(p.PATIENT_ID) = lower(g.Id)", "ON p.PATIENT_ID = g.Id"
)

PATIENT_IDENTITY_COUNTS_SQL = f"""
WITH c AS ({CONFORMED_PATIENTS_SQL}),
g AS (SELECT count(*) AS n FROM c GROUP BY first_name, last_name, marital_status, sex)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records, CAST(count(*) AS BIGINT) AS distinct_patients,
  CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus_records FROM g
"""


# One record per identity: the smallest patient id, then the other columns in
# order with nulls first.
_DEDUPLICATED_CTE = """d AS (SELECT * FROM c QUALIFY row_number() OVER (
        PARTITION BY first_name, last_name, marital_status, sex
        ORDER BY patient_id, birth_date NULLS FIRST, death_date NULLS FIRST,
          social_security_number NULLS FIRST, drivers_name_plate NULLS FIRST, passport_number NULLS FIRST,
          prefix NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, suffix NULLS FIRST,
          maiden_name NULLS FIRST, marital_status NULLS FIRST, race NULLS FIRST, ethnicity NULLS FIRST,
          sex NULLS FIRST, birthplace NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
          county NULLS FIRST, fips NULLS FIRST, zip_code NULLS FIRST, latitude NULLS FIRST,
          longitude NULLS FIRST, healthcare_expenses NULLS FIRST, healthcare_coverage NULLS FIRST,
          income NULLS FIRST) = 1)"""

DEDUPLICATED_PATIENTS_SQL = f"WITH c AS ({CONFORMED_PATIENTS_SQL}), {_DEDUPLICATED_CTE}\nSELECT * FROM d"


def race_sex_shares_sql(adjustment: int = 0, source: str = "c") -> str:
    """Race and sex shares in SQL over conformed (``c``) or de-duplicated
    (``d``) patients."""
    return f"""
WITH c AS ({CONFORMED_PATIENTS_SQL}), {_DEDUPLICATED_CTE},
g AS (SELECT race, sex, CAST(count(*) AS BIGINT) AS count FROM {source} GROUP BY race, sex),
t AS (SELECT CAST(sum(count) AS BIGINT) - {adjustment} AS total FROM g),
s AS (SELECT race, sex, count,
        CASE WHEN total = 0 THEN NULL ELSE CAST(count * 100 AS DOUBLE) / CAST(total AS DOUBLE) END AS percentage
      FROM g, t)
SELECT race, sex, count, percentage,
  coalesce(race, 'None') || ' - ' || coalesce(sex, 'None') AS label,
  CASE WHEN percentage IS NULL THEN NULL ELSE printf('%.1f%%', round(percentage, 1)) END AS percent_text
FROM s
"""


RACE_SEX_SHARES_SQL = race_sex_shares_sql(0)
RACE_SEX_SHARES_REPORTED_SQL = race_sex_shares_sql(8)
RACE_SEX_SHARES_DISTINCT_SQL = race_sex_shares_sql(0, source="d")

PATIENT_DUPLICATE_GROUPS_SQL = f"""
WITH c AS ({CONFORMED_PATIENTS_SQL})
SELECT first_name, last_name, marital_status, sex, CAST(count(*) AS BIGINT) AS records
FROM c GROUP BY first_name, last_name, marital_status, sex HAVING count(*) > 1
"""

SHARED_IDENTIFIERS_SQL = """
WITH cells AS (
  SELECT 'SSN' AS identifier, SSN AS value, PATIENT_ID FROM patients
  UNION ALL SELECT 'PASSPORT', PASSPORT, PATIENT_ID FROM patients
  UNION ALL SELECT 'DRIVERS', DRIVERS, PATIENT_ID FROM patients)
SELECT identifier, value, CAST(count(DISTINCT lower(PATIENT_ID)) AS BIGINT) AS patient_count,
  CAST(count(*) AS BIGINT) AS row_count
FROM cells WHERE value IS NOT NULL GROUP BY identifier, value
HAVING count(DISTINCT lower(PATIENT_ID)) >= 2
"""

SEX_LOOKUP_COVERAGE_SQL = f"""
WITH c AS ({CONFORMED_PATIENTS_SQL}), e AS ({CONFORMED_PATIENTS_EXACT_KEYS_SQL}),
k AS (SELECT lower(Id) AS id FROM patient_gender WHERE GENDER IS NOT NULL
      GROUP BY lower(Id) HAVING count(DISTINCT GENDER) >= 2)
SELECT CAST((SELECT count(*) FROM patients) AS BIGINT) AS patient_rows,
  CAST((SELECT count(*) FROM c WHERE sex IS NULL) AS BIGINT) AS null_sex_rows,
  CAST((SELECT count(*) FROM e WHERE sex IS NULL) AS BIGINT) AS null_sex_rows_exact,
  CAST((SELECT count(*) FROM c) - (SELECT count(*) FROM patients) AS BIGINT) AS extra_rows,
  CAST((SELECT count(*) FROM k WHERE id IS NOT NULL) AS BIGINT) AS conflicting_ids
"""

GENDER_CONFLICTS_SQL = """
SELECT lower(Id) AS patient_id,
  list_sort(list_distinct(list(GENDER) FILTER (WHERE GENDER IS NOT NULL))) AS sexes,
  CAST(count(*) AS BIGINT) AS rows
FROM patient_gender WHERE Id IS NOT NULL GROUP BY lower(Id)
HAVING count(DISTINCT GENDER) >= 2
"""

PATIENTS_WITHOUT_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT lower(PATIENT_ID) AS patient_id FROM patients WHERE PATIENT_ID IS NOT NULL),
f AS (SELECT patient_id,
        patient_id IN (SELECT lower(PATIENT) FROM conditions WHERE PATIENT IS NOT NULL) AS has_conditions,
        patient_id IN (SELECT lower(PATIENT) FROM medications WHERE PATIENT IS NOT NULL) AS has_medications,
        patient_id IN (SELECT lower(PATIENT) FROM symptoms WHERE PATIENT IS NOT NULL AND SYMPTOMS IS NOT NULL)
          AS has_symptoms
      FROM p)
SELECT * FROM f WHERE NOT (has_conditions AND has_medications AND has_symptoms)
"""


def distinct_patients(conformed: DataFrame) -> DataFrame:
    """Total records, distinct people and surplus records, a person being
    (first name, last name, marital status, sex) with null equal to null."""
    return identity_counts(conformed, IDENTITY_COLUMNS)


def race_sex_distribution(conformed: DataFrame, adjustment: int = 0) -> DataFrame:
    """Count, percentage and chart label per (race, sex) group.

    The percentage is ``count * 100 / (total rows - adjustment)``; the
    denominator is one scalar subquery over the grouped counts, so Spark scans
    and shuffles the patients once.
    """
    counts = group_count(conformed, ["race", "sex"], "count")
    total = grand_total(counts, "count", adjustment).scalar()
    shares = counts.withColumn("percentage", percentage(F.col("count"), total))
    return shares.select(
        "race",
        "sex",
        "count",
        "percentage",
        category_label("race", "sex").alias("label"),
        percent_text("percentage").alias("percent_text"),
    )


def patient_duplicate_groups(conformed: DataFrame) -> DataFrame:
    """Identities held by two or more conformed records, with record counts."""
    return duplicate_groups(conformed, IDENTITY_COLUMNS, "records")


def deduplicate_patients(conformed: DataFrame) -> DataFrame:
    """One record per identity: the one with the smallest patient id, further
    ties broken by the other columns in order, nulls first."""
    return deduplicate_by(conformed, IDENTITY_COLUMNS, ["patient_id"])


IDENTIFIER_COLUMNS = ("SSN", "PASSPORT", "DRIVERS")


def shared_identifier_groups(patients: DataFrame) -> DataFrame:
    """Identity numbers held by two or more distinct patients (raw export)."""
    cells = patients.select(
        lower_key("PATIENT_ID").alias("pid"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("identifier"), F.col(c).alias("value")) for c in IDENTIFIER_COLUMNS])
        ).alias("cell"),
    ).select("pid", "cell.identifier", "cell.value")
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("identifier", "value")
        .agg(F.count_distinct("pid").alias("patient_count"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("patient_count") >= 2)
    )


def sex_lookup_coverage(patients: DataFrame, gender: DataFrame) -> DataFrame:
    """One row measuring how well the gender lookup covers the patients."""
    ci = conform_patients(patients, gender)
    exact = conform_patients(patients, gender, normalize_keys=False)
    raw_rows = patients.agg(F.count(F.lit(1))).scalar()
    ci_stats = ci.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("sex").isNull()).alias("nulls"))
    exact_nulls = exact.agg(F.count_if(F.col("sex").isNull())).scalar()
    conflicts = gender_conflicts(gender).agg(F.count(F.lit(1))).scalar()
    stats = ci_stats.select("n", "nulls", raw_rows.alias("patient_rows"), exact_nulls.alias("exact"), conflicts.alias("c"))
    return stats.select(
        "patient_rows",
        F.col("nulls").alias("null_sex_rows"),
        F.col("exact").alias("null_sex_rows_exact"),
        (F.col("n") - F.col("patient_rows")).alias("extra_rows"),
        F.col("c").alias("conflicting_ids"),
    )


def gender_conflicts(gender: DataFrame) -> DataFrame:
    """Lower-cased lookup ids whose rows disagree about sex.

    Grouped first by (id, sex), so each id's list holds only its distinct
    values; the final list per id is as small as the set of sex codes.
    """
    per_value = gender.where(F.col("Id").isNotNull()).groupBy(lower_key("Id").alias("patient_id"), "GENDER").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_value.groupBy("patient_id")
        .agg(
            F.array_sort(F.collect_list("GENDER")).alias("sexes"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("sexes") >= 2)
    )


def patients_without_records(
    patients: DataFrame, conditions: DataFrame, medications: DataFrame, symptoms: DataFrame
) -> DataFrame:
    """Patients lacking conditions, medications or symptom reports, with flags.

    Each child contributes only its distinct lower-cased patient ids (reduced
    map-side), so a patient with millions of dispensings costs one row.
    """
    ids = patients.where(F.col("PATIENT_ID").isNotNull()).select(lower_key("PATIENT_ID").alias("patient_id")).distinct()

    def present(df: DataFrame, flag: str) -> DataFrame:
        return (
            df.where(F.col("PATIENT").isNotNull())
            .select(lower_key("PATIENT").alias("patient_id"))
            .distinct()
            .withColumn(flag, F.lit(True))
        )

    flags = ["has_conditions", "has_medications", "has_symptoms"]
    children = [
        present(conditions, flags[0]),
        present(medications, flags[1]),
        present(symptoms.where(F.col("SYMPTOMS").isNotNull()), flags[2]),
    ]
    joined = reduce(lambda acc, ch: acc.join(ch, "patient_id", "left"), children, ids)
    out = joined.select("patient_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    return out.where(~(F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])))


def patient_identity_clusters(conformed: DataFrame) -> DataFrame:
    """Group records that belong to one person.

    Nodes are distinct patient ids; records sharing a non-null SSN, passport or
    driving licence, or the same identity tuple (null equal to null), are
    linked, transitively.  ``cluster_id`` is the smallest patient id of the
    cluster and ``cluster_size`` its number of nodes.
    """
    base = conformed.where(F.col("patient_id").isNotNull())
    nodes = base.select(F.col("patient_id").alias("node")).distinct()
    groups = []
    for c in ("social_security_number", "passport_number", "drivers_name_plate"):
        groups.append(
            base.where(F.col(c).isNotNull()).select(
                F.col("patient_id").alias("node"),
                F.to_json(F.struct(F.lit(c).alias("k"), F.col(c).alias("v"))).alias("group"),
            )
        )
    groups.append(
        base.select(
            F.col("patient_id").alias("node"),
            F.to_json(F.struct(F.lit("identity").alias("k"), *[F.col(c) for c in IDENTITY_COLUMNS])).alias("group"),
        )
    )
    membership = reduce(DataFrame.unionByName, groups)
    labels = connected_components(nodes, membership)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# Identity clusters in SQL: members link to the smallest id of each shared
# value (star edges), and reachability over those edges is closed recursively.
PATIENT_CLUSTERS_SQL = f"""
WITH RECURSIVE c AS ({CONFORMED_PATIENTS_SQL}),
n AS (SELECT DISTINCT patient_id AS node FROM c WHERE patient_id IS NOT NULL),
m AS (
  SELECT patient_id AS node, 'ssn:' || social_security_number AS grp FROM c
    WHERE patient_id IS NOT NULL AND social_security_number IS NOT NULL
  UNION SELECT patient_id, 'passport:' || passport_number FROM c
    WHERE patient_id IS NOT NULL AND passport_number IS NOT NULL
  UNION SELECT patient_id, 'drivers:' || drivers_name_plate FROM c
    WHERE patient_id IS NOT NULL AND drivers_name_plate IS NOT NULL
  UNION SELECT patient_id, 'identity:' || CAST(to_json({{'f': first_name, 'l': last_name, 'm': marital_status,
    's': sex}}) AS VARCHAR) FROM c WHERE patient_id IS NOT NULL),
star AS (SELECT node, min(node) OVER (PARTITION BY grp) AS hub FROM m),
e AS (SELECT node AS a, hub AS b FROM star UNION SELECT hub AS a, node AS b FROM star),
reach(node, r) AS (SELECT node, node FROM n UNION SELECT reach.node, e.b FROM reach JOIN e ON reach.r = e.a),
lab AS (SELECT node, min(r) AS cluster_id FROM reach GROUP BY node)
SELECT node AS patient_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM lab
"""
