"""Table specs and the steps that conform raw exports to warehouse tables.

Each spec maps raw column names to warehouse names in raw order.  A conform
step compiles its spec, key normalisation and value cleaning into one
``select`` (plus one join for patients and one grouped aggregate for symptoms),
so Catalyst sees a single projection per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import (
    double_to_bigint,
    lower_key,
    normalize_name,
    strip_digits,
    to_bigint_code,
)
from carelake.functions.symptoms import TRACKED_SYMPTOMS, item_pairs, pairs_max
from carelake.operators.joins import expand_copies, weighted_lookup
from carelake.operators.reshape import discover_values

# Raw patient export columns and their warehouse names, in raw order.
PATIENT_COLUMNS = {
    "PATIENT_ID": "patient_id",
    "BIRTHDATE": "birth_date",
    "DEATHDATE": "death_date",
    "SSN": "social_security_number",
    "DRIVERS": "drivers_name_plate",
    "PASSPORT": "passport_number",
    "PREFIX": "prefix",
    "FIRST": "first_name",
    "LAST": "last_name",
    "SUFFIX": "suffix",
    "MAIDEN": "maiden_name",
    "MARITAL": "marital_status",
    "RACE": "race",
    "ETHNICITY": "ethnicity",
    "GENDER": "sex",
    "BIRTHPLACE": "birthplace",
    "ADDRESS": "address",
    "CITY": "city",
    "STATE": "state",
    "COUNTY": "county",
    "FIPS": "fips",
    "ZIP": "zip_code",
    "LAT": "latitude",
    "LON": "longitude",
    "HEALTHCARE_EXPENSES": "healthcare_expenses",
    "HEALTHCARE_COVERAGE": "healthcare_coverage",
    "INCOME": "income",
}

# Raw condition workbook columns and their warehouse names.
CONDITION_COLUMNS = {
    "START": "onset_date",
    "STOP": "resolved_date",
    "PATIENT": "patient_id",
    "ENCOUNTER": "encounter_id",
    "CODE": "conditions_source_code",
    "DESCRIPTION": "conditions_normalized_description",
}

# Raw medication export columns and their warehouse names.
MEDICATION_COLUMNS = {
    "START": "dispensing_date",
    "STOP": "medication_stop_date",
    "PATIENT": "patient_id",
    "PAYER": "provider_id",
    "ENCOUNTER": "encounter_id",
    "CODE": "medication_source_code",
    "DESCRIPTION": "medication_source_description",
    "BASE_COST": "base_cost",
    "PAYER_COVERAGE": "payer_coverage",
    "DISPENSES": "quantity",
    "TOTALCOST": "total_cost",
    "REASONCODE": "medication_reason_code",
    "REASONDESCRIPTION": "medication_reason_description",
}

# Raw symptom export columns and their warehouse names.
SYMPTOM_COLUMNS = {
    "PATIENT": "patient_id",
    "GENDER": "gender",
    "RACE": "race",
    "ETHNICITY": "ethnicity",
    "AGE_BEGIN": "observations_age_start",
    "AGE_END": "observations_age_end",
    "PATHOLOGY": "result",
    "NUM_SYMPTOMS": "no_of_symptoms",
    "SYMPTOMS": "symptoms",
}

# Raw visit columns and their warehouse names.
ENCOUNTER_COLUMNS = {
    "Id": "encounter_id",
    "START": "encounter_start_date",
    "STOP": "encounter_end_date",
    "PATIENT": "patient_id",
    "ORGANIZATION": "facility_id",
    "PROVIDER": "attending_provider_id",
    "PAYER": "attending_provider_name",
    "ENCOUNTERCLASS": "encounter_type",
    "CODE": "admit_source_code",
    "DESCRIPTION": "admit_source_description",
    "BASE_ENCOUNTER_COST": "charge_amount",
    "TOTAL_CLAIM_COST": "allowed_amount",
    "PAYER_COVERAGE": "paid_amount",
    "REASONCODE": "primary_diagnosis_code",
    "REASONDESCRIPTION": "primary_diagnosis_description",
}

# Columns of the headed text exports, in file order (every value is text).
GENDER_COLUMNS = ("Id", "GENDER")
EXPORT_COLUMNS = {
    "patients": tuple(PATIENT_COLUMNS),
    "patient_gender": GENDER_COLUMNS,
    "medications": tuple(MEDICATION_COLUMNS),
    "symptoms": tuple(SYMPTOM_COLUMNS),
}

# Pathologies expected in symptom reports; fixing the list fixes the schema of
# the pivoted symptom table.
PATHOLOGIES = (
    "Anemia (Iron-Deficiency)",
    "Arthritis (Juvenile)",
    "Chronic Fatigue Syndrome",
    "Dermatitis",
    "Lupus",
    "Post-Viral Fatigue",
    "Rheumatic Fever",
    "Tick-Borne Infection",
)

# Grouping keys of a symptom report (raw names) and their warehouse names.
SYMPTOM_GROUP_KEYS = ("PATIENT", "GENDER", "RACE", "ETHNICITY", "AGE_BEGIN", "AGE_END")
SYMPTOM_KEY_NAMES = tuple(SYMPTOM_COLUMNS[k] for k in SYMPTOM_GROUP_KEYS)

# Identity of a person for duplicate detection.
IDENTITY_COLUMNS = ("first_name", "last_name", "marital_status", "sex")

NAME_COLUMNS = ("FIRST", "LAST", "MAIDEN")


def _project(df: DataFrame, mapping: dict[str, str], overrides: dict[str, Column]) -> DataFrame:
    """One select: every mapped raw column under its new name, with overrides."""
    return df.select(
        *[
            (overrides[raw] if raw in overrides else F.col(f"`{raw}`")).alias(new)
            for raw, new in mapping.items()
        ]
    )


def _patient_overrides() -> dict[str, Column]:
    return {
        "PATIENT_ID": lower_key("PATIENT_ID"),
        "FIPS": to_bigint_code("FIPS"),
        **{c: strip_digits(c) for c in NAME_COLUMNS},
    }


def conform_patients(patients: DataFrame, gender: DataFrame, normalize_keys: bool = True) -> DataFrame:
    """Clean and rename patient records, taking each person's sex from the lookup.

    Each patient row is matched to the lookup rows whose ``Id`` equals its
    ``PATIENT_ID`` (ignoring case unless ``normalize_keys=False``): one row per
    matching lookup row, or one row with null sex.  ``patient_id`` is lower-cased,
    the three names lose their digit runs, ``fips`` becomes a truncated bigint,
    everything else is copied unchanged and repeated rows stay repeated.

    The lookup is reduced to distinct (id, sex) rows with copy counts before
    the join and the copies are restored after it, so a heavily repeated id
    moves as one row.  The lookup grows with the patients, so no broadcast is
    forced; AQE picks the join strategy from runtime sizes.
    """
    key = (lambda c: F.lower(F.col(c))) if normalize_keys else F.col
    left = patients.withColumn("__lookup_key", key("PATIENT_ID"))
    right = weighted_lookup(gender, key("Id"), F.col("GENDER"))
    joined = expand_copies(left.join(right, "__lookup_key", "left"))
    return _project(joined, PATIENT_COLUMNS, {"GENDER": F.col("__lookup_value"), **_patient_overrides()})


def conform_patient_records(patients: DataFrame) -> DataFrame:
    """Clean and rename patient records as :func:`conform_patients` does, without a sex and so without the lookup."""
    mapping = {raw: new for raw, new in PATIENT_COLUMNS.items() if raw != "GENDER"}
    return _project(patients, mapping, _patient_overrides())


def conform_conditions(conditions: DataFrame) -> DataFrame:
    """Rename condition episodes and lower-case their patient and visit ids."""
    return _project(
        conditions,
        CONDITION_COLUMNS,
        {"PATIENT": lower_key("PATIENT"), "ENCOUNTER": lower_key("ENCOUNTER")},
    )


def conform_medications(medications: DataFrame) -> DataFrame:
    """Rename dispensings, lower-case their ids, make the reason code a bigint."""
    return _project(
        medications,
        MEDICATION_COLUMNS,
        {
            "PATIENT": lower_key("PATIENT"),
            "ENCOUNTER": lower_key("ENCOUNTER"),
            "REASONCODE": to_bigint_code("REASONCODE"),
        },
    )


def conform_encounters(encounters: DataFrame) -> DataFrame:
    """Rename visits, lower-case their ids, make the diagnosis code a bigint."""
    reason = encounters.schema["REASONCODE"].dataType.typeName()
    code = (
        to_bigint_code("REASONCODE")
        if reason == "string"
        else double_to_bigint("REASONCODE")
    )
    return _project(
        encounters,
        ENCOUNTER_COLUMNS,
        {"Id": lower_key("Id"), "PATIENT": lower_key("PATIENT"), "REASONCODE": code},
    )


def symptom_groups(symptoms: DataFrame) -> DataFrame:
    """Symptom rows with a packed list, keyed for grouping: lower-cased patient
    plus the raw person columns under their warehouse names."""
    return symptoms.where(F.col("SYMPTOMS").isNotNull()).select(
        lower_key("PATIENT").alias("patient_id"),
        *[F.col(k).alias(SYMPTOM_COLUMNS[k]) for k in SYMPTOM_GROUP_KEYS[1:]],
        F.col("PATHOLOGY").alias("pathology"),
        F.col("SYMPTOMS").alias("symptoms"),
    )


def _pathology_matches(value: str | None) -> Column:
    return F.col("pathology").isNull() if value is None else F.col("pathology") == F.lit(value)


def discover_pathologies(symptoms: DataFrame) -> list[str | None]:
    """Distinct pathology values among reports with a packed list (bounded)."""
    return discover_values(symptoms.where(F.col("SYMPTOMS").isNotNull()), "PATHOLOGY")


def pathology_column_names(pathologies: Sequence[str | None]) -> list[str]:
    """Output columns ``<pathology>_<symptom>``; raises when two collide."""
    names: dict[str, str | None] = {}
    out = []
    for p in pathologies:
        for suffix in TRACKED_SYMPTOMS.values():
            name = normalize_name(f"{'null' if p is None else p}_{suffix}")
            if name in names:
                raise ValueError(f"pathologies {names[name]!r} and {p!r} both give column {name!r}")
            names[name] = p
            out.append(name)
    return out


def symptom_score_rows(symptoms: DataFrame, numeric: bool = True) -> DataFrame:
    """One row per report with a packed list: the six group keys, the
    pathology, and the largest score of each tracked symptom in that report
    (``__rash``, ``__joint_pain``, ...), parsed with higher-order functions."""
    return symptom_groups(symptoms).withColumn("symptoms", item_pairs("symptoms")).select(
        *SYMPTOM_KEY_NAMES,
        "pathology",
        *[pairs_max("symptoms", s, numeric).alias(f"__{c}") for s, c in TRACKED_SYMPTOMS.items()],
    )


def pivot_symptom_rows(rows: DataFrame, pathologies: Sequence[str | None] | None = None) -> DataFrame:
    """Pivot score rows to one column per pathology and symptom (see
    :func:`conform_symptoms`); pathologies are discovered from the rows when
    not given."""
    if pathologies is None:
        pathologies = discover_values(rows, "pathology")
    names = pathology_column_names(pathologies)
    aggs = []
    i = 0
    for p in pathologies:
        for c in TRACKED_SYMPTOMS.values():
            aggs.append(F.max(F.when(_pathology_matches(p), F.col(f"__{c}"))).alias(names[i]))
            i += 1
    return rows.groupBy(*SYMPTOM_KEY_NAMES).agg(*aggs)


def conform_symptoms(
    symptoms: DataFrame, pathologies: Sequence[str | None] | None = None, numeric: bool = True
) -> DataFrame:
    """Unpack packed symptom scores and pivot them per pathology and symptom.

    One row per report group (lower-cased patient, gender, race, ethnicity,
    age start, age end); column ``<pathology>_<symptom>`` holds the largest
    score of that symptom over the group's reports of that pathology.  The
    two pivots of a naive plan (symptom, then pathology) are fused into one
    grouped aggregate: each report row is parsed once with higher-order
    functions and then folded with ``max(when(pathology = p, score))``, so
    there is a single shuffle and map-side partial aggregation.

    Without ``pathologies`` the values are discovered (a small distinct job).
    ``numeric=False`` keeps scores as text and compares them as text.
    """
    if pathologies is None:
        pathologies = discover_pathologies(symptoms)
    return pivot_symptom_rows(symptom_score_rows(symptoms, numeric), pathologies)


def symptom_scores(symptoms: DataFrame, by_pathology: bool = False) -> DataFrame:
    """Largest numeric score of each tracked symptom per report group, over
    the group's reports of any pathology (or per pathology if asked)."""
    keys = list(SYMPTOM_KEY_NAMES) + (["pathology"] if by_pathology else [])
    rows = symptom_groups(symptoms).withColumn("symptoms", item_pairs("symptoms")).select(
        *keys,
        *[pairs_max("symptoms", s).alias(c) for s, c in TRACKED_SYMPTOMS.items()],
    )
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in TRACKED_SYMPTOMS.values()])


# The conformed condition and visit tables stated in SQL over the raw tables.
CONFORMED_CONDITIONS_SQL = """
SELECT START AS onset_date, STOP AS resolved_date, lower(PATIENT) AS patient_id, lower(ENCOUNTER) AS encounter_id,
  CODE AS conditions_source_code, DESCRIPTION AS conditions_normalized_description
FROM conditions
"""

CONFORMED_ENCOUNTERS_SQL = """
SELECT lower(Id) AS encounter_id, START AS encounter_start_date, STOP AS encounter_end_date,
  lower(PATIENT) AS patient_id, ORGANIZATION AS facility_id, PROVIDER AS attending_provider_id,
  PAYER AS attending_provider_name, ENCOUNTERCLASS AS encounter_type, CODE AS admit_source_code,
  DESCRIPTION AS admit_source_description, BASE_ENCOUNTER_COST AS charge_amount,
  TOTAL_CLAIM_COST AS allowed_amount, PAYER_COVERAGE AS paid_amount,
  TRY_CAST(trunc(REASONCODE) AS BIGINT) AS primary_diagnosis_code,
  REASONDESCRIPTION AS primary_diagnosis_description
FROM encounters
"""
