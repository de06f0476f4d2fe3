"""Conformed records released for research, without anything that names a person.

Patients, visits, facilities, providers and payers appear under pseudonyms: keyed
digests of their ids (HMAC with SHA-256, built from Spark's own functions).  Equal
ids get equal pseudonyms in all released tables, and without the secret nobody can
compute one from an id.  Dates are cut to their year, and ages of 90 and over are
hidden.  Only listed columns are released, so a new column stays out until someone
adds it here.

The secret reaches the executors as the value of a subquery, not as a literal, so
that it shows in no plan, log or history of Spark.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import ISO_DATE_PATTERN
from carelake.plans.conform import SYMPTOM_KEY_NAMES

#: Session setting that holds the secret; Spark hides the values of settings with such names.
SECRET_SETTING = "spark.carelake.release.secret"

#: People born earlier may be 90 or older.
FIRST_BIRTH_YEAR = 1937
OLDEST_AGE = 89

_BLOCK = 64  # bytes in one block of SHA-256


class Pseudonyms:
    """Keyed digests of ids.  ``kind`` keeps the ids of patients, visits and others apart."""

    def __init__(self, spark: SparkSession, secret: str) -> None:
        if not secret:
            raise ValueError("pseudonyms need a secret")
        raw = secret.encode()
        key = (hashlib.sha256(raw).digest() if len(raw) > _BLOCK else raw).ljust(_BLOCK, b"\0")
        pads = [bytearray(b ^ mask for b in key) for mask in (0x36, 0x5C)]
        # Rows given from Python stay out of the plan's text; a literal would not.
        self._pads = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")

    def of(self, kind: str, value: str) -> Column:
        """The pseudonym of the ids in a column; null stays null."""
        inner, outer = (self._pads.select(c).scalar() for c in ("inner_pad", "outer_pad"))
        text = F.concat(F.lit(f"{kind}:"), F.col(value)).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def real_year(text: str) -> Column:
    """The year of a real date written as YYYY-MM-DD, else null."""
    value = F.col(text)
    return F.when(value.rlike(ISO_DATE_PATTERN), F.year(F.try_to_date(value, "yyyy-MM-dd")))


def _known_age(text: str) -> Column:
    """An age in years, null if it is over the oldest that is shown or no number."""
    age = F.col(text).try_cast("int")
    return F.when(age.between(0, OLDEST_AGE), age)


def released_patients(patients: DataFrame, names: Pseudonyms) -> DataFrame:
    """Pseudonym, years of birth and death, and coarse attributes; equal conformed rows count once."""
    born = real_year("birth_date")
    return patients.dropDuplicates().select(
        names.of("patient", "patient_id").alias("pseudonym"),
        F.when(born >= FIRST_BIRTH_YEAR, born).alias("birth_year"),
        real_year("death_date").alias("death_year"),
        "sex",
        "race",
        "ethnicity",
        "marital_status",
        "state",
    )


def released_conditions(conditions: DataFrame, names: Pseudonyms) -> DataFrame:
    return conditions.dropDuplicates().select(
        names.of("patient", "patient_id").alias("pseudonym"),
        names.of("visit", "encounter_id").alias("visit"),
        F.year("onset_date").alias("onset_year"),
        F.year("resolved_date").alias("resolved_year"),
        "conditions_source_code",
        "conditions_normalized_description",
    )


def released_medications(medications: DataFrame, names: Pseudonyms) -> DataFrame:
    def year(text: str) -> Column:
        """Export times begin with their date."""
        return F.year(F.try_to_date(F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(T.*)?$", 1), "yyyy-MM-dd"))

    return medications.dropDuplicates().select(
        names.of("patient", "patient_id").alias("pseudonym"),
        names.of("visit", "encounter_id").alias("visit"),
        names.of("payer", "provider_id").alias("payer"),
        year("dispensing_date").alias("dispensing_year"),
        year("medication_stop_date").alias("stop_year"),
        "medication_source_code",
        "medication_source_description",
        "base_cost",
        "payer_coverage",
        "quantity",
        "total_cost",
        "medication_reason_code",
        "medication_reason_description",
    )


def released_encounters(encounters: DataFrame, names: Pseudonyms) -> DataFrame:
    return encounters.dropDuplicates().select(
        names.of("patient", "patient_id").alias("pseudonym"),
        names.of("visit", "encounter_id").alias("visit"),
        names.of("facility", "facility_id").alias("facility"),
        names.of("provider", "attending_provider_id").alias("provider"),
        names.of("payer", "attending_provider_name").alias("payer"),
        F.year("encounter_start_date").alias("start_year"),
        F.year("encounter_end_date").alias("end_year"),
        "encounter_type",
        "admit_source_code",
        "admit_source_description",
        "charge_amount",
        "allowed_amount",
        "paid_amount",
        "primary_diagnosis_code",
        "primary_diagnosis_description",
    )


def released_symptoms(symptoms: DataFrame, names: Pseudonyms) -> DataFrame:
    """Symptom reports with their scores; ages of 90 and over are null."""
    return symptoms.select(
        names.of("patient", "patient_id").alias("pseudonym"),
        "gender",
        "race",
        "ethnicity",
        _known_age("observations_age_start").alias("observations_age_start"),
        _known_age("observations_age_end").alias("observations_age_end"),
        *[F.col(f"`{c}`") for c in symptoms.columns if c not in SYMPTOM_KEY_NAMES],
    )


def write_release(conformed: Mapping[str, DataFrame], target: str, secret: str | None = None) -> None:
    """Write the five released tables as Parquet folders below ``target``.

    ``conformed`` has the conformed tables by name.  With the same secret, later
    releases use the same pseudonyms; without one, a random secret is used and
    forgotten.
    """
    spark = conformed["patients"].sparkSession
    names = Pseudonyms(spark, secret or secrets.token_hex(32))
    steps = {
        "patients": released_patients,
        "conditions": released_conditions,
        "medications": released_medications,
        "encounters": released_encounters,
        "symptoms": released_symptoms,
    }
    for table, step in steps.items():
        step(conformed[table], names).write.parquet(f"{target}/{table}")


# The released patients, but for their pseudonyms.
RELEASED_PATIENTS_SQL = """
SELECT CASE WHEN year(b) >= 1937 THEN CAST(year(b) AS INTEGER) END AS birth_year,
  CAST(year(d) AS INTEGER) AS death_year, sex, race, ethnicity, marital_status, state
FROM (SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(birth_date AS DATE) END AS b,
        CASE WHEN regexp_full_match(death_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(death_date AS DATE) END AS d
      FROM (SELECT DISTINCT * FROM conformed_patients))
"""
