"""Ready-to-run jobs over a folder of raw tables.

Each job takes a Spark session and a folder holding the raw sources as
``<name>.parquet`` (patients, patient_gender, conditions, medications, symptoms,
encounters) and returns the lazy result DataFrame of one question or step.
Jobs that write (warehouse appends, check-result stores) write under a fresh
folder in the session's checkpoint directory, the cluster's shared storage.

Jobs that return timestamps pin the session time zone to UTC so that reported
instants read the same everywhere.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.quality import store_check_results as store_results
from carelake.plans import (
    care,
    checks,
    conditions,
    conform,
    daily,
    medications,
    patients,
    profiling,
    release,
    symptoms,
    treatment,
    visits,
    wide,
)
from carelake.sources.files import SOURCE_NAMES, load_tables, parquet_sources
from carelake.sources.warehouse import ParquetWarehouse, publish_tables

# Run time used by the stored-check-results job.
CHECK_RUN_TIME = datetime(2026, 12, 31, 23, 0, 0, tzinfo=timezone.utc)

# Date up to which ongoing condition episodes are counted.
RUN_DATE = date(2026, 12, 31)

# Tables appended before the stop in the rerun job.
STOPPED_AFTER = 3


def _utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _t(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return load_tables(spark, folder, names)


def _conformed_patients(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder, "patients", "patient_gender")
    return conform.conform_patients(t["patients"], t["patient_gender"])


# ---- conforming -------------------------------------------------------------

def conform_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patients renamed and cleaned, sex taken from the lookup matched on lower-cased ids."""
    return _conformed_patients(spark, folder)


def conform_patients_exact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Patients conformed with the sex lookup matched on exact, case-sensitive ids."""
    t = _t(spark, folder, "patients", "patient_gender")
    return conform.conform_patients(t["patients"], t["patient_gender"], normalize_keys=False)


def conform_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Condition episodes under warehouse names with lower-cased patient and visit ids."""
    return conform.conform_conditions(_t(spark, folder, "conditions")["conditions"])


def conform_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensings under warehouse names, ids lower-cased, reason code as an integer."""
    return conform.conform_medications(_t(spark, folder, "medications")["medications"])


def conform_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Visits under warehouse names, ids lower-cased, diagnosis code as an integer."""
    _utc(spark)
    return conform.conform_encounters(_t(spark, folder, "encounters")["encounters"])


def conform_symptoms(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom scores pivoted per pathology and symptom, pathologies discovered from the data."""
    return conform.conform_symptoms(_t(spark, folder, "symptoms")["symptoms"])


def conform_symptoms_fixed_pathologies(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom scores pivoted for the fixed pathology list, compared as numbers."""
    return conform.conform_symptoms(_t(spark, folder, "symptoms")["symptoms"], conform.PATHOLOGIES)


def conform_symptoms_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom scores pivoted for the fixed pathology list, kept and compared as text."""
    return conform.conform_symptoms(_t(spark, folder, "symptoms")["symptoms"], conform.PATHOLOGIES, numeric=False)


# ---- patients ---------------------------------------------------------------

def distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patient records, distinct people and surplus duplicate records."""
    return patients.distinct_patients(_conformed_patients(spark, folder))


def race_sex_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients per race and sex, with chart label and rounded text."""
    return patients.race_sex_distribution(_conformed_patients(spark, folder), 0)


def race_sex_distribution_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Race and sex shares with a correction of 8 taken off the denominator."""
    return patients.race_sex_distribution(_conformed_patients(spark, folder), 8)


def race_sex_distribution_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Race and sex shares counting each identity once."""
    return patients.race_sex_distribution(patients.deduplicate_patients(_conformed_patients(spark, folder)), 0)


def patient_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identities held by two or more patient records."""
    return patients.patient_duplicate_groups(_conformed_patients(spark, folder))


def deduplicate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """One patient record per identity, the one with the smallest patient id."""
    return patients.deduplicate_patients(_conformed_patients(spark, folder))


def shared_identifier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Identity numbers held by two or more distinct patients."""
    return patients.shared_identifier_groups(_t(spark, folder, "patients")["patients"])


def sex_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How well the sex lookup covers the patients, with and without ignoring id case."""
    t = _t(spark, folder, "patients", "patient_gender")
    return patients.sex_lookup_coverage(t["patients"], t["patient_gender"])


def patient_gender_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose sex lookup rows disagree."""
    return patients.gender_conflicts(_t(spark, folder, "patient_gender")["patient_gender"])


def patients_without_records(spark: SparkSession, folder: str) -> DataFrame:
    """Patients lacking conditions, medications or symptom reports."""
    t = _t(spark, folder, "patients", "conditions", "medications", "symptoms")
    return patients.patients_without_records(t["patients"], t["conditions"], t["medications"], t["symptoms"])


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Patient records grouped into people through shared identifiers, transitively."""
    return patients.patient_identity_clusters(_conformed_patients(spark, folder))


# ---- symptoms ---------------------------------------------------------------

def _symptoms(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "symptoms")["symptoms"]


def symptom_items(spark: SparkSession, folder: str) -> DataFrame:
    """Packed symptom lists unpacked into items with name and score text."""
    return symptoms.symptom_items(_symptoms(spark, folder))


def symptom_max_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Largest score per symptom name, report group and pathology."""
    return symptoms.symptom_max_by_name(_symptoms(spark, folder))


def symptoms_all_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Report groups whose four tracked symptom scores all reach 30."""
    return symptoms.symptoms_all_at_least(_symptoms(spark, folder), 30)


def symptom_threshold_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of patients whose four tracked symptom scores all reach 30."""
    t = _t(spark, folder, "patients", "symptoms")
    return symptoms.symptom_threshold_share(t["patients"], t["symptoms"], 30)


def symptom_threshold_by_pathology(spark: SparkSession, folder: str) -> DataFrame:
    """Per pathology, the share of its patients whose four scores all reach 30."""
    return symptoms.symptom_threshold_by_pathology(_symptoms(spark, folder), 30)


def malformed_symptom_items(spark: SparkSession, folder: str) -> DataFrame:
    """Packed items that yield no name and score, with their counts."""
    return symptoms.malformed_symptom_items(_symptoms(spark, folder))


def symptom_output_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Pathologies a pivot would discover, their column prefixes and collisions."""
    return symptoms.symptom_output_columns(_symptoms(spark, folder))


# ---- medications ------------------------------------------------------------

def _medications(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "medications")["medications"]


def medications_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensing points per start time and medication, repeated rows removed."""
    _utc(spark)
    return medications.medications_over_time(_medications(spark, folder))


def distinct_medications_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct medications and dispensings per UTC day, repeated rows removed."""
    return medications.distinct_medications_per_day(_medications(spark, folder))


def approx_distinct_medications_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched estimate of distinct medications per UTC day."""
    return medications.approx_distinct_medications_per_day(_medications(spark, folder))


def medication_time_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per medication, first and last dispensing, dispensings and patients."""
    _utc(spark)
    return medications.medication_time_span(_medications(spark, folder))


def medication_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated dispensing rows counted before and after removal."""
    return medications.medication_duplicate_counts(_medications(spark, folder))


def repeated_medication_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensing rows present more than once, with their copies."""
    return medications.repeated_medication_rows(_medications(spark, folder))


def medications_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The dispensing export with exactly repeated rows removed."""
    return medications.deduplicated_medications(_medications(spark, folder))


def distinct_medications(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct medications ever dispensed."""
    return medications.distinct_medications(_medications(spark, folder))


def medication_rows_for_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed dispensings of the most dispensed medication."""
    return medications.medication_rows_for_drug(_medications(spark, folder))


def typed_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed dispensings with typed times, money and quantities."""
    _utc(spark)
    return medications.typed_medications(_medications(spark, folder))


def unparsed_medication_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Start and stop texts that are not valid timestamps, with counts."""
    return medications.unparsed_medication_dates(_medications(spark, folder))


def medication_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupted treatment: per patient and drug, the gaps between dispensings."""
    _utc(spark)
    return treatment.medication_gaps(_medications(spark, folder))


def treatment_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """In which order patients get the drugs for a condition, and how many follow each path."""
    _utc(spark)
    return treatment.treatment_pathways(_medications(spark, folder))


def concurrent_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, the most different drugs taken at once, and since when."""
    _utc(spark)
    return treatment.concurrent_medications(_medications(spark, folder))


# ---- profiles ---------------------------------------------------------------

def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every column of every raw source."""
    return profiling.raw_null_profile(load_tables(spark, folder))


def id_uniqueness_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Uniqueness of lower-cased patient and visit ids where they are keys."""
    return profiling.id_uniqueness_checks(_t(spark, folder, "patients", "patient_gender", "encounters"))


def patient_id_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """How inconsistently each source cases its patient ids."""
    return profiling.patient_id_case_report(load_tables(spark, folder))


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose patient or visit cannot be found, ignoring id case."""
    return profiling.orphan_records(load_tables(spark, folder))


def uncastable_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code values that do not become integers, and those beyond 32 bits."""
    return profiling.uncastable_codes(_t(spark, folder, "patients", "medications", "encounters"))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched estimate of distinct patients referenced by each source."""
    return profiling.approx_distinct_patients(load_tables(spark, folder))


# ---- checks -----------------------------------------------------------------

def validate_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patient check suite on conformed patients, one row per rule."""
    return checks.validate_patients(_conformed_patients(spark, folder))


def validate_raw_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patient check suite on the raw export under raw column names."""
    return checks.validate_raw_patients(_t(spark, folder, "patients")["patients"])


def failing_patient_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every conformed patient row that breaks a rule of the suite."""
    t = _t(spark, folder, "patients", "patient_gender")
    return checks.failing_patient_rows(t["patients"], t["patient_gender"])


def store_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """The suite's results stored under the run name and read back."""
    _utc(spark)
    store = daily.shared_folder(spark, "check-results")
    return store_results(checks.validate_patients(_conformed_patients(spark, folder)), store, CHECK_RUN_TIME)


# ---- wide table -------------------------------------------------------------

def _wide_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return _t(spark, folder, "patients", "patient_gender", "conditions", "medications", "symptoms")


def build_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide patient table: conditions, medications and symptom groups per patient."""
    t = _wide_inputs(spark, folder)
    return wide.build_wide_table(t["patients"], t["patient_gender"], t["conditions"], t["medications"], t["symptoms"])


def wide_fanout_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, the wide-table rows the joins will produce."""
    t = _wide_inputs(spark, folder)
    return wide.wide_fanout_per_patient(
        t["patients"], t["patient_gender"], t["conditions"], t["medications"], t["symptoms"]
    )


def wide_table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Total and largest per-patient wide-table rows, without building it."""
    return wide.wide_table_size(wide_fanout_per_patient(spark, folder))


# ---- warehouse --------------------------------------------------------------

def _warehouse(spark: SparkSession) -> ParquetWarehouse:
    return ParquetWarehouse(daily.shared_folder(spark, "warehouse"))


def publish_conformed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Append the five conformed tables to a fresh warehouse; rows written each."""
    raw = load_tables(spark, folder)
    written = publish_tables(daily.conform_all(raw), _warehouse(spark), daily.WAREHOUSE_SCHEMA, daily.PUBLISH_ORDER[:5])
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


def publish_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the wide table to a fresh warehouse; rows written."""
    wh = _warehouse(spark)
    rows = wh.append(build_wide_table(spark, folder), f"{daily.WAREHOUSE_SCHEMA}.wide_table")
    return spark.createDataFrame([("wide_table", rows)], "table_name string, rows_written bigint")


def append_table_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Append the conformed visits to an empty warehouse table twice, read it back."""
    _utc(spark)
    wh = _warehouse(spark)
    table = f"{daily.WAREHOUSE_SCHEMA}.encounters"
    visits = conform_encounters(spark, folder)
    wh.append(visits, table)
    wh.append(visits, table)
    return wh.read(spark, table)


def daily_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """One full daily run over the raw tables in ``folder`` into a fresh warehouse."""
    return daily.run_daily_etl(
        spark,
        parquet_sources(folder, SOURCE_NAMES),
        _warehouse(spark),
        CHECK_RUN_TIME,
        daily.shared_folder(spark, "check-results"),
    )


def daily_etl_rerun(spark: SparkSession, folder: str, stopped_after: int = STOPPED_AFTER) -> DataFrame:
    """A run that appended only its first ``stopped_after`` tables, then a full
    rerun on the same inputs; reports each warehouse table's row count."""
    wh = _warehouse(spark)
    results = daily.shared_folder(spark, "check-results")
    sources = parquet_sources(folder, SOURCE_NAMES)
    daily.run_daily_etl(spark, sources, wh, CHECK_RUN_TIME, results, tables=daily.PUBLISH_ORDER[:stopped_after])
    daily.run_daily_etl(spark, sources, wh, CHECK_RUN_TIME, results)
    return daily.warehouse_row_counts(spark, wh)


def deidentified_release(spark: SparkSession, folder: str) -> DataFrame:
    """The five conformed tables released for research under pseudonyms; returns the released patients.

    The secret behind the pseudonyms is the session setting ``spark.carelake.release.secret``;
    without it, each release has a new one, and releases cannot be linked.
    """
    _utc(spark)
    target = daily.shared_folder(spark, "release")
    secret = spark.conf.get(release.SECRET_SETTING, None)
    release.write_release(daily.conform_all(load_tables(spark, folder)), target, secret)
    return spark.read.parquet(f"{target}/patients")


# ---- visits -----------------------------------------------------------------

def encounter_cost_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and claimed, covered and uncovered cost per payer and year."""
    _utc(spark)
    return visits.encounter_cost_by_payer(_t(spark, folder, "encounters")["encounters"])


def condition_episode_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Episodes, ongoing episodes and episode lengths per condition."""
    return visits.condition_episode_lengths(_t(spark, folder, "conditions")["conditions"])


def visit_class_mix_per_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Visit classes per facility with their shares and the busiest class."""
    return visits.visit_class_mix_per_facility(_t(spark, folder, "encounters")["encounters"])


def medication_cost_by_visit_class(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensings, medications, patients and dispensing cost per visit class."""
    t = _t(spark, folder, "medications", "encounters")
    return visits.medication_cost_by_visit_class(t["medications"], t["encounters"])


def readmission_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of visits after which the patient returns within 30 days, per facility and visit class."""
    _utc(spark)
    return visits.readmission_rates(_t(spark, folder, "encounters")["encounters"])


def facility_daily_census(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatients, admissions and discharges per facility and day."""
    _utc(spark)
    return visits.facility_daily_census(_t(spark, folder, "encounters")["encounters"])


# ---- conditions and care ----------------------------------------------------

def comorbidity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions that occur in the same patients, and how far beyond chance."""
    return conditions.comorbidity_pairs(_t(spark, folder, "conditions")["conditions"])


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Share of living patients with each condition at the end of each year, by age group and sex."""
    t = _t(spark, folder, "patients", "patient_gender", "conditions")
    return conditions.condition_prevalence(*t.values(), RUN_DATE.year)


def condition_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper quantiles of episode length per condition, from merged summaries."""
    return conditions.condition_duration_quantiles(_t(spark, folder, "conditions")["conditions"], RUN_DATE)


def patient_care_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per patient with visits, conditions, medications, pathologies and costs."""
    _utc(spark)
    t = _t(spark, folder, "patients", "encounters", "conditions", "medications", "symptoms")
    return care.patient_care_summary(*t.values())


# ---- the same results stated in SQL over the raw tables -----------------------

CONDITION_PREVALENCE_SQL = conditions.condition_prevalence_sql(RUN_DATE.year)


def _conformed_counts_sql() -> str:
    from carelake.plans.conform import CONFORMED_CONDITIONS_SQL, CONFORMED_ENCOUNTERS_SQL
    from carelake.plans.medications import CONFORMED_MEDICATIONS_SQL
    from carelake.plans.patients import CONFORMED_PATIENTS_SQL

    groups = (
        "SELECT DISTINCT lower(PATIENT), GENDER, RACE, ETHNICITY, AGE_BEGIN, AGE_END "
        "FROM symptoms WHERE SYMPTOMS IS NOT NULL"
    )
    parts = [
        ("patients", CONFORMED_PATIENTS_SQL),
        ("conditions", CONFORMED_CONDITIONS_SQL),
        ("medications", CONFORMED_MEDICATIONS_SQL),
        ("encounters", CONFORMED_ENCOUNTERS_SQL),
        ("symptoms", groups),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM ({sql})" for name, sql in parts
    )


PUBLISHED_ROW_COUNTS_SQL = _conformed_counts_sql()

WIDE_ROWS_WRITTEN_SQL = (
    f"SELECT 'wide_table' AS table_name, wide_rows AS rows_written FROM ({wide.WIDE_TABLE_SIZE_SQL})"
)

DAILY_RUN_ROWS_SQL = f"{PUBLISHED_ROW_COUNTS_SQL}\nUNION ALL\n{WIDE_ROWS_WRITTEN_SQL}"

RERUN_ROWS_PRESENT_SQL = f"""
SELECT table_name, CAST(rows_written * CASE WHEN table_name IN
  ({", ".join(f"'{t}'" for t in daily.PUBLISH_ORDER[:STOPPED_AFTER])}) THEN 2 ELSE 1 END AS BIGINT) AS rows_present
FROM ({DAILY_RUN_ROWS_SQL})
"""

APPENDED_TWICE_SQL = (
    f"SELECT * FROM ({conform.CONFORMED_ENCOUNTERS_SQL})\nUNION ALL\nSELECT * FROM ({conform.CONFORMED_ENCOUNTERS_SQL})"
)


def _stored_results_sql() -> str:
    from carelake.operators.quality import run_name
    from carelake.plans.patients import CONFORMED_PATIENTS_SQL

    name = run_name(CHECK_RUN_TIME, checks.PATIENTS_SUITE.name)
    stamp = CHECK_RUN_TIME.strftime("%Y-%m-%d %H:%M:%S")
    return (
        f"SELECT '{name}' AS run_name, TIMESTAMP '{stamp}' AS run_time, * "
        f"FROM ({checks.patient_check_sql(CONFORMED_PATIENTS_SQL)})"
    )


STORED_CHECK_RESULTS_SQL = _stored_results_sql()
