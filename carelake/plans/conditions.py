"""Conditions across patients: what occurs together, how long episodes last, and how common each condition is."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import percentage
from carelake.plans.conform import CONFORMED_CONDITIONS_SQL, conform_conditions, conform_patients
from carelake.plans.patients import CONFORMED_PATIENTS_SQL

#: Size of the length summaries.  Ranks taken from them are off by about 0.2 %, and never 1 % in practice.
SUMMARY_SIZE = 2000


def comorbidity_pairs(conditions: DataFrame) -> DataFrame:
    """Pairs of conditions that some patient has both of, and how far that exceeds chance.

    ``lift`` is the number of patients with both, divided by the number to expect
    if the two were independent among patients with any condition.

    Each patient is reduced to one sorted set of codes, inside the map tasks
    first, so heavy patients and repeated episodes cost little.  The set then
    yields its pairs row by row, each code also paired with itself, and equal
    pairs are counted inside the map tasks before they are shuffled.  A patient's
    pairs are bounded by the code list, not by the number of episodes.
    """
    episodes = conform_conditions(conditions).where("patient_id IS NOT NULL AND conditions_source_code IS NOT NULL")
    patients = episodes.groupBy("patient_id").agg(
        F.sort_array(F.collect_set("conditions_source_code")).alias("codes")
    )
    first = patients.select("codes", F.posexplode("codes").alias("place", "condition_a"))
    rest = F.slice("codes", F.col("place") + 1, F.size("codes"))
    pairs = first.select("condition_a", F.explode(rest).alias("condition_b"))
    counts = pairs.groupBy("condition_a", "condition_b").agg(F.count(F.lit(1)).alias("patients_both"))
    single = counts.where("condition_a = condition_b")
    n = patients.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (
        counts.where("condition_a < condition_b")
        .join(single.select("condition_a", F.col("patients_both").alias("patients_a")), "condition_a")
        .join(single.select("condition_b", F.col("patients_both").alias("patients_b")), "condition_b")
        .select(
            "condition_a",
            "condition_b",
            "patients_a",
            "patients_b",
            "patients_both",
            (
                F.col("patients_both").cast("double") * n / (F.col("patients_a").cast("double") * F.col("patients_b"))
            ).alias("lift"),
        )
    )


def episode_length_summaries(conditions: DataFrame, run_date: date) -> DataFrame:
    """Per condition code and year of onset: episodes, ongoing ones and a summary of their lengths in days.

    Equal rows count once; ongoing episodes last up to ``run_date``.  The summaries
    are KLL sketches of a few kilobytes.  They can be stored and merged later, so
    a new year needs no old episodes.
    """
    episodes = conform_conditions(conditions).dropDuplicates()
    days = F.datediff(F.coalesce("resolved_date", F.lit(run_date)), "onset_date").cast("bigint")
    return episodes.groupBy(
        F.col("conditions_source_code").alias("condition_code"), F.year("onset_date").alias("onset_year")
    ).agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if(F.col("resolved_date").isNull()).alias("ongoing"),
        F.kll_sketch_agg_bigint(days, SUMMARY_SIZE).alias("lengths"),
    )


def length_quantiles(summaries: DataFrame) -> DataFrame:
    """Merge the summaries of each condition code and take the median, 90 % and 99 % quantile."""
    merged = summaries.groupBy("condition_code").agg(
        F.sum("episodes").alias("episodes"),
        F.sum("ongoing").alias("ongoing"),
        F.kll_merge_agg_bigint("lengths", SUMMARY_SIZE).alias("lengths"),
    )
    quantiles = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return merged.select(
        "condition_code",
        "episodes",
        "ongoing",
        *[F.kll_sketch_get_quantile_bigint("lengths", F.lit(q)).alias(name) for name, q in quantiles.items()],
    )


def condition_duration_quantiles(conditions: DataFrame, run_date: date) -> DataFrame:
    """Median and upper quantiles of episode length per condition code, from merged yearly summaries."""
    return length_quantiles(episode_length_summaries(conditions, run_date))


def _lifetimes(patients: DataFrame, gender: DataFrame, last_year: int) -> DataFrame:
    """Per patient: ``born``, the last year whose end the patient saw (``alive``), and all recorded ``sexes``.

    Of several dates the earliest counts; patients without a readable birth date are left out.
    """

    def year(text: str) -> Column:
        return F.year(F.when(F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")))

    people = conform_patients(patients, gender).where("patient_id IS NOT NULL").groupBy("patient_id")
    return people.agg(
        F.min(year("birth_date")).alias("born"),
        F.least(F.min(year("death_date")) - 1, F.lit(last_year)).alias("alive"),
        F.collect_set(F.struct("sex")).alias("sexes"),
    ).where("born <= alive")


def condition_prevalence(patients: DataFrame, gender: DataFrame, conditions: DataFrame, last_year: int) -> DataFrame:
    """Share of the living patients who have each condition at the end of each year, by age group and sex.

    Years are judged on 31 December, up to ``last_year``.  Patients with several
    recorded sexes count under each.  Patients are counted per year of birth and
    death before these few rows are spread over the years they lived in.
    """
    people = _lifetimes(patients, gender, last_year)
    age_group = (F.floor((F.col("year") - F.col("born")) / 10) * 10).cast("int").alias("age_group")
    cohorts = people.select("born", "alive", F.explode("sexes").alias("s")).groupBy("born", "alive", "s.sex")
    population = (
        cohorts.agg(F.count(F.lit(1)).alias("n"))
        .select("born", "sex", "n", F.explode(F.sequence("born", "alive")).alias("year"))
        .groupBy("year", age_group, "sex")
        .agg(F.sum("n").alias("population"))
    )
    episodes = conform_conditions(conditions).select(
        "patient_id",
        F.col("conditions_source_code").alias("condition_code"),
        F.year("onset_date").alias("since"),
        (F.year("resolved_date") - 1).alias("until"),
    )
    lived = episodes.where("condition_code IS NOT NULL AND since IS NOT NULL").dropDuplicates().join(people, "patient_id")
    lived = lived.withColumns({"since": F.greatest("since", "born"), "until": F.least("until", "alive")})
    cases = (
        lived.where("since <= until")
        .withColumn("year", F.explode(F.sequence("since", "until")))
        .dropDuplicates(["patient_id", "condition_code", "year"])
        .select("year", "born", "condition_code", F.explode("sexes").alias("s"))
        .groupBy("year", age_group, "s.sex", "condition_code")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in ("year", "age_group", "sex")]
    return cases.alias("c").join(population.alias("p"), same).select(
        "c.year", "c.age_group", "c.sex", "condition_code", "cases", "population",
        percentage("cases", "population").alias("prevalence_percent"),
    )


def condition_prevalence_sql(last_year: int) -> str:
    """The same shares, judging every patient on every 31 December."""

    def day(text: str) -> str:
        return f"min(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END)"

    return f"""
WITH c AS ({CONFORMED_PATIENTS_SQL}),
b AS (SELECT patient_id, {day('birth_date')} AS born, {day('death_date')} AS died FROM c GROUP BY 1),
y AS (SELECT CAST(unnest(range(1850, {last_year + 1})) AS INTEGER) AS year),
l AS (SELECT y.year, b.patient_id, s.sex, CAST(date_diff('year', b.born, make_date(y.year, 12, 31)) // 10 * 10 AS INTEGER) AS age_group
      FROM b JOIN y ON b.born <= make_date(y.year, 12, 31) AND (b.died IS NULL OR b.died > make_date(y.year, 12, 31))
      JOIN (SELECT DISTINCT patient_id, sex FROM c) s ON s.patient_id = b.patient_id),
n AS (SELECT year, age_group, sex, count(*) AS population FROM l GROUP BY 1, 2, 3),
e AS (SELECT l.year, l.age_group, l.sex, k.conditions_source_code AS condition_code, count(DISTINCT l.patient_id) AS cases
      FROM l JOIN ({CONFORMED_CONDITIONS_SQL}) k ON k.patient_id = l.patient_id
        AND k.onset_date <= make_date(l.year, 12, 31) AND (k.resolved_date IS NULL OR k.resolved_date > make_date(l.year, 12, 31))
      GROUP BY 1, 2, 3, 4)
SELECT e.year, e.age_group, e.sex, condition_code, cases, CAST(population AS BIGINT) AS population,
  CAST(cases * 100 AS DOUBLE) / population AS prevalence_percent
FROM e JOIN n ON e.year = n.year AND e.age_group = n.age_group AND e.sex IS NOT DISTINCT FROM n.sex
"""


COMORBIDITY_PAIRS_SQL = f"""
WITH e AS (SELECT DISTINCT patient_id, conditions_source_code AS code FROM ({CONFORMED_CONDITIONS_SQL})),
s AS (SELECT code, count(*) AS n FROM e GROUP BY code),
b AS (SELECT x.code AS condition_a, y.code AS condition_b, count(*) AS n
      FROM e x JOIN e y ON x.patient_id = y.patient_id AND x.code < y.code GROUP BY 1, 2)
SELECT b.condition_a, b.condition_b, CAST(p.n AS BIGINT) AS patients_a, CAST(q.n AS BIGINT) AS patients_b,
  CAST(b.n AS BIGINT) AS patients_both,
  b.n::DOUBLE * (SELECT count(DISTINCT patient_id) FROM e) / (p.n::DOUBLE * q.n) AS lift
FROM b JOIN s p ON p.code = b.condition_a JOIN s q ON q.code = b.condition_b
"""
