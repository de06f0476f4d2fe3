"""Profiles of the raw sources: completeness, key quality, casing, links, casts.

Each profile scans a table once per question and reduces it with grouped or
global aggregates; per-table results are unioned into one report.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import double_to_bigint, lower_key, percentage, to_bigint_code, value_hash
from carelake.plans.conform import (
    CONDITION_COLUMNS,
    ENCOUNTER_COLUMNS,
    MEDICATION_COLUMNS,
    PATIENT_COLUMNS,
    SYMPTOM_COLUMNS,
)

# The patient id column of each raw source.
PATIENT_ID_COLUMNS = {
    "patients": "PATIENT_ID",
    "patient_gender": "Id",
    "conditions": "PATIENT",
    "medications": "PATIENT",
    "symptoms": "PATIENT",
    "encounters": "PATIENT",
}

# Primary keys checked for uniqueness once lower-cased.
PRIMARY_KEYS = (("patients", "PATIENT_ID"), ("patient_gender", "Id"), ("encounters", "Id"))

# Child-to-parent links: (child table, link, child column, parent table, parent column).
LINKS = (
    ("patient_gender", "patient", "Id", "patients", "PATIENT_ID"),
    ("conditions", "patient", "PATIENT", "patients", "PATIENT_ID"),
    ("medications", "patient", "PATIENT", "patients", "PATIENT_ID"),
    ("symptoms", "patient", "PATIENT", "patients", "PATIENT_ID"),
    ("encounters", "patient", "PATIENT", "patients", "PATIENT_ID"),
    ("conditions", "encounter", "ENCOUNTER", "encounters", "Id"),
    ("medications", "encounter", "ENCOUNTER", "encounters", "Id"),
)

# Columns the conforming steps cast to integers.
CAST_COLUMNS = (("patients", "FIPS"), ("medications", "REASONCODE"), ("encounters", "REASONCODE"))

_INT32_MIN, _INT32_MAX = -2147483648, 2147483647


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def raw_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column of every table: rows, nulls and null percentage.

    One aggregate per table computes every column's null count in a single scan.
    """
    parts = []
    for name, df in tables.items():
        stats = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
        )
        rows = stats.select(
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)
                    ]
                )
            ).alias("c"),
        )
        parts.append(
            rows.select(
                F.lit(name).alias("table_name"),
                "c.column_name",
                "row_count",
                "c.null_count",
                percentage("c.null_count", "row_count").alias("null_percent"),
            )
        )
    return _union(parts)


def _report_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    """The fixed rows of a report, so that an empty source still has its row."""
    return spark.createDataFrame(rows, schema)


def id_uniqueness_checks(tables: Mapping[str, DataFrame], keys=PRIMARY_KEYS) -> DataFrame:
    """Uniqueness of lower-cased primary keys; every copy of a repeated id counts.

    The key columns of all tables are stacked and grouped together, so the
    whole report is one chain of shuffles however many tables it covers.
    """
    ids = _union(
        [tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), lower_key(c).alias("id")) for t, c in keys]
    )
    per_id = ids.groupBy("table_name", "column_name", "id").agg(F.count(F.lit(1)).alias("n"))
    stats = per_id.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_count"),
        F.count("id").alias("distinct_ids"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))).alias("unexpected_count"),
    )
    spark = next(iter(tables.values())).sparkSession
    report = _report_rows(spark, list(keys), "table_name string, column_name string")
    zero = F.lit(0)
    out = report.join(stats, ["table_name", "column_name"], "left")
    unexpected = F.coalesce(F.col("unexpected_count"), zero).cast("bigint")
    return out.select(
        "table_name",
        "column_name",
        F.coalesce(F.col("row_count"), zero).cast("bigint").alias("row_count"),
        F.coalesce(F.col("null_count"), zero).cast("bigint").alias("null_count"),
        F.coalesce(F.col("distinct_ids"), zero).cast("bigint").alias("distinct_ids"),
        unexpected.alias("unexpected_count"),
        (unexpected == 0).alias("success"),
    )


def patient_id_case_report(tables: Mapping[str, DataFrame], columns=PATIENT_ID_COLUMNS) -> DataFrame:
    """How inconsistently each source cases its patient ids.

    The id columns of all sources are stacked, reduced to distinct raw
    spellings with their counts, then grouped by lower-cased form and table.
    """
    ids = _union([tables[t].select(F.lit(t).alias("table_name"), F.col(c).alias("raw")) for t, c in columns.items()])
    per_raw = ids.groupBy("table_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    per_lower = per_raw.groupBy("table_name", lower_key("raw").alias("low")).agg(
        F.sum("n").alias("n"),
        F.count("raw").alias("spellings"),
        F.sum(F.when(F.col("raw") != F.lower("raw"), F.col("n"))).alias("not_lower"),
    )
    stats = per_lower.groupBy("table_name").agg(
        F.sum("n").alias("row_count"),
        F.sum("not_lower").alias("not_lower_rows"),
        F.sum("spellings").alias("distinct_raw"),
        F.count("low").alias("distinct_lower"),
    )
    spark = next(iter(tables.values())).sparkSession
    report = _report_rows(spark, [(t,) for t in columns], "table_name string")
    out = report.join(stats, "table_name", "left")
    return out.select(
        "table_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("row_count", "not_lower_rows", "distinct_raw", "distinct_lower")
        ],
    )


def orphan_records(tables: Mapping[str, DataFrame], links=LINKS) -> DataFrame:
    """Child rows whose patient or visit id is null or has no parent row.

    All child id columns are stacked and reduced to (link, lower-cased id,
    rows) before one join with the stacked distinct parent ids, so the join
    moves one row per id, not per record, and every table is scanned once.
    """
    children = _union(
        [
            tables[child].select(
                F.lit(child).alias("table_name"),
                F.lit(link).alias("link"),
                F.lit(parent).alias("parent"),
                lower_key(ccol).alias("id"),
            )
            for child, link, ccol, parent, _ in links
        ]
    )
    per_id = children.groupBy("table_name", "link", "parent", "id").agg(F.count(F.lit(1)).alias("n"))
    parent_cols = list(dict.fromkeys((parent, pcol) for _, _, _, parent, pcol in links))
    parents = (
        _union([tables[p].select(F.lit(p).alias("parent"), lower_key(c).alias("id")) for p, c in parent_cols])
        .where(F.col("id").isNotNull())
        .distinct()
        .withColumn("found", F.lit(True))
    )
    stats = (
        per_id.join(parents, ["parent", "id"], "left")
        .groupBy("table_name", "link")
        .agg(F.sum("n").alias("row_count"), F.sum(F.when(F.col("found").isNull(), F.col("n"))).alias("orphan_count"))
    )
    spark = next(iter(tables.values())).sparkSession
    report = _report_rows(spark, [(c, link) for c, link, *_ in links], "table_name string, link string")
    out = report.join(stats, ["table_name", "link"], "left")
    return out.select(
        "table_name",
        "link",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("orphan_count"), F.lit(0)).cast("bigint").alias("orphan_count"),
    )


def uncastable_codes(tables: Mapping[str, DataFrame], columns=CAST_COLUMNS) -> DataFrame:
    """Per cast column: non-null values, values that do not become a bigint,
    and cast values outside the 32-bit range."""
    parts = []
    for table, col in columns:
        df = tables[table]
        is_text = df.schema[col].dataType.typeName() == "string"
        cast = to_bigint_code(col) if is_text else double_to_bigint(col)
        stats = df.select(F.col(col).alias("v"), cast.alias("c")).agg(
            F.count("v").alias("non_null_count"),
            F.count_if(F.col("v").isNotNull() & F.col("c").isNull()).alias("failed_count"),
            F.count_if((F.col("c") < _INT32_MIN) | (F.col("c") > _INT32_MAX)).alias("beyond_int32_count"),
        )
        parts.append(stats.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "*"))
    return _union(parts)


def approx_distinct_patients(
    tables: Mapping[str, DataFrame], columns=PATIENT_ID_COLUMNS, lg_config_k: int = 16
) -> DataFrame:
    """Estimated distinct lower-cased patient ids per source, from HLL sketches.

    ``lg_config_k=16`` gives a relative standard error of about 0.4%; below a
    few thousand ids the sketch keeps exact coupons, and the estimate is
    rounded to a whole count.  The id columns of all sources are stacked and
    sketched per table; sketches merge across tasks, so only one small sketch
    per table and task is shuffled, never the ids.
    """
    ids = _union([tables[t].select(F.lit(t).alias("table_name"), lower_key(c).alias("id")) for t, c in columns.items()])
    est = ids.groupBy("table_name").agg(F.hll_sketch_estimate(F.hll_sketch_agg(value_hash("id"), lg_config_k)).alias("e"))
    spark = next(iter(tables.values())).sparkSession
    report = _report_rows(spark, [(t,) for t in columns], "table_name string")
    return report.join(est, "table_name", "left").select(
        "table_name", F.coalesce(F.round("e"), F.lit(0.0)).cast("double").alias("estimate")
    )


def null_profile_sql(columns: Mapping[str, list[str]]) -> str:
    """SQL for the null profile, given each table's columns."""
    parts = []
    for t, cols in columns.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
                f"CASE WHEN count(*) = 0 THEN NULL ELSE "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) * 100 AS DOUBLE) / count(*) END AS null_percent "
                f"FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


ID_UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count,
  CAST(count(DISTINCT lower({c})) AS BIGINT) AS distinct_ids,
  CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND lower({c}) IN
    (SELECT lower({c}) FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
    AS unexpected_count,
  count(*) FILTER (WHERE {c} IS NOT NULL AND lower({c}) IN
    (SELECT lower({c}) FROM {t} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) = 0 AS success
FROM {t}"""
    for t, c in PRIMARY_KEYS
)

PATIENT_ID_CASE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {c} <> lower({c})) AS BIGINT) AS not_lower_rows,
  CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_raw,
  CAST(count(DISTINCT lower({c})) AS BIGINT) AS distinct_lower
FROM {t}"""
    for t, c in PATIENT_ID_COLUMNS.items()
)

ORPHAN_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}' AS table_name, '{link}' AS link, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE {cc} IS NULL OR lower({cc}) NOT IN
    (SELECT lower({pc}) FROM {pt} WHERE {pc} IS NOT NULL)) AS BIGINT) AS orphan_count
FROM {ct}"""
    for ct, link, cc, pt, pc in LINKS
)

UNCASTABLE_CODES_SQL = """
SELECT 'patients' AS table_name, 'FIPS' AS column_name, CAST(count(FIPS) AS BIGINT) AS non_null_count,
  CAST(count(*) FILTER (WHERE FIPS IS NOT NULL AND TRY_CAST(trunc(TRY_CAST(FIPS AS DECIMAL(38,18))) AS BIGINT) IS NULL)
    AS BIGINT) AS failed_count,
  CAST(count(*) FILTER (WHERE TRY_CAST(trunc(TRY_CAST(FIPS AS DECIMAL(38,18))) AS BIGINT)
    NOT BETWEEN -2147483648 AND 2147483647) AS BIGINT) AS beyond_int32_count
FROM patients
UNION ALL
SELECT 'medications', 'REASONCODE', CAST(count(REASONCODE) AS BIGINT),
  CAST(count(*) FILTER (WHERE REASONCODE IS NOT NULL
    AND TRY_CAST(trunc(TRY_CAST(REASONCODE AS DECIMAL(38,18))) AS BIGINT) IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE TRY_CAST(trunc(TRY_CAST(REASONCODE AS DECIMAL(38,18))) AS BIGINT)
    NOT BETWEEN -2147483648 AND 2147483647) AS BIGINT)
FROM medications
UNION ALL
SELECT 'encounters', 'REASONCODE', CAST(count(REASONCODE) AS BIGINT),
  CAST(count(*) FILTER (WHERE REASONCODE IS NOT NULL AND TRY_CAST(trunc(REASONCODE) AS BIGINT) IS NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE TRY_CAST(trunc(REASONCODE) AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647)
    AS BIGINT)
FROM encounters
"""

# Raw columns of each source, in source order.
RAW_COLUMNS = {
    "patients": list(PATIENT_COLUMNS),
    "patient_gender": ["Id", "GENDER"],
    "conditions": list(CONDITION_COLUMNS),
    "medications": list(MEDICATION_COLUMNS),
    "symptoms": list(SYMPTOM_COLUMNS),
    "encounters": list(ENCOUNTER_COLUMNS),
}

RAW_NULL_PROFILE_SQL = null_profile_sql(RAW_COLUMNS)
