"""Readers for the raw exports and the named bundle of a daily run.

Every reader is lazy: it returns a DataFrame whose scan Catalyst can prune and
filter.  CSV exports are read with every column as a string and empty fields as
null, exactly as delivered; typing happens afterwards with ``try_`` casts so a
bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The six raw sources of the daily job, in reading order.
SOURCE_NAMES = ("patients", "patient_gender", "conditions", "medications", "symptoms", "encounters")


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, **options) -> DataFrame:
    """Read headed CSV; every column is a string and empty fields are null.

    ``path`` may be a file, a folder, a glob or a list of them.  Files stay splittable, so one
    large export is read by many tasks; pass ``multiLine="true"`` for exports
    whose quoted fields contain line breaks (such files are read whole).

    With a declared ``schema`` no pass over the files is needed to learn the
    columns, and every file's header is checked against the schema's names, so
    an export with moved or renamed columns fails instead of being misread.
    """
    opts = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
    opts.update(options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_by_name(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read headed CSV files whose headers may differ, each by its own header.

    Files with equal headers are read together, and the groups are united by
    column name; columns that a file lacks are null there.  Only the first line of
    each file is read to learn its header.
    """
    files = [unquote(file) for file in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        first_lines = list(pool.map(lambda file: spark.read.text(file).first(), files))
    groups: dict[str, list[str]] = {}
    for file, line in zip(files, first_lines):
        if line is not None:
            groups.setdefault(line.value, []).append(file)
    if len(groups) < 2:
        return read_csv(spark, path, **options)
    parts = [read_csv(spark, group, **options) for group in groups.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV into typed columns bound by header name.

    Without a schema, types are inferred.  With one, each file's own header tells
    its columns, so a reordered file does not silently swap them; values that do
    not fit the type become null.
    """
    if schema is None:
        return read_csv(spark, path, inferSchema="true")
    raw = read_csv_by_name(spark, path)
    return raw.select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet through the default source (schema from the footers)."""
    return spark.read.parquet(path)


@dataclass(frozen=True)
class SourceSpec:
    """Where one raw source lives and how to read it.

    ``format`` is ``csv``, ``parquet`` or ``workbook``; ``options`` go to the
    reader (for workbooks: ``sheet`` and an optional ``schema``).
    """

    path: str
    format: str = "csv"
    options: Mapping[str, object] = field(default_factory=dict)


def text_schema(columns) -> T.StructType:
    """A schema of text columns, as headed text exports deliver them."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_source(spark: SparkSession, spec: SourceSpec) -> DataFrame:
    if spec.format == "csv":
        return read_csv(spark, spec.path, **dict(spec.options))
    if spec.format == "parquet":
        return read_parquet(spark, spec.path)
    if spec.format == "workbook":
        from carelake.sources.workbooks import read_workbooks

        return read_workbooks(spark, spec.path, **dict(spec.options))
    raise ValueError(f"unknown source format {spec.format!r}")


def read_sources(spark: SparkSession, specs: Mapping[str, SourceSpec]) -> dict[str, DataFrame]:
    """Open every source lazily and return them as one named bundle."""
    return {name: read_source(spark, spec) for name, spec in specs.items()}


def parquet_sources(folder: str, names=SOURCE_NAMES) -> dict[str, SourceSpec]:
    """Specs for sources kept as ``<folder>/<name>.parquet``."""
    return {n: SourceSpec(f"{folder.rstrip('/')}/{n}.parquet", "parquet") for n in names}


def load_tables(spark: SparkSession, folder: str, names=SOURCE_NAMES) -> dict[str, DataFrame]:
    """The raw tables kept as Parquet files in one folder."""
    return read_sources(spark, parquet_sources(folder, names))


def source_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source: ``source, row_count, column_count``.

    The counts of all sources are computed in a single Spark job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"),
            "row_count",
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
