"""Sources and sinks: CSV, Parquet and workbook readers, the raw-source bundle,
and warehouse writers (JDBC or Parquet)."""

from carelake.sources.files import (
    SOURCE_NAMES,
    SourceSpec,
    load_tables,
    parquet_sources,
    read_csv,
    read_csv_by_name,
    read_csv_typed,
    read_parquet,
    read_source,
    read_sources,
    source_sizes,
    text_schema,
)
from carelake.sources.workbooks import CONDITIONS_SCHEMA, read_condition_workbooks, read_workbooks

__all__ = [
    "CONDITIONS_SCHEMA",
    "SOURCE_NAMES",
    "SourceSpec",
    "load_tables",
    "parquet_sources",
    "read_condition_workbooks",
    "read_csv",
    "read_csv_by_name",
    "read_csv_typed",
    "read_parquet",
    "read_source",
    "read_sources",
    "read_workbooks",
    "source_sizes",
    "text_schema",
]
