"""Table-level cleaning steps: apply one column function to several columns.

Each step is a single ``withColumns`` so any number of columns costs one
projection.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import lower_key, parse_utc_timestamp, to_bigint_code
from carelake.functions.columns import strip_digits as strip_digits_expr
from carelake.functions.symptoms import ITEM_PATTERN


def _each(df: DataFrame, cols: Sequence[str], fn: Callable[[str], Column]) -> DataFrame:
    return df.withColumns({c: fn(c) for c in cols})


def strip_digits(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete every digit run from the named text columns (no trimming)."""
    return _each(df, cols, strip_digits_expr)


def lowercase_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower-case identifier columns so ids differing only in case match."""
    return _each(df, cols, lower_key)


def cast_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Float-formatted or numeric codes to bigint, truncating; bad values null."""
    return _each(df, cols, to_bigint_code)


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Export timestamp text to timestamps (ISO instant or bare date, UTC)."""
    return _each(df, cols, parse_utc_timestamp)


def extract_pairs(
    df: DataFrame, col: str, pattern: str = ITEM_PATTERN, names: tuple[str, str] = ("name", "value")
) -> DataFrame:
    """Add groups 1 and 2 of the leftmost match of ``pattern`` in ``col``;
    both are '' when the text does not match."""
    return df.withColumns(
        {names[0]: F.regexp_extract(F.col(col), pattern, 1), names[1]: F.regexp_extract(F.col(col), pattern, 2)}
    )
