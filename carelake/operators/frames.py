"""Projections and filters over whole tables.

Renames, drops and reorderings compile to a single ``select`` so the analyzer
sees one projection however many columns a table spec touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import normalize_name


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep an ordered list of columns."""
    return df.select(*[F.col(_quote(c)) for c in cols])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; an absent name is ignored."""
    return df.drop(*cols)


def move_column(df: DataFrame, col: str, index: int) -> DataFrame:
    """Place one column at a zero-based position, keeping the others in order."""
    others = [c for c in df.columns if c != col]
    order = others[:index] + [col] + others[index:]
    return select_columns(df, order)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping in one ``select``, keeping order and unmapped columns.

    All pairs apply at once, so a swap exchanges two names instead of producing
    two equal ones; names absent from the table are ignored.
    """
    return df.select(*[F.col(_quote(c)).alias(mapping.get(c, c)) for c in df.columns])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case names, turn space and '-' into '_', delete '(' and ')'.

    Raises when two columns end up with the same name, since a warehouse table
    cannot hold both.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Keep rows whose column equals a value (pushed down to the scan)."""
    return df.where(F.col(_quote(col)) == F.lit(value))


def all_at_least(cols: Sequence[str | Column], threshold: int) -> Column:
    """True when every listed value is non-null and at least the threshold.

    Written as an AND of comparisons rather than ``least``, which would skip
    nulls; a null makes the row fail.
    """
    conds = [
        (F.col(c) if isinstance(c, str) else c).isNotNull()
        & ((F.col(c) if isinstance(c, str) else c) >= F.lit(threshold))
        for c in cols
    ]
    return reduce(lambda a, b: a & b, conds)


def filter_all_at_least(df: DataFrame, cols: Sequence[str], threshold: int) -> DataFrame:
    """Keep rows where every listed score is at least the threshold; null fails."""
    return df.where(all_at_least(cols, threshold))
