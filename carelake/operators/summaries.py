"""Counting, shares and de-duplication.

All of these are grouped aggregates, so Spark combines rows inside each map task
before the shuffle: a group holding a third of the table still leaves each task
as one partial row.  Nothing is collected to the driver; one-row totals are
joined back as scalar subqueries, which Spark evaluates once and inlines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import percentage


def _cols(names: Sequence[str]):
    return [F.col(f"`{c}`") for c in names]


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; null is a group of its own."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def grand_total(df: DataFrame, col: str = "count", adjustment: int = 0) -> DataFrame:
    """One-row table: the sum of a count column less a fixed correction."""
    return df.agg((F.coalesce(F.sum(col), F.lit(0)) - F.lit(adjustment)).cast("bigint").alias("total"))


def share_of_total(
    df: DataFrame, keys: Sequence[str], adjustment: int = 0, count_name: str = "count"
) -> DataFrame:
    """Each group's row count and its percentage of ``total rows - adjustment``.

    The denominator is a scalar subquery over the grouped counts; Spark reuses
    the grouping shuffle for it, so the input is scanned and shuffled once.
    """
    counts = group_count(df, keys, count_name)
    total = grand_total(counts, count_name, adjustment).scalar()
    return counts.withColumn("percentage", percentage(F.col(count_name), total))


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: ``rows``, ``duplicate_rows`` (copies beyond the first of each
    distinct row; nulls compare equal) and ``distinct_rows``."""
    counts = group_count(df, df.columns, "__n")
    return counts.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each whole row (null equal to null)."""
    return df.dropDuplicates()


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row present two or more times, with its number of copies."""
    return group_count(df, df.columns, name).where(F.col(name) > 1)


def distinct_values(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """The distinct values of one column; null, if present, is one row."""
    return df.select(F.col(f"`{col}`").alias(alias or col)).distinct()


def duplicate_groups(df: DataFrame, keys: Sequence[str], name: str = "records") -> DataFrame:
    """Identities held by more than one row, with their row counts."""
    return group_count(df, keys, name).where(F.col(name) > 1)


def deduplicate_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per identity: the smallest by ``order_by`` then the remaining
    columns in table order, nulls first.

    Written as ``min(struct(...))`` per group rather than a ranking window, so
    each map task keeps only its smallest row per identity before the shuffle
    and a hot identity never sorts in one task.
    """
    order_by = list(order_by or [])
    rest = [c for c in df.columns if c not in order_by]
    ranked = F.struct(*_cols(order_by + rest))
    return (
        df.groupBy(*_cols(keys))
        .agg(F.min(ranked).alias("__survivor"))
        .select(*[F.col("__survivor").getField(c).alias(c) for c in df.columns])
    )


def identity_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total records, distinct identities and surplus records.

    Identities are counted by grouping, not by a multi-column distinct count,
    which would drop identities with a null part.
    """
    groups = group_count(df, keys, "__n")
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_patients"),
    ).withColumn("surplus_records", F.col("total_records") - F.col("distinct_patients"))
