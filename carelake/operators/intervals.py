"""Time intervals per key: coverage, gaps, how many overlap, and what follows soon after.

All of these look along the time of one key, such as a patient.  A window over a
whole key would put its full history into one task, so the time line is cut into
calendar years: each year is folded to one row first, a short window over those
rows tells what every year inherits from the years before it, and the inherited
value joins the year as one more row.  The long windows then run per key *and*
year, so a key that holds a third of all rows is spread over its years.

Intervals are closed: they cover both their ends.  A null end means that the
interval is still open and covers all later time; an end before the start counts
as equal to the start.  Rows without a start are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Days in one stretch of time when looking ahead.
STRETCH_DAYS = 360

_DAY = 86_400
_YEAR = "__year"


def _names(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"`{k}`") for k in keys]


def fold_earlier(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, fold: Callable[[Column], Column], name: str
) -> DataFrame:
    """Add ``name``: ``value`` folded over the key's rows with an earlier ``time``.

    ``fold`` is an aggregate that can be applied to its own results (``F.max``,
    ``F.sum``).  Each key needs distinct, non-null times.  The first row of a key
    gets null.
    """
    dated = rows.withColumn(_YEAR, F.year(time))
    years = dated.groupBy(*_names(keys), _YEAR).agg(fold(F.col(value)).alias(value))
    past = Window.partitionBy(*_names(keys)).orderBy(_YEAR).rowsBetween(Window.unboundedPreceding, -1)
    inherited = years.select(*_names(keys), _YEAR, fold(F.col(value)).over(past).alias(value)).where(
        F.col(value).isNotNull()
    )
    before = (
        Window.partitionBy(*_names(keys), _YEAR)
        .orderBy(F.col(time).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    together = dated.unionByName(inherited, allowMissingColumns=True)
    return together.withColumn(name, fold(F.col(value)).over(before)).where(F.col(time).isNotNull()).drop(_YEAR)


def _covers(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """One row per key and start: ``__start``, the furthest ``__end`` and whether one is ``__open``."""
    return (
        intervals.where(F.col(start).isNotNull())
        .groupBy(*_names(keys), F.col(start).alias("__start"))
        .agg(
            F.max(F.greatest(F.col(start), F.coalesce(F.col(end), F.col(start)))).alias("__end"),
            F.max(F.col(end).isNull()).alias("__open"),
        )
    )


def _reached(covers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``__reach.end``, up to when earlier intervals cover, and ``__reach.open``, whether for good."""
    until = covers.withColumn("__until", F.struct(F.col("__open").alias("open"), F.col("__end").alias("end")))
    return fold_earlier(until, keys, "__start", "__until", F.max, "__reach")


def uncovered_gaps(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """The stretches between a key's first and last interval that none of its intervals covers.

    Returns the keys, ``gap_start`` (the last covered moment) and ``gap_end`` (the
    start that ends the gap).  Intervals that touch or overlap leave no gap.
    """
    reached = _reached(_covers(intervals, keys, start, end), keys)
    return reached.where(~F.col("__reach.open") & (F.col("__reach.end") < F.col("__start"))).select(
        *_names(keys), F.col("__reach.end").alias("gap_start"), F.col("__start").alias("gap_end")
    )


def peak_overlap(intervals: DataFrame, keys: Sequence[str], item: str, start: str, end: str) -> DataFrame:
    """Per key, the most different items whose intervals cover one moment.

    Returns the keys, ``peak`` and ``peak_start``, the earliest moment with that
    number.  Intervals of one item are united first, so it counts once however
    often it overlaps itself.  The united intervals become steps of +1 and -1, and
    a running sum over the steps counts the items.  An interval that starts when
    another ends overlaps it.
    """
    own = [*keys, item]
    covers = _covers(intervals, own, start, end)
    reached = _reached(covers, own)
    first = F.col("__reach").isNull()
    after_gap = ~F.col("__reach.open") & (F.col("__reach.end") < F.col("__start"))

    def step(at: Column, up: int, down: int) -> Column:
        return F.struct(at.alias("at"), F.lit(up).alias("up"), F.lit(down).alias("down"))

    inner = reached.where(first | after_gap).select(
        *_names(keys),
        F.explode(
            F.when(first, F.array(step(F.col("__start"), 1, 0))).otherwise(
                F.array(step(F.col("__start"), 1, 0), step(F.col("__reach.end"), 0, 1))
            )
        ).alias("s"),
    )
    last = covers.groupBy(*_names(own)).agg(F.max("__end").alias("__end"), F.max("__open").alias("__open"))
    outer = last.where(~F.col("__open")).select(*_names(keys), step(F.col("__end"), 0, 1).alias("s"))
    steps = (
        inner.unionByName(outer)
        .groupBy(*_names(keys), F.col("s.at").alias("__at"))
        .agg(F.sum("s.up").alias("__up"), F.sum("s.down").alias("__down"))
        .withColumn("__change", F.col("__up") - F.col("__down"))
    )
    counted = fold_earlier(steps, keys, "__at", "__change", F.sum, "__before")
    covering = F.coalesce(F.col("__before"), F.lit(0)) + F.col("__up")
    # The largest number first, then the earliest moment.
    best = F.max(F.struct(covering.alias("n"), (-F.unix_micros("__at")).alias("at")))
    peaks = counted.groupBy(*_names(keys)).agg(best.alias("__best"))
    return peaks.select(
        *_names(keys), F.col("__best.n").alias("peak"), F.timestamp_micros(-F.col("__best.at")).alias("peak_start")
    )


def next_start(visits: DataFrame, keys: Sequence[str], start: str, end: str, within_days: int) -> DataFrame:
    """Rows with an end, and ``next_start``: when the key's next row starts after that end.

    Only starts later than the end and at most ``within_days`` days of 24 hours
    after it count, the limit included; null if there is none.  Rows whose end is
    null or before their start are not returned, but can follow others.  A null
    key equals no other.

    Time is cut into stretches of ``STRETCH_DAYS``.  A start also counts for the
    stretch before its own if it lies within the limit of that stretch, so one
    window per key and stretch finds every answer without joining a key's rows to
    each other.
    """
    seconds = within_days * _DAY
    stretch = max(STRETCH_DAYS * _DAY, seconds)

    def part(moment: Column) -> Column:
        return F.floor(moment / F.lit(stretch * 1_000_000))

    row = F.struct(*_names(visits.columns))
    started, ended = F.unix_micros(F.col(start)), F.unix_micros(F.col(end))
    own = F.sequence(part(started - F.lit(seconds * 1_000_000)), part(started))
    known = reduce(and_, [F.col(f"`{k}`").isNotNull() for k in keys], F.col(start).isNotNull())
    starts = visits.where(known).select(
        *[F.col(f"`{k}`").alias(f"__key{i}") for i, k in enumerate(keys)],
        F.explode(own).alias("__part"),
        started.alias("__at"),
        F.lit(None).cast(visits.select(row.alias("r")).schema["r"].dataType).alias("__row"),
    )
    ends = visits.where(F.col(end) >= F.col(start)).select(
        *[F.col(f"`{k}`").alias(f"__key{i}") for i, k in enumerate(keys)],
        part(ended).alias("__part"),
        ended.alias("__at"),
        row.alias("__row"),
    )
    # From late to early, ends before starts of the same moment: what a row has seen then starts after it.
    later = (
        Window.partitionBy(*[f"__key{i}" for i in range(len(keys))], "__part")
        .orderBy(F.col("__at").desc(), F.col("__row").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seen = F.min(F.when(F.col("__row").isNull(), F.col("__at"))).over(later)
    found = starts.unionByName(ends).withColumn("__next", seen).where(F.col("__row").isNotNull())
    soon = F.col("__next") - F.col("__at") <= F.lit(seconds * 1_000_000)
    return found.select("__row.*", F.when(soon, F.timestamp_micros("__next")).alias("next_start"))
