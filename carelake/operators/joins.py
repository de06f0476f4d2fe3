"""Equi-joins on one key, written so that a hot key cannot stall one task.

:func:`merge_many` chains left joins of several child tables onto a base table
on one key.  Its output per key is the *product* of the matching rows, so a
key with many child rows on several sides can produce far more output than
any input suggests; Spark's adaptive execution only sees input sizes and can
neither size the join for the output nor split a key whose output explodes.
The join is therefore planned from the per-key fan-out, which is cheap to
compute (every input is reduced to one count per key before it is shuffled):

* The number of join partitions is chosen from the total output rows.
* A key whose output exceeds an average partition is *salted*: the rows of its
  largest side are spread over ``ceil(output / average)`` buckets by a hash of
  the row, and the rows of every other side are copied to each bucket.  Each
  bucket produces an equal share of that key's output in its own task, and
  the union over buckets is exactly the key's product.
* Left joins become inner joins against children *padded* with one all-null
  row for every key the child lacks, so every base row survives; base rows
  with a null key are appended with null child columns.

Every input is shuffled once on (key, bucket); the growing product is never
re-shuffled.  Hot keys are at most as many as join partitions, a bound that is
checked before their list is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__bucket"

# Largest hot-key list that is broadcast to the join inputs; a longer list is
# joined by shuffle instead.
BROADCAST_HOT_KEYS = 100_000


def weighted_lookup(lookup: DataFrame, key: Column, value: Column) -> DataFrame:
    """A lookup reduced to ``(__lookup_key, __lookup_value, __copies)``.

    Identical lookup rows of one input partition collapse into one row with a
    count, so an id repeated millions of times moves as a few rows, and no count
    exceeds the rows of a partition, however often the id is repeated in all.
    """
    counted = lookup.groupBy(
        key.alias("__lookup_key"), value.alias("__lookup_value"), F.spark_partition_id().alias("__part")
    )
    return counted.agg(F.count(F.lit(1)).alias("__copies")).drop("__part")


def expand_copies(joined: DataFrame) -> DataFrame:
    """Restore one row per matching lookup row after joining a weighted lookup;
    a row without a match stays a single row."""
    copies = F.coalesce(F.col("__copies"), F.lit(1)).cast("int")
    return joined.withColumn("__copy", F.explode(F.array_repeat(F.lit(True), copies)))


def replace_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    col: str,
    *,
    target: str | None = None,
    ignore_case: bool = True,
) -> DataFrame:
    """Discard the table's own ``col`` and take the lookup's instead.

    Every table row is matched to the lookup rows whose key equals its key
    (ignoring letter case unless ``ignore_case=False``): one output row per
    matching lookup row, so a repeated lookup key repeats the row, or one row
    with null when nothing matches; the old value is never kept.  The new value
    takes the old column's position, under ``target`` if given.

    The lookup is reduced to distinct (key, value) rows with their copy counts
    before it is shuffled, and the copies are restored after the join.  No
    broadcast is forced: the lookup grows with the table, so Spark chooses the
    strategy from runtime sizes (AQE), and AQE may split a hot key on the
    table's side.
    """
    target = target or col
    position = df.columns.index(col)
    key_expr = (lambda c: F.lower(F.col(c))) if ignore_case else F.col
    left = df.withColumn("__lookup_key", key_expr(left_key))
    right = weighted_lookup(lookup, key_expr(right_key), F.col(col))
    joined = expand_copies(left.join(right, on="__lookup_key", how="left"))
    exprs = [F.col(f"`{c}`") for c in df.columns]
    exprs[position] = F.col("__lookup_value").alias(target)
    return joined.select(*exprs)


def left_merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join that keeps one copy of the key (Spark picks the strategy)."""
    return left.join(right, on=key, how="left")


def _per_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def fanout(base: DataFrame, children: Sequence[DataFrame], key: str) -> DataFrame:
    """Per non-null key: base rows ``n0``, child rows ``n1..nk`` and the output
    rows of :func:`merge_many`, ``rows = n0 * prod(max(1, ni))``."""
    counts = _per_key(base.select(key), key, "n0")
    for i, child in enumerate(children, start=1):
        counts = counts.join(_per_key(child.select(key), key, f"n{i}"), key, "left")
    counts = counts.select(
        key, "n0", *[F.coalesce(F.col(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(1, len(children) + 1)]
    )
    rows = reduce(
        lambda acc, i: acc * F.greatest(F.lit(1), F.col(f"n{i}")), range(1, len(children) + 1), F.col("n0")
    )
    return counts.withColumn("rows", rows)


def _largest_side(n: int) -> Column:
    """Number of the side with the most rows for a key: 1 to ``n`` for the children, 0 for the base."""
    best = F.greatest(*[F.col(f"n{i}") for i in range(n + 1)])
    pick = F.lit(0)
    for i in range(n, 0, -1):
        pick = F.when(F.col(f"n{i}") == best, F.lit(i)).otherwise(pick)
    return pick


def _padding(plan: DataFrame, child: DataFrame, key: str, index: int) -> DataFrame:
    """One all-null row of ``child`` for each base key that ``child`` lacks,
    read from the fan-out plan (a zero count marks exactly those keys)."""
    missing = plan.where(F.col(f"n{index}") == 0).select(key)
    return missing.select(
        *[F.col(key) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in child.schema.fields]
    )


def merge_many(
    base: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    *,
    rows_per_task: int = 250_000,
    min_partitions: int | None = None,
    max_partitions: int = 100_000,
) -> DataFrame:
    """Chain left joins of several children onto ``base`` on one key.

    Each base row yields the product of ``max(1, matching rows)`` over the
    children; columns are the base columns, then each child's columns except
    the key.  ``rows_per_task`` sets the planned output rows per join task;
    beyond ``max_partitions`` tasks each task takes more rows instead.
    """
    spark = base.sparkSession
    children = list(children)
    n = len(children)
    # The per-key plan is small (one row per key) and read several times below
    # (totals, hot keys, padding rows); checkpointing it keeps the inputs from
    # being scanned again for those.
    plan = fanout(base, children, key).checkpoint()
    sums = plan.agg(
        F.coalesce(F.sum("rows"), F.lit(0)),
        *[F.coalesce(F.sum(F.greatest(F.lit(1), F.col(f"n{i}")) * F.col("n0")), F.lit(0)) for i in range(1, n + 1)],
    ).first()
    total = sums[0]
    # Join the child that multiplies the base least first: the largest product
    # is then formed only by the last join.
    join_order = sorted(range(1, n + 1), key=lambda i: sums[i])
    wanted = max(min_partitions or spark.sparkContext.defaultParallelism, math.ceil(total / rows_per_task), 1)
    partitions = min(wanted, max_partitions)
    share = max(1, math.ceil(total / partitions))

    hot = plan.where(F.col("rows") > share).select(
        key,
        F.ceil(F.col("rows") / F.lit(share)).cast("int").alias("__buckets"),
        _largest_side(n).alias("__split"),
    )
    hot_count = hot.count()
    if hot_count <= BROADCAST_HOT_KEYS:
        hot = F.broadcast(hot)

    def bucketed(df: DataFrame, side: int) -> DataFrame:
        if hot_count:
            with_hot = df.join(hot, key, "left")
        else:
            none = F.lit(None).cast("int")
            with_hot = df.select("*", none.alias("__buckets"), none.alias("__split"))
        buckets = F.coalesce(F.col("__buckets"), F.lit(1))
        spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), buckets.cast("bigint")).cast("int")
        every = F.sequence(F.lit(0), buckets - 1)
        bucket = F.explode(F.when(F.col("__split") == side, F.array(spread)).otherwise(every))
        out = with_hot.select(*[F.col(f"`{c}`") for c in df.columns], bucket.alias(SALT))
        return out.repartition(partitions, key, SALT)

    keyed = base.where(F.col(key).isNotNull())
    out = bucketed(keyed, 0)
    for i in join_order:
        child = children[i - 1]
        present = child.where(F.col(key).isNotNull())
        padded = present.unionByName(_padding(plan, child, key, i))
        out = out.join(bucketed(padded, i), on=[key, SALT], how="inner")
    child_cols = [(f.name, f.dataType) for child in children for f in child.schema.fields if f.name != key]

    ordered = list(base.columns) + [name for name, _ in child_cols]
    null_keyed = base.where(F.col(key).isNull()).select(
        *[F.col(f"`{c}`") for c in base.columns], *[F.lit(None).cast(t).alias(name) for name, t in child_cols]
    )
    return out.select(*[F.col(f"`{c}`") for c in ordered]).unionByName(null_keyed)


def padded_left_join(left: DataFrame, right: DataFrame, key: str, **kwargs) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` through :func:`merge_many`."""
    return merge_many(left, [right], key, **kwargs)
