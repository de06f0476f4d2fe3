"""Generic operators on small rows: renames, joins, pivots, summaries, graphs."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.operators import (
    connected_components,
    count_duplicate_rows,
    deduplicate_by,
    drop_duplicate_rows,
    filter_all_at_least,
    merge_many,
    move_column,
    normalize_column_names,
    rename_columns,
    replace_from_lookup,
    share_of_total,
)
from carelake.operators.graph import components_of_edges


def test_rename_ignores_absent_and_swaps(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_columns(df, {"a": "b", "b": "a", "zz": "q"})
    assert out.columns == ["b", "a", "c"]
    assert tuple(out.first()) == (1, 2, 3)


def test_move_column(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert move_column(df, "d", 1).columns == ["a", "d", "b", "c"]


def test_normalize_column_names_raises_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Anemia (Type-B)_Joint Pain` int, x int")
    assert normalize_column_names(df).columns == ["anemia_type_b_joint_pain", "x"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_lookup_replacement(spark):
    # Made-up people and lookup rows for the test.
    people = spark.createDataFrame([("P-3", "old"), ("P-4", "old"), ("P-5", "old")], "id string, sex string")
    lookup = spark.createDataFrame([("p-3", "F"), ("P-4", "M"), ("P-4", "F")], "Id string, sex string")
    got = sorted(tuple(r) for r in replace_from_lookup(people, lookup, "id", "Id", "sex").collect())
    assert got == [("P-3", "F"), ("P-4", "F"), ("P-4", "M"), ("P-5", None)]
    exact = sorted(
        (r[0], r[1] or "") for r in replace_from_lookup(people, lookup, "id", "Id", "sex", ignore_case=False).collect()
    )
    assert exact == [("P-3", ""), ("P-4", "F"), ("P-4", "M"), ("P-5", "")]


def test_filter_all_at_least_null_fails(spark):
    df = spark.createDataFrame([(30, 30, 30, 30), (30, 30, 30, 29), (99, 99, 99, None)], "a int, b int, c int, d int")
    assert filter_all_at_least(df, ["a", "b", "c", "d"], 30).count() == 1


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([("x", None)] * 3 + [("y", "z")], "a string, b string")
    row = count_duplicate_rows(df).first()
    assert (row["rows"], row["duplicate_rows"], row["distinct_rows"]) == (4, 2, 2)
    once = drop_duplicate_rows(df)
    assert once.count() == 2 and drop_duplicate_rows(once).count() == 2


def test_deduplicate_by_keeps_smallest(spark):
    df = spark.createDataFrame(
        [("b", "k", None, "2"), ("a", "k", None, "9"), ("a", "k", None, None), ("c", "m", "s", "1")],
        "id string, first string, marital string, extra string",
    )
    out = deduplicate_by(df, ["first", "marital"], ["id"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", "k", None, None), ("c", "m", "s", "1")]
    assert sorted(tuple(r) for r in deduplicate_by(out, ["first", "marital"], ["id"]).collect()) == got


def test_share_of_total_with_adjustment(spark):
    df = spark.createDataFrame([("w", "F")] * 3 + [("b", None)], "race string, sex string")
    got = {(r["race"], r["sex"]): r["percentage"] for r in share_of_total(df, ["race", "sex"], adjustment=2).collect()}
    assert got == {("w", "F"): 150.0, ("b", None): 50.0}


def brute_left_joins(base, children, key_index=0):
    out = []
    for b in base:
        rows = [b]
        for child, width in children:
            matches = [c[1:] for c in child if b[key_index] is not None and c[0] == b[key_index]] or [(None,) * width]
            rows = [r + m for r in rows for m in matches]
        out += rows
    return sorted(out, key=repr)


def test_merge_many_matches_nested_loops_with_hot_key(spark):
    rnd = random.Random(7)
    keys = ["hot"] + [f"k{i}" for i in range(12)] + [None]
    base = [(rnd.choice(keys), i) for i in range(40)] + [("hot", 100), ("hot", 101)]
    c1 = [("hot", f"c{i}") for i in range(30)] + [(rnd.choice(keys), f"d{i}") for i in range(10)]
    c2 = [("hot", i, i % 3) for i in range(25)] + [(rnd.choice(keys[:5]), -i, None) for i in range(5)]
    bdf = spark.createDataFrame(base, "k string, b int")
    d1 = spark.createDataFrame(c1, "k string, c string")
    d2 = spark.createDataFrame(c2, "k string, m int, n int")
    got = merge_many(bdf, [d1, d2], "k", rows_per_task=200, min_partitions=4)
    assert got.columns == ["k", "b", "c", "m", "n"]
    want = brute_left_joins(base, [(c1, 1), (c2, 2)])
    assert sorted((tuple(r) for r in got.collect()), key=repr) == want


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, max_size=6),
    st.lists(st.sampled_from(["a", "b", "d"]), max_size=8),
)
def test_merge_many_row_count_is_product(spark, base_keys, child_keys):
    bdf = spark.createDataFrame([(k, i) for i, k in enumerate(base_keys)], "k string, i int")
    cdf = spark.createDataFrame([(k, i) for i, k in enumerate(child_keys)], "k string, j int")
    expected = sum(max(1, child_keys.count(k)) for k in base_keys)
    assert merge_many(bdf, [cdf], "k", rows_per_task=3).count() == expected


def brute_components(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = {}
    for n, g in groups:
        members.setdefault(g, []).append(n)
    for ms in members.values():
        for a, b in itertools.pairwise(ms):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comp.values() for n in c}


def test_connected_components_long_chain_and_hub(spark):
    nodes = [f"n{i:03d}" for i in range(60)]
    groups = [(nodes[i], f"chain{i}") for i in range(30)] + [(nodes[i + 1], f"chain{i}") for i in range(29)]
    groups += [(n, "hub") for n in nodes[40:55]] + [("n059", "solo")]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    gdf = spark.createDataFrame(groups, "node string, group string")
    got = {r["node"]: r["component"] for r in connected_components(ndf, gdf).collect()}
    assert got == brute_components(nodes, groups)


def test_long_chain_in_unlucky_order_is_one_component(spark):
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {(r.node, r.component) for r in components_of_edges(edges).collect()} == {(n, 0) for n in order}


def test_connected_components_needs_no_pairs(spark):
    ndf = spark.createDataFrame([(f"x{i}",) for i in range(5)], "node string")
    gdf = spark.createDataFrame([], "node string, group string")
    got = connected_components(ndf, gdf.withColumn("group", F.col("group")))
    assert sorted((r[0], r[1]) for r in got.collect()) == [(f"x{i}", f"x{i}") for i in range(5)]


def test_table_cleaning_steps(spark):
    from carelake.operators import cast_codes, extract_pairs, lowercase_keys, parse_timestamps, strip_digits

    df = spark.createDataFrame(
        [("Ann12e3", "P-AB", "12.7", "2020-01-02", "Rash:12.5"), (None, None, "x", "bad", "junk")],
        "first string, id string, code string, start string, item string",
    )
    out = extract_pairs(parse_timestamps(cast_codes(lowercase_keys(strip_digits(df, ["first"]), ["id"]), ["code"]), ["start"]), "item")
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][:3] == ("Anne", "p-ab", 12) and str(rows[0][3]) == "2020-01-02 00:00:00" and rows[0][5:] == ("Rash", "12")
    assert rows[1] == (None, None, None, None, "junk", "", "")


def test_merge_many_with_few_partitions_still_exact(spark):
    base = [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    child = [("a", "x")] * 7 + [("b", "y")]
    bdf = spark.createDataFrame(base, "k string, v int")
    cdf = spark.createDataFrame(child, "k string, w string")
    got = merge_many(bdf, [cdf], "k", rows_per_task=1, max_partitions=2)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, spark.createDataFrame(
        [r + (c[1],) for r in base for c in child if r[0] is not None and c[0] == r[0]] + [(None, 4, None)],
        "k string, v int, w string").collect()))


def test_hot_key_output_spreads_over_tasks(spark):
    # Made-up keys: one key holds most child rows.
    base = spark.createDataFrame([("hot", 0)] + [(f"k{i}", i) for i in range(1, 50)], "k string, v int")
    child = spark.createDataFrame([("hot", i) for i in range(2000)] + [(f"k{i}", i) for i in range(1, 50)], "k string, w int")
    out = merge_many(base, [child], "k", rows_per_task=200, min_partitions=8)
    parts = out.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    assert out.where(F.col("k") == "hot").count() == 2000 and out.count() == 2049


def test_hot_base_rows_spread_over_tasks(spark):
    """Made-up keys: one key holds most base rows and a single child row."""
    base = spark.createDataFrame([("hot", i) for i in range(4000)] + [(f"k{i}", i) for i in range(1, 50)], "k string, v int")
    child = spark.createDataFrame([("hot", 0)], "k string, w int")
    out = merge_many(base, [child], "k", rows_per_task=200, min_partitions=8)
    tasks = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4049 and max(tasks) < 4000 / 3


def test_repeated_lookup_id_keeps_every_copy(spark):
    people = spark.createDataFrame([("P-1", "x"), ("P-1", "x"), ("P-2", "y")], "id string, sex string")
    lookup = spark.createDataFrame([("p-1", "F")] * 5000 + [("P-1", None)] * 3 + [("p-2", "M")], "Id string, sex string")
    out = replace_from_lookup(people, lookup, "id", "Id", "sex")
    counts = {tuple(r[:2]): r[2] for r in out.groupBy("id", "sex").count().collect()}
    assert counts == {("P-1", "F"): 10000, ("P-1", None): 6, ("P-2", "M"): 1}
