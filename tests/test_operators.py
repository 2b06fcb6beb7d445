"""Operators and column helpers on small hand-made inputs."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from stockroom.functions.numeric import gross_amount, int_mean, net_amount, tax_amount
from stockroom.operators.graph import resolve_roots
from stockroom.operators.joins import explode_either
from stockroom.operators.keys import assign_keys
from stockroom.operators.versions import latest_version, with_next_version


def test_int_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (2, -1), (2, -2), (3, None)], "g int, v int")
    got = dict(df.groupBy("g").agg(int_mean(F.col("v")).alias("m")).collect())
    assert got == {1: 1, 2: -1, 3: None}


def test_line_amounts_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(3, Decimal("10.55"), Decimal("15.000")), (-3, Decimal("10.55"), Decimal("15.000"))],
        "q int, p decimal(18,2), r decimal(18,3)",
    )
    rows = df.select(net_amount("q", "p"), tax_amount("q", "p", "r"), gross_amount("q", "p", "r")).collect()
    assert [tuple(r) for r in rows] == [
        (Decimal("31.65"), Decimal("4.75"), Decimal("36.40")),
        (Decimal("-31.65"), Decimal("-4.75"), Decimal("-36.40")),
    ]


def test_latest_version_keeps_newest_and_collapses_copies(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    df = spark.createDataFrame([(1, t1, "old"), (1, t2, "new"), (1, t2, "new"), (2, t1, "only")], "k int, ts timestamp_ntz, v string")
    assert sorted(map(tuple, latest_version(df, "k", "ts").select("k", "v").collect())) == [(1, "new"), (2, "only")]


def test_next_version_over_copies(spark):
    t = [dt.datetime(2020, m, 1) for m in (1, 2, 3)]
    df = spark.createDataFrame([(1, t[0]), (1, t[1]), (1, t[1]), (1, t[2]), (2, t[0])], "k int, ts timestamp_ntz")
    got = sorted(map(tuple, with_next_version(df, "k", "ts", "nxt").collect()))
    assert got == [(1, t[0], t[1]), (1, t[1], t[2]), (1, t[1], t[2]), (1, t[2], None), (2, t[0], None)]


def test_explode_either_lists_each_person_once(spark):
    df = spark.createDataFrame([(1, 10, 10), (2, 20, None), (3, 30, 31)], "c int, p long, a long")
    got = sorted(map(tuple, explode_either(df, ["p", "a"], "person").select("c", "person").collect()))
    assert got == [(1, 10), (2, 20), (3, 30), (3, 31)]


def test_resolve_roots_chains_roots_and_cycles(spark):
    # 1 <- 2 <- 3 <- 4 is a chain, 5 is alone, 6 -> 7 -> 6 is a cycle and 8 leads into it.
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (5, None), (6, 7), (7, 6), (8, 6)]
    parents = spark.createDataFrame(edges, "node long, parent long")
    got = {r["node"]: (r["root"], r["depth"]) for r in resolve_roots(parents).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (None, None), 7: (None, None), 8: (None, None)}


def test_assign_keys_gapless_in_order_for_any_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(13)
    keyed = assign_keys(df, ["v"], "key", start=5, partitions=7)
    rows = sorted((r["key"], r["v"]) for r in keyed.collect())
    assert [k for k, _ in rows] == list(range(5, 1005))
    assert [v for _, v in rows] == sorted(v for _, v in rows)
