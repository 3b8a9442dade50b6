"""Distributed ranking, identity groups and estimates against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from rows import clients
from txn_digest.functions.text import email_key
from txn_digest.operators.identity import client_identity_groups
from txn_digest.operators.ranking import rank_within
from txn_digest.plans import activity
from txn_digest.sources.tables import read_table


def test_rank_within_equals_a_window_row_number(spark):
    rnd = random.Random(11)
    # One group holds most rows, as a large account would.
    data = [("big" if rnd.random() < 0.7 else f"g{rnd.randint(0, 4)}", rnd.randint(0, 50), i)
            for i in range(3000)]
    df = spark.createDataFrame(data, "g string, score int, id int").repartition(7)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = rank_within(df, ["g"], order, "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.collect())) == sorted(
        (r.g, r.score, r.id, r.r) for r in want.collect())


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_addr = {}
    for node, addr in pairs:
        find(node)
        if addr is not None:
            by_addr.setdefault(addr, []).append(node)
    for nodes in by_addr.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_groups_equal_union_find(spark):
    # Made-up clients: a chain across accounts (A|1 - B|2 - C|3), a lone client, a bad address.
    master = clients(spark, [
        ("A", "1", "P", "x@h.example", 2), ("B", "2", "P", " X@H.example", 2),
        ("B", "2", "P", "y@h.example", 3), ("C", "3", "Q", "y@h.example", 2),
        ("C", "4", "R", "z@h.example", 3), ("D", "5", "S", "NA", 2), ("D", None, "T", "z@h.example", 3)])
    got = {(r.account + "|" + r.ucc): (r.group_id, r.group_size)
           for r in client_identity_groups(master).collect()}
    keyed = master.where(F.col("ucc").isNotNull()).select(
        F.concat("account", F.lit("|"), "ucc").alias("n"), email_key("email").alias("k"))
    assert got == _components([(r.n, r.k) for r in keyed.collect()])
    assert got["C|3"] == ("A|1", 3)


def test_identity_groups_on_sample_tables(spark):
    rows = read_table(spark, data_dir("sf0.01"), "client_master").where(F.col("ucc").isNotNull())
    keyed = rows.select(F.concat("account", F.lit("|"), "ucc").alias("n"),
                        email_key("email").alias("k")).collect()
    got = {(r.account + "|" + r.ucc): (r.group_id, r.group_size)
           for r in activity.client_identity_groups(spark, data_dir("sf0.01")).collect()}
    assert got == _components([(r.n, r.k) for r in keyed])


def test_quantiles_meet_the_rank_bound(spark):
    root = data_dir("sf0.01")
    from txn_digest.operators.activity import purchases
    from txn_digest.operators.ledger import order_ledger
    amounts = {}
    for r in purchases(order_ledger(read_table(spark, root, "lumpsum_txns"))).collect():
        amounts.setdefault(r.account, []).append(r.amount)
    for r in activity.lumpsum_amount_quantiles(spark, root).collect():
        values = sorted(amounts[r.account])
        n = len(values)
        assert r.n_purchases == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_hold_every_key_above_one_percent(spark):
    root = data_dir("sf0.01")
    from txn_digest.functions.text import scheme_key
    rows = read_table(spark, root, "lumpsum_txns")
    n = rows.count()
    exact = {r.k: r.c for r in rows.groupBy(scheme_key("scheme").alias("k"))
             .agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.scheme_key: r.est_rows for r in activity.heavy_hitter_schemes(spark, root).collect()}
    assert {k for k, c in exact.items() if c > 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_identity_groups_resolve_a_long_chain(spark):
    # Made-up chain: client i shares one address with client i+1, 60 links long.
    rows = []
    for i in range(61):
        rows.append(("A", f"{i:03d}", "P", f"a{i}@h.example", 2 * i + 2))
        rows.append(("A", f"{i:03d}", "P", f"a{i + 1}@h.example", 2 * i + 3))
    got = client_identity_groups(clients(spark, rows)).collect()
    assert {r.group_id for r in got} == {"A|000"}
    assert {r.group_size for r in got} == {61}
