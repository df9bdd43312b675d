"""Merge emulation, dense keys and graph operators on small rows built here."""

from pyspark.sql import functions as F

from labwise.operators.graph import connected_components, resolve_chains
from labwise.operators.keys import assign_dense_keys


def test_dense_keys(spark):
    df = spark.createDataFrame([(f"h{i}",) for i in range(100)] + [(None,)], "h string")
    keys = sorted(r.key for r in assign_dense_keys(df, ["h"], "key", start=10, buckets=7).collect())
    assert keys == list(range(11, 112))
    again = {r.h: r.key for r in assign_dense_keys(df, ["h"], "key", start=10, buckets=7).collect()}
    first = {r.h: r.key for r in assign_dense_keys(df, ["h"], "key", start=10, buckets=7).collect()}
    assert again == first


def test_components_without_pairs(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 8)], "id long")
    links = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y"), (2, "y"), (5, "z"), (6, "z"), (7, None)],
                                  "id long, k string")
    comp = {r.id: r.component for r in connected_components(nodes, links).collect()}
    assert comp == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_chains_and_cycles(spark):
    edges = spark.createDataFrame([("c", "A", "B"), ("c", "B", "C"), ("c", "X", "Y"), ("c", "Y", "X")],
                                  "clinic string, merged string, survivor string")
    got = {r.merged: (r.final_mrn, r.hops) for r in resolve_chains(edges, ["clinic"], "merged", "survivor").collect()}
    assert got == {"A": ("C", 2), "B": ("C", 1), "X": (None, None), "Y": (None, None)}


def test_chains_compute_their_links_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(x):
        seen.add(1)
        return x

    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)], "a long, b long").withColumn("b", F.udf(count, "long")("b"))
    assert {(r.a, r.final_mrn, r.hops) for r in resolve_chains(links, [], "a", "b").collect()} == {(i, 9, 9 - i) for i in range(1, 9)}
    assert seen.value == 8
