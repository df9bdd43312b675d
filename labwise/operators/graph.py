"""Graph operators as iterated DataFrame joins: connected components and pointer chains.

The loops run on the driver over row counts only; each step is a distributed join
or aggregate whose result is kept in the shared checkpoint folder, so
lineage stays short and survives executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labwise.session import checkpoint_root, stored


def linked_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected ``edges`` (``a``, ``b``): ``id`` and the smallest id in reach, ``component``.

    Each id points at its smallest neighbour. Following the pointers, in doubling steps,
    leads to a root; edges are then drawn between roots, and this repeats until none is
    left. A chain of n ids therefore takes about log(n) joins, and no step looks at pairs
    within a component. Ids without an edge to another id are left out.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("component", F.col("id"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = _follow(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).filter("to < id"))
        labels = stored(_relabel(labels, roots, "component"), "labels")
        edges = stored(_relabel(_relabel(edges, roots, "a"), roots, "b").filter("a <> b").distinct(), "edges")
    return labels


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer ``id -> to`` by the end of its chain; pointers lead to smaller ids, so chains end."""
    pointers = stored(pointers, "roots")
    while True:
        onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("_next"))
        moved = stored(pointers.join(onward, "to", "left").select(
            "id", F.coalesce("_next", "to").alias("to"), F.col("_next").isNotNull().alias("_moved")
        ), "roots")
        pointers = moved.drop("_moved")
        if moved.filter("_moved").isEmpty():
            return pointers


def _relabel(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    found = rows.join(roots.select(F.col("id").alias(column), F.col("to").alias("_root")), column, "left")
    return found.withColumn(column, F.coalesce("_root", column)).drop("_root").select(*rows.columns)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Components of ids linked through shared keys.

    ``nodes`` has ``id``; ``links`` has ``id`` and ``k`` (an id may have many keys).
    Ids sharing a key are connected; the component label is the smallest id. Each id
    is linked to the smallest id of its key only, so a key held by millions of ids
    never produces pairs. Returns ``id``, ``component``.
    """
    links = links.select("id", "k").filter(F.col("k").isNotNull()).distinct()
    first = links.groupBy("k").agg(F.min("id").alias("b"))
    found = linked_components(links.join(first, "k").select(F.col("id").alias("a"), "b"))
    return nodes.select("id").distinct().join(found, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def resolve_chains(edges: DataFrame, keys: list[str], src: str, dst: str) -> DataFrame:
    """Follow ``src -> dst`` edges (one outgoing edge per node) to the end of each chain.

    Pointer doubling: every round each node jumps to its target's target, so a
    chain of length L resolves in about log2(L) rounds. Nodes that still point
    at a node with an outgoing edge after enough rounds lie on or lead into a
    cycle: their ``final_mrn`` and ``hops`` are NULL.
    """
    checkpoint_root(edges.sparkSession)
    # Every round reads the edges again, so what they are derived from is computed once.
    e = stored(edges.select(*keys, F.col(src).alias("node"), F.col(dst).alias("target"), F.lit(1).alias("hops")), "chains")
    n = e.count()
    rounds = max(1, math.ceil(math.log2(n + 1))) + 1
    cur = e
    for _ in range(rounds):
        step = cur.select(*keys, F.col("node").alias("target"), F.col("target").alias("t2"), F.col("hops").alias("h2"))
        j = cur.join(step, keys + ["target"], "left")
        if j.filter(F.col("t2").isNotNull()).limit(1).count() == 0:
            break
        cur = j.select(*keys, "node", F.coalesce("t2", "target").alias("target"),
                       (F.col("hops") + F.coalesce("h2", F.lit(0))).alias("hops")).checkpoint()
    outgoing = e.select(*keys, F.col("node").alias("target")).distinct().withColumn("_open", F.lit(True))
    res = cur.join(outgoing, keys + ["target"], "left")
    done = F.col("_open").isNull()
    return res.select(*keys, F.col("node").alias(src), F.when(done, F.col("target")).alias("final_mrn"),
                      F.when(done, F.col("hops")).cast("int").alias("hops"))
