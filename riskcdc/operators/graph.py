"""Iterative graph operators over edge DataFrames.

Both run as a short loop of distributed joins and aggregations. Each round's result is
checkpointed (to the session's checkpoint folder), so the plan never grows with the number of
rounds and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcdc.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_to_root(nodes: DataFrame, parent: DataFrame) -> DataFrame:
    """Walk parent links from every node to the first ancestor without a parent.

    ``nodes``: column ``node`` (distinct). ``parent``: columns ``node``, ``parent`` with at most
    one parent per node. Returns ``node``, ``root``, ``depth``: the root reached and the number
    of links followed (0 for a node without parent). An ancestor that is not itself in
    ``nodes`` and has no parent is a root. Walks that run into a cycle get NULL root and depth.

    Pointer jumping: every round replaces each unfinished node's ancestor by its ancestor's
    ancestor, so a chain of length L needs about log2(L) rounds. A round in which no node
    finishes means every remaining walk is caught in a cycle.
    """
    p = parent.select("node", "parent")
    state = nodes.select("node").join(p, "node", "left").select(
        "node",
        F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
    )
    # A node is finished when its ancestor has no parent.
    has_parent = p.select(F.col("node").alias("anc")).distinct().withColumn("_hp", F.lit(True))
    state = _cut(
        state.join(has_parent, "anc", "left").select(
            "node", "anc", "depth", F.col("_hp").isNull().alias("done")
        )
    )
    finished = state.where("done").count()
    while True:
        todo = state.where(~F.col("done"))
        if todo.limit(1).count() == 0:
            break
        step = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("d2"),
            F.col("done").alias("done2"),
        )
        # Ancestors outside the node set have no parent (else they would be unfinished
        # nodes' parents inside it), so unfinished rows always find their ancestor here.
        moved = todo.join(step, "anc", "inner").select(
            "node",
            F.col("anc2").alias("anc"),
            (F.col("depth") + F.col("d2")).alias("depth"),
            F.col("done2").alias("done"),
        )
        state = _cut(state.where("done").unionByName(moved))
        now = state.where("done").count()
        if now == finished:
            break
        finished = now
    return state.select(
        "node",
        F.when(F.col("done"), F.col("anc")).alias("root"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as ``(node, via)`` edges.

    Two nodes are linked when they share a ``via`` value. Returns ``node``, ``component`` where
    the component is the least node of its group; a node that shares nothing is its own group.
    Every ``via`` is first reduced to links between its nodes and its least node, so a ``via``
    shared by a huge number of nodes costs one row per node, and the loop of
    :func:`linked_components` sees only nodes that link to another one.
    """
    e = _cut(edges.select("node", "via").where("node is not null").distinct())
    least = _cut(
        e.where("via is not null").groupBy("via").agg(F.min("node").alias("least"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    links = e.join(least, "via").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return (
        e.select("node").distinct().join(linked_components(links), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def linked_components(links: DataFrame) -> DataFrame:
    """Connected components of a graph given by its links: columns ``a`` and ``b``, any order.

    Returns ``node``, ``component`` for every node that has a link to another node; the
    component is the least node of the group. Repeated links and links of a node to itself are
    allowed, links with a NULL end are ignored.

    Links are kept as ``child > parent`` and rewritten until they form stars. Each round every
    node hands its least neighbour to its larger neighbours, then every child keeps only its
    least parent and passes that one to its other parents. A chain of length L needs about
    log(L) rounds, the number of links never grows, and every step is a grouped minimum joined
    back to the links. The minimums are stored first, so a node with very many links is a
    large side that adaptive execution can split.
    """
    edges = _cut(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )
    while not _are_stars(edges):
        both = edges.select(F.col("child").alias("node"), F.col("parent").alias("near")).union(
            edges.select("parent", "child")
        )
        least = _cut(both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m")))
        edges = _cut(
            both.where("near > node").join(least, "node").select(F.col("near").alias("child"), F.col("m").alias("parent"))
            .distinct()
        )
        top = _cut(edges.groupBy("child").agg(F.min("parent").alias("m")))
        passed = edges.join(top, "child").where("parent != m").select(F.col("parent").alias("child"), F.col("m").alias("parent"))
        edges = _cut(passed.union(top).distinct())
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether every child has one parent and no parent is itself a child."""
    ends = edges.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("parent", F.lit(0), F.lit(1))
    )
    unfinished = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or (up = 1 and down = 1)"
    )
    return unfinished.limit(1).count() == 0
