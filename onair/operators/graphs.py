"""Graph components as iterative DataFrame jobs.

Edges live in a two-column DataFrame; each round is a few aggregations and
joins, and the edge set is checkpointed every round so plans stay small and a
lost executor recomputes one round, not the whole history.

* :func:`connected_components` runs the alternating Large-Star / Small-Star
  rounds of Kiveris et al. (2014), which converge in O(log n) rounds and never
  materialise more edges than the input holds.
* :func:`strongly_connected_components` follows nodes with one out-edge by
  pointer doubling.  Among the others it trims nodes that cannot lie on a
  cycle, then runs forward min-label colouring and a backward sweep from each
  colour's root (the coloring / forward-backward scheme of Orzan and of
  Fleischer et al.), peeling the found components off until none are left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onair.session import cut_lineage, stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = stored(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))), "both-ways")
    low = stored(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "lowest")
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = stored(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")), "oriented")
    low = stored(oriented.groupBy("u").agg(F.min("v").alias("m")), "lowest")
    moved = oriented.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return (moved.unionByName(low.select("u", F.col("m").alias("v")))
                 .where(F.col("u") != F.col("v")).distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one edge and no ``v`` is itself a ``u``."""
    if not edges.groupBy("u").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component_id`` (smallest node of its component) for undirected ``edges`` (u, v).

    Rounds go on until each component is a star around its smallest node.
    The minima that a round joins back are stored first, so the join can split
    a node with very many neighbours over tasks.
    """
    e = stored(edges.where(F.col("u") != F.col("v"))
                    .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    while not _all_stars(e):
        e = stored(_small_star(_large_star(e)), "edges")
    return (nodes.select("node").distinct().join(e.withColumnsRenamed({"u": "node", "v": "_c"}), "node", "left")
                 .select("node", F.coalesce("_c", "node").alias("component_id")))


def _trim(edges: DataFrame) -> DataFrame:
    """Drop edges touching nodes without an in-edge or an out-edge, until none are left."""
    n = edges.count()
    while True:
        has_out = edges.select(F.col("src").alias("n")).distinct()
        has_in = edges.select(F.col("dst").alias("n")).distinct()
        alive = has_out.join(has_in, "n", "left_semi")
        kept = (edges.join(alive.select(F.col("n").alias("src")), "src", "left_semi")
                     .join(alive.select(F.col("n").alias("dst")), "dst", "left_semi"))
        kept = cut_lineage(kept)
        m = kept.count()
        if m == n:
            return kept
        edges, n = kept, m


def _forward_colour(edges: DataFrame) -> DataFrame:
    """colour(v) = smallest node that reaches v (v included)."""
    colour = cut_lineage(edges.select(F.col("src").alias("node")).union(edges.select("dst"))
                              .distinct().withColumn("colour", F.col("node")))
    while True:
        pushed = (edges.join(colour.withColumnRenamed("node", "src"), "src")
                       .groupBy(F.col("dst").alias("node")).agg(F.min("colour").alias("_in")))
        nxt = (colour.join(pushed, "node", "left")
                     .select("node", F.least("colour", F.coalesce("_in", "colour")).alias("colour")))
        nxt = cut_lineage(nxt)
        changed = nxt.join(colour.withColumnRenamed("colour", "_old"), "node").where(
            F.col("colour") != F.col("_old"))
        if changed.isEmpty():
            return nxt
        colour = nxt


def _backward_from_roots(edges: DataFrame, colour: DataFrame) -> DataFrame:
    """Nodes that reach their colour's root through nodes of the same colour."""
    same = (edges.join(colour.select(F.col("node").alias("src"), F.col("colour").alias("_cs")), "src")
                 .join(colour.select(F.col("node").alias("dst"), F.col("colour").alias("_cd")), "dst")
                 .where(F.col("_cs") == F.col("_cd"))
                 .select("src", "dst", F.col("_cs").alias("colour")))
    same = cut_lineage(same)
    reached = cut_lineage(colour.where(F.col("node") == F.col("colour")))
    size = reached.count()
    while True:
        step = (same.join(reached.select(F.col("node").alias("dst"), "colour"), ["dst", "colour"])
                    .select(F.col("src").alias("node"), "colour"))
        nxt = cut_lineage(reached.unionByName(step).distinct())
        n = nxt.count()
        if n == size:
            return nxt
        reached, size = nxt, n


def functional_cycles(edges: DataFrame) -> DataFrame:
    """Cycles of a graph in which no node has two out-edges, by pointer doubling.

    ``edges`` (src, dst) must give each src one dst.  Then the components
    with a cycle are exactly the cycles.  With n nodes that have an out-edge
    and K = ceil(log2(n + 1)), jumping 2**K steps from any node whose path
    does not end lands on a cycle, and every cycle node is such a landing
    point, so K squaring rounds find all cycle nodes; K more rounds of
    doubling take the smallest node over 2**K >= n steps around each cycle.
    Rounds grow with log n, not with the longest chain.
    """
    succ = cut_lineage(edges.select(F.col("src").alias("node"), F.col("dst").alias("to")))
    n = succ.count()
    rounds = max(1, math.ceil(math.log2(n + 1)))
    jump = succ
    for _ in range(rounds):
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.to") == F.col("b.node"))
        jump = cut_lineage(nxt.select(F.col("a.node").alias("node"), F.col("b.to").alias("to")))
    on_cycle = jump.select(F.col("to").alias("node")).distinct()
    # state: node, to = 2**k steps ahead, low = smallest node within those steps
    state = cut_lineage(succ.join(on_cycle, "node", "left_semi")
                            .select("node", "to", F.least("node", "to").alias("low")))
    for _ in range(rounds):
        nxt = state.alias("a").join(state.alias("b"), F.col("a.to") == F.col("b.node"))
        state = cut_lineage(nxt.select(F.col("a.node").alias("node"), F.col("b.to").alias("to"),
                                       F.least("a.low", "b.low").alias("low")))
    low = state.select("node", "low")
    sizes = low.groupBy("low").agg(F.count(F.lit(1)).alias("component_size"))
    return low.join(sizes, "low").select("node", F.col("low").alias("component_id"),
                                         F.col("component_size").cast("long").alias("component_size"))


def _between_branches(edges: DataFrame, branching: DataFrame) -> DataFrame:
    """``node``, ``component`` of components with a cycle through a node of ``branching`` (src).

    All other nodes have one out-edge at most, so the way from one branching
    node to the next is fixed.  Pointer doubling finds where each way ends, the
    components are found among the branching nodes alone, and the nodes on the
    ways inside a component join it.
    """
    jump = cut_lineage(edges.join(branching, "src", "left_anti").select(F.col("src").alias("node"), F.col("dst").alias("to")))
    jumps = [jump]
    for _ in range(math.ceil(math.log2(jump.count() + 1))):
        ahead = jump.select(F.col("node").alias("to"), F.col("to").alias("_next"))
        jump = cut_lineage(jump.join(ahead, "to", "left").select("node", F.coalesce("_next", "to").alias("to")))
        jumps.append(jump)
    ways = (edges.join(branching, "src", "left_semi").withColumnRenamed("dst", "via")
                 .join(jump.withColumnRenamed("node", "via"), "via", "left").select("src", "via", F.coalesce("to", "via").alias("dst")))
    ways = cut_lineage(ways.join(branching.withColumnRenamed("src", "dst"), "dst", "left_semi"))
    found = _coloured_components(ways.select("src", "dst").distinct())
    start = found.select(F.col("node").alias("src"), "component")
    passed = cut_lineage(ways.join(start, "src").join(start.withColumnsRenamed({"src": "dst", "component": "_end"}), "dst")
                             .where(F.col("component") == F.col("_end")).select(F.col("via").alias("node"), "component").distinct())
    for jump in jumps:
        passed = cut_lineage(passed.unionByName(passed.join(jump, "node").select(F.col("to").alias("node"), "component")).distinct())
    return found.unionByName(passed).distinct()


def _coloured_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` of the components with a cycle, by trimming and colouring."""
    e = cut_lineage(edges)
    loops = e.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    members = cut_lineage(e.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0))
    while True:
        e = _trim(e)
        if e.isEmpty():
            break
        found = _backward_from_roots(e, _forward_colour(e)).withColumnRenamed("colour", "component")
        members = members.unionByName(found)
        gone = found.select("node")
        e = cut_lineage(e.join(gone.withColumnRenamed("node", "src"), "src", "left_anti")
                         .join(gone.withColumnRenamed("node", "dst"), "dst", "left_anti"))
    cyclic = (members.groupBy("component").agg(F.count("*").alias("_size")).where("_size > 1").select("component")
                     .unionByName(loops.withColumnRenamed("node", "component")).distinct())
    return cut_lineage(members.join(cyclic, "component", "left_semi").select("node", "component"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component_id``, ``component_size`` of components that contain a cycle.

    A component qualifies with two or more nodes, or one node with an edge to
    itself; nodes on no cycle are absent.  Its id is its smallest node.  Cycles
    of nodes with one out-edge each (one favourite per artist, say) come from
    :func:`functional_cycles`.  Trimming and colouring, whose rounds grow with
    the longest chain, see only the nodes with several out-edges.
    """
    e = cut_lineage(edges.select("src", "dst").where(F.col("dst").isNotNull()).distinct())
    branching = cut_lineage(e.groupBy("src").agg(F.count("*").alias("_out")).where("_out > 1").select("src"))
    if branching.isEmpty():
        return functional_cycles(e)
    plain = functional_cycles(e.join(branching, "src", "left_anti"))
    members = _between_branches(e, branching)
    sizes = members.groupBy("component").agg(F.min("node").alias("component_id"), F.count("*").alias("component_size"))
    return plain.unionByName(members.join(sizes, "component").select("node", "component_id", "component_size"))
