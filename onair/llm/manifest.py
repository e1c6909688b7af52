"""Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of one tree per group; every ``fanout`` neighbours on a level
hash to their parent, and the groups' roots are the leaves of the topmost tree.
A proof is the siblings on a leaf's way to the root: with them alone, anyone who
holds the root can tell whether a row is still the one that was published.

Proofs come from pointer jumping.  Each node starts with the siblings beside it
and a pointer to its parent.  A self-join then appends to each node's siblings
those of the node it points to, and moves the pointer to where that one points.
The distance doubles each time, so a tree of height 16 takes four joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.operators.numbering import dense_number
from onair.session import stored

STEPS = "array<struct<before: string, after: string>>"
#: Number of the tree over the groups' roots; the groups' own trees count from 0.
TOP = -1


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 over the columns' values, each as ``-`` if null, else its length in UTF-8 bytes, ``:`` and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _steps(members: Column, at: Column, alone: Column) -> Column:
    """What stands before and after the member at position ``at`` (from 0); no step if the tree has no other node."""
    step = F.struct(F.array_join(F.slice(members, F.lit(1), at), "").alias("before"),
                    F.array_join(F.slice(members, at + 2, F.size(members)), "").alias("after"))
    return F.when(alone, F.array().cast(STEPS)).otherwise(F.array(step))


def _runs(nodes: DataFrame, fanout: int, *kept: str) -> DataFrame:
    """Parents of the nodes; the single node of a tree is its own parent.

    ``width`` is the number of nodes that a tree has on the level, ``alone`` whether it is one.
    """
    runs = (nodes.groupBy("tree", F.floor(F.col("node") / fanout).alias("up"))
                 .agg(F.array_sort(F.collect_list(F.struct("node", "digest", *kept))).alias("members"), F.max("width").alias("width")))
    digests, alone = F.col("members")["digest"], F.col("width") == 1
    return runs.select("tree", F.col("up").alias("node"), F.ceil(F.col("width") / fanout).alias("width"), alone.alias("alone"), "members",
                       F.when(alone, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"))


def _climb(nodes: DataFrame, width: int, level: int, fanout: int, links: list[DataFrame]) -> tuple[DataFrame, int]:
    """Add levels until the widest tree has one node; ``links`` gets the way from each node to its parent."""
    while width > 1:
        runs = stored(_runs(nodes, fanout), f"manifest-level-{level + 1}")
        links.append(runs.select("tree", "node", "alone", F.col("members")["digest"].alias("digests"), F.posexplode("members").alias("at", "member"))
                         .select(F.lit(level).alias("level"), "tree", F.col("member.node").alias("node"), F.lit(level + 1).alias("up_level"),
                                 F.col("tree").alias("up_tree"), F.col("node").alias("up_node"),
                                 _steps(F.col("digests"), F.col("at"), F.col("alone")).alias("steps")))
        nodes, width, level = runs.select("tree", "node", "width", "digest"), -(-width // fanout), level + 1
    return nodes, level


def _jump(links: DataFrame, height: int) -> DataFrame:
    """Links from every node to the root, with all steps between."""
    links, distance = stored(links, "manifest-links"), 1
    while distance < height - 1:
        # Only these nodes can be pointed to.  The more nodes point to one, the fewer there are, until they are few enough to broadcast.
        above = stored(links.where(F.col("level") > distance), "manifest-above").select(
            *[F.col(c).alias(f"next_{c}") for c in links.columns])
        met = [F.col(f"up_{c}") == F.col(f"next_{c}") for c in ("level", "tree", "node")]
        links = stored(links.join(above, met, "left").select(
            "level", "tree", "node", *[F.coalesce(f"next_up_{c}", f"up_{c}").alias(f"up_{c}") for c in ("level", "tree", "node")],
            F.concat("steps", F.coalesce("next_steps", F.array().cast(STEPS))).alias("steps")), "manifest-links")
        distance *= 2
    return links


def build_manifest(rows: DataFrame, group_col: str, key_col: str, leaf_col: str = "leaf", fanout: int = 8) -> DataFrame:
    """``rows`` with ``subroot`` (of its group's tree), ``root`` and ``proof``: the siblings before and after it on each level.

    Leaves ascend by ``key_col``, in groups ordered by ``group_col`` (bytewise),
    null first in both.  Rows that repeat a key stand by their leaves, so equal
    tables have equal roots however their rows are stored.  A group of one row
    has its leaf as ``subroot``.  An empty table gives an empty one.  Columns
    that already have a new name are replaced, all others stay.  Leaves with
    the same parent share the rest of their way and travel as one row.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    rows = stored(rows.select(F.col(group_col).alias("group"), F.col(key_col).alias("key"), F.col(leaf_col).alias("digest"),
                              F.struct(*kept).alias("row")), "manifest-leaves")
    placed = dense_number(rows, [F.asc_nulls_first("group"), F.asc_nulls_first("key"), "digest"], "place")
    groups = placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("width"))
    groups = stored(dense_number(groups, [F.asc("first")], "tree", start=-1).withColumnRenamed("group", "of_group"), "manifest-groups")
    width, trees = groups.agg(F.coalesce(F.max("width"), F.lit(0)), F.count(F.lit(1))).first()

    leaves = placed.join(groups, F.col("group").eqNullSafe(F.col("of_group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("node"), "width", "digest", "row")
    bottom = stored(_runs(leaves, fanout, "row"), "manifest-runs")
    links: list[DataFrame] = []
    subroots, level = _climb(bottom.select("tree", "node", "width", "digest"), -(-width // fanout), 1, fanout, links)
    links.append(subroots.select(F.lit(level).alias("level"), "tree", "node", F.lit(level + 1).alias("up_level"), F.lit(TOP).cast("long").alias("up_tree"),
                                 F.col("tree").alias("up_node"), F.array().cast(STEPS).alias("steps")))
    top, height = _climb(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("node"), F.lit(trees).alias("width"), "digest"),
                         trees, level + 1, fanout, links)
    root = top.first()
    ways = _jump(reduce(DataFrame.unionByName, links), height).where("level = 1").select("tree", "node", "steps")

    proved = (bottom.drop("digest").join(ways, ["tree", "node"]).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
                    .select("alone", "steps", "subroot", F.col("members")["digest"].alias("digests"), F.posexplode("members").alias("at", "member")))
    return proved.select("member.row.*", "subroot", F.lit(root.digest if root else None).cast("string").alias("root"),
                         F.concat(_steps(F.col("digests"), F.col("at"), F.col("alone")), "steps").alias("proof"))
