"""Graph algorithms over edge tables, as rounds of joins and aggregates.

Each algorithm is a loop on the Spark driver in which every round is a
distributed join of the current state with the edge table followed by an
aggregate.  The Spark driver only asks whether the round changed anything (one
number); the data stays on the executors.  Every round's state is
checkpointed, which keeps plans short and lets a lost executor redo one round
instead of the whole history.

Edges are ``(src, dst)`` string pairs; a weighted edge table adds ``weight``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.lineage import cut_lineage

# Damping factor of the rank iteration: the chance of following an edge.
DAMPING = 0.85

# The rank iteration checks its convergence every this many rounds.
CHECK_EVERY = 5


def shortest_hops(edges: DataFrame) -> DataFrame:
    """All pairs ``(from_city, to_city)`` joined by a directed path, with the fewest edges.

    Breadth-first search from every node at once: round k joins the pairs
    first reached in round k-1 with the edges and keeps the pairs not seen
    before.  Each round's new pairs are checkpointed once and never
    rewritten; the pairs seen so far are the union of those levels.  The
    loop ends when a round reaches no new pair, after as many rounds as the
    longest shortest path.
    """
    edges = cut_lineage(
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select("src", "dst")
        .distinct()
    )
    first = cut_lineage(
        edges.select(
            F.col("src").alias("from_city"), F.col("dst").alias("to_city"), F.lit(1).alias("hops")
        )
    )
    levels = [first]
    frontier = first
    hops = 1
    while True:
        hops += 1
        seen = _union([lv.select("from_city", "to_city") for lv in levels])
        step = (
            frontier.join(edges, frontier["to_city"] == edges["src"])
            .select("from_city", F.col("dst").alias("to_city"))
            .where(F.col("from_city") != F.col("to_city"))
            .distinct()
            .join(seen, ["from_city", "to_city"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            break
        levels.append(frontier)
    return _union(levels).select("from_city", "to_city", F.col("hops").cast("int"))


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The component of every node: the smallest node name it is connected to.

    Edges are taken in both directions.  Every node starts with the smallest
    name among itself and its neighbours, and takes the smallest label among
    them in each round; labels only decrease, and the loop stops when none
    changes.  One aggregate gathers own and offered labels, so a round shuffles
    them once after its join.  ``nodes`` has one column ``node``.
    """
    both = cut_lineage(
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.explode(F.array(F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                                  F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("edge"))
        .select("edge.a", "edge.b")
        .distinct()
    )
    own = nodes.select("node", F.col("node").alias("label"))
    offered = both.select(F.col("b").alias("node"), F.col("a").alias("label"))
    labels = cut_lineage(_smallest_labels(own, offered).select("node", "label"))
    while True:
        offered = labels.join(both, labels["node"] == both["a"]).select(F.col("b").alias("node"), "label")
        updated = cut_lineage(_smallest_labels(labels, offered))
        labels = updated.select("node", "label")
        if updated.where(F.col("changed")).isEmpty():
            return labels


def _smallest_labels(own: DataFrame, offered: DataFrame) -> DataFrame:
    """``(node, label, changed)``: the smallest label that each node of ``own`` has or is offered."""
    had = own.select("node", "label", F.col("label").alias("previous"), F.lit(True).alias("known"))
    return (
        had.unionByName(offered, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.min("previous").alias("previous"), F.max("known").alias("known"))
        .where("known")
        .select("node", "label", (F.col("label") < F.col("previous")).alias("changed"))
    )


def weighted_rank(
    edges: DataFrame,
    nodes: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
    max_rounds: int = 500,
) -> DataFrame:
    """Stationary ranks of a random walk on weighted edges, with teleporting.

    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v) / W(u) + sum_{dangling} r / N)``:
    a node without outgoing edges spreads its rank over all nodes.  The mass
    of those nodes enters each round as a scalar subquery, so a round is one
    job; every few rounds the loop checks whether the ranks moved by less
    than ``tolerance`` in total (L1), which shrinks by the factor ``d`` per
    round.  ``edges`` has ``src, dst, weight``;
    ``nodes`` has one column ``node``.
    """
    nodes = cut_lineage(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(
        edges.join(out_weight, "src").select(
            "src", "dst", (F.col("weight") / F.col("total")).alias("share")
        )
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"))
    ranks = cut_lineage(
        nodes.join(has_out, "node", "left").select(
            "node",
            F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"),
            F.lit(1.0 / n).alias("rank"),
        )
    )
    for round_no in range(1, max_rounds + 1):
        dangling_mass = F.coalesce(ranks.where("dangling").agg(F.sum("rank")).scalar(), F.lit(0.0))
        received = (
            ranks.join(shares, ranks["node"] == shares["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
        )
        updated = cut_lineage(
            ranks.join(received, "node", "left").select(
                "node",
                "dangling",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce(F.col("received"), F.lit(0.0)) + dangling_mass / n)
                ).alias("rank"),
                F.col("rank").alias("previous"),
            )
        )
        ranks = updated.select("node", "dangling", "rank")
        if round_no % CHECK_EVERY == 0:
            moved = updated.agg(F.sum(F.abs(F.col("rank") - F.col("previous")))).first()[0]
            if moved < tolerance:
                return ranks.select("node", "rank")
    raise RuntimeError(f"the ranks have not settled after {max_rounds} rounds")
