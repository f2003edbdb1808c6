"""PageRank over the zone-to-zone trip graph.

Edge weights come from one grouped count over the trips; after that the
graph has at most (zones x zones) edges whatever the trip volume. Each power
iteration joins the edge table with the current ranks, which are broadcast
when the counted number of nodes allows, and sums per destination. The lineage is cut with
a reliable checkpoint every few iterations so the plan stays small and a
lost executor recomputes at most one batch of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcraft.session import materialized


def zone_pairs(trips: DataFrame) -> DataFrame:
    """Trips per (pickup zone, drop-off zone) pair: ``src, dst, w``, self-trips included."""
    return trips.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )


def zone_flow_edges(pairs: DataFrame) -> DataFrame:
    """Weighted edges ``src, dst, w`` between distinct zones."""
    return pairs.where(F.col("src") != F.col("dst"))


def zone_flow_pagerank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 200,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of every zone used as a pickup or drop-off: ``location_id, rank``.

    Dangling nodes (no out-edges) spread their rank evenly over all nodes.
    Iterates until the largest change of a rank falls below ``tolerance``.
    """
    # The trips are read once, into the (zone x zone) pair counts.
    pairs = materialized(zone_pairs(trips))
    nodes = materialized(
        pairs.select(F.inline(F.array(F.struct(F.col("src").alias("id")), F.struct(F.col("dst").alias("id")))))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    n = nodes.count()
    edges = zone_flow_edges(pairs)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Transition probabilities, fixed across iterations.
    transitions = materialized(edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    teleport = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        flow = (
            transitions.join(current, transitions.src == current.id)
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        partial = nodes.join(flow, nodes.id == flow.dst, "left").select(
            "id", (F.lit(teleport) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank")
        )
        # Rank held by dangling nodes is spread evenly over all nodes; since
        # ranks sum to 1 it equals whatever the partial ranks fall short of.
        # The window sees one row per node.
        shortfall = (F.lit(1.0) - F.sum("rank").over(Window.partitionBy())) / n
        return partial.select("id", (F.col("rank") + shortfall).alias("rank"))

    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(check_every):
            ranks = step(ranks)
        ranks = ranks.checkpoint()
        done += check_every
        change = (
            ranks.join(previous.withColumnRenamed("rank", "old"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("old"))))
            .first()[0]
        )
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    return ranks.select(F.col("id").alias("location_id"), "rank")
