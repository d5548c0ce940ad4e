"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.frames import join_summary
from shopweave.sources.scratch import stage

_PASSES_PER_HASH = 3


def connected_components(memberships: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` labels from ``(node, link)`` rows.

    Nodes that share a link are connected; pairwise edges are never materialized. Each component is
    identified by one of its nodes. Isolated nodes are omitted.

    Each iteration contracts every node into its neighbour with the lowest hash. A new hash seed
    shrinks any graph by a constant fraction, so even a long chain converges in few iterations.
    Reusing each seed for a few iterations lets small components and stars contract completely.
    """
    contractions = []
    for iteration in count():
        seed = F.lit(iteration // _PASSES_PER_HASH)
        leaders = (
            memberships.groupBy("link")
            .agg(
                F.min_by("node", F.xxhash64("node", seed)).alias("leader"),
                (F.min("node") < F.max("node")).alias("shared"),
            )
            .where("shared")
        )
        connected = stage(join_summary(memberships, leaders, ["link"]))
        mapping = connected.groupBy("node").agg(
            F.min_by("leader", F.xxhash64("leader", seed)).alias("component")
        )
        if connected.isEmpty():
            break
        contractions.append(mapping)
        memberships = join_summary(connected, mapping, ["node"]).selectExpr(
            "component AS node", "link"
        )

    labels = contractions.pop() if contractions else mapping
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS later")
        labels = join_summary(contraction, final_labels, ["component"], "left").select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels
