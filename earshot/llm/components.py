"""Connected components of an edge list, computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from earshot.cluster.joins import skew_aware_join
from earshot.cluster.storage import ScratchScope, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`doc_id`, `peer`) edges, return each `doc_id` with its component's min ID as `peer`.

    The minimum ID of a component has no row of its own. Edges are treated as undirected, and those
    with a null endpoint, self-loops and duplicates are ignored.

    Edges are oriented from the higher ID to the lower. In each iteration, a node keeps only its
    minimum neighbor and reconnects its other neighbors to it, and every edge is redirected to its
    target's minimum neighbor (pointer jumping). This preserves the components, adds no edges and
    roughly halves every path, until only star graphs remain. Minima are partially aggregated before
    the shuffle and hot keys are salted, so components of any size stay distributed.
    """
    with ScratchScope() as scope:
        edges = materialize(_canonicalize_links(edges.withColumn("moved", lit(True))))
        while not edges.where("moved").isEmpty():
            edges = materialize(
                _canonicalize_links(_shortcut_links(edges.drop("moved")))
            )
        return scope.keep(edges.drop("moved"))


def _shortcut_links(edges: DataFrame) -> DataFrame:
    min_peers = edges.groupBy("doc_id").agg(F.min("peer").alias("lowest"))
    next_hops = min_peers.selectExpr("doc_id AS peer", "lowest AS ahead")
    joined = skew_aware_join(
        edges.join(min_peers, "doc_id"), next_hops, "peer", keys_like=edges
    )
    return joined.selectExpr(
        "if(peer = lowest, doc_id, lowest) AS doc_id",
        "coalesce(ahead, peer) AS peer",
        "peer <> lowest OR ahead IS NOT NULL AS moved",
    )


def _canonicalize_links(edges: DataFrame) -> DataFrame:
    keys = greatest("doc_id", "peer").alias("doc_id"), least("doc_id", "peer").alias(
        "peer"
    )
    return (
        edges.where("doc_id <> peer").groupBy(*keys).agg(F.max("moved").alias("moved"))
    )
