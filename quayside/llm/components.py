"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.materialize import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``(node, root)`` for every node connected by ``(node, other)`` edges, with one root per component.

    Each iteration rehashes the nodes and maps every node to the lowest hash among itself and its neighbours. This
    removes a constant expected fraction of the nodes in any graph, so even a long chain converges in few iterations.
    """
    edges = scratch.write_out(_symmetrize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        endpoints = edges.select(
            "node", F.explode(F.array("node", "other")).alias("end")
        )
        sort_key = F.xxhash64(F.lit(len(mappings)), "end")
        mapping = scratch.write_out(
            endpoints.groupBy("node").agg(F.min_by("end", sort_key).alias("root"))
        )
        mappings.append(mapping)
        contracted = (
            edges.filter("node < other")
            .join(mapping, "node")
            .join(mapping.toDF("other", "other_root"), "other")
        )
        edges = scratch.write_out(
            _symmetrize_edges(
                contracted.select("root", "other_root").toDF("node", "other")
            )
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        resolved = mapping.join(roots.toDF("root", "last_root"), "root", "left")
        roots = resolved.select("node", F.coalesce("last_root", "root").alias("root"))
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node <> other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
