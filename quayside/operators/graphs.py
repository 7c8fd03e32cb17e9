"""Traversals for graphs of any depth, including cyclic ones. Each iteration is checkpointed to truncate the query plan."""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.rows import stack_rows
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import (
    checkpoint_rows,
    checkpoint_with_metrics,
    write_out,
)

_STEPS_PER_FRESH_START = 5
_TRIALS_PER_KNOWN_PATH = 2


def find_roots(nodes: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to each node's root, returning ``(node, root, depth)``.

    A node whose parent is null or unknown is a root. Nodes in or below a cycle get a null root and depth.
    Uses pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    has_parent = F.isnotnull("is_node")
    at_root = F.col("at_root")
    known_nodes = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("is_node")
    )
    state = lookup(nodes, known_nodes, ["parent"]).select(
        "node",
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("ancestor"),
        has_parent.cast("bigint").alias("depth"),
        (~has_parent).alias("at_root"),
    )
    n_resolved = 0
    for iteration in count(1):
        ancestor_lookup = LookupTable(
            _checkpoint_state(state, iteration), ["node"], n_settled=F.count_if(at_root)
        )
        if ancestor_lookup.measured["n_settled"] in (
            n_resolved,
            ancestor_lookup.measured["n_rows"],
        ):
            break
        n_resolved = ancestor_lookup.measured["n_settled"]
        pointers = ancestor_lookup.pinned.drop("at_root").toDF(
            "node", "via", "travelled"
        )
        depth = F.col("travelled") + F.col("depth")
        state = ancestor_lookup.join(pointers, "inner", on=["via"]).select(
            "node", "ancestor", depth.alias("depth"), "at_root"
        )
    root = F.when(at_root, F.col("ancestor"))
    depth = F.when(at_root, F.col("depth")).cast("int")
    return ancestor_lookup.pinned.select(
        "node", root.alias("root"), depth.alias("depth")
    )


def with_ancestors(chosen: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes of the ``(node, parent)`` rows that are ``chosen`` or ancestors of a chosen node, even in a cycle.

    Uses pointer jumping: each iteration marks the ancestors that marked nodes point to, until no new node is marked.
    """
    is_marked = F.col("is_marked")
    state = nodes.join(chosen.withColumn("is_marked", F.lit(True)), "node", "left")
    n_marked = None
    for iteration in count(1):
        ancestor_lookup = LookupTable(
            _checkpoint_state(state, iteration),
            ["node"],
            n_marked=F.count_if(is_marked),
        )
        if ancestor_lookup.measured["n_marked"] == n_marked:
            break
        n_marked = ancestor_lookup.measured["n_marked"]
        reached_nodes = (
            ancestor_lookup.pinned.filter(is_marked)
            .select("parent", is_marked)
            .distinct()
            .toDF("node", "is_reached")
        )
        next_pointers = ancestor_lookup.join(
            ancestor_lookup.pinned.toDF("node", "via", "was_marked"), on=["via"]
        ).join(reached_nodes, "node", "left")
        state = next_pointers.select(
            "node", "parent", F.coalesce("was_marked", "is_reached").alias("is_marked")
        )
    return ancestor_lookup.pinned.filter(is_marked).select("node")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, in ``hops``, from distinct ``(origin, target)`` edges.

    Once all paths of up to n hops are known, any longer shortest path has a prefix of exactly n hops.
    Extending only those prefixes by known paths can double n in each iteration. In a dense subgraph that
    would produce each pair many times, so the prefixes are then extended by shorter paths or single edges.
    """
    paths = edges.filter("origin <> target").withColumn("hops", F.lit(1))
    max_hops = 1
    for iteration in count(1):
        paths, metrics = checkpoint_with_metrics(
            _checkpoint_state(paths, iteration),
            longest=zero_if_null(F.max("hops")),
            n=F.count("*"),
        )
        if metrics["longest"] < max_hops:
            break
        prefixes = paths.filter(F.col("hops") == max_hops).select(
            "origin", F.col("target").alias("via")
        )
        suffixes = paths.withColumnRenamed("origin", "via")
        stride = (
            min(
                max_hops,
                _max_hops_within_budget(
                    prefixes, suffixes, _TRIALS_PER_KNOWN_PATH * metrics["n"]
                ),
            )
            if max_hops > 1
            else 1
        )
        suffixes = suffixes.filter(F.col("hops") <= stride).withColumn(
            "hops", F.col("hops") + max_hops
        )
        extended_paths = (
            lookup(suffixes, prefixes, ["via"], "inner")
            .filter("origin <> target")
            .drop("via")
        )
        paths = (
            paths.unionByName(extended_paths)
            .groupBy("origin", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops += stride
    return paths


def find_longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Compute the ``length`` of the longest path to each target from distinct ``(origin, target)`` edges.

    The length is null in or downstream of a cycle. The state is a set of lower bounds: a target's length is at
    least its origin's plus ``length``, or just ``length`` where the origin is null. Each iteration
    substitutes the origins that have at most one unresolved predecessor. This halves a linear chain and
    never produces the cross product of a node's incoming and outgoing edges.
    """
    origin = F.col("origin")
    length = F.col("length")
    n_unresolved = F.col("n_awaited")
    keep_origin = n_unresolved > 1
    # Lengths in a cycle double indefinitely. They are never used, so it is safe for them to overflow to null.
    substituted_bounds = stack_rows(
        ("next_origin", "next_length"),
        (
            F.when(keep_origin, origin),
            F.when(keep_origin, length).otherwise(
                F.try_add(length, zero_if_null("reached"))
            ),
        ),
        (
            F.when(~keep_origin, F.col("awaited.origin")),
            F.when(~keep_origin, F.try_add(length, "awaited.length")),
        ),
    )
    bounds = edges.withColumn("length", F.lit(1))
    n_pending_targets = None
    for iteration in count(1):
        targets = bounds.groupBy("target").agg(
            F.count(origin).alias("n_awaited"),
            F.max(F.when(origin.isNull(), length)).alias("reached"),
            F.max(F.when(origin.isNotNull(), F.struct(origin, length))).alias(
                "awaited"
            ),
        )
        target_lookup = LookupTable(
            targets, ["target"], n_waiting=F.count_if(n_unresolved > 0)
        )
        if target_lookup.measured["n_waiting"] in (0, n_pending_targets):
            break
        n_pending_targets = target_lookup.measured["n_waiting"]
        bounds_by_edge = (
            target_lookup.join(bounds, on=["origin"])
            .select("target", substituted_bounds)
            .groupBy("target", "next_origin")
        )
        bounds = checkpoint_rows(
            _checkpoint_state(
                bounds_by_edge.max("next_length").toDF("target", "origin", "length"),
                iteration,
            )
        )
    return target_lookup.pinned.select(
        "target", F.when(n_unresolved == 0, F.col("reached")).alias("length")
    )


def _max_hops_within_budget(
    prefixes: DataFrame, suffixes: DataFrame, max_rows: int
) -> int:
    """Return the largest power-of-two suffix length that keeps the join with the prefixes within ``max_rows``, or else 1."""
    suffix_counts = suffixes.groupBy(
        "via", F.expr("shiftleft(1L, int(ceil(log2(hops))))").alias("up_to")
    ).count()
    joined_counts = suffix_counts.join(
        prefixes.groupBy("via").agg(F.count("*").alias("n_heads")), "via"
    )
    join_sizes = sorted(
        joined_counts.groupBy("up_to")
        .agg(F.sum(F.col("count") * F.col("n_heads")))
        .collect()
    )
    cumulative_sizes = zip(
        join_sizes, accumulate(n_rows for _, n_rows in join_sizes), strict=True
    )
    return max(
        (max_hops for (max_hops, _), n_rows in cumulative_sizes if n_rows <= max_rows),
        default=1,
    )


def _checkpoint_state(state: DataFrame, iteration: int) -> DataFrame:
    """Return the state for the next iteration, periodically writing it to Parquet to reset plan statistics.

    A checkpoint keeps the optimizer's size estimate, and each self-join squares it. Without a reset, the
    estimate would grow too large to compute with.
    """
    return state if iteration % _STEPS_PER_FRESH_START else write_out(state)
