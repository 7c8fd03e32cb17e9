"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Two similar sets share at least two of their rarest shingles (their prefixes), which reduces the problem to an
overlap join. The join is size-aware (Deng, Tao and Li, 2018): a light set enumerates every pair of its prefix
shingles and is joined to the sets with the same pair, while a heavy set, which would have too many pairs, scans
its shingles' inverted lists and counts matches. The size boundary between them minimizes the combined cost.

Similar sets are grouped into cells of bounded size, and candidates are generated and verified per cell. This
spreads a large group of near-duplicates over many tasks without materializing its pairs as rows. Sets that are
provably all similar to one another form a clique, within which comparisons are skipped entirely.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.cliques import with_cliques
from quayside.llm.components import connected_components
from quayside.llm.screens import split_by_bitmap_filter
from quayside.llm.shingle_sets import PREFIX_OVERLAP, build_ordered_sets
from quayside.llm.tasks import flat_map_rows, temp_column_name
from quayside.llm.words import text_digest
from quayside.operators.aggregates import zero_if_null
from quayside.operators.joins import LookupTable, lookup
from quayside.operators.materialize import ScratchDir, write_out

# Approximate upper limits on the number of shingles and sets per cell.
CELL_SHINGLES = 32_768
CELL_SETS = 256

_LINKS = pa.schema(dict.fromkeys(("node", "other", "n_links"), pa.int64()))


def find_similarity_groups(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, *, boundary: int | None = None
) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, the text's ``digest``, ``n_shingles``, ``n_links`` to other rows,
    ``component_id`` (the smallest id in the connected component) and ``is_first`` (whether the row has that id).
    Shingles are compared by 64-bit hash, with A to Z lower-cased. Sets with at least ``boundary`` shingles are
    treated as heavy. The boundary defaults to a cost-based estimate and never affects the result.

    A text with fewer than ``n`` words is a single shingle, and long texts are not truncated. A null or wordless
    text has no shingles and no links. Duplicate rows are linked like any other copies. If different texts in a
    component share its smallest id, only one is marked first. Null ids sort last, so ``component_id`` is null
    only if the component has no other id. Empty input returns no rows. Only ``doc_id`` and ``text`` are read.
    """
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if n < 1 or not 0 < ratio <= 1:
        raise ValueError(
            f"n must be positive and threshold in (0, 1], not {n} and {threshold}."
        )
    with ScratchDir(docs.sparkSession) as scratch:
        sets = scratch.write_out(build_ordered_sets(docs, n, ratio))
        members = _assign_cells(
            with_cliques(sets.filter("sketch IS NOT NULL"), ratio, CELL_SETS, scratch)
        )
        candidates = scratch.write_out(
            _plan_cell_comparisons(members, ratio, boundary, scratch)
        )
        links = scratch.write_out(
            _verified_links(members, candidates, ratio).union(
                _build_clique_edges(members)
            )
        )
        groups = LookupTable(_assign_text_groups(sets, links, scratch), ["digest"])
    doc_digests = write_out(
        docs.select(F.col("doc_id").cast("bigint"), text_digest().alias("digest"))
    )
    has_words = F.col("size") > 0
    return groups.join(doc_digests).select(
        "doc_id",
        "digest",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        (
            ~has_words
            | F.col("leads") & F.col("doc_id").eqNullSafe(F.col("component_id"))
        ).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by :func:`find_similarity_groups`.

    Rows with the same id and text are deduplicated deterministically. This also applies to wordless texts,
    which are otherwise all kept.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    groups = find_similarity_groups(docs, n, threshold)
    duplicate_keys = (
        groups.filter("NOT is_first")
        .select(F.struct("digest", "doc_id").alias(key_col))
        .distinct()
    )
    doc_id = F.col("doc_id").cast("bigint")
    possible_duplicates, unique_docs = split_by_bitmap_filter(
        docs, doc_id, groups.filter("n_links > 0 OR n_shingles = 0").select("doc_id")
    )
    keyed = possible_duplicates.withColumn(
        key_col, F.struct(text_digest().alias("digest"), doc_id.alias("doc_id"))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct("*").dropFields("text"))
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return (
        deduplicated.join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, row_number_col)
        .union(unique_docs)
    )


def choose_size_boundary(
    subset_costs: Mapping[int, int], scan_costs: Mapping[int, int]
) -> int:
    """Return the light/heavy size boundary with the lowest total cost, given each strategy's cost per set size."""
    sizes = sorted({*subset_costs, *scan_costs})

    def total_cost(boundary: int) -> int:
        return sum(
            (subset_costs if size < boundary else scan_costs).get(size, 0)
            for size in sizes
        )

    return min([*sizes, 2 * max(sizes, default=1)], key=total_cost)


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign each set a ``family`` (by clique, or else by sketch) and a ``cell``, salting large families."""
    sets = sets.withColumn(
        "family",
        F.when(F.isnull("clique"), F.col("sketch")).otherwise(F.xxhash64("clique")),
    )
    weight = F.greatest("size", F.lit(CELL_SHINGLES // CELL_SETS))
    families = sets.groupBy("family").agg(
        F.ceil(F.sum(weight) / CELL_SHINGLES).alias("n_cells")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("n_cells", F.lit(1)))
    return lookup(sets, families.filter("n_cells > 1"), ["family"]).withColumn(
        "cell", F.xxhash64("family", salt)
    )


def _plan_cell_comparisons(
    members: DataFrame, ratio: Fraction, boundary: int | None, scratch: ScratchDir
) -> DataFrame:
    """Return the cell pairs that may contain a link not already covered by a clique.

    Each clique is treated as one cell during candidate generation. Its pairs are then expanded to all its cells.
    """
    collapsed = members.withColumn(
        "cell", F.when(F.isnull("clique"), F.col("cell")).otherwise(F.col("family"))
    )
    clique_cells = members.filter("clique IS NOT NULL").select(
        "family", F.col("cell").alias("part")
    )
    cell_lookup = LookupTable(clique_cells.distinct(), ["family"])
    pairs = _find_candidate_cell_pairs(collapsed, ratio, boundary, scratch)
    if cell_lookup.is_empty:
        return pairs
    cliques = F.broadcast(cell_lookup.pinned.select("family").distinct())
    pairs = scratch.write_out(
        pairs.join(
            cliques, F.expr("cell = family AND other_cell = family"), "left_anti"
        )
    )
    for cell_col in pairs.columns:
        pairs = (
            cell_lookup.join(pairs, on=[cell_col])
            .withColumn(cell_col, F.coalesce("part", cell_col))
            .drop("part")
        )
    return pairs


def _find_candidate_cell_pairs(
    members: DataFrame, ratio: Fraction, boundary: int | None, scratch: ScratchDir
) -> DataFrame:
    """Return the cell pairs, including self-pairs, that may contain a link."""
    postings = scratch.write_out(
        _build_postings(
            members.select("cell", "size", F.explode("prefix").alias("key"))
        )
    )
    if boundary is None:
        boundary = _estimate_size_boundary(members, postings)

    light_shingles = members.filter(F.col("size") < boundary).select(
        "cell", "size", "prefix", F.posexplode("prefix")
    )
    shingle_pairs = light_shingles.withColumn(
        "second", F.explode(F.slice("prefix", F.col("pos") + 2, F.size("prefix")))
    )
    subset_postings = _build_postings(
        shingle_pairs.select("cell", "size", F.xxhash64("col", "second").alias("key"))
    )
    light_candidates = _join_postings(subset_postings, subset_postings, ratio).filter(
        "cell <= other_cell"
    )

    heavy_matches = _join_postings(
        postings.filter(F.col("largest") >= boundary), postings, ratio
    )
    one_way_matches = heavy_matches.filter(
        (F.col("other_largest") < boundary) | (F.col("cell") <= F.col("other_cell"))
    )
    heavy_candidates = (
        one_way_matches.groupBy("cell", "other_cell")
        .count()
        .filter(F.col("count") >= PREFIX_OVERLAP)
    )

    ordered_pair = [
        F.least("cell", "other_cell").alias("cell"),
        F.greatest("cell", "other_cell").alias("other_cell"),
    ]
    return (
        light_candidates.select(*ordered_pair)
        .union(heavy_candidates.select(*ordered_pair))
        .distinct()
    )


def _build_postings(keyed: DataFrame) -> DataFrame:
    size_stats = [
        F.count("*").alias("n_sets"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    ]
    return keyed.groupBy("key", "cell").agg(*size_stats)


def _join_postings(
    postings: DataFrame, other_postings: DataFrame, ratio: Fraction
) -> DataFrame:
    """Join postings on key, keeping matches between distinct sets whose sizes could meet the threshold."""
    other_postings = other_postings.toDF(
        *(f"other_{name}" for name in other_postings.columns)
    )
    condition = f"""key = other_key AND (cell <> other_cell OR n_sets > 1)
        AND largest * {ratio.denominator} >= other_smallest * {ratio.numerator}
        AND other_largest * {ratio.denominator} >= smallest * {ratio.numerator}"""
    return postings.join(other_postings, F.expr(condition))


def _estimate_size_boundary(members: DataFrame, postings: DataFrame) -> int:
    """Estimate the boundary by comparing subset enumeration and posting scan costs per power-of-two size bucket."""

    def sum_costs_by_size(
        df: DataFrame, size_col: str, cost_expr: str
    ) -> dict[int, int]:
        return dict(
            df.groupBy(F.expr(f"shiftleft(1L, length(bin({size_col})) - 1)"))
            .agg(F.sum(F.expr(cost_expr)))
            .collect()
        )

    list_lengths = postings.groupBy("key").agg(F.count("*").alias("length"))
    subset_costs = sum_costs_by_size(
        members, "size", "size(prefix) * (size(prefix) - 1L) DIV 2"
    )
    return choose_size_boundary(
        subset_costs,
        sum_costs_by_size(postings.join(list_lengths, "key"), "largest", "length"),
    )


def _verified_links(
    members: DataFrame, candidates: DataFrame, ratio: Fraction
) -> DataFrame:
    cells = members.groupBy("cell").agg(
        F.collect_list(F.struct("node", "n_copies", "size", "shared")).alias("sets")
    )
    self_pairs = cells.join(
        candidates.filter("cell = other_cell"), "cell", "left_semi"
    ).select("sets", F.lit(None))
    cross_pairs = _join_sets_to_cell_pairs(
        candidates.filter("cell <> other_cell"), cells
    )
    return flat_map_rows(
        cross_pairs.union(self_pairs),
        _LINKS,
        lambda sets, other_sets: _links(sets, other_sets, ratio),
    )


def _join_sets_to_cell_pairs(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Join both cells' sets to each pair. Cells in many pairs are salted and replicated to reduce skew."""
    endpoints = pairs.select(F.explode(F.array("cell", "other_cell")).alias("cell"))
    salt_counts = endpoints.groupBy("cell").agg(
        F.floor(F.sqrt(F.count("*"))).alias("n_lanes")
    )
    skewed_cells = LookupTable(salt_counts.filter("n_lanes > 1"), ["cell"])
    n_salts = F.coalesce("n_lanes", F.lit(1))
    replicas = cells.join(salt_counts, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), n_salts - 1)), "sets"
    )
    sides = [("cell", "lane", "sets"), ("other_cell", "other_lane", "others")]
    for (cell_col, salt_col, _), partner_col in zip(
        sides, ("other_cell", "cell"), strict=True
    ):
        pairs = (
            skewed_cells.join(pairs, on=[cell_col])
            .withColumn(salt_col, F.pmod(partner_col, n_salts))
            .drop("n_lanes")
        )
    for cell_col, salt_col, sets_col in sides:
        pairs = pairs.join(
            replicas.toDF(cell_col, salt_col, sets_col), [cell_col, salt_col]
        )
    return pairs.select("sets", "others")


def _build_clique_edges(members: DataFrame) -> DataFrame:
    """Build :func:`_links`-style edges from each set to its cell's minimum node, and from that to the clique's."""
    clique_members = members.filter("clique IS NOT NULL")
    node = F.col("node")
    clique_stats = clique_members.groupBy("clique").agg(
        F.min(node).alias("least"), F.sum("n_copies").alias("n_rows")
    )
    cell_min_node = F.min(node).over(Window.partitionBy("cell"))
    parent = F.when(node == cell_min_node, F.col("least")).otherwise(cell_min_node)
    return clique_members.join(F.broadcast(clique_stats), "clique").select(
        node, parent, F.col("n_rows") - F.col("n_copies")
    )


def _links(
    sets: list[dict], other_sets: list[dict] | None, ratio: Fraction
) -> Iterator[tuple]:
    """Find the links between two cells, or within one cell if ``other_sets`` is None.

    Returns one row per linked set: its node, the minimum node reachable through these links, and the number
    of input rows it links to.
    """
    left = _Cell(sets)
    right = _Cell(other_sets or sets)
    common_shingles = np.intersect1d(left.shingles, right.shingles)
    overlap = (left.holds(common_shingles) @ right.holds(common_shingles).T).astype(
        np.int64
    )
    union = left.sizes[:, None] + right.sizes - overlap
    is_linked = (overlap * ratio.denominator >= union * ratio.numerator) & (
        left.nodes[:, None] != right.nodes
    )
    rows, columns = np.nonzero(is_linked)
    left_labels = left.nodes.copy()
    right_labels = right.nodes.copy()
    while (left_labels[rows] != right_labels[columns]).any():
        np.minimum.at(left_labels, rows, right_labels[columns])
        np.minimum.at(right_labels, columns, left_labels[rows])
    edges = np.stack([left.nodes, left_labels, is_linked @ right.n_copies])
    if other_sets:
        edges = np.hstack(
            [edges, [right.nodes, right_labels, left.n_copies @ is_linked]]
        )
    return map(tuple, edges[:, edges[2] > 0].T.tolist())


class _Cell:
    """The shingle sets of one cell, stored as NumPy arrays."""

    def __init__(self, sets: list[dict]):
        self.nodes, self.n_copies, self.sizes = np.array(
            [(s["node"], s["n_copies"], s["size"]) for s in sets]
        ).T
        shared_shingles = [np.frombuffer(member["shared"], np.int64) for member in sets]
        self.shingles = np.concatenate(shared_shingles)
        self._owners = np.repeat(
            np.arange(len(sets)), [len(shingles) for shingles in shared_shingles]
        )

    def holds(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set-by-shingle membership matrix for ``shingles``, which must be sorted."""
        indices = np.searchsorted(shingles, self.shingles)
        is_present = np.searchsorted(shingles, self.shingles, side="right") > indices
        matrix = np.zeros((len(self.nodes), len(shingles)))
        matrix[self._owners[is_present], indices[is_present]] = 1
        return matrix


def _assign_text_groups(
    sets: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return each distinct text's size, link count and component, and whether it is the leader (``leads``)."""
    roots = connected_components(links.select("node", "other"), scratch)
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = scratch.write_out(
        roots.join(degrees, "node").join(
            sets.select("node", "first_id", "digest"), "node"
        )
    )
    leader = F.min(
        F.struct(F.isnull("first_id").alias("lacks_id"), "first_id", "digest")
    ).alias("leader")
    node_leaders = lookup(
        linked_nodes, linked_nodes.groupBy("root").agg(leader), ["root"]
    ).select("node", "n_links", "leader")
    return sets.join(node_leaders, "node", "left").select(
        "digest",
        "size",
        (zero_if_null("n_links") + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("leader.first_id", "first_id").alias("component_id"),
        (F.coalesce("leader.digest", "digest") == F.col("digest")).alias("leads"),
    )
