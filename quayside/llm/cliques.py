"""Detect large cliques of near-duplicate shingle sets without pairwise comparisons.

Suppose two sets are missing m and m' of a centre's c shingles and have e and e' extra shingles. Their
intersection is then at least c - m - m' and their union at most c + e + e'. Their Jaccard similarity is therefore
at least t if each satisfies m + t * e <= (1 - t) * c / 2. All sets within this bound of one centre form a clique.

The bound holds for any centre, so the choice of centres affects only how many comparisons are skipped, not the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tasks import flat_map_rows, with_row_results
from quayside.operators.materialize import ScratchDir

# Centres are computed for the largest sketch groups until either limit is reached, which bounds the broadcast size.
MAX_CENTRES = 10_000
MAX_CENTRE_SHINGLES = 2_000_000

# Approximate number of sets sampled per centre, and how many of the smallest shingle hashes are used as lookup keys.
_VOTERS = 16
_LEAST_SHINGLES = 8

_CENTRES = pa.schema({"rank": pa.int64(), "centre": pa.binary()})
_CLIQUES = pa.schema({"clique": pa.int64()})


def with_cliques(
    sets: DataFrame, threshold: Fraction, min_sets: int, scratch: ScratchDir
) -> DataFrame:
    """Add a nullable ``clique`` ID to each set. Only sketches shared by more than ``min_sets`` sets seed a clique."""
    if not (centres := _centres(sets, min_sets)):
        return sets.withColumn("clique", F.lit(None).cast("bigint"))
    centres_bc = sets.sparkSession.sparkContext.broadcast(
        CliqueCentres(centres, threshold)
    )
    input_cols = [F.col("shared"), F.col("size")]
    return scratch.write_out(
        with_row_results(
            sets,
            input_cols,
            _CLIQUES,
            lambda *args: (centres_bc.value.clique_of(*args),),
        )
    )


class CliqueCentres:
    """An inverted index of clique centres, each serialised as a sorted array of shingle hashes."""

    def __init__(self, centres: Sequence[bytes], threshold: Fraction):
        self._centres = [np.frombuffer(centre, np.uint64) for centre in centres]
        self._threshold = threshold
        self._holders = defaultdict(list)
        for clique_id, centre in enumerate(self._centres):
            for shingle in centre[:_LEAST_SHINGLES].tolist():
                self._holders[shingle].append(clique_id)

    def clique_of(self, shared: bytes, size: int) -> int | None:
        """Return the ID of the first candidate centre within the distance bound of a set, or None.

        ``size`` is the set's total shingle count, and ``shared`` holds the shingles that also occur in other sets.
        """
        shingles, (numer, denom) = (
            np.frombuffer(shared, np.uint64),
            self._threshold.as_integer_ratio(),
        )
        candidates = {
            idx
            for shingle in shingles[:_LEAST_SHINGLES].tolist()
            for idx in self._holders.get(shingle, ())
        }
        for clique_id in sorted(candidates):
            centre = self._centres[clique_id]
            n_common = len(np.intersect1d(shingles, centre, assume_unique=True))
            if 2 * (denom * (len(centre) - n_common) + numer * (size - n_common)) <= (
                denom - numer
            ) * len(centre):
                return clique_id
        return None


def _centres(sets: DataFrame, min_sets: int) -> list[bytes]:
    """Return the majority shingles of a sample from each of the largest sketch groups, largest group first."""
    groups = sets.groupBy("sketch").agg(
        F.count("*").alias("n_sets"), F.max("size").alias("largest")
    )
    order = [F.desc("n_sets"), "sketch"]
    top_groups = (
        groups.filter(F.col("n_sets") > min_sets).orderBy(order).limit(MAX_CENTRES)
    )
    window = Window.orderBy(order)
    # A centre keeps only majority shingles, so it is smaller than twice the group's largest set.
    ranked = top_groups.withColumns(
        {
            "rank": F.row_number().over(window),
            "n_shingles": 2 * F.sum("largest").over(window),
        }
    )
    selected = F.broadcast(ranked.filter(F.col("n_shingles") <= MAX_CENTRE_SHINGLES))
    sampled = sets.join(selected, "sketch").filter(
        F.pmod(F.xxhash64("digest"), "n_sets") < _VOTERS
    )
    centres = flat_map_rows(
        sampled.groupBy("rank").agg(F.collect_list("shared")),
        _CENTRES,
        _compute_majority_shingles,
    )
    return [centre for _, centre in sorted(centres.collect())]


def _compute_majority_shingles(rank: int, sets: list[bytes]) -> Iterator[tuple]:
    shingles, counts = np.unique(
        np.frombuffer(b"".join(sets), np.uint64), return_counts=True
    )
    yield rank, shingles[2 * counts > len(sets)].tobytes()
