"""Shingle sets for the distinct texts of a corpus, ordered by ascending document frequency.

Texts are hash-partitioned into blocks. Each block requests the document frequency of its shingles, and responses
are returned in request order. A block sends one request per distinct shingle, so frequent shingles cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.packets import compute_bucket_count, pack, unpack
from quayside.llm.tasks import (
    prepare_workers,
    slice_batches,
    tuples_to_table,
    iter_tuples,
)
from quayside.llm.words import hash_texts, hash_ngrams, text_digest, sanitize_text

# Two sets that meet the similarity threshold share at least this many shingles in their prefixes.
PREFIX_OVERLAP = 2

BLOCK_TEXT_BYTES = 4 << 20

_SKETCH_SIZE = 3

_PACKETS_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int64(), "packet": pa.binary()}
)
_SETS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "first_id": pa.int64(),
        "n_copies": pa.int64(),
        "node": pa.int64(),
        "size": pa.int64(),
    }
    | {"sketch": pa.int64(), "prefix": pa.list_(pa.int64()), "shared": pa.binary()}
)


def compute_shingle_sets(texts: Iterable[bytes], n: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct word n-gram hashes (ASCII-lowercased). Under ``n`` words form one shingle."""
    for word_hashes, ngram_hashes in hash_texts(map(bytes.lower, texts), n):
        shingles = np.sort(
            ngram_hashes
            if len(ngram_hashes)
            else hash_ngrams(word_hashes, len(word_hashes))
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def build_ordered_sets(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return one row per distinct text with ``digest``, ``first_id``, ``n_copies``, a unique ``node`` and set ``size``.

    Texts that share enough shingles with other texts to reach the threshold also get those ``shared`` shingles,
    a ``prefix`` of the rarest ones, and a ``sketch`` that is usually identical across near-duplicates.
    """
    prepare_workers(docs.sparkSession)
    n_blocks = compute_bucket_count(docs, BLOCK_TEXT_BYTES)

    def build_frequency_requests(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        shingle_sets = list(
            compute_shingle_sets(_deduplicate_texts(block)["text"].to_pylist(), n)
        )
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        # The high 32 hash bits select the bucket and the low 32 are sent. A collision can only overestimate a count.
        packets = pack(
            np.array([shingles, doc_freqs.view(np.uint64)], np.uint32),
            (shingles >> 32) * n_blocks >> 32,
        )
        return tuples_to_table(
            ((key[0].as_py(), bucket, packet) for bucket, packet in packets),
            _PACKETS_SCHEMA,
        )

    def build_block_sets(
        key: tuple[pa.Scalar], block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        block = _deduplicate_texts(block).sort_by("digest")
        shingle_sets = list(compute_shingle_sets(block["text"].to_pylist(), n))
        levels = unpack(responses.sort_by("bucket")["packet"], 1, np.uint8)[0]
        levels = levels[np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]]
        text_metadata = iter_tuples(block.select(["digest", "first_id", "n_copies"]))
        end_offsets = np.cumsum([len(shingles) for shingles in shingle_sets])
        rows = zip(
            text_metadata, shingle_sets, np.split(levels, end_offsets[:-1]), strict=True
        )
        nodes = enumerate(rows, key[0].as_py() << 32)
        return tuples_to_table(
            (
                (*metadata, node, *_summarize_shingle_set(*set_arrays, threshold))
                for node, (metadata, *set_arrays) in nodes
            ),
            _SETS_SCHEMA,
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, BLOCK_TEXT_BYTES):
            yield from _deduplicate_texts(pa.table(batch)).to_batches()

    rows = docs.select(
        sanitize_text().cast("binary"),
        text_digest(),
        F.col("doc_id").cast("bigint"),
        F.expr("1L"),
    )
    texts = rows.toDF("text", "digest", "first_id", "n_copies").mapInArrow(
        deduplicate_batches,
        "text binary, digest binary, first_id bigint, n_copies bigint",
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_frequency_requests, from_arrow_schema(_PACKETS_SCHEMA)
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, from_arrow_schema(_PACKETS_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        build_block_sets, from_arrow_schema(_SETS_SCHEMA)
    )


def _deduplicate_texts(table: pa.Table) -> pa.Table:
    grouped = table.group_by(["text", "digest"], use_threads=False).aggregate(
        [("first_id", "min"), ("n_copies", "sum")]
    )
    return grouped.rename_columns(
        {"first_id_min": "first_id", "n_copies_sum": "n_copies"}
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    """Return each requested shingle's level, ``ceil(log2(document frequency))``. Level 0 means it occurs in one text."""
    shingles, doc_freqs = unpack(questions["packet"], 2, np.uint32)
    group_ids = np.unique(shingles, return_inverse=True)[1]
    levels = np.ceil(np.log2(np.bincount(group_ids, doc_freqs))).astype(np.uint8)[
        group_ids
    ]
    end_offsets = np.cumsum(
        pc.binary_length(questions["packet"]).to_numpy() // (2 * shingles.itemsize)
    )
    responses = pa.array(
        [part.tobytes() for part in np.split(levels, end_offsets[:-1])]
    )
    return pa.table(
        [questions["block"], questions["bucket"], responses], schema=_PACKETS_SCHEMA
    )


def _summarize_shingle_set(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple:
    """Return a set's size, sketch, prefix and shared shingles.

    A match requires ``ceil(threshold * size)`` common shingles, so the prefix length is ``size`` minus that
    count, plus ``PREFIX_OVERLAP``. Shingles unique to this text count toward that length but are omitted. Zero
    padding acts as a shingle common to all sets, for sets that can match on fewer than ``PREFIX_OVERLAP`` shingles.
    """
    shared = shingles[levels > 0].view(np.int64)
    slack = len(shared) - math.ceil(threshold * len(shingles))
    if slack < 0 or not len(shingles):
        return len(shingles), None, None, None
    rarest_first = np.append(
        shared[np.argsort(levels[levels > 0], kind="stable")],
        [0] * (PREFIX_OVERLAP - 1),
    )
    sketch = int(np.bitwise_xor.reduce(shared[:_SKETCH_SIZE]))
    return (
        len(shingles),
        sketch,
        rarest_first[: slack + PREFIX_OVERLAP],
        shared.tobytes(),
    )
