"""Exact substring deduplication: remove long word sequences that also occur in an earlier document.

The reference corpus (here the input itself) is sharded, and a suffix automaton is built for each shard.
Documents are streamed through the automata to compute matching statistics, and maximal matches that reach
the length threshold are removed.

Matching every document against every shard would be quadratic. Texts are therefore split into overlapping
passages, and sliding-window fingerprints generate candidate pairs (``routes``) of a query passage and an
earlier reference passage. Only those reference passages are indexed, and each query passage (``visitors``)
is matched only against the shards that contain its candidates.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.packets import compute_bucket_count, pack, unpack
from quayside.llm.screens import split_by_bitmap_filter
from quayside.llm.suffix_automaton import SuffixAutomaton, merge_spans
from quayside.llm.tasks import (
    flat_map_rows,
    prepare_workers,
    slice_batches,
    tuples_to_table,
    iter_tuples,
    temp_column_name,
    with_row_results,
)
from quayside.llm.words import (
    WORD_PATTERN,
    combine_hashes,
    hash_texts,
    sanitize_text,
    hash_words,
    split_words,
)
from quayside.operators.joins import LookupTable
from quayside.operators.materialize import ScratchDir, write_out

# Sliding windows per passage. Consecutive passages overlap by the window size minus one word.
PASSAGE_WINDOWS = 256

# A bucket holds about a million fingerprints at any scale, so the upper 48 bits suffice to distinguish them.
_BITS_SENT = -1 << 16

_BATCH_TEXT_BYTES = 3 << 20
_NEIGHBOURS_PER_SHARD = 8
_VISITS_PER_TASK = 10_000
_WORD = re.compile(WORD_PATTERN.encode())

_PACKETS = pa.schema(
    {"bucket": pa.int64(), "windows": pa.binary(), "routes": pa.binary()}
)
_ROUTES = pa.schema(
    dict.fromkeys(("doc_id", "passage", "earlier_id", "earlier_passage"), pa.int64())
)
_MATCHES = pa.schema(dict.fromkeys(("doc_id", "text_hash", "start", "end"), pa.int64()))
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CUT = pa.schema(
    {
        "kept_text": pa.string(),
        "removed_spans": pa.list_(_SPAN),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 100_000,
    max_broadcast_words: int = 1_000_000,
) -> DataFrame:
    """Remove from ``text`` every ``min_words``-word sequence that also occurs in a document with a smaller ``doc_id``.

    Adds ``kept_text``, ``removed_spans`` (zero-based word offsets, end exclusive), ``n_words`` and
    ``n_removed``. Words are compared by 64-bit hash without normalization, and duplicates are detected on the
    original input. Each span is removed with its trailing whitespace; the rest of the text is unchanged.

    Each shard holds about ``shard_words`` words. If the shards total at most ``max_broadcast_words``, their
    automata are broadcast. Otherwise each shard is cogrouped with its query passages, with the same result.

    Null text is treated as empty, and long texts are never truncated. Duplicates within a document are kept,
    as are duplicates between rows with the same id; each such row gets the spans for its own text. Rows with
    a null id are excluded from matching. Empty input returns an empty DataFrame. Other columns pass through;
    existing columns with the output names are overwritten.
    """
    if min_words < 1:
        raise ValueError(f"min_words must be positive, not {min_words}.")
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        sanitize_text().alias("text"), F.col("doc_id").cast("bigint")
    ).where("doc_id IS NOT NULL")
    with ScratchDir(docs.sparkSession) as scratch:
        candidate_pairs = scratch.write_out(_find_candidate_pairs(texts, min_words))
        n_words = candidate_pairs.select(
            "earlier_id", "earlier_passage"
        ).distinct().count() * (PASSAGE_WINDOWS + min_words)
        passages = scratch.write_out(
            _extract_passages(
                texts,
                candidate_pairs,
                min_words,
                max(1, math.ceil(n_words / shard_words)),
            )
        )
        reference = passages.where("is_reference").select("shard", "doc_id", "words")
        queries = passages.where("NOT is_reference").select(
            "shard", "doc_id", "text_hash", "offset", "words"
        )
        match_fn = (
            _match_broadcast if n_words <= max_broadcast_words else _match_cogrouped
        )
        matches_by_text = match_fn(reference, queries, min_words).groupBy(
            "doc_id", "text_hash"
        )
        spans = write_out(
            matches_by_text.agg(F.collect_set(F.array("start", "end")).alias("spans"))
        )
    doc_id_col, text_hash_col, spans_col = temp_cols = [
        temp_column_name() for _ in spans.columns
    ]
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        F.xxhash64(sanitize_text()) == F.col(text_hash_col)
    )
    candidate_docs, unmatched_docs = split_by_bitmap_filter(
        docs, F.col("doc_id").cast("bigint"), spans.select("doc_id")
    )
    joined = candidate_docs.join(spans.toDF(*temp_cols), join_condition, "left").union(
        unmatched_docs.select("*", *[F.lit(None)] * len(temp_cols))
    )
    return with_row_results(
        joined, [sanitize_text().cast("binary"), F.col(spans_col)], _CUT, _remove_spans
    ).drop(*temp_cols)


def _find_candidate_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """Pair passages with earlier passages so that every window seen in an earlier document is covered by a pair.

    Any earlier occurrence is sufficient, so each batch resolves its own duplicates first and shuffles a window
    only from the first document that contains it. This keeps very frequent windows from skewing a bucket.
    """
    n_buckets = compute_bucket_count(texts)

    def pack_pairs(routes: np.ndarray) -> list[tuple]:
        return [
            (bucket, None, packet)
            for bucket, packet in pack(routes, _hash_passages(routes) % n_buckets)
        ]

    def find_pairs_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_TEXT_BYTES):
            first_occurrences, pairs = _resolve_first_occurrences(
                _windows(batch, min_words)
            )
            buckets = first_occurrences[0] % n_buckets
            first_occurrences[0] &= _BITS_SENT
            window_packets = [
                (bucket, packet, None)
                for bucket, packet in pack(first_occurrences, buckets)
            ]
            yield from tuples_to_table(
                window_packets + pack_pairs(pairs), _PACKETS
            ).to_batches()

    def find_pairs_across_batches(packets: pa.Table) -> pa.Table:
        _, pairs = _resolve_first_occurrences(unpack(packets["windows"], 3))
        return tuples_to_table(
            pack_pairs(np.hstack([pairs, unpack(packets["routes"], 4)])), _PACKETS
        )

    def unpack_distinct_pairs(packets: pa.Table) -> pa.Table:
        return pa.table(
            list(_deduplicate_pairs(unpack(packets["routes"], 4))), schema=_ROUTES
        )

    # A batch's output depends on which rows it contains, so sort to make batches deterministic across task retries.
    encoded = texts.withColumn(
        "text", F.col("text").cast("binary")
    ).sortWithinPartitions("doc_id", "text")
    packets = encoded.mapInArrow(find_pairs_within_batches, from_arrow_schema(_PACKETS))
    packets = packets.groupBy("bucket").applyInArrow(
        find_pairs_across_batches, from_arrow_schema(_PACKETS)
    )
    return packets.groupBy("bucket").applyInArrow(
        unpack_distinct_pairs, from_arrow_schema(_ROUTES)
    )


def _windows(texts: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Return an array with one column per sliding window: fingerprint, document id and passage index."""
    fingerprints = [
        ngram_hashes.view(np.int64)
        for _, ngram_hashes in hash_texts(texts["text"].to_pylist(), min_words)
    ]
    window_counts = list(map(len, fingerprints))
    passage_indices = (
        np.concatenate(list(map(np.arange, window_counts))) // PASSAGE_WINDOWS
    )
    return np.stack(
        [
            np.concatenate(fingerprints),
            np.repeat(texts["doc_id"].to_numpy(), window_counts),
            passage_indices,
        ]
    )


def _resolve_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's windows in its earliest document, and the pairs linking later occurrences to them."""
    order = np.argsort(windows[0])
    sorted_hashes = windows[0, order]
    duplicate_idx = order[
        (sorted_hashes == np.roll(sorted_hashes, 1))
        | (sorted_hashes == np.roll(sorted_hashes, -1))
    ]
    duplicate_idx = duplicate_idx[np.lexsort(windows[::-1, duplicate_idx])]
    _, group_starts, group_ids = np.unique(
        windows[0, duplicate_idx], return_index=True, return_inverse=True
    )
    earliest_idx = duplicate_idx[group_starts[group_ids]]
    is_later = windows[1, duplicate_idx] > windows[1, earliest_idx]
    pairs = np.vstack(
        [windows[1:, duplicate_idx[is_later]], windows[1:, earliest_idx[is_later]]]
    )
    return np.delete(windows, duplicate_idx[is_later], axis=1), _deduplicate_pairs(
        pairs
    )


def _deduplicate_pairs(routes: np.ndarray) -> np.ndarray:
    routes = routes[:, np.lexsort(routes[::-1])]
    return np.hstack([routes[:, :1], routes[:, 1:][:, np.diff(routes).any(axis=0)]])


def _hash_passages(routes: np.ndarray) -> np.ndarray:
    return combine_hashes(routes[0].astype(np.uint64), routes[1].astype(np.uint64))


def _extract_passages(
    texts: DataFrame, routes: DataFrame, min_words: int, n_shards: int
) -> DataFrame:
    """Extract the query and reference passages of the candidate pairs, once for each shard they are assigned to."""
    shard_hash = F.xxhash64(
        "earlier_id", F.expr(f"earlier_passage DIV {_NEIGHBOURS_PER_SHARD}")
    )
    unpivot_expr = "stack(2, doc_id, passage, false, earlier_id, earlier_passage, true) AS (doc_id, passage, is_reference)"
    assignments = routes.select(
        F.pmod(shard_hash, F.lit(n_shards)).alias("shard"), F.expr(unpivot_expr)
    ).distinct()
    assignments_by_doc = assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct("shard", "passage", "is_reference")).alias("uses")
    )
    candidate_texts, _ = split_by_bitmap_filter(
        texts,
        F.col("doc_id"),
        routes.select(F.explode(F.array("doc_id", "earlier_id"))),
    )
    tokenized = (
        candidate_texts.join(assignments_by_doc, "doc_id")
        .distinct()
        .select(
            "doc_id",
            "uses",
            F.xxhash64("text").alias("text_hash"),
            F.explode(F.array(split_words(F.col("text")))),
        )
    )
    offset = F.col("passage") * PASSAGE_WINDOWS
    words = F.array_join(
        F.slice("col", (offset + 1).cast("int"), PASSAGE_WINDOWS + min_words - 1), " "
    )
    return tokenized.select("doc_id", "text_hash", "col", F.inline("uses")).select(
        "shard",
        "is_reference",
        "doc_id",
        "text_hash",
        offset.alias("offset"),
        words.cast("binary").alias("words"),
    )


def _match_broadcast(
    reference: DataFrame, visitors: DataFrame, min_words: int
) -> DataFrame:
    """Build the automata on the executors, then broadcast them to match the query passages without a shuffle."""

    def build_shard(key: tuple[pa.Scalar], passages: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "automaton": [pickle.dumps(_build_automaton(passages))],
            }
        )

    shards = (
        reference.groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, automaton binary")
        .collect()
    )
    automata = reference.sparkSession.sparkContext.broadcast(
        {shard: pickle.loads(pickled) for shard, pickled in shards}
    )
    return flat_map_rows(
        visitors,
        _MATCHES,
        lambda shard, *query: _find_matching_spans(
            automata.value[shard], min_words, *query
        ),
    )


def _match_cogrouped(
    reference: DataFrame, visitors: DataFrame, min_words: int
) -> DataFrame:
    """Cogroup each shard with its query passages and match them. Skewed shards are salted across several tasks."""

    def match_shard(passages: pa.Table, queries: pa.Table) -> pa.Table:
        automaton = _build_automaton(passages)
        rows = iter_tuples(queries.select(["doc_id", "text_hash", "offset", "words"]))
        return tuples_to_table(
            (
                match
                for query in rows
                for match in _find_matching_spans(automaton, min_words, *query)
            ),
            _MATCHES,
        )

    salt_counts = visitors.groupBy("shard").agg(
        F.ceil(F.count("*") / _VISITS_PER_TASK).alias("n_lanes")
    )
    skewed_shards = LookupTable(salt_counts.where("n_lanes > 1"), ["shard"])
    n_salts = F.coalesce("n_lanes", F.lit(1))
    replicated_reference = skewed_shards.join(reference).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_queries = skewed_shards.join(visitors).withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "offset"), n_salts)
    )
    grouped = [
        df.toDF(*df.columns).groupBy("shard", "lane")
        for df in (replicated_reference, salted_queries)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(match_shard, from_arrow_schema(_MATCHES))
    )


def _build_automaton(passages: pa.Table) -> SuffixAutomaton:
    sorted_passages = sorted(iter_tuples(passages.select(["doc_id", "words"])))
    return SuffixAutomaton(
        (doc_id, hash_words(words.split()).tolist())
        for doc_id, words in sorted_passages
    )


def _find_matching_spans(
    automaton: SuffixAutomaton,
    min_words: int,
    doc_id: int,
    text_hash: int,
    offset: int,
    words: bytes,
) -> Iterator[tuple]:
    for start, end in automaton.maximal_spans(
        hash_words(words.split()).tolist(), doc_id, min_words
    ):
        yield doc_id, text_hash, offset + start, offset + end


def _remove_spans(text: bytes, matches: list[list[int]] | None) -> tuple:
    if not matches:
        return text, [], len(text.split()), 0
    spans = merge_spans(matches)
    word_starts = [word.start() for word in _WORD.finditer(text)] + [len(text)]
    bounds = [
        0,
        *(word_starts[position] for span in spans for position in span),
        len(text),
    ]
    kept_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        kept_text,
        spans,
        len(word_starts) - 1,
        sum(end - start for start, end in spans),
    )
