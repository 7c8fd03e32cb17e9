"""Binary packing for shuffling one number per corpus word without creating a Spark row for each.

The numbers a task sends to a bucket are serialized as one binary value, called a packet. It stores all their
first bytes, then all their second bytes and so on (byte stream split), so near-constant bytes compress well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.aggregates import total
from quayside.session import get_shuffle_partitions


def compute_bucket_count(docs: DataFrame, text_bytes: int = 8 << 20) -> int:
    """Return the number of buckets needed for each to cover at most about ``text_bytes`` of input text."""
    total_bytes = docs.agg(total(F.octet_length("text"))).first()[0]
    return max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(total_bytes / text_bytes)
    )


def pack(fields: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Partition a matrix's columns by bucket, preserving their order, and yield ``(bucket, packet)`` pairs."""
    # Downcast so that NumPy can use its linear-time radix sort for narrow integer types.
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    for bucket_id, indices in zip(
        bucket_ids.tolist(), np.split(order, starts)[1:], strict=True
    ):
        yield bucket_id, fields.take(indices, axis=1)[..., None].view(
            np.uint8
        ).swapaxes(1, 2).tobytes()


def unpack(
    packets: pa.ChunkedArray, n_fields: int, dtype: type = np.int64
) -> np.ndarray:
    """Deserialize packets and concatenate them column-wise into one matrix, skipping nulls."""
    shape = n_fields, np.dtype(dtype).itemsize
    chunks = [
        np.frombuffer(packet.as_buffer(), np.uint8).reshape(*shape, -1)
        for packet in packets
        if packet.is_valid
    ]
    byte_planes = np.concatenate([np.empty((*shape, 0), np.uint8), *chunks], axis=2)
    return np.stack(list(byte_planes.swapaxes(0, 1)), axis=2).view(dtype)[..., 0]
