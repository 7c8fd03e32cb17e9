"""Bitmap pre-filter that lets rows with no matching join key skip the join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import temp_column_name

# Bitmap size in 64-bit words. It is independent of the number of keys, which bounds the broadcast size.
SCREEN_WORDS = 1 << 20


def split_by_bitmap_filter(
    rows: DataFrame, key: Column, filter_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the single column of ``filter_keys``.

    Keys are hashed into a bitmap. The false positive rate rises as the bitmap fills, but there are no
    false negatives.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    row_word, row_bit = _bitmap_position(key)
    filter_word, filter_bit = _bitmap_position(F.col(filter_keys.columns[0]))
    bitmap = F.broadcast(
        filter_keys.groupBy(filter_word.alias(word_col)).agg(
            F.bit_or(filter_bit).alias(bits_col)
        )
    )
    is_bit_set = (row_word == F.col(word_col)) & (
        row_bit.bitwiseAND(F.col(bits_col)) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def _bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    return F.pmod(key_hash, F.lit(SCREEN_WORDS)), bit_mask
