"""Lossless SentencePiece encoding with BPE dropout: segmentations vary but always decode to the original text."""

from __future__ import annotations

import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm.merge_dropout import BpeMerger, MergeRules
from quayside.llm.tasks import with_batch_results
from quayside.llm.words import sanitize_text

SPACE_MARK = "▁"

# Detects unsupported models: those that normalize, trim whitespace, lack byte fallback or do not use BPE.
_PROBE_TEXT = "  Ｕnbelievably,  the ﬁnal\tinternationalization of 2024 \U00013000\n"

_ENCODED_SCHEMA = pa.schema({"piece_ids": pa.list_(pa.int32()), "n_pieces": pa.int64()})
_DECODED_SCHEMA = pa.schema({"decoded_text": pa.string()})


def encode_pieces(
    docs: DataFrame, model_path: str, *, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Add ``piece_ids`` and ``n_pieces`` by encoding each ``text`` with a byte-fallback BPE model.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of the seed, the row's
    ``doc_id`` and text, the position and the piece. Output is therefore deterministic for a given seed,
    regardless of partitioning or task retries, and varies between seeds. Without dropout the ids match the
    ``sentencepiece`` library's, except that a literal U+2581 is encoded as bytes, whereas the library would
    convert it to a space.

    Null or empty text produces no pieces, and texts are never truncated. A null id is hashed like any other,
    duplicate rows get the same ids, and empty input produces empty output. Other columns pass through;
    existing columns with the output names are replaced.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must be between 0 and 1, not {dropout}.")
    model = docs.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )

    def encode_batch(texts: pa.Array, keys: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = model.value.encode(
            texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout
        )
        return ids, ids.value_lengths().cast(pa.int64())

    hash_key = F.xxhash64(
        F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"), "text"
    )
    return with_batch_results(
        docs, [sanitize_text(), hash_key], _ENCODED_SCHEMA, encode_batch
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding each row's ``piece_ids``.

    A null array decodes to null and an empty array to an empty string. Control pieces are omitted. Null ids,
    unknown ids and invalid UTF-8 bytes become U+FFFD. Other columns pass through; an existing ``decoded_text``
    column is replaced.
    """
    model = df.sparkSession.sparkContext.broadcast(
        PieceModel(Path(model_path).read_bytes())
    )
    return with_batch_results(
        df, [F.col("piece_ids")], _DECODED_SCHEMA, lambda ids: [model.value.decode(ids)]
    )


class PieceModel:
    """Vocabulary and merge rules of a SentencePiece BPE model that does not normalize its input."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        pieces = [
            piece.replace(SPACE_MARK, " ")
            for piece in model.id_to_piece(list(range(len(model))))
        ]
        special_piece_bytes = {model.unk_id(): "\ufffd".encode()} | {
            i: b"" for i in range(len(model)) if model.is_control(i)
        }
        self._unknown = model.unk_id()
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_piece_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [
                special_piece_bytes.get(i, piece.encode())
                for i, piece in enumerate(pieces)
            ]
        )
        vocab = {
            piece: i for i, piece in enumerate(pieces) if i not in special_piece_bytes
        }
        self._rules = MergeRules(
            vocab, np.array([model.get_score(i) for i in range(len(model))])
        )
        self._character_ids = np.full(sys.maxunicode + 1, self._unknown, np.int32)
        for piece in (piece for piece in vocab if len(piece) == 1):
            self._character_ids[ord(piece)] = vocab[piece]
        probe_ids = self.encode([_PROBE_TEXT], np.zeros(1, np.uint64), 0)
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if (
            has_multiword_pieces
            or probe_ids.to_pylist() != [model.encode(_PROBE_TEXT)]
            or self.decode(probe_ids) != [_PROBE_TEXT]
        ):
            raise ValueError(
                "Only a BPE model with byte fallback and without normalization can be encoded losslessly."
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts as piece ids, using one hash key per text. Non-empty texts are prefixed with a space."""
        lengths = np.array([len(text) + bool(text) for text in texts])
        offsets = np.append(0, np.cumsum(lengths))
        code_points = np.frombuffer(
            "".join(f" {text}" for text in texts if text).encode("utf-32-le"), "<u4"
        )
        symbols = self._character_ids[code_points].astype(np.int64)
        is_space = code_points == ord(" ")
        is_word_start = is_space & ~np.roll(is_space, 1) | (symbols == self._unknown)
        is_word_start[offsets[:-1][lengths > 0]] = True
        position_keys = np.repeat(
            keys - offsets[:-1].view(np.uint64), lengths
        ) + np.arange(len(code_points), dtype=np.uint64)
        BpeMerger(self._rules, symbols, position_keys, dropout).merge_words(
            np.flatnonzero(is_word_start)
        )

        # Byte fallback: replace each out-of-vocabulary character with the pieces for its UTF-8 bytes.
        n_ids = (symbols >= 0).astype(np.int64)
        unknown_positions = np.flatnonzero(symbols == self._unknown)
        n_ids[unknown_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[unknown_positions], side="right"
        )
        ids = np.repeat(symbols, n_ids).astype(np.int32)
        fallback_bytes = (
            code_points[unknown_positions].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self._unknown] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_ids))[offsets].astype(np.int32), ids
        )

    def decode(self, encoded: pa.ListArray) -> list[str | None]:
        """Decode lists of piece ids into texts."""
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        piece_bytes = self._spellings.take(
            np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        )
        offsets = np.append(
            0, np.cumsum(encoded.value_lengths().fill_null(0).to_numpy())
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=encoded.is_null()), b""
        )
        return [
            None if raw is None else raw.removeprefix(b" ").decode(errors="replace")
            for raw in joined.to_pylist()
        ]
