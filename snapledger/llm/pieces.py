"""Encode and decode text with a SentencePiece BPE vocabulary and seeded BPE-dropout."""

import os
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, lit, make_valid_utf8, xxhash64

from snapledger.errors import MissingSettings
from snapledger.llm.arrays import (
    to_list_array,
    expand_ranges,
    list_sizes,
    sizes_to_offsets,
    mix64,
)
from snapledger.llm.merges import TOMBSTONE, MergeTable
from snapledger.llm.tasks import make_text_udf
from snapledger.llm.words import code_points

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class Vocabulary:
    """A BPE model with byte fallback. Text is not normalized, so encoding is lossless."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        all_ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_token_checks)
        }
        self._prefix = " " if model.normalize("a").startswith(_SPACE_MARKER) else ""
        self._merges = MergeTable(
            piece_to_id, [model.get_score(piece_id) for piece_id in all_ids]
        )
        self._byte_ids = np.array(byte_ids)

        alphabet = {
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        }
        self._char_ids = np.full(max(alphabet) + 2, self._merges.inert)
        self._char_ids[list(alphabet)] = list(alphabet.values())

        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_to_id.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        id_to_bytes |= dict.fromkeys(filter(model.is_control, all_ids), b"")
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._surfaces = pa.array(
            [*(id_to_bytes.get(i, replacement) for i in all_ids), replacement]
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids. Dropout is seeded only by the text's 64-bit key."""
        chars, offsets = code_points(texts, before=self._prefix, after="\0")
        lengths = np.diff(offsets)
        text_ends = offsets[1:] - 1
        symbols = self._char_ids.take(chars, mode="clip")
        symbols[text_ends] = self._merges.inert
        _, position_keys = expand_ranges(keys, lengths)
        self._merges.merge(symbols, mix64(position_keys.view(np.uint64)), dropout)
        empty_text_starts = offsets[:-1][lengths == len(self._prefix) + 1]
        symbols[text_ends] = symbols[empty_text_starts] = TOMBSTONE

        positions = np.flatnonzero(symbols != TOMBSTONE)
        is_unknown = symbols[positions] == self._merges.inert
        unknown_chars = chars[positions[is_unknown]]
        token_counts = np.ones(len(positions), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown_chars, side="right"
        )
        ids = np.repeat(symbols[positions].astype(np.int32), token_counts)
        fallback_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self._merges.inert] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        id_offsets = sizes_to_offsets(token_counts)[np.searchsorted(positions, offsets)]
        return to_list_array(id_offsets, ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        """Decode each list of token ids to UTF-8 bytes."""
        unknown_id = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._surfaces.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        lists = to_list_array(
            sizes_to_offsets(list_sizes(id_lists)), token_bytes, mask=id_lists.is_null()
        )
        decoded = pc.binary_join(lists, b"")
        without_prefix = pc.binary_replace_slice(decoded, 0, len(self._prefix), b"")
        return pc.if_else(
            pc.starts_with(decoded, self._prefix), without_prefix, decoded
        )


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load and cache a model file. Defaults to `DEFAULT_MODEL` under `$TOKENIZER_DIR`."""
    if not model_file and not os.environ.get(TOKENIZER_DIR_ENV_VAR):
        raise MissingSettings([TOKENIZER_DIR_ENV_VAR])
    return _load_vocabulary_cached(
        model_file or str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL))
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    Tokenization is deterministic given the seed, document id and text, so task retries produce the
    same result. Change the seed to sample a different segmentation. Without dropout the token ids
    match SentencePiece's, except that a literal U+2581 uses byte fallback so that it does not
    decode to a space.

    Texts are never truncated. Empty text yields an empty array; null text yields null `token_ids`
    and 0 tokens. A null document id is a valid key, and duplicate rows get identical token ids.
    Existing output columns are overwritten and all others are preserved. Empty input returns an
    empty DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    return_type = "struct<ids: array<int>, round_trip: boolean>"
    encode_udf = make_text_udf(
        docs.sparkSession, vocabulary, partial(_encode, dropout), return_type
    )
    encoded = encode_udf(text_col, xxhash64(lit(seed), id_col))
    return docs.withColumns(
        {
            "token_ids": encoded["ids"],
            "n_tokens": coalesce(array_size(encoded["ids"]), lit(0)).cast("bigint"),
            "round_trip": encoded["round_trip"],
        }
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace `text_col` with the text decoded from `ids_col`.

    A null array decodes to null and an empty array to an empty string. Control tokens are skipped.
    Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = make_text_udf(df.sparkSession, vocabulary, Vocabulary.decode, "binary")
    return df.withColumn(text_col, make_valid_utf8(decode_udf(ids_col).cast("string")))


@cache
def _load_vocabulary_cached(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def _encode(
    dropout: float, vocabulary: Vocabulary, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    ids = vocabulary.encode(texts, keys.to_numpy(), dropout)
    round_trip_ok = pc.equal(vocabulary.decode(ids), texts.cast(pa.binary())).fill_null(
        True
    )
    return pa.StructArray.from_arrays([ids, round_trip_ok], names=["ids", "round_trip"])
