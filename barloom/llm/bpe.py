"""Byte-level BPE encoding and decoding as a tree reduction over a monoid of token sequences.

The input is split in half recursively into short leaves, and adjacent encodings are combined by re-encoding a
window around their boundary. This is exact because a token sequence is the encoding of its bytes if and only if
every adjacent token pair is the encoding of its own bytes: the first merge across any boundary would also occur
in that pair alone. Once a window's outermost tokens are unchanged, every adjacent pair therefore comes from a
valid encoding and nothing outside the window can change. The window size doubles until that condition holds.

Merges never cross matches of the split pattern, so those encodings are simply concatenated. The trees in a
block are reduced level by level, with identical subtrees deduplicated.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from barloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    list_lengths,
    to_list_array,
    expand_ranges,
    to_struct_array,
)
from barloom.llm.frames import make_block_udf, share
from barloom.llm.pieces import find_piece_offsets

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 16 << 20
LEAF_BYTES = 8

_BLOCK_BYTES = 2 << 20
_NODE_PIECES = 1 << 19
_NODE_TOKENS = 1 << 16
_NARROW_BYTES = 48
_SWEEP_BYTES = 512
# Fall back to heap-based merging once vectorized sweeps have cost this many full passes over a piece.
_SWEEP_PASSES = 200
_NO_TOKEN = (1 << 31) - 1


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a local rank file with one base64 token and its rank per line. Defaults to the file in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }


def encode_text(
    spark: SparkSession,
    ranks: Mapping[bytes, int],
    text: Column,
    leaf_bytes: int = LEAF_BYTES,
) -> Column:
    """Encode a text column as token ids, without special tokens. Null or empty text yields an empty array.

    Each match of `pieces.SPLIT_PATTERN` is encoded separately. Merges of equal rank are applied left to right, and
    invalid UTF-8 bytes are treated as symbols, so decoding is always lossless. Runtime is roughly linear in the
    text length, even for a long run of a single character. An empty DataFrame yields no rows.
    """
    shared_encoder = share(spark, TreeEncoder(ranks, leaf_bytes))
    return make_block_udf(
        spark,
        lambda texts: shared_encoder.value.encode(texts),
        "array<int>",
        _BLOCK_BYTES,
    )(text)


def decoded(spark: SparkSession, ranks: Mapping[bytes, int], ids: Column) -> Column:
    """Decode token ids to bytes. A null or empty array yields empty bytes; a null or unknown id yields null."""
    shared_lookup = share(spark, _build_token_bytes_lookup(ranks))
    return make_block_udf(
        spark, lambda id_lists: _decode(shared_lookup.value, id_lists), "binary"
    )(ids)


def round_trip(spark: SparkSession, ranks: Mapping[bytes, int], text: Column) -> Column:
    """Return a struct of token `ids`, as in `encode_text`, and their `decoded` bytes, using a single Python worker."""
    shared_encoder = share(spark, TreeEncoder(ranks))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = shared_encoder.value.encode(texts)
        return to_struct_array(
            ids=ids, decoded=_decode(shared_encoder.value.spellings, ids)
        )

    return make_block_udf(
        spark, encode_and_decode, "ids array<int>, decoded binary", _BLOCK_BYTES
    )(text)


class TreeEncoder:
    """BPE encoder that converts arrays of byte strings to arrays of token id lists by tree reduction."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int = LEAF_BYTES):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = dict(ranks)
        self.leaf_bytes = leaf_bytes
        self.spellings = _build_token_bytes_lookup(ranks)
        self.token_bytes = pc.binary_length(self.spellings).fill_null(0).to_numpy()
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.merged = np.array([*merges.values(), _NO_TOKEN], np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_binary_array(texts)
        piece_offsets = find_piece_offsets(texts)
        tokens = self._encode_pieces(to_binary_array(data, piece_offsets))
        return to_list_array(
            tokens.flatten(),
            lengths_to_offsets(list_lengths(tokens))[
                np.searchsorted(piece_offsets, text_offsets)
            ],
        )

    def reduce(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode leaf-sized pieces directly, and longer pieces by recursively splitting them in half."""
        return _encode_by_condition(
            pieces,
            lambda distinct: _byte_lengths(distinct) <= self.leaf_bytes,
            self._merge,
            self._join_halves,
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        if len(pieces) > _NODE_PIECES:
            middle = len(pieces) // 2
            return pa.concat_arrays(
                [
                    self._encode_pieces(pieces[:middle]),
                    self._encode_pieces(pieces[middle:]),
                ]
            )

        def is_token(distinct: pa.BinaryArray) -> np.ndarray:
            return pc.is_in(distinct, self.spellings).to_numpy(zero_copy_only=False)

        def lookup_token_ids(tokens: pa.BinaryArray) -> pa.ListArray:
            return to_list_array(
                pc.index_in(tokens, self.spellings), np.arange(len(tokens) + 1)
            )

        return _encode_by_condition(pieces, is_token, lookup_token_ids, self.reduce)

    def _join_halves(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode both halves of each piece and combine them by re-encoding the boundary (the monoid operation)."""
        data, offsets = flatten_binary_array(pieces)
        halves = self.reduce(
            to_binary_array(
                data,
                np.sort(np.concatenate([offsets, (offsets[:-1] + offsets[1:]) // 2])),
            )
        )
        ids = halves.flatten().to_numpy()
        half_offsets = lengths_to_offsets(list_lengths(halves))
        byte_offsets = lengths_to_offsets(self.token_bytes[ids])
        low = half_offsets[0:-1:2]
        middle = half_offsets[1::2]
        high = half_offsets[2::2]

        # Each result is three ranges of the concatenated buffers: the prefix, the re-encoded window and the suffix.
        buffers = [ids]
        ranges = np.zeros((len(pieces), 3, 2), np.int64)
        pending, radius = np.arange(len(pieces)), 1
        while len(pending):
            left, right = low[pending], high[pending]
            start = np.maximum(middle[pending] - radius, left)
            end = np.minimum(middle[pending] + radius, right)
            positions, window_offsets = expand_ranges(
                byte_offsets[start], byte_offsets[end]
            )
            windows = self._merge(to_binary_array(data[positions], window_offsets))
            tokens = windows.flatten().to_numpy()
            token_offsets = lengths_to_offsets(list_lengths(windows))
            buffer_offsets = token_offsets + sum(map(len, buffers))
            ranges[pending] = np.stack(
                [left, start, buffer_offsets[:-1], buffer_offsets[1:], end, right],
                axis=1,
            ).reshape(-1, 3, 2)
            buffers.append(tokens)
            left_stable = (start == left) | (tokens[token_offsets[:-1]] == ids[start])
            right_stable = (end == right) | (
                tokens[token_offsets[1:] - 1] == ids[end - 1]
            )
            pending = pending[~(left_stable & right_stable)]
            radius = 2 * radius
        positions, range_offsets = expand_ranges(
            ranges[..., 0].ravel(), ranges[..., 1].ravel()
        )
        return to_list_array(np.concatenate(buffers)[positions], range_offsets[::3])

    def _merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply standard BPE to leaves and windows: merge the lowest-rank adjacent pair until no merges remain."""

        def merge_individually(long_pieces: pa.BinaryArray) -> pa.ListArray:
            return pa.array(
                [self._merge_wide(piece) for piece in long_pieces.to_pylist()],
                pa.list_(pa.int32()),
            )

        return _encode_by_condition(
            pieces,
            lambda distinct: _byte_lengths(distinct) <= _NARROW_BYTES,
            self._merge_together,
            merge_individually,
        )

    def _merge_wide(self, piece: bytes) -> np.ndarray | list[int]:
        """Encode a long piece with vectorized sweeps, falling back to heap-based merging.

        Windows only grow large in repetitive text, where one sweep can apply every merge of the lowest rank. This is
        equivalent to applying them left to right, unless a merged token enables a merge of even lower rank.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        tokens_scanned = 0
        pair_ranks = self._offers(ids[:-1], ids[1:])
        while len(piece) > _SWEEP_BYTES and tokens_scanned < _SWEEP_PASSES * len(piece):
            if (rank := pair_ranks.min(initial=_NO_TOKEN)) == _NO_TOKEN:
                return ids.astype(np.int32)
            indices = np.flatnonzero(pair_ranks == rank)
            run_start = np.maximum.accumulate(
                np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
            )
            indices = indices[(indices - run_start) & 1 == 0]
            intermediate_ranks = self._offers(
                rank, ids[indices[indices + 2 < len(ids)] + 2]
            )
            ids[indices], tokens_scanned = rank, tokens_scanned + len(ids)
            ids = np.delete(ids, indices + 1)
            pair_ranks = np.delete(pair_ranks, indices)
            indices = indices - np.arange(len(indices))
            for pair_indices in (
                indices[indices > 0] - 1,
                indices[indices < len(pair_ranks)],
            ):
                pair_ranks[pair_indices] = self._offers(
                    ids[pair_indices], ids[pair_indices + 1]
                )
            if (
                min(pair_ranks.min(initial=rank), intermediate_ranks.min(initial=rank))
                < rank
            ):
                break
        return _merge_by_heap(piece, self.ranks)

    def _offers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `_NO_TOKEN` if the pair cannot be merged."""
        return self.merged[self.pairs.get_indexer(left << 32 | right)]

    def _merge_together(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode pieces as a batch, one merge per piece per step. Tokens form linked lists with a shared sentinel."""
        longest_first = np.argsort(-_byte_lengths(pieces), kind="stable")
        data, offsets = flatten_binary_array(pieces.take(longest_first))
        sentinel, lengths = len(data), np.diff(offsets)
        ids = np.append(self.byte_ids[data], _NO_TOKEN)
        next_idx = np.arange(1, sentinel + 2)
        prev_idx = np.arange(-1, sentinel)
        next_idx[offsets[1:] - 1] = prev_idx[offsets[:-1]] = next_idx[sentinel] = (
            sentinel
        )

        def build_merge_keys(indices: np.ndarray) -> np.ndarray:
            return self._offers(ids[indices], ids[next_idx[indices]]) << 32 | indices

        keys = build_merge_keys(np.arange(sentinel + 1))
        for num_active in np.searchsorted(-lengths, -np.arange(1, lengths[0])):
            min_keys = np.minimum.reduceat(
                keys[: offsets[num_active]], offsets[:num_active]
            )
            min_keys = min_keys[min_keys >> 32 != _NO_TOKEN]
            if not len(min_keys):
                break
            indices = min_keys & 0xFFFFFFFF
            removed = next_idx[indices]
            ids[indices], ids[removed], keys[removed], next_idx[indices] = (
                min_keys >> 32,
                _NO_TOKEN,
                _NO_TOKEN << 32,
                next_idx[removed],
            )
            prev_idx[next_idx[indices]] = indices
            changed = np.concatenate([indices, prev_idx[indices]])
            keys[changed] = build_merge_keys(changed)
        remaining = np.flatnonzero(ids != _NO_TOKEN)
        return to_list_array(
            ids[remaining].astype(np.int32), np.searchsorted(remaining, offsets)
        ).take(np.argsort(longest_first))


def _byte_lengths(pieces: pa.BinaryArray) -> np.ndarray:
    return pc.binary_length(pieces).to_numpy()


def _encode_by_condition(
    pieces: pa.BinaryArray,
    predicate: Callable,
    encode_if_true: Callable,
    encode_if_false: Callable,
) -> pa.ListArray:
    """Encode each distinct piece once with the encoder selected by `predicate`, returning results in input order."""
    distinct = pieces.dictionary_encode()
    matches = predicate(distinct.dictionary)
    cases = [(encode_if_true, matches), (encode_if_false, ~matches)]
    results = [
        encode(distinct.dictionary.filter(mask)) for encode, mask in cases if mask.any()
    ]
    result_indices = (
        np.where(matches, np.cumsum(matches), matches.sum() + np.cumsum(~matches)) - 1
    )
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *results]).take(
        result_indices[distinct.indices.to_numpy()]
    )


def _merge_by_heap(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply standard BPE in O(n log n) using a min-heap. Works for any window and vocabulary."""
    size = len(piece)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not start < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        for low, high in (
            (prev_starts[start], end),
            (start, ends[end] if end < size else -1),
        ):
            if 0 <= low < high and (rank := ranks.get(piece[low:high])) is not None:
                heapq.heappush(heap, (rank, low, high))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _build_token_bytes_lookup(ranks: Mapping[bytes, int]) -> pa.BinaryArray:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode(token_lookup: pa.BinaryArray, id_lists: pa.ListArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_known = (ids >= 0) & (ids < len(token_lookup))
    is_known &= (
        token_lookup.is_valid().to_numpy(zero_copy_only=False).take(ids, mode="clip")
    )
    data, byte_offsets = flatten_binary_array(
        _ids_to_bytes(token_lookup, ids * is_known)
    )
    offsets = lengths_to_offsets(list_lengths(id_lists))
    is_valid_row = np.diff(np.searchsorted(np.flatnonzero(~is_known), offsets)) == 0
    return to_binary_array(data, byte_offsets[offsets]).take(
        pa.array(np.arange(len(is_valid_row)), mask=~is_valid_row)
    )


def _ids_to_bytes(token_lookup: pa.BinaryArray, ids: np.ndarray) -> pa.BinaryArray:
    """Look up the bytes for each token id, recursively splitting large inputs in half."""
    if len(ids) <= _NODE_TOKENS:
        return token_lookup.take(ids)
    return pa.concat_arrays(
        [_ids_to_bytes(token_lookup, half) for half in np.array_split(ids, 2)]
    )
