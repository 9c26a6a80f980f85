"""Vectorized pre-tokenization: find match offsets of the byte-level tokenizers' split pattern in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.arrays import to_code_points, decode_texts, get_code_point_alphabet

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Characters with the Unicode White_Space property.
_WHITE_SPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"
_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)


def find_piece_offsets(texts: pa.Array) -> np.ndarray:
    """Return the starting byte offset of each match in the concatenated texts, followed by the final end offset."""
    code_points, text_offsets = to_code_points(decode_texts(texts))
    alphabet = get_code_point_alphabet(code_points)
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    class_lookup[alphabet] = _classify_code_points(alphabet)
    char_classes = class_lookup.take(code_points)
    is_whitespace = char_classes == _WHITE_SPACE

    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next piece.
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    is_piece_start[last_whitespace] = True
    is_piece_start[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return _to_byte_offsets(np.flatnonzero(is_piece_start), code_points)


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    """Classify using Arrow's Unicode tables (same version as tiktoken's). Invalid UTF-8 bytes count as punctuation."""
    characters = pa.array(
        [chr(code_point).encode(errors="replace") for code_point in code_points],
        pa.string(),
    )
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _WHITE_SPACE: pc.match_substring_regex(characters, _WHITE_SPACE_CLASS),
    }
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks.values()],
        list(masks),
        _OTHER,
    )


def _to_byte_offsets(positions: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    non_ascii = np.flatnonzero(code_points >= 0x80)
    is_escaped_byte = (code_points[non_ascii] >= 0xDC80) & (
        code_points[non_ascii] <= 0xDCFF
    )
    extra_bytes = np.where(
        is_escaped_byte,
        0,
        np.searchsorted([0x80, 0x800, 0x10000], code_points[non_ascii], "right"),
    )
    offset_deltas = np.bincount(
        np.searchsorted(positions, non_ascii, "right"), extra_bytes, len(positions)
    )
    return positions + np.cumsum(offset_deltas.astype(np.int64))
