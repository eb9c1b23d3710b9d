"""Vectorised 64-bit hashing of words and word shingles."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedpulse.llm.ragged import Ragged, expand_row_indices

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so that ties compare exactly."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a threshold must lie above 0 and not above 1, but is {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash the full contents of each string, reading eight bytes at a time."""
    encoded = Ragged.from_bytes(strings)
    starts = encoded.offsets[:-1]
    sizes = encoded.sizes
    padded = np.concatenate([encoded.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(encoded.values) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)

    long_rows = np.flatnonzero(sizes > 8)
    long_indices, chunk_indices = expand_row_indices((sizes[long_rows] - 1) // 8)
    rows = long_rows[long_indices]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[starts[rows] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[rows] - offsets, 8)]
    )
    np.add.at(hashes, rows, mix64(chunks ^ mix64(offsets.view(np.uint64))))
    return mix64(hashes)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    sizes = words.value_lengths().fill_null(0).to_numpy()
    return words.flatten(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's words in order, after lower-casing A-Z. Null texts become empty rows."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return Ragged(hash_strings(words), offsets)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each sliding window of ``width`` words; a shorter non-empty text forms one shingle."""
    starts, sizes = words.offsets[:-1], words.sizes
    hashes = words.values.copy()
    for step in range(1, min(width, len(hashes))):
        short_text_starts = starts[(sizes > 0) & (sizes <= step)]
        short_text_hashes = hashes[short_text_starts]
        hashes[:-step] = hashes[:-step] * _GOLDEN_GAMMA + words.values[step:]
        hashes[short_text_starts] = short_text_hashes
    is_valid = np.ones(len(hashes), bool)
    for step in range(1, width):
        is_valid[words.offsets[1:][sizes > step] - step] = False
    return Ragged(mix64(hashes), words.offsets).where(is_valid)


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    return shingles(hash_words(texts), width).as_sets()
