"""MinHash signatures, LSH band keys and odd sketches.

In an odd sketch (Mitzenmacher, Pagh and Pham, 2014), each MinHash sample flips one bit of a bitmap.
Shared samples cancel in the XOR of two sketches, leaving only the few that differ between near
duplicates. As a result, 2 bits per sample estimate high similarities about as well as 32 bits.
"""

import math
from dataclasses import dataclass

import numpy as np

from feedpulse.llm.batches import split_by_weight
from feedpulse.llm.ragged import Ragged, matrix_to_ragged, build_parity_bitmaps
from feedpulse.llm.shingles import mix64

_SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Sketcher:
    """Compute MinHash signatures, LSH band keys and odd sketches for sets.

    With the defaults, the false negative rate (no shared band, or rejection by the sketch filter)
    is about one in a million at similarity 0.8, and about one in ten billion at 0.85.
    """

    samples: int = 512
    bands: int = 48
    rows: int = 6
    bits: int = 1024
    margin_sigmas: float = 5.0

    def __post_init__(self) -> None:
        if self.bands * self.rows > self.samples or self.bits % 64:
            raise ValueError(
                "the bands must fit into the samples, and bits be a multiple of 64"
            )

    def sample(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one MinHash signature per set, with each minimum salted by its permutation's seed."""
        seeds = mix64(np.arange(self.samples, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        minhashes = np.zeros((self.samples, len(shingle_sets)), np.uint32)
        non_empty_rows = np.flatnonzero(shingle_sets.sizes)
        for start, stop in split_by_weight(
            shingle_sets.sizes[non_empty_rows], _SHINGLES_PER_CHUNK
        ):
            rows = non_empty_rows[start:stop]
            offsets = shingle_sets.offsets[rows] - shingle_sets.offsets[rows[0]]
            hashes = shingle_sets.values[
                shingle_sets.offsets[rows[0]] : shingle_sets.offsets[rows[-1] + 1]
            ].astype(np.uint32)
            minhashes[:, rows] = [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ]
        return mix64(np.ascontiguousarray(minhashes.T) + seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band are equal."""
        banded = signatures[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        return banded.sum(axis=2)

    def fold(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketch of each MinHash signature."""
        ragged = matrix_to_ragged(signatures)
        return build_parity_bitmaps(
            ragged.owners, ragged.values, len(ragged), self.bits
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming ``distance`` between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, 1e-300)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def least_estimate(self, threshold: float) -> float:
        """Return the cutoff for estimates: ``margin_sigmas`` standard deviations below ``threshold``."""
        expected_flips = 2 * self.samples * (1 - threshold)
        sketch_variance = (
            self.bits / 4 * math.expm1(4 * expected_flips / self.bits) - expected_flips
        )
        variance = (
            threshold * (1 - threshold) / self.samples
            + sketch_variance / (2 * self.samples) ** 2
        )
        return threshold - self.margin_sigmas * math.sqrt(variance)
