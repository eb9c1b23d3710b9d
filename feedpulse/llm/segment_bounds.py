"""Top-k search within one tile of vectors, pruned with coarse-to-fine bounds.

Split two vectors into segments of equal length. Within a segment, their squared distance is at
least that length times the summed squared differences of their means and standard deviations
(Hwang, Han and Ahn, 2012). Long segments give a cheap bound and short ones a tight one.

Scaled by the square root of the length, these statistics have the same norm as the vector. The
lower bound on distance therefore gives an upper bound on the inner product, and serves both metrics.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedpulse.llm.ragged import expand_row_indices, run_start_mask, run_start_indices

_QUERY_BATCH_SIZE = 128
_FIRST_CANDIDATES, _CANDIDATES_AT_ONCE = 32, 1024
# Approximate cost of a dot product of two gathered rows, relative to one within a matrix product.
_GATHER_COST = 32
# Relative to the squared norms; well above the rounding error of a bound.
_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1


@dataclass(frozen=True)
class Vectors:
    """A matrix of integer vectors, with their squared ``norms`` and per-level segment statistics."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, table: pa.Table, width: int, segment_lengths: Sequence[int]
    ) -> "Vectors":
        """Build from the ``id`` and ``vector`` columns, zero-padding each vector to ``width``."""
        vectors = table["vector"].combine_chunks()
        values = np.zeros((len(table), width), np.int64)
        values[expand_row_indices(vectors.value_lengths().to_numpy())] = (
            vectors.flatten().to_numpy()
        )
        levels = [segment_statistics(values, length) for length in segment_lengths]
        norms = np.square(values, dtype=float).sum(axis=1)
        return cls(table["id"].to_numpy(), values, norms, levels)


def segment_statistics(values: np.ndarray, length: int) -> np.ndarray:
    """Map rows to scaled segment means and standard deviations, never increasing their distances."""
    padded = np.pad(values.astype(float), [(0, 0), (0, -values.shape[1] % length)])
    segments = padded.reshape(len(values), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


class TopKCandidates:
    """Track the top ``count`` candidates for each query.

    A pair's score is its inner product, or its negated squared distance if ``by_distance`` is set.
    Candidates must arrive in tie-break order, because a later one must score strictly higher.
    """

    def __init__(self, queries: Vectors, count: int, by_distance: bool):
        self.queries = queries
        self.count = count
        self.by_distance = by_distance
        self.rows, self.merits, self.ids = np.empty((3, 0), np.int64)
        self._to_beat = np.full(len(queries.ids), -_INT64_MAX - 1)

    def survivors(self, candidates: Vectors) -> np.ndarray:
        """Return a mask of the (query, candidate) pairs that are not pruned at any level."""
        query_norms = self.queries.norms[:, None]
        candidate_norms = candidates.norms
        thresholds = np.where(
            self._to_beat < -_INT64_MAX, -np.inf, self._to_beat + 1.0
        )[:, None]
        thresholds = thresholds - _TOLERANCE * (query_norms + candidate_norms.max())
        if self.by_distance:
            thresholds = (thresholds + query_norms + candidate_norms) / 2
        mask = np.ones((len(query_norms), len(candidate_norms)), bool)
        for left, right in zip(self.queries.levels, candidates.levels, strict=True):
            if _is_dense(mask):
                mask &= left @ right.T >= thresholds
            else:
                bounds = _pairwise_dot_products(left, right, mask)
                mask[mask] = bounds >= np.broadcast_to(thresholds, mask.shape)[mask]
        return mask

    def meet(self, candidates: Vectors) -> None:
        """Compute exact scores for the unpruned ``candidates`` and update the top-k results."""
        mask = self.survivors(candidates)
        rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
        # float64 represents integers exactly up to 2 ** 53. Beyond that, use Python integers.
        fits_float64 = self.queries.norms.max() + candidates.norms.max() < 2**51
        left, right = (
            side.values.astype(float if fits_float64 else object)
            for side in (self.queries, candidates)
        )
        scores = _pairwise_dot_products(left, right, mask)
        if self.by_distance:
            scores = (
                2 * scores
                - (left**2).sum(axis=1)[rows]
                - (right**2).sum(axis=1)[columns]
            )
        scores = scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        selected = np.flatnonzero(scores > self._to_beat[rows])
        selected = selected[
            self.queries.ids[rows[selected]] != candidates.ids[columns[selected]]
        ]
        self._admit(rows[selected], scores[selected], candidates.ids[columns[selected]])

    def _admit(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        entries = np.hstack([[self.rows, self.merits, self.ids], [rows, scores, ids]])
        entries = entries[:, np.lexsort((entries[2], -entries[1], entries[0]))]
        ranks = np.arange(entries.shape[1]) - run_start_indices(
            run_start_mask(entries[0])
        )
        self.rows, self.merits, self.ids = entries[:, ranks < self.count]
        full_rows, kth_scores, _ = entries[:, ranks == self.count - 1]
        self._to_beat[full_rows] = kth_scores


def iter_query_chunks(queries: pa.Table) -> Iterator[pa.Table]:
    """Yield query chunks whose products with a candidate chunk fit in the CPU cache."""
    return (
        queries.slice(offset, _QUERY_BATCH_SIZE)
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE)
    )


def iter_candidate_chunks(candidates: pa.Table) -> Iterator[pa.Table]:
    """Yield chunks in ``id`` order, starting small because there is no pruning threshold yet."""
    sorted_candidates = candidates.sort_by("id")
    offset = 0
    while offset < len(sorted_candidates):
        size = min(max(offset, _FIRST_CANDIDATES), _CANDIDATES_AT_ONCE)
        yield sorted_candidates.slice(offset, size)
        offset += size


def _is_dense(mask: np.ndarray) -> bool:
    return np.count_nonzero(mask) * _GATHER_COST > mask.size


def _pairwise_dot_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    if _is_dense(mask):
        return (left @ right.T).take(np.flatnonzero(mask))
    rows, columns = np.divmod(np.flatnonzero(mask), len(right))
    return np.einsum("ij,ij->i", left[rows], right[columns])
