"""Candidate generation for an exact Jaccard self-join of lines.

Applies prefix, positional, length and bitmap filters. With tokens sorted in a global order, rarest
first, two similar lines must share a token in their prefixes (Xiao, Wang, Lin and Yu, 2008). Each
line therefore emits a posting for every token in its prefix.

If that token is the first one two lines share, only tokens from that position on can overlap, which
bounds the candidate's size. The posting stores this bound as ``reach``, so a single size comparison
applies both the positional and the length filter. It also stores a parity bitmap of the line: the
Hamming distance between two bitmaps is a lower bound on the number of differing tokens.

Frequent tokens would generate too many candidates, so they are indexed in pairs. They are hashed
into c buckets. Among the first c + 1 tokens that two lines share, two must fall in the same bucket,
so only pairs within a bucket are needed. Because c grows with the bitmap width, the number of
postings per line stays proportional to its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from feedpulse.llm.ragged import (
    Ragged,
    expand_row_indices,
    hamming_distances,
    matrix_to_ragged,
    build_parity_bitmaps,
    iter_range_pairs,
    run_start_mask,
    run_start_indices,
)
from feedpulse.llm.shingles import mix64

# Composite key of a line. Sorting by these columns determines which of two lines is earlier.
LINE_KEY = ("doc", "variant", "line")

POSTING_BLOCK_SCHEMA = (
    "shard bigint, bits bigint, is_split boolean, count bigint, entries binary"
)
MATCH_RESULT_SCHEMA = (
    "doc bigint, variant int, line int, token int, size int, reach int, bits bigint,"
    " bitmap array<bigint>, is_open boolean, is_target boolean,"
    " matches array<struct<distance: bigint, doc: bigint, variant: int, line: int>>"
)

_LEAST_BITS, _MOST_BITS = 64, 4096
_BITS_PER_CLASS = 32
_MATCH_LIMIT = 4
_GRADE_SHIFT = np.uint64(56)


def _build_rarity_keys(grades: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Build keys that sort by rarity grade, then by hash."""
    return grades.astype(np.uint64) << _GRADE_SHIFT | hashes >> np.uint64(8)


def _pairs_within_groups(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) with i < j that have the same group ID."""
    order = np.argsort(group_ids, kind="stable")
    group_starts = np.searchsorted(group_ids[order], group_ids[order])
    right, left_offsets = expand_row_indices(np.arange(len(order)) - group_starts)
    return order[group_starts[right] + left_offsets], order[right]


def _entry_dtype(bits: int) -> np.dtype:
    int32_fields = [
        (name, "<i4") for name in ("variant", "line", "token", "size", "reach")
    ]
    return np.dtype([("doc", "<i8"), *int32_fields, ("bitmap", "<u8", (bits // 64,))])


def _bitmap_bits(sizes: np.ndarray) -> np.ndarray:
    """Return bitmap widths: one bit per token, clamped and rounded up to a power of two."""
    return 1 << np.frexp(np.clip(sizes, _LEAST_BITS, _MOST_BITS) - 1)[1]


def _build_bitmaps(token_sets: Ragged, rows: np.ndarray, bits: int) -> np.ndarray:
    unique_rows, inverse = np.unique(rows, return_inverse=True)
    row_indices, positions = expand_row_indices(token_sets.sizes[unique_rows])
    tokens = token_sets.values[token_sets.offsets[unique_rows][row_indices] + positions]
    return build_parity_bitmaps(row_indices, tokens, len(unique_rows), bits)[inverse]


def _compress_posting_blocks(blocks: Ragged) -> pa.Array:
    """Byte-transpose each posting block and compress it with zstd.

    Postings are mostly small integers, which Spark's default shuffle codec barely compresses. Each
    block stores the first byte of every posting, then the second byte, and so on. The high bytes
    then form runs that compress well, even in the small blocks produced by a high shard count.
    """
    codec, postings = pa.Codec("zstd"), blocks.values
    byte_matrix = postings.view(np.uint8).reshape(-1, postings.itemsize)
    transposed = (
        byte_matrix[start:stop].T.tobytes() for start, stop in pairwise(blocks.offsets)
    )
    return pa.array(
        (codec.compress(block, asbytes=True) for block in transposed), pa.binary()
    )


def decode_posting_blocks(blocks: pa.Table) -> np.ndarray:
    """Decode blocks into an array of postings. All blocks must have the same bitmap width."""
    dtype = _entry_dtype(blocks["bits"][0].as_py())
    codec = pa.Codec("zstd")
    sizes = blocks["count"].to_numpy() * dtype.itemsize
    decompressed = map(codec.decompress, blocks["entries"].to_pylist(), sizes)
    transposed = (
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in decompressed
    )
    return np.frombuffer(b"".join(block.T.tobytes() for block in transposed), dtype)


def compute_rarity_grades(counts: np.ndarray) -> np.ndarray:
    """Quantise counts to one byte on a log scale with four grades per doubling, rounding up."""
    return np.ceil(4 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


@dataclass(frozen=True)
class PrefixFilter:
    """Two-phase join that partitions postings across ``shards``, then matches within each shard.

    A token is frequent if it occurs more than ``block_size`` times. Its pairs may be just as
    frequent, so they are salted across about ``frequency / block_size`` shards to limit skew.
    """

    threshold: Fraction
    shards: int
    block_size: int

    def post(
        self, lines: dict[str, np.ndarray], tokens: Ragged, grades: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the postings for ``lines``, packed into blocks by shard and bitmap width.

        ``grades`` is a lookup table of rarity grades, indexed by the low bits of the token hash.
        """
        numer, denom = self.threshold.as_integer_ratio()
        token_grades = grades[
            (tokens.values & np.uint64(len(grades) - 1)).view(np.int64)
        ]
        token_sets = Ragged(
            _build_rarity_keys(token_grades, tokens.values), tokens.offsets
        ).as_sets()
        salts = mix64(
            mix64(lines["doc"].view(np.uint64)) + lines["line"].astype(np.uint64)
        )

        # Two lines are compared at the bitmap width of the longer one.
        min_bits = _bitmap_bits(token_sets.sizes)
        max_bits = _bitmap_bits(token_sets.sizes * denom // numer)
        bits = _LEAST_BITS
        while bits <= max_bits.max(initial=0):
            eligible_rows = np.flatnonzero((min_bits <= bits) & (bits <= max_bits))
            rows, num_unshared, keys = self._keys(token_sets, eligible_rows, bits)
            sizes = token_sets.sizes[rows]
            max_sizes = np.minimum(
                (sizes - num_unshared) * (numer + denom) // numer - sizes, 2**31 - 1
            )
            num_splits = self._blocks(keys)
            shard_ids = mix64(
                keys + mix64(mix64(keys + salts[rows]) % num_splits)
            ) % np.uint64(self.shards)
            block_ids = 2 * shard_ids.astype(np.int64) + (num_splits > 1)

            selected = np.flatnonzero(
                bits <= _bitmap_bits(np.maximum(sizes, max_sizes))
            )
            selected = selected[
                np.argsort(block_ids[selected] * len(block_ids) + selected)
            ]
            postings = np.empty(len(selected), _entry_dtype(bits))
            for name in LINE_KEY:
                postings[name] = lines[name][rows[selected]]
            postings["token"] = keys[selected].astype(np.int32)
            postings["size"], postings["reach"] = sizes[selected], max_sizes[selected]
            postings["bitmap"] = _build_bitmaps(token_sets, rows[selected], bits)
            unique_block_ids, counts = np.unique(
                block_ids[selected], return_counts=True
            )
            yield pa.record_batch(
                {
                    "shard": unique_block_ids // 2,
                    "bits": np.full(len(unique_block_ids), bits),
                    "is_split": unique_block_ids % 2 == 1,
                    "count": counts,
                    "entries": _compress_posting_blocks(Ragged.of(postings, counts)),
                }
            )
            bits *= 2

    def match(self, blocks: pa.Table) -> pa.Table:
        """For each posting in a shard, list the earlier lines that pass all filters in ``matches``.

        Probing stops once a posting reaches the match limit, which keeps the cost linear for large
        clusters of near-duplicates. Such postings, and those whose token was split across shards,
        are flagged ``is_open`` because their matches may be incomplete. Any posting that an open
        one could match is flagged ``is_target``.
        """
        numer, denom = self.threshold.as_integer_ratio()
        bits = blocks["bits"][0].as_py()
        is_split = blocks["is_split"][0].as_py()
        postings = decode_posting_blocks(blocks)
        keys = postings["token"].astype(np.int64) << 32 | postings["size"]
        order = np.argsort(keys)
        postings, keys = postings[order], keys[order]
        sizes = keys & 0xFFFFFFFF
        starts = np.searchsorted(keys, keys - sizes * (denom - numer) // denom)
        stops = np.searchsorted(keys, keys - sizes + postings["reach"], side="right")

        left, right, distances = self._probe(postings, starts, stops)
        match_counts = np.bincount(left, minlength=len(postings))
        is_open = (match_counts >= _MATCH_LIMIT) | is_split
        bound_counts = [
            np.bincount(bounds[is_open], minlength=len(keys) + 1)
            for bounds in (starts, stops)
        ]
        is_target = (np.cumsum(bound_counts[0] - bound_counts[1])[:-1] > 0) | is_split
        output_mask = is_open | is_target | (match_counts > 0)

        output = postings[output_mask]
        matches = pa.StructArray.from_arrays(
            [distances, *(postings[name][right] for name in LINE_KEY)],
            ["distance", *LINE_KEY],
        )
        return pa.table(
            {
                **{
                    name: output[name].copy()
                    for name in (*LINE_KEY, "token", "size", "reach")
                },
                "bits": np.full(len(output), bits),
                "bitmap": matrix_to_ragged(
                    output["bitmap"].astype(np.int64)
                ).to_lists(),
                "is_open": is_open[output_mask],
                "is_target": is_target[output_mask],
                "matches": Ragged.of(matches, match_counts[output_mask]).to_lists(),
            }
        )

    def _blocks(self, keys: np.ndarray) -> np.ndarray:
        splits_by_grade = np.ceil(2 ** (np.arange(256) / 4) / self.block_size).astype(
            np.uint64
        )
        return splits_by_grade[(keys >> _GRADE_SHIFT).view(np.int64)]

    def _keys(
        self, token_sets: Ragged, rows: np.ndarray, bits: int
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, unshared token count and join key of each posting for ``rows``.

        A key represents a single token or a token pair. The unshared count is the number of the
        row's tokens that cannot overlap with a line whose first shared key is this one.
        """
        numer, denom = self.threshold.as_integer_ratio()
        sizes = token_sets.sizes[rows]
        offsets = token_sets.offsets[rows]
        num_buckets = bits // _BITS_PER_CLASS
        prefix_sizes = np.minimum(sizes * (denom - numer) // denom + 1, sizes)
        prefix_rows, prefix_positions = expand_row_indices(prefix_sizes)
        token_keys = token_sets.values[offsets[prefix_rows] + prefix_positions]
        # Skip pairing at the maximum width: line length is unbounded, so there would be too many pairs.
        is_paired = (self._blocks(token_keys) > 1) & (bits < _MOST_BITS)
        # A very short line may share no pair with its match, so also emit its tokens individually.
        emit_single = ~is_paired | (sizes - prefix_sizes < num_buckets)[prefix_rows]
        # Grade 0 tokens occur only once, so they cannot appear in any other line.
        emit_single &= token_keys >> _GRADE_SHIFT > 0

        num_rare = prefix_sizes - np.bincount(
            prefix_rows[is_paired], minlength=len(rows)
        )
        spans = np.where(
            num_rare < prefix_sizes,
            np.minimum(prefix_sizes + num_buckets, sizes) - num_rare,
            0,
        )
        span_rows, span_positions = expand_row_indices(spans)
        tokens = token_sets.values[(offsets + num_rare)[span_rows] + span_positions]
        first, second = _pairs_within_groups(
            span_rows * num_buckets + (tokens % np.uint64(num_buckets)).view(np.int64)
        )
        pair_keys = _build_rarity_keys(
            tokens[first] >> _GRADE_SHIFT, mix64(mix64(tokens[first]) + tokens[second])
        )
        num_unshared = num_rare[span_rows[second]] + np.maximum(
            span_positions[second] - num_buckets, 0
        )
        return (
            rows[np.concatenate([prefix_rows[emit_single], span_rows[second]])],
            np.concatenate([prefix_positions[emit_single], num_unshared]),
            np.concatenate([token_keys[emit_single], pair_keys]),
        )

    def _probe(
        self, postings: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the posting index, candidate index and Hamming distance of each match.

        Each posting's candidate range is scanned in windows that double in size.
        """
        numer, denom = self.threshold.as_integer_ratio()
        doc_ids, sizes, max_sizes = (
            postings[name].astype(np.int64) for name in ("doc", "size", "reach")
        )
        line_ids = postings["variant"].astype(np.int64) << 32 | postings["line"]
        bitmaps = postings["bitmap"].copy()
        match_counts = np.zeros(len(postings), np.int64)
        pairs = [np.empty((3, 0), np.int64)]
        active = np.flatnonzero(starts < stops)
        offset = 0
        window_size = 4 * _MATCH_LIMIT
        while len(active):
            window_starts = starts[active] + offset
            for rows, right in iter_range_pairs(
                window_starts, np.minimum(window_starts + window_size, stops[active])
            ):
                left = active[rows]
                eligible = np.flatnonzero(
                    (sizes[left] <= max_sizes[right])
                    & (doc_ids[right] <= doc_ids[left])
                )
                left, right = left[eligible], right[eligible]
                distances = hamming_distances(bitmaps, left, right)
                is_match = distances * (denom + numer) <= (
                    sizes[left] + sizes[right]
                ) * (denom - numer)
                is_match &= (doc_ids[right] < doc_ids[left]) | (
                    line_ids[right] < line_ids[left]
                )
                matches = np.stack(
                    [left[is_match], right[is_match], distances[is_match]]
                )
                ranks = np.arange(matches.shape[1]) - run_start_indices(
                    run_start_mask(matches[0])
                )
                pairs.append(matches[:, ranks < _MATCH_LIMIT])
                np.add.at(match_counts, pairs[-1][0], 1)
            offset = offset + window_size
            window_size = 2 * window_size
            has_more = starts[active] + offset < stops[active]
            active = active[has_more & (match_counts[active] < _MATCH_LIMIT)]
        pairs = np.concatenate(pairs, axis=1)
        return pairs[:, np.argsort(pairs[0], kind="stable")]
