"""Find word pairs at edit distance one within blocks, using Gram matrices of letter counts.

An insertion or deletion changes a word's letter-count vector by a squared distance of one, and a
substitution by two. One matrix product computes these distances between a chunk of words and the
rest of their block. The few pairs at a squared distance of at most two are then verified exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedpulse.llm.batches import split_by_weight
from feedpulse.llm.ragged import expand_row_indices

# Letters in larger alphabets share columns. This brings words closer together, so no pair is missed.
_NUM_COLUMNS = 64
_WORDS_PER_CHUNK = 192
_LETTERS_PER_BATCH = 1 << 20
_NO_LETTER = -1


def find_single_edit_pairs(
    entries: pa.RecordBatch, word_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of word pairs that differ by one edit between ``start`` and ``stop``.

    ``entries`` must hold words of ``word_length`` or ``word_length + 1`` letters, sorted by
    ``block`` and then length. The edit position is the first mismatch between the two words, so
    each pair is reported by only one block.
    """
    lengths = pc.utf8_length(entries["word"]).to_numpy()
    letters = np.frombuffer(
        "".join(entries["word"].to_pylist()).encode("utf-32-le"), "<i4"
    )
    rows, positions = expand_row_indices(lengths)
    words, reversed_words = np.full(
        (2, len(lengths), word_length + 1), _NO_LETTER, np.int32
    )
    words[rows, positions] = reversed_words[rows, lengths[rows] - 1 - positions] = (
        letters
    )
    starts, stops, blocks = (
        entries[name].to_numpy() for name in ("start", "stop", "block")
    )

    for candidates in _find_candidate_pairs(
        _build_letter_count_matrix(rows, letters, word_length),
        blocks,
        lengths == word_length,
    ):
        for batch_start, batch_stop in split_by_weight(
            np.full(candidates.shape[1], word_length), _LETTERS_PER_BATCH
        ):
            left, right = candidates[:, batch_start:batch_stop]
            prefix_length = (words[left] != words[right]).argmax(axis=1)
            suffix_length = (reversed_words[left] != reversed_words[right]).argmax(
                axis=1
            )
            edit_pos = np.minimum(prefix_length, word_length - 1)
            in_range = (starts[[left, right]] <= edit_pos) & (
                edit_pos < stops[[left, right]]
            )
            is_match = in_range.all(axis=0) & (
                prefix_length + suffix_length >= lengths[right] - 1
            )
            yield left[is_match], right[is_match]


def _build_letter_count_matrix(
    rows: np.ndarray, letters: np.ndarray, word_length: int
) -> np.ndarray:
    """Return letter counts per word, in the smallest float dtype that keeps dot products exact."""
    alphabet, codes = np.unique(letters, return_inverse=True)
    width = min(len(alphabet), _NUM_COLUMNS)
    counts = np.bincount(rows * width + codes % width, minlength=(rows[-1] + 1) * width)
    return counts.reshape(-1, width).astype(
        np.float32 if word_length < 2**11 else np.float64
    )


def _find_candidate_pairs(
    counts: np.ndarray, blocks: np.ndarray, is_shorter: np.ndarray
) -> Iterator[np.ndarray]:
    """Pair each shorter word with later words in its block at a squared distance of at most two."""
    half_sq_norms = np.einsum("ij,ij->i", counts, counts) / 2
    block_ends = np.searchsorted(blocks, blocks, side="right")
    for chunk_start in range(0, len(counts), _WORDS_PER_CHUNK):
        chunk_rows = chunk_start + np.flatnonzero(
            is_shorter[chunk_start : chunk_start + _WORDS_PER_CHUNK]
        )
        if len(chunk_rows):
            target_rows = slice(chunk_rows[0], block_ends[chunk_rows[-1]])
            gram = counts[chunk_rows] @ counts[target_rows].T
            gram -= half_sq_norms[target_rows]
            is_candidate = gram >= half_sq_norms[chunk_rows, None] - 1
            rows, columns = np.divmod(np.flatnonzero(is_candidate), gram.shape[1])
            left = chunk_rows[rows]
            right = chunk_rows[0] + columns
            yield np.stack([left, right])[
                :, (left < right) & (right < block_ends[left])
            ]
