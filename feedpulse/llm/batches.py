"""Arrow rebatching helpers that keep task memory independent of partition size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the text size, which bounds the row count when texts are tiny.
_BYTES_PER_ROW = 256


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ranges whose total weight, excluding the last row, is at most ``limit``."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def slice_by_text_size(
    batches: Batches, target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``text`` per batch. Texts are never split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        for start, stop in split_by_weight(row_bytes, target_bytes // 8 + 1):
            buffer.append(batch[start:stop])
            if (
                buffered_bytes := buffered_bytes + row_bytes[start:stop].sum()
            ) >= target_bytes:
                output_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield output_batch
    if buffer:
        output_batch = pa.concat_batches(buffer)
        buffer = []
        yield output_batch
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by ``key`` so that no group spans multiple batches."""
    buffer = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
