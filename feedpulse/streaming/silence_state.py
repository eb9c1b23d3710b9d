"""Executor-side logic for silence alerts: reduce rows to heartbeats and track per-service state.

All times are in microseconds since the Unix epoch.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import zip_longest

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERVICES = ("feed", "messenger")
HEARTBEAT_SCHEMA = (
    "service string, clock bigint, firsts array<bigint>, lasts array<bigint>"
)
STATE_SCHEMA = "clock bigint, firsts array<bigint>, lasts array<bigint>"
CHANGE_SCHEMA = "service string, start_ts bigint, last_seen bigint, resumed_at bigint, change string"

# First and last accepted event time in a run of consecutive non-empty buckets.
ActiveInterval = tuple[int, int]


def pulses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each batch to one heartbeat per service, so no task receives an entire log.

    A heartbeat holds the min and max ``time`` of each ``bucket`` and the max ``clock`` of all rows.
    """
    for batch in batches:
        by_bucket = (
            pa.table(batch)
            .drop_null()
            .group_by(["service", "bucket"], use_threads=False)
        )
        bucket_bounds = by_bucket.aggregate([("time", "min"), ("time", "max")])
        service_bounds = [
            bucket_bounds.filter(pc.field("service") == service) for service in SERVICES
        ]
        time_arrays = (
            pa.array(
                [bounds[column].to_pylist() for bounds in service_bounds],
                pa.list_(pa.int64()),
            )
            for column in ("time_min", "time_max")
        )
        clock = pa.repeat(pc.max(batch["clock"]), len(SERVICES))
        columns = [pa.array(SERVICES), clock, *time_arrays]
        yield pa.record_batch(columns, ["service", "clock", "firsts", "lasts"])


@dataclass(frozen=True)
class SilenceDetector:
    """Raises a silence once an empty ``bucket`` has ended and the allowed ``lag`` has passed."""

    bucket: int
    lag: int

    def update(
        self, key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Process a service's heartbeats or state timeout, and yield the silences that changed.

        The clock is the maximum seen in any row. The timeout is set to the time remaining until
        the next silence is due, so the clock still advances when no rows arrive.
        """
        clock, first_times, last_times = (
            state.get if state.exists else (-(2**63), [], [])
        )
        intervals = list(zip(first_times, last_times, strict=True))
        old_silences = self._silences(intervals, clock)
        if state.hasTimedOut:
            clock = self._next_due(intervals, clock)
        for heartbeats in batches:
            clock = max([clock, *map(int, heartbeats["clock"])])
            for first_times, last_times in zip(
                heartbeats["firsts"], heartbeats["lasts"], strict=True
            ):
                intervals += zip(
                    map(int, first_times), map(int, last_times), strict=True
                )
            intervals = self._joined(intervals)
        new_silences = self._silences(intervals, clock)

        # Evict an interval once no more rows can be accepted for the time before the next interval.
        num_expired = sum(first + self.lag < clock for first, _ in intervals[1:])
        intervals = intervals[num_expired:]
        state.update(
            (clock, [first for first, _ in intervals], [last for _, last in intervals])
        )
        if (timeout_micros := self._next_due(intervals, clock) - clock) > 0:
            state.setTimeoutDuration(-(-timeout_micros // 1000))

        changes = [
            (*key, start, *old_silences[start], "withdrawn")
            for start in old_silences
            if start not in new_silences
        ]
        for start, bounds in new_silences.items():
            if old_silences.get(start) != bounds:
                changes.append(
                    (
                        *key,
                        start,
                        *bounds,
                        "revised" if start in old_silences else "raised",
                    )
                )
        if changes:
            column_names = [field.split()[0] for field in CHANGE_SCHEMA.split(", ")]
            yield pd.DataFrame(changes, columns=column_names, dtype=object)

    def _silent_from(self, last_seen: int) -> int:
        return last_seen - last_seen % self.bucket + self.bucket

    def _due(self, last_seen: int) -> int:
        return self._silent_from(last_seen) + self.bucket + self.lag

    def _next_due(self, intervals: list[ActiveInterval], clock: int) -> int:
        deadlines = (self._due(last) for _, last in intervals)
        return min(
            (deadline for deadline in deadlines if deadline > clock), default=clock
        )

    def _joined(self, intervals: list[ActiveInterval]) -> list[ActiveInterval]:
        merged = []
        for first, last in sorted(intervals):
            if merged and first < self._silent_from(merged[-1][1]) + self.bucket:
                first = merged[-1][0]
                last = max(last, merged.pop()[1])
            merged.append((first, last))
        return merged

    def _silences(
        self, intervals: list[ActiveInterval], clock: int
    ) -> dict[int, tuple[int, int | None]]:
        """Map the start time of each silence due by ``clock`` to ``(last_seen, resumed_at)``."""
        with_next_start = zip_longest(intervals, (first for first, _ in intervals[1:]))
        return {
            self._silent_from(last_seen): (last_seen, resumed_at)
            for (_, last_seen), resumed_at in with_next_start
            if self._due(last_seen) <= clock
        }
