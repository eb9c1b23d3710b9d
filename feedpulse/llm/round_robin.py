"""Closed-form deficit round-robin scheduling over token queues.

In each cycle a queue is credited its share of a window, emits as many whole tokens as its credit
covers, and carries the remainder as its deficit. Since documents can be split anywhere, a token is
emitted in the first cycle in which the queue's cumulative credit covers it. Each task can therefore
schedule its part of a queue without waiting for earlier tasks or reading any other queue.
"""

from dataclasses import dataclass

import numpy as np

# Prevents rounding error from pushing a token due exactly at the end of a cycle into the next one.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class WeightedRoundRobin:
    """Schedule queue groups of ``totals`` tokens, dividing each ``window`` by positive ``weights``.

    A group's credit is divided among its queues by size, so they are exhausted at the same time.
    Its share is then redistributed proportionally to the other groups. A queue credited fewer than
    ``least_turn`` tokens per cycle emits bursts of that size, once it has credit for half a burst.
    """

    totals: np.ndarray
    weights: np.ndarray
    window: int
    least_turn: int = 1

    def cycles(
        self, group: int, queue_size: int, positions: np.ndarray, phase: int = 0
    ) -> np.ndarray:
        """Return the 1-based cycle in which a queue emits the token at each of ``positions``.

        Use different ``phase`` values to stagger the bursts of equally sized queues.
        """
        queue_weight = self.weights[group] * (queue_size / self.totals[group])
        required_credit = positions + 1
        if (
            self.least_turn > 1
            and queue_weight / self.weights.sum() * self.window < self.least_turn
        ):
            burst_starts = (
                positions - (positions + phase % self.least_turn) % self.least_turn
            )
            required_credit = (
                np.maximum(burst_starts, 0)
                + np.minimum(burst_starts + self.least_turn, queue_size)
                + 1
            ) // 2
        finish_times = np.sort(np.append(self.totals / self.weights, 0))
        total_emitted = np.minimum(
            finish_times[:, None] * self.weights, self.totals
        ).sum(axis=1)
        windows = (
            np.interp(required_credit / queue_weight, finish_times, total_emitted)
            / self.window
        )
        return np.ceil(windows * (1 - _ROUNDING_TOLERANCE)).astype(np.int64)
