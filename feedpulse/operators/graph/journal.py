"""Incremental vertex state for algorithms that update only a few vertices per iteration."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from feedpulse.storage import write_scratch_table

_MAX_DELTAS = 12


class DeltaLog:
    """Stores only each iteration's delta, and merges the entries per ``id`` with ``fold``."""

    def __init__(self, entries: DataFrame, fold: Callable[[DataFrame], DataFrame]):
        self._fold = fold
        self._parts = [write_scratch_table(entries)]

    def add(self, entries: DataFrame) -> DataFrame:
        """Append ``entries`` and return the materialised delta, including any extra columns."""
        delta = write_scratch_table(entries)
        self._parts.append(delta.select(self._parts[0].columns))
        if len(self._parts) > _MAX_DELTAS:
            self._parts = [write_scratch_table(self.state())]
        return delta

    def state(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the merged state of the vertices in ``ids``, or of all vertices by default."""
        entries = reduce(DataFrame.union, self._parts)
        return self._fold(
            entries if ids is None else entries.join(ids, "id", "left_semi")
        )
