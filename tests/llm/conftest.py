"""Fixtures that force small tables through the large-table code paths."""

from collections.abc import Iterator

import pytest

from feedpulse.llm.dataflow import BROADCAST_BYTES_KEY


@pytest.fixture
def nothing_fits_a_broadcast(spark) -> Iterator[None]:
    spark.conf.set(BROADCAST_BYTES_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_BYTES_KEY)
