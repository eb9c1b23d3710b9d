"""A shared representation of text edits, produced by one operator and consumed by another."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa

EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, replacement: string>>"
EDIT_ARROW_TYPE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "replacement": pa.string()}
)


class Edit(NamedTuple):
    """Replace ``length`` code points at zero-based offset ``start`` with ``replacement``."""

    start: int
    length: int
    replacement: str

    @property
    def stop(self) -> int:
        """The exclusive end offset of the replaced range."""
        return self.start + self.length


def normalize_edits(edits: Iterable[dict | None], text_length: int) -> list[Edit]:
    """Sort ``edits`` and clamp them so that they stay within the text and do not overlap.

    Null edits and edits with a null start are skipped. A null length defaults to 0 and a null
    replacement to the empty string. Ties on start are broken by length, then by replacement.
    """
    valid_edits = (
        (edit["start"], edit["length"] or 0, edit["replacement"] or "")
        for edit in edits
        if edit and edit["start"] is not None
    )
    normalized, cursor = [], 0
    for start, length, replacement in sorted(valid_edits):
        clamped_start = min(max(start, cursor), text_length)
        cursor = min(max(start + length, clamped_start), text_length)
        normalized.append(Edit(clamped_start, cursor - clamped_start, replacement))
    return normalized


def splice(
    text: str, edits: Iterable[Edit], start: int = 0, stop: int | None = None
) -> str:
    """Return ``text[start:stop]`` with ``edits`` applied. Edits must be sorted and in that range."""
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.replacement]
        start = edit.stop
    return "".join([*parts, text[start:stop]])
