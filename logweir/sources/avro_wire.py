"""Locate the fields of flat Avro records, vectorized over Arrow batches. Runs on executors."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class WireField(NamedTuple):
    """Wire encoding of a field: a varint, followed by that many bytes if the field is `sized`.

    If `branch` is set, the field is a nullable union and its value follows only that branch index.
    """

    name: str
    sized: bool
    branch: int | None


class _RecordCursors:
    """Tracks one read position per record. Reading past a record's end marks it as malformed."""

    def __init__(self, records: pa.Array):
        records = records.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = records.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(records) + 1, records.offset * 8
        )
        self._bytes = np.frombuffer(data_buffer or b"", np.uint8)
        self.start, self.end = bounds[:-1], bounds[1:]
        self.at = self.start.copy()
        self.broken = np.zeros(len(records), bool)

    def require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        """Mark the rows that fail the condition as malformed."""
        self.broken[rows[~condition]] = True

    def read_long(self, rows: np.ndarray) -> np.ndarray:
        """Read a zigzag varint (seven bits per byte, least significant first) from each row."""
        zigzag = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        for shift in range(0, 64, 7):
            has_byte = self.at[rows[active]] < self.end[rows[active]]
            self.require(rows[active], has_byte)
            active = active[has_byte]
            byte = self._bytes[self.at[rows[active]]]
            self.at[rows[active]] += 1
            zigzag[active] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if shift == 63:
                self.require(rows[active], byte <= 1)
            active = active[byte >= 0x80]
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def skip(self, rows: np.ndarray, lengths: np.ndarray) -> None:
        """Advance each row's cursor by its length, marking out-of-bounds rows as malformed."""
        in_bounds = (lengths >= 0) & (lengths <= self.end[rows] - self.at[rows])
        self.require(rows, in_bounds)
        self.at[rows[in_bounds]] += lengths[in_bounds]


def locate_fields(
    schema_ids: pa.Array, records: pa.Array, layouts: Mapping[int, Sequence[WireField]]
) -> pa.StructArray:
    """Return each record's trailing byte count (`left_over`) and one struct per field.

    Each struct holds the decoded varint (`number`) and the `offset` after it. All values are null
    for a malformed record, and a field is null if the record does not contain it.
    """
    cursors = _RecordCursors(records)
    ids = schema_ids.fill_null(-1).to_numpy()
    field_names = sorted(
        {field.name for layout in layouts.values() for field in layout}
    )
    varints = {name: np.zeros(len(ids), np.int64) for name in field_names}
    offsets = {name: np.full(len(ids), -1, np.int32) for name in field_names}
    for schema_id, layout in layouts.items():
        schema_rows = np.flatnonzero(ids == schema_id)
        for field in layout:
            rows = schema_rows
            if field.branch is not None:
                branch = cursors.read_long(rows)
                cursors.require(rows, (branch == 0) | (branch == 1))
                rows = rows[branch == field.branch]
            varints[field.name][rows] = cursors.read_long(rows)
            offsets[field.name][rows] = cursors.at[rows] - cursors.start[rows]
            if field.sized:
                cursors.skip(rows, varints[field.name][rows])

    def build_field_struct(name: str) -> pa.StructArray:
        null_mask = pa.array(cursors.broken | (offsets[name] < 0))
        arrays = [pa.array(varints[name]), pa.array(offsets[name])]
        return pa.StructArray.from_arrays(arrays, ["number", "offset"], mask=null_mask)

    trailing_bytes = pa.array(cursors.end - cursors.at, mask=cursors.broken)
    columns = {
        "left_over": trailing_bytes,
        **{f"field_{name}": build_field_struct(name) for name in field_names},
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
