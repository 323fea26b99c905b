"""Flatten rectangular blocks of a cube into Arrow batches with one row per cell."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ROWS_PER_BATCH = 1 << 16


class Block(NamedTuple):
    """Axis coordinates and one flat array per output column, in row-major (time, lat, lon) order; NaN means missing.

    `source` is the index of the input row that produced the block, and `label` is a string repeated on each row.
    """

    source: int
    time: np.ndarray
    lat: np.ndarray
    lon: np.ndarray
    values: list[np.ndarray]
    label: str | None = None

    @property
    def size(self) -> int:
        return len(self.time) * len(self.lat) * len(self.lon)


def iter_cell_batches(
    passthrough: pa.RecordBatch, blocks: Iterable[Block], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the passthrough columns, optional label, time, lat, lon and values, combining small blocks."""
    pending_blocks, row_count = [], 0
    for block in blocks:
        pending_blocks.append(block)
        row_count += block.size
        if row_count >= ROWS_PER_BATCH:
            yield _build_batch(passthrough, pending_blocks, column_names)
            pending_blocks, row_count = [], 0
    if pending_blocks:
        yield _build_batch(passthrough, pending_blocks, column_names)


def _build_batch(
    passthrough: pa.RecordBatch, blocks: list[Block], column_names: list[str]
) -> pa.RecordBatch:
    sizes = [block.size for block in blocks]
    source_indices = np.repeat([block.source for block in blocks], sizes)
    columns = [column.take(source_indices) for column in passthrough.columns]
    if blocks[0].label is not None:
        columns.append(
            pa.array([block.label for block in blocks]).take(
                np.repeat(np.arange(len(blocks)), sizes)
            )
        )
    times = np.concatenate([b.time.repeat(len(b.lat) * len(b.lon)) for b in blocks])
    lats = [np.tile(b.lat.repeat(len(b.lon)), len(b.time)) for b in blocks]
    lons = [np.tile(b.lon, len(b.time) * len(b.lat)) for b in blocks]
    columns.append(pa.array(times, pa.timestamp("us", "UTC")))
    for arrays in (lats, lons, *zip(*(block.values for block in blocks), strict=True)):
        values = np.concatenate(arrays)
        columns.append(pa.array(values, mask=np.isnan(values)))
    return pa.record_batch(columns, names=column_names)
