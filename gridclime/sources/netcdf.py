"""Flatten NetCDF files into rows, processing files in parallel.

The inspect and scan functions take a DataFrame with a binary `content` column, from a download table or Spark's
`binaryFile` source, and pass its other columns through to each output row. NaN and the fill values in the
attributes listed in `gaps` become null, scale and offset are applied, and `time` is decoded to UTC using the
file's units. Scans skip unreadable files; use `inspect_files` to get the error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridclime.functions.values import quoted
from gridclime.operators.evaluation import ensure_parallelism
from gridclime.session import configure, register_pickle_by_value
from gridclime.sources.formats.cells import ROWS_PER_BATCH, Block, iter_cell_batches
from gridclime.sources.formats.cf import UnreadableGridError
from gridclime.sources.formats.netcdf import FILL_VALUE, Cube

_CELL_FIELDS = ("time timestamp", "lat double", "lon double")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `path` and `content` of every file matching a path or glob."""
    return (
        configure(spark).read.format("binaryFile").load(path).select("path", "content")
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Read each file's header and axes and return its `variables` and `cells` count, or the error in `problem`."""
    register_pickle_by_value()
    return ensure_parallelism(files_df).mapInArrow(
        _inspect_batches,
        _build_output_schema(
            files_df, "problem string", "variables array<string>", "cells long"
        ),
    )


def scan_cells(
    files_df: DataFrame, variables: Sequence[str], gaps: Sequence[str] = FILL_VALUE
) -> DataFrame:
    """Flatten files to wide format: one row per file, time, lat and lon, with a column for each of `variables`.

    Names are matched case-insensitively, and variables missing from a file are null. Other variables are not decoded.
    """
    register_pickle_by_value()
    schema = _build_output_schema(
        files_df, *_CELL_FIELDS, *(f"{quoted(name)} double" for name in variables)
    )
    return files_df.mapInArrow(
        partial(
            _flatten_batches, [name.lower() for name in variables], schema.names, gaps
        ),
        schema,
    )


def scan_values(files_df: DataFrame, gaps: Sequence[str] = FILL_VALUE) -> DataFrame:
    """Flatten files with unknown variables to long format: one `value` per file, `variable`, time, lat and lon."""
    register_pickle_by_value()
    schema = _build_output_schema(
        files_df, "variable string", *_CELL_FIELDS, "value double"
    )
    return ensure_parallelism(files_df).mapInArrow(
        partial(_flatten_batches, None, schema.names, gaps), schema
    )


def _build_output_schema(files_df: DataFrame, *extra_fields: str) -> StructType:
    return StructType(
        files_df.drop("content").schema.fields
        + StructType.fromDDL(", ".join(extra_fields)).fields
    )


def _open_cubes(
    batch: pa.RecordBatch, gaps: Sequence[str] = FILL_VALUE
) -> Iterator[Cube | UnreadableGridError]:
    for content in batch["content"]:
        try:
            yield Cube(content.as_py(), gaps)
        except UnreadableGridError as error:
            yield error


def _inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors, variables, cell_counts = [], [], []
        for cube in _open_cubes(batch):
            is_readable = isinstance(cube, Cube)
            errors.append(None if is_readable else str(cube))
            variables.append(list(cube.variables) if is_readable else None)
            cell_counts.append(
                len(cube.time) * len(cube.lat) * len(cube.lon) if is_readable else None
            )
        yield (
            batch.append_column("problem", pa.array(errors, pa.string()))
            .append_column("variables", pa.array(variables, pa.list_(pa.string())))
            .append_column("cells", pa.array(cell_counts, pa.int64()))
            .drop_columns("content")
        )


def _flatten_batches(
    wanted: list[str] | None,
    names: list[str],
    gaps: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid_cubes = (
            (row_idx, cube)
            for row_idx, cube in enumerate(_open_cubes(batch, gaps))
            if isinstance(cube, Cube)
        )
        blocks = (
            block
            for row_idx, cube in valid_cubes
            for block in _split_into_blocks(row_idx, cube, wanted)
        )
        yield from iter_cell_batches(batch.drop_columns("content"), blocks, names)


def _split_into_blocks(
    row_idx: int, cube: Cube, wanted: list[str] | None
) -> Iterator[Block]:
    """Split a cube into roughly batch-sized blocks to avoid decoding a large file all at once."""
    lats_per_block = max(1, ROWS_PER_BATCH // max(len(cube.lon), 1))
    times_per_block = max(1, lats_per_block // max(len(cube.lat), 1))
    stored_names = {name.lower(): name for name in cube.variables}
    for time_start in range(0, len(cube.time), times_per_block):
        for lat_start in range(0, len(cube.lat), lats_per_block):
            slices = slice(time_start, time_start + times_per_block), slice(
                lat_start, lat_start + lats_per_block
            )
            block = Block(
                row_idx, cube.time[slices[0]], cube.lat[slices[1]], cube.lon, []
            )
            if wanted is None:
                yield from (
                    block._replace(values=[cube.slab(name, *slices)], label=name)
                    for name in cube.variables
                )
            else:
                nans = np.full(block.size, np.nan)
                values = [
                    (
                        cube.slab(stored_names[name], *slices)
                        if name in stored_names
                        else nans
                    )
                    for name in wanted
                ]
                yield block._replace(values=values)
