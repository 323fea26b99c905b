"""Flatten Zarr v2 stores into rows, processing chunks in parallel.

The input is a table of objects: `object_key` (`STORE/.zmetadata` or `STORE/ARRAY/CHUNK`) and `content`. Each
store is divided into blocks of bounded size. Chunks are joined to their metadata, decoded map-side and sliced
at block boundaries; a single shuffle then groups the data and axis slices by block. This distributes a store of
any size across the cluster, supports arrays with different chunking, and avoids shuffling individual cells.

The objects are scanned twice: first for metadata and axes, then for the data chunks of the selected stores and arrays.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import product
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode,
    regexp_extract,
    reverse,
    sequence,
    split,
    substring_index,
    timestamp_micros,
    transform,
    try_multiply,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gridclime.functions.values import quoted
from gridclime.operators.joins import skew_aware_join
from gridclime.session import (
    checkpoint,
    configure,
    create_local_df,
    register_pickle_by_value,
    materialize_parquet,
)
from gridclime.sources.formats.cells import ROWS_PER_BATCH, Block, iter_cell_batches
from gridclime.sources.formats.cf import (
    AXES,
    MissingDecoderError,
    UnreadableGridError,
    to_epoch_micros,
    unpack,
)
from gridclime.sources.formats.compression import decompress
from gridclime.storage.files import read_small_file

# Block size in cells along time, lat and lon: at most 2 MB per variable.
BLOCK_SHAPE = (64, 64, 64)

_ALL_TIME = [-math.inf, math.inf]
_BLOCK_KEY = ["store", *(f"{axis}_block" for axis in AXES)]

# The `.zarray` and `.zattrs` fields required for decoding.
_METADATA_SCHEMA = """_damaged string, metadata map<string, struct<
    shape: array<long>, chunks: array<long>, dtype: string, order: string, compressor: string, filters: string,
    fill_value: string, dimension_separator: string, _ARRAY_DIMENSIONS: array<string>, units: string,
    scale_factor: double, add_offset: double>>"""

# A slice is the intersection of one chunk and one block. An axis slice has a block index only for its own axis.
# A corrupt chunk is represented as a slice with no cells and the error in `problem`.
_SLICE_SCHEMA = pa.schema(
    {
        "store": pa.string(),
        **dict.fromkeys(_BLOCK_KEY[1:], pa.int64()),
        "array": pa.string(),
        "array_cells": pa.int64(),
        "start": pa.list_(pa.int64()),
        "shape": pa.list_(pa.int64()),
        "cells": pa.list_(pa.float64()),
        "problem": pa.string(),
    }
)


def read_objects(
    spark: SparkSession, store_path: str, variables: Sequence[str]
) -> DataFrame:
    """Read one store's objects from a file system. Only chunks of the axes and `variables` are listed and read."""
    store_path = store_path.rstrip("/")
    store = store_path.rpartition("/")[2]
    metadata_rows = [
        (f"{store}/.zmetadata", read_small_file(spark, f"{store_path}/.zmetadata"))
    ]
    reader = (
        configure(spark).read.format("binaryFile").option("recursiveFileLookup", "true")
    )
    chunks_df = reader.load(f"{store_path}/{{{','.join([*AXES, *variables])}}}").select(
        concat(lit(store), regexp_extract("path", r"/[^/]*[^\d./][^/]*/[\d./]+$", 0)),
        "content",
    )
    return create_local_df(
        spark, metadata_rows, "object_key string, content binary"
    ).union(chunks_df)


def scan_stores(
    objects_df: DataFrame,
    variables: Sequence[str],
    period: tuple[datetime, datetime] | None = None,
    strict: bool = False,
    block_shape: tuple[int, int, int] = BLOCK_SHAPE,
    report: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return one row per `store`, `time`, `lat` and `lon`, with a lowercase column for each array in `variables`.

    Missing chunks, NaN and fill values become null; other values have scale and offset applied. Stores with
    unreadable metadata or axes are skipped. A corrupt chunk is treated as missing, or fails the job if `strict` is
    set. The `report` callback receives the `store` and `problem` of each unreadable store and corrupt chunk.
    `period` is a half-open time range; chunks outside it are not decoded.
    """
    headers_df = checkpoint(objects_df.where(_is_metadata() | _array_key_filter(AXES)))
    arrays_df = describe_arrays(headers_df)
    axis_slices_df = _read_axis_slices(headers_df, arrays_df, block_shape, strict)
    time_bounds = (
        [instant.timestamp() * 1e6 for instant in period] if period else _ALL_TIME
    )
    readable_df = checkpoint(
        _find_readable_stores(axis_slices_df, time_bounds, block_shape[0])
    )
    stores_df = readable_df.where(isnotnull("first_step"))

    # Keys sort by store, so a key range filter prunes the row groups of other stores. "0" is the character after "/".
    min_key, max_key = stores_df.agg(
        F.min(concat("store", lit("/"))), F.max(concat("store", lit("0")))
    ).first()
    chunks_df = _select_chunks(
        objects_df.where(col("object_key").between(min_key, max_key)), variables
    )
    selected_arrays_df = arrays_df.where(col("array").isin(list(variables)))
    selected_arrays_df = selected_arrays_df.join(
        stores_df.select("store", "first_step", "last_step"), "store"
    )
    chunks_df = skew_aware_join(
        chunks_df, checkpoint(selected_arrays_df), ["store", "array"]
    ).where(_overlaps_period())
    data_slices_df = _split_chunks(chunks_df, block_shape, strict)
    if report:
        data_slices_df = materialize_parquet(data_slices_df)
        corrupt_df = data_slices_df.where(isnotnull("problem")).select(
            "store", "problem"
        )
        report(
            find_unreadable_stores(
                headers_df.select(extract_store("object_key")), arrays_df, readable_df
            ).union(corrupt_df)
        )

    slices_df = data_slices_df.where(isnull("problem")).unionByName(
        _replicate_axis_slices(axis_slices_df, stores_df)
    )
    value_fields = [f"{quoted(name.lower())} double" for name in variables]
    schema = ", ".join(
        ["store string", "time timestamp", "lat double", "lon double", *value_fields]
    )
    return slices_df.groupBy(*_BLOCK_KEY).applyInArrow(
        _make_block_assembler(list(variables), time_bounds, block_shape), schema
    )


def extract_store(key_col: str) -> Column:
    """Extract the `store` name from an object key column."""
    return substring_index(key_col, "/", 1).alias("store")


def describe_arrays(objects_df: DataFrame) -> DataFrame:
    """Parse consolidated metadata into one row per `store` and `array`, skipping malformed JSON documents."""
    metadata_df = objects_df.where(_is_metadata() & expr("object_key NOT LIKE '%/%/%'"))
    parsed = from_json(
        col("content").cast("string"),
        _METADATA_SCHEMA,
        {"columnNameOfCorruptRecord": "_damaged"},
    )
    entries_df = (
        metadata_df.select(extract_store("object_key"), inline(array(parsed)))
        .where(isnull("_damaged"))
        .select("*", explode(map_keys("metadata")).alias("document"))
        .withColumn("array", regexp_extract("document", r"\A([^/]+)/\.zarray\z", 1))
    )
    return (
        entries_df.selectExpr(
            "store",
            "array",
            "metadata[array || '/.zarray'] z",
            "metadata[array || '/.zattrs'] a",
        )
        .where(isnotnull("z") & isnotnull("a"))
        .select(
            "store",
            "array",
            *(
                f"z.{field}"
                for field in (
                    "shape",
                    "chunks",
                    "dtype",
                    "order",
                    "compressor",
                    "filters",
                    "fill_value",
                )
            ),
            *(f"a.{field}" for field in ("units", "scale_factor", "add_offset")),
            coalesce("z.dimension_separator", lit(".")).alias("separator"),
            col("a._ARRAY_DIMENSIONS").alias("dimensions"),
        )
    )


def is_variable() -> Column:
    """Return a predicate matching the `describe_arrays` rows whose dimensions are time, latitude and longitude."""
    return array_sort("dimensions") == lit(sorted(AXES))


def read_time_steps(headers_df: DataFrame) -> DataFrame:
    """Read the `time` per `store` and `step` from metadata and axis chunks, skipping stores with incomplete axes."""
    slices_df = _read_axis_slices(
        headers_df, describe_arrays(headers_df), BLOCK_SHAPE, strict=False
    )
    readable_df = _find_readable_stores(slices_df, _ALL_TIME, BLOCK_SHAPE[0])
    times_df = (
        slices_df.where(col("array") == "time")
        .join(readable_df, "store", "left_semi")
        .select("*", posexplode("cells"))
    )
    step = col("time_block") * BLOCK_SHAPE[0] + col("start")[0] + col("pos")
    return times_df.select(
        "store",
        step.alias("step"),
        timestamp_micros(col("col").cast("long")).alias("time"),
    )


def find_unreadable_stores(
    stores_df: DataFrame, arrays_df: DataFrame, readable_df: DataFrame
) -> DataFrame:
    """Return each `store` in `stores_df` that is missing from `readable_df`, with the reason in `problem`."""
    reasons_df = arrays_df.select(
        "store", lit("an axis is missing or damaged").alias("problem")
    ).distinct()
    unreadable_df = (
        stores_df.select("store").distinct().join(readable_df, "store", "left_anti")
    )
    return unreadable_df.join(reasons_df, "store", "left").fillna(
        {"problem": "the metadata is missing or unreadable"}
    )


def _is_metadata() -> Column:
    return col("object_key").endswith("/.zmetadata")


def _array_key_filter(array_names: Sequence[str]) -> Column:
    """Build an object key filter for the given arrays that is simple enough for Parquet predicate pushdown."""
    return reduce(
        or_,
        (col("object_key").contains(f"/{name}/") for name in array_names),
        lit(False),
    )


def _select_chunks(objects_df: DataFrame, array_names: Sequence[str]) -> DataFrame:
    """Select the chunks of the given arrays, each with its `index` in the chunk grid."""
    key_parts = split("object_key", "/", 3)
    chunk_key = get(key_parts, 2)
    is_chunk = get(key_parts, 1).isin(list(array_names)) & chunk_key.rlike(
        r"\A\d{1,15}([./]\d{1,15})*\z"
    )
    return objects_df.where(_array_key_filter(array_names) & is_chunk).select(
        key_parts[0].alias("store"),
        get(key_parts, 1).alias("array"),
        split(chunk_key, "[./]").try_cast("array<long>").alias("index"),
        "content",
    )


def _read_axis_slices(
    headers_df: DataFrame,
    arrays_df: DataFrame,
    block_shape: tuple[int, int, int],
    strict: bool,
) -> DataFrame:
    chunks_df = _select_chunks(headers_df, AXES).join(arrays_df, ["store", "array"])
    return checkpoint(
        _split_chunks(chunks_df, block_shape, strict).where(isnull("problem"))
    )


def _split_chunks(
    chunks_df: DataFrame, block_shape: tuple[int, int, int], strict: bool
) -> DataFrame:
    register_pickle_by_value()
    block_sizes = dict(zip(AXES, block_shape, strict=True))
    return chunks_df.mapInArrow(
        partial(_split_chunk_batches, block_sizes, strict),
        from_arrow_schema(_SLICE_SCHEMA),
    )


def _find_readable_stores(
    axis_slices_df: DataFrame, time_bounds: list[float], steps_per_block: int
) -> DataFrame:
    """Return stores with three complete axes, plus their step and block ranges within `time_bounds`, if any."""

    def is_axis_complete(axis: str) -> Column:
        matches_axis = col("array") == axis
        return F.sum(when(matches_axis, F.size("cells"))) == F.max(
            when(matches_axis, col("array_cells"))
        )

    in_period = transform(
        "cells", lambda time: (time >= time_bounds[0]) & (time < time_bounds[1])
    )
    has_overlap = array_contains("in_period", True)
    slice_start = col("time_block") * steps_per_block + col("start")[0]
    first_step = slice_start + array_position("in_period", True) - 1
    last_step = (
        slice_start + F.size("cells") - array_position(reverse("in_period"), True)
    )
    return (
        axis_slices_df.withColumn("in_period", when(col("array") == "time", in_period))
        .groupBy("store")
        .agg(
            reduce(and_, map(is_axis_complete, AXES)).alias("is_whole"),
            F.min(when(has_overlap, first_step)).alias("first_step"),
            F.max(when(has_overlap, last_step)).alias("last_step"),
            F.min(when(has_overlap, col("time_block"))).alias("first_time_block"),
            F.max(when(has_overlap, col("time_block"))).alias("last_time_block"),
            F.max("lat_block").alias("last_lat_block"),
            F.max("lon_block").alias("last_lon_block"),
        )
        .where("is_whole")
    )


def _overlaps_period() -> Column:
    time_axis = (array_position("dimensions", "time") - 1).cast("int")
    steps_per_chunk = get("chunks", time_axis)
    chunk_start = try_multiply(get("index", time_axis), steps_per_chunk)
    return (chunk_start <= col("last_step")) & (
        chunk_start > col("first_step") - steps_per_chunk
    )


def _replicate_axis_slices(
    axis_slices_df: DataFrame, stores_df: DataFrame
) -> DataFrame:
    """Replicate each axis slice to every block that uses it. This also creates the blocks that have no data chunks."""
    slices_df = skew_aware_join(axis_slices_df, stores_df, ["store"])
    for axis, first_block in (
        ("time", col("first_time_block")),
        ("lat", lit(0)),
        ("lon", lit(0)),
    ):
        block_col = f"{axis}_block"
        block_indices = when(
            isnull(block_col), sequence(first_block, f"last_{block_col}")
        ).otherwise(array(block_col))
        slices_df = slices_df.withColumn(block_col, explode(block_indices))
        if axis == "time":
            slices_df = slices_df.where(
                col(block_col).between(first_block, col(f"last_{block_col}"))
            ).repartition("store", block_col)
    return slices_df.select(*_SLICE_SCHEMA.names)


def _split_chunk_batches(
    edges: dict[str, int], strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices, cell_count = [], 0
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        try:
            values = _decode_chunk(chunk)
        except UnreadableGridError as error:
            message = f"Chunk {chunk['index']} of {chunk['store']}/{chunk['array']} is unreadable: {error}"
            if strict:
                raise UnreadableGridError(message) from error
            logging.getLogger(__name__).warning(message)
            slices.append({"store": chunk["store"], "problem": message})
            continue
        for chunk_slice in _slice_chunk(chunk, values, edges):
            slices.append(chunk_slice)
            cell_count += len(chunk_slice["cells"])
            if cell_count >= 16 * ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(slices, _SLICE_SCHEMA)
                slices, cell_count = [], 0
    if slices:
        yield pa.RecordBatch.from_pylist(slices, _SLICE_SCHEMA)


def _decode_chunk(chunk: dict) -> np.ndarray:
    """Decode a chunk in its stored axis order, trimming edge padding and converting times to epoch microseconds."""
    if chunk["filters"] not in (None, "[]"):
        raise MissingDecoderError(
            f"{chunk['store']}/{chunk['array']} uses filters, which are not supported"
        )
    is_axis = chunk["array"] in AXES
    if sorted(map(str, chunk["dimensions"] or [])) != (
        [chunk["array"]] if is_axis else sorted(AXES)
    ):
        raise UnreadableGridError(f"unexpected dimensions {chunk['dimensions']}")
    try:
        dtype = np.dtype(chunk["dtype"] or "")
        fill_values = (
            []
            if is_axis or chunk["fill_value"] is None
            else [float(chunk["fill_value"])]
        )
        layout = zip(
            chunk["dimensions"],
            chunk["index"],
            chunk["chunks"],
            chunk["shape"],
            strict=True,
        )
        valid_region = tuple(
            slice(max(length - index * size, 0)) for _, index, size, length in layout
        )
    except (TypeError, ValueError) as error:
        raise UnreadableGridError(f"unusable metadata: {error}") from error
    raw_bytes = decompress(
        chunk["content"],
        chunk["compressor"],
        dtype.itemsize * math.prod(chunk["chunks"]),
    )
    raw_values = np.frombuffer(raw_bytes, dtype).reshape(
        chunk["chunks"], order="F" if chunk["order"] == "F" else "C"
    )
    values = unpack(
        raw_values[valid_region],
        fill_values,
        chunk["scale_factor"],
        chunk["add_offset"],
    )
    return (
        to_epoch_micros(values, chunk["units"]).astype(np.float64)
        if chunk["array"] == "time"
        else values
    )


def _slice_chunk(
    chunk: dict, values: np.ndarray, edges: dict[str, int]
) -> Iterator[dict]:
    """Transpose a chunk to (time, lat, lon) order and slice it at block boundaries."""
    axes = [axis for axis in AXES if axis in chunk["dimensions"]]
    axis_order = [chunk["dimensions"].index(axis) for axis in axes]
    values = values.transpose(axis_order)
    axis_splits = [
        list(
            _split_axis_range(
                chunk["index"][dim_idx] * chunk["chunks"][dim_idx], length, edges[axis]
            )
        )
        for axis, dim_idx, length in zip(axes, axis_order, values.shape, strict=True)
    ]
    for segments in product(*axis_splits):
        block_indices, block_offsets, slices = zip(*segments, strict=True)
        cells = values[slices]
        yield {
            "store": chunk["store"],
            **{
                f"{axis}_block": block_idx
                for axis, block_idx in zip(axes, block_indices, strict=True)
            },
            "array": chunk["array"],
            "array_cells": math.prod(chunk["shape"]),
            "start": block_offsets,
            "shape": cells.shape,
            "cells": cells.ravel(),
        }


def _split_axis_range(
    start: int, length: int, block_size: int
) -> Iterator[tuple[int, int, slice]]:
    """Yield (block index, offset within the block, slice of the range) for each block an axis range overlaps."""
    offset = 0
    while offset < length:
        block_idx, block_offset = divmod(start + offset, block_size)
        yield block_idx, block_offset, slice(offset, offset + block_size - block_offset)
        offset += block_size - block_offset


def _make_block_assembler(
    variables: list[str], time_bounds: list[float], block_shape: tuple[int, int, int]
):
    output_cols = ["store", *AXES, *(name.lower() for name in variables)]

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assemble one block from its slices and flatten it into rows."""
        slice_table = pa.Table.from_batches(list(batches))
        slice_specs = slice_table.select(["array", "start", "shape"]).to_pylist()
        arrays = {name: np.full(block_shape, np.nan) for name in variables}
        arrays |= {
            axis: np.full(block_size, np.nan)
            for axis, block_size in zip(AXES, block_shape, strict=True)
        }
        for spec, cells in zip(slice_specs, slice_table["cells"], strict=True):
            region = tuple(
                slice(start, start + size)
                for start, size in zip(spec["start"], spec["shape"])
            )
            arrays[spec["array"]][region] = cells.values.to_numpy().reshape(
                spec["shape"]
            )

        n_steps, n_lats, n_lons = (
            sum(spec["shape"][0] for spec in slice_specs if spec["array"] == axis)
            for axis in AXES
        )
        time = arrays["time"][:n_steps]
        time_indices = np.flatnonzero(
            (time >= time_bounds[0]) & (time < time_bounds[1])
        )
        values = [
            arrays[name][time_indices, :n_lats, :n_lons].ravel() for name in variables
        ]
        block = Block(
            0,
            time[time_indices].astype(np.int64),
            arrays["lat"][:n_lats],
            arrays["lon"][:n_lons],
            values,
        )
        yield from iter_cell_batches(
            pa.record_batch({"store": [slice_table["store"][0].as_py()]}),
            [block],
            output_cols,
        )

    return assemble_block
