"""Copy Zarr cube stores that do not support listing by fetching only the object keys derived from their metadata."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bool_or,
    call_function,
    ceil,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    expr,
    get,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from gridclime.operators.joins import skew_aware_join
from gridclime.session import checkpoint, register_pickle_by_value, get_parallelism
from gridclime.sources import zarr
from gridclime.sources.download import OK, HttpClientFactory, download, web_client
from gridclime.sources.formats.cf import AXES
from gridclime.sources.formats.compression import decompress
from gridclime.storage.warehouse import Warehouse

OBJECTS_TABLE = "cube_objects"
CHUNKS_TABLE = "cube_chunks"
PROBLEMS_TABLE = "cube_problems"

# Takes a DataFrame of `object_key` values and returns the `object_key` and `content` of the objects that exist.
FetchFn = Callable[[DataFrame], DataFrame]


def request(
    base_address: str, keys: DataFrame, client: HttpClientFactory = web_client
) -> DataFrame:
    """Fetch objects over HTTP, using each key as a path relative to `base_address`."""
    responses = download(
        keys.withColumn(
            "uri", concat(lit(f"{base_address.rstrip('/')}/"), "object_key")
        ),
        client,
    )
    return responses.filter(col("status") == OK).select("object_key", "content")


def look_up(objects: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `objects` whose `object_key` is in `keys`."""
    return skew_aware_join(objects, keys, ["object_key"], "left_semi")


def fetch_stores(
    warehouse: Warehouse,
    stores: DataFrame,
    fetch: FetchFn,
    variables: Sequence[str] | None = None,
    period: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Fetch the metadata of each `store`, then its axes, then the chunks of the variables within the half-open period.

    The raw objects overwrite the `cube_objects` table, ready for `zarr.scan_stores`. Returns one row per requested
    chunk with its `outcome`: `fetched`, `absent` or `damaged`. Absent and damaged chunks are also reported in
    `cube_problems`, along with stores whose metadata or axes cannot be read.
    """
    register_pickle_by_value()
    stores = checkpoint(stores.select("store").distinct())
    metadata = checkpoint(
        fetch(stores.select(concat("store", lit("/.zmetadata")).alias("object_key")))
    )
    arrays = checkpoint(zarr.describe_arrays(metadata))
    axis_chunks = arrays.filter(col("array").isin(*AXES)).withColumn(
        "index", _explode_chunk_indices(col("array"))
    )
    axis_keys = axis_chunks.select(
        concat_ws("/", "store", "array", "index").alias("object_key")
    )
    metadata_and_axes = metadata.union(checkpoint(fetch(axis_keys)))
    time_steps = checkpoint(zarr.read_time_steps(metadata_and_axes))

    selected_arrays = arrays.filter(
        zarr.is_variable()
        & (col("array").isin(list(variables)) if variables else lit(True))
    )
    expected_chunks = checkpoint(
        _list_expected_chunks(selected_arrays, time_steps, period)
    )
    objects = warehouse.rebuild(
        OBJECTS_TABLE,
        metadata_and_axes.union(fetch(expected_chunks.select("object_key"))),
    )
    chunk_report = warehouse.rebuild(
        CHUNKS_TABLE, _build_chunk_report(expected_chunks, objects)
    )

    failures = chunk_report.filter("outcome <> 'fetched'").select(
        "store", concat_ws(" is ", "object_key", "outcome")
    )
    warehouse.report(
        PROBLEMS_TABLE,
        zarr.find_unreadable_stores(stores, arrays, time_steps).union(failures),
    )
    return chunk_report


def _size_along_axis(sizes_col: str, axis: Column) -> Column:
    return get(sizes_col, (array_position("dimensions", axis) - 1).cast("int"))


def _explode_chunk_indices(axis: Column) -> Column:
    """Return a generator expression that emits one row per chunk index along an array's axis."""
    num_chunks = ceil(
        try_divide(_size_along_axis("shape", axis), _size_along_axis("chunks", axis))
    )
    return explode(when(num_chunks > 0, sequence(lit(0), num_chunks - 1)))


def _list_expected_chunks(
    arrays: DataFrame, time_steps: DataFrame, period: tuple[datetime, datetime] | None
) -> DataFrame:
    in_period = (
        (col("time") >= period[0]) & (col("time") < period[1]) if period else lit(True)
    )
    chunk_lengths = arrays.select(
        "store", "array", _size_along_axis("chunks", lit("time")).alias("length")
    ).filter("length > 0")
    time_chunks = (
        time_steps.join(chunk_lengths, "store")
        .groupBy("store", "array", expr("step DIV length AS time_chunk"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            bool_or(in_period).alias("wanted"),
        )
        .filter("wanted")
    )
    chunks = time_chunks.join(arrays, ["store", "array"]).repartition(
        get_parallelism(arrays.sparkSession)
    )
    for axis in AXES[1:]:
        chunks = chunks.withColumn(f"{axis}_chunk", _explode_chunk_indices(lit(axis)))
    index_map = create_map(
        *(
            part
            for axis in AXES
            for part in (lit(axis), col(f"{axis}_chunk").cast("string"))
        )
    )
    chunk_key = call_function(
        "array_join",
        transform("dimensions", lambda axis: index_map[axis]),
        col("separator"),
    )
    object_key = concat_ws("/", "store", "array", chunk_key).alias("object_key")
    return chunks.select(
        "store",
        "array",
        object_key,
        "first_time",
        "last_time",
        "compressor",
        "dtype",
        "chunks",
    )


def _build_chunk_report(expected_chunks: DataFrame, objects: DataFrame) -> DataFrame:
    layout_cols = ["compressor", "dtype", "chunks"]
    is_valid = arrow_udf(_is_valid_chunk, "boolean")(struct("content", *layout_cols))
    fetched = skew_aware_join(
        objects, expected_chunks.select("object_key", *layout_cols), ["object_key"]
    ).select(
        "object_key",
        when(is_valid, "fetched").otherwise("damaged").alias("outcome"),
        octet_length("content").cast("long").alias("size_bytes"),
        md5("content").alias("content_md5"),
    )
    report = expected_chunks.join(fetched, "object_key", "left").fillna(
        {"outcome": "absent"}
    )
    return report.selectExpr(
        "store",
        "array AS variable",
        "object_key",
        "first_time",
        "last_time",
        *fetched.columns[1:],
    )


def _is_valid_chunk(chunks: pa.Array) -> pa.Array:
    def can_decompress(
        content: bytes, compressor: str | None, dtype: str, chunks: list[int]
    ) -> bool:
        try:
            decompress(
                content, compressor, np.dtype(dtype).itemsize * math.prod(chunks)
            )
        except (TypeError, ValueError):
            return False
        return True

    return pa.array([can_decompress(**chunk.as_py()) for chunk in chunks], pa.bool_())
