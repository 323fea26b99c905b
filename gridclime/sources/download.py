"""Download URIs in parallel on the executors, and select the latest responses from a download log."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from pathlib import Path
from urllib.parse import urlsplit
from urllib.request import url2pathname

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from gridclime.operators.joins import skew_aware_join
from gridclime.session import register_pickle_by_value

OK = int(HTTPStatus.OK)

# HTTP connect and read timeouts, in seconds.
CONNECT_TIMEOUT_S = 20
READ_TIMEOUT_S = 200

HttpGet = Callable[[str], tuple[int, bytes | None]]
HttpClientFactory = Callable[[], AbstractContextManager[HttpGet]]


@contextmanager
def web_client() -> Iterator[HttpGet]:
    """Yield a function that fetches a URI and returns its status and body. It reuses connections and follows redirects.

    `file:` URIs are read from a mirror mounted on every executor; a missing file returns 404.
    """
    import requests

    def get(uri: str) -> tuple[int, bytes | None]:
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme == "file":
            path = Path(url2pathname(parsed_uri.path))
            return (
                (OK, path.read_bytes())
                if path.is_file()
                else (int(HTTPStatus.NOT_FOUND), None)
            )
        response = session.get(uri, timeout=(CONNECT_TIMEOUT_S, READ_TIMEOUT_S))
        return response.status_code, response.content

    with requests.Session() as session:
        yield get


def download(
    manifest_df: DataFrame,
    client: HttpClientFactory = web_client,
    concurrency: int | None = None,
) -> DataFrame:
    """Fetch each row's `uri`, adding `fetched_at`, `status` and, for status 200, `content`.

    Any other status is logged without failing the job. A transport error fails the task, which Spark retries.
    `concurrency` is the number of requests in flight. Every action on the result repeats the downloads, so
    materialize it before reuse.
    """
    register_pickle_by_value()
    response_schema = StructType.fromDDL(
        "fetched_at timestamp, status int, content binary"
    )
    repartitioned_df = manifest_df.repartition(
        concurrency or manifest_df.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        partial(_request_all, client),
        StructType(manifest_df.schema.fields + response_schema.fields),
    )


def _request_all(
    client: HttpClientFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch each URI and yield a single-row batch, so that a task never holds more than one response body."""
    with client() as get:
        for batch in batches:
            for row_index, uri in enumerate(batch["uri"].to_pylist()):
                status, body = get(uri)
                if status != OK:
                    logging.getLogger(__name__).warning(
                        "Skipping %s: status %d", uri, status
                    )
                yield (
                    batch.take([row_index])
                    .append_column(
                        "fetched_at",
                        pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC")),
                    )
                    .append_column("status", pa.array([status], pa.int32()))
                    .append_column(
                        "content",
                        pa.array([body if status == OK else None], pa.binary()),
                    )
                )


def get_latest_responses(attempts_df: DataFrame) -> DataFrame:
    """Return the attempt count and the latest attempt's `file_id` and `status` for each `uri` and `tile`."""
    latest_attempt = F.max(struct("fetched_at", "file_id", "status"))
    return (
        attempts_df.groupBy("uri", "tile")
        .agg(count("*").alias("attempts"), latest_attempt.alias("last"))
        .select("uri", "tile", "attempts", "last.file_id", "last.status")
    )


def join_content(selected_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Join response bodies to the selected attempts on `file_id`. Joining last keeps bodies out of the aggregation."""
    return skew_aware_join(
        attempts_df.filter(col("status") == OK).select("file_id", "content"),
        selected_df,
        ["file_id"],
    )
