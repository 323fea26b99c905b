"""Jobs that download source files and store the latest responses from a download log."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    md5,
    octet_length,
    xxhash64,
)

from gridclime.products import Product
from gridclime.session import checkpoint, run_concurrently, create_local_df
from gridclime.sources.download import (
    OK,
    HttpClientFactory,
    download,
    get_latest_responses,
    web_client,
    join_content,
)
from gridclime.sources.manifest import DAILY_URI_TEMPLATES, with_product_paths
from gridclime.storage.warehouse import Warehouse

DOWNLOADS_TABLE = "source_files"
FETCHED_TABLE = "fetched_files"
SKIPPED_TABLE = "skipped_files"

GLOBAL_TILE = "global"


def download_days(
    warehouse: Warehouse,
    days: Mapping[Product, Collection[date]],
    uri_templates: Mapping[str, str] = DAILY_URI_TEMPLATES,
    client: HttpClientFactory = web_client,
) -> DataFrame:
    """Download the file for each product and day once, and return the warehouse's download log.

    `uri_templates` is keyed by product name. Every response, successful or not, is appended to the log in the
    schema that `gridclime.plans.ingest` expects.
    """

    def build_manifest(product: Product) -> DataFrame:
        dates_df = create_local_df(
            warehouse.spark, [(day,) for day in set(days[product])], "file_date date"
        )
        return with_product_paths(dates_df, {product.name: uri_templates[product.name]})

    manifest_df = reduce(DataFrame.union, map(build_manifest, days))
    responses_df = download(
        manifest_df.select(
            "product", "file_date", lit(GLOBAL_TILE).alias("tile"), "uri"
        ),
        client,
    )
    file_id = xxhash64("product", "file_date", "uri", "fetched_at").alias("file_id")
    warehouse.append(DOWNLOADS_TABLE, responses_df.select(file_id, "*"))
    return warehouse.read(DOWNLOADS_TABLE)


def store_latest_responses(warehouse: Warehouse, attempts_df: DataFrame) -> DataFrame:
    """Store the body of the latest response for each URI and tile, or a warning if that response was unsuccessful.

    Returns one row per URI and tile, with the size and MD5 of the stored body.
    """
    latest_df = checkpoint(get_latest_responses(attempts_df))
    is_ok = col("status") == OK
    warning = format_string(
        "Skipping tile %s of %s: status %d", "tile", "uri", "status"
    )
    fetched_df, skipped_df = run_concurrently(
        warehouse.spark,
        lambda: warehouse.rebuild(
            FETCHED_TABLE, join_content(latest_df.filter(is_ok), attempts_df)
        ),
        lambda: warehouse.report(
            SKIPPED_TABLE, latest_df.filter(~is_ok).withColumn("warning", warning)
        ),
    )
    response_columns = ["uri", "tile", "attempts", "status"]
    body = coalesce("content", lit(b""))
    return fetched_df.select(
        *response_columns,
        lit("fetched").alias("outcome"),
        octet_length(body).cast("long").alias("size_bytes"),
        md5(body).alias("content_md5"),
    ).unionByName(
        skipped_df.select(*response_columns, lit("skipped").alias("outcome")),
        allowMissingColumns=True,
    )
