"""Build file manifests (dates, source URIs and lake paths) from run parameters."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    date_format,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_date,
    sequence,
    struct,
    to_date,
    when,
    year,
)

from gridclime.functions.dates import days_between, month_start, parse_date
from gridclime.periods import Day, parse_day

# Template placeholders are `{product}` and Spark datetime patterns, such as `{yyyy}`.
DAILY_URI_TEMPLATES = {
    "flux": "https://grids.example/daily/{yyyy}/{MM}/daily_{yyyyMMdd}_flux_lst.nc",
    "geos": "https://grids.example/daily/{yyyy}/{MM}/daily_{yyyyMMdd}_geos_utc.nc",
}
LAKE_PATH_TEMPLATE = "{product}/{yyyy}/{MM}/{product}_{yyyy_MM_dd}.parquet"


def render_template(template: str, product: str, date_column: Column | str) -> Column:
    """Render a template as a string column for the given product and date column."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if field:
            parts.append(
                lit(product) if field == "product" else date_format(date_column, field)
            )
    return concat(*parts)


def date_range(spark: SparkSession, start: Day, end: Day) -> DataFrame:
    """Return one `file_date` row per day from `start` to `end` inclusive, or no rows if the range is reversed."""
    start_date = parse_day(start)
    end_date = parse_day(end)
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0))
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("file_date")
    )


def with_product_paths(
    days_df: DataFrame,
    uri_templates: Mapping[str, str] | None = None,
    lake_path_template: str = LAKE_PATH_TEMPLATE,
) -> DataFrame:
    """Explode each `file_date` row into one row per product, adding `product`, `uri` and `lake_path`.

    Override `uri_templates` for other cadences, such as `{"radiation": ".../monthly_{yyyyMM}.nc"}`.
    """
    file_structs = [
        struct(
            lit(product).alias("product"),
            render_template(uri_template, product, "file_date").alias("uri"),
            render_template(lake_path_template, product, "file_date").alias(
                "lake_path"
            ),
        )
        for product, uri_template in (uri_templates or DAILY_URI_TEMPLATES).items()
    ]
    return days_df.select("*", inline(array(*file_structs)))


def build_source_manifest(
    requests_df: DataFrame, uri_templates: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a manifest with one row per run request, product and requested day."""
    files_df = with_product_paths(explode_requested_days(requests_df), uri_templates)
    return files_df.select(
        "run_id",
        "product",
        "file_date",
        "uri",
        "lake_path",
        month_start("file_date").alias("dt"),
    )


def explode_requested_days(requests_df: DataFrame) -> DataFrame:
    """Explode valid run requests into one row per `run_id` and `file_date`."""
    valid_df = (
        resolve_requests(requests_df)
        .filter(isnull("reason"))
        .select("run_id", "first_day", "last_day")
    )
    # A single request row can span decades, so repartition by year before exploding to days.
    years_df = valid_df.withColumn(
        "year", explode(sequence(year("first_day"), year("last_day")))
    )
    start = greatest("first_day", make_date("year", lit(1), lit(1)))
    end = least("last_day", make_date("year", lit(12), lit(31)))
    return years_df.repartition("run_id", "year").select(
        "run_id", explode(days_between(start, end)).alias("file_date")
    )


def refused_requests(requests_df: DataFrame) -> DataFrame:
    """Return the run requests with no valid date range, each with its rejection `reason`."""
    return (
        resolve_requests(requests_df)
        .filter(isnotnull("reason"))
        .drop("first_day", "last_day")
    )


def resolve_requests(requests_df: DataFrame) -> DataFrame:
    """Add each run request's `first_day` and `last_day`, plus a rejection `reason` if it is invalid.

    The range comes from `start_date` and `end_date`, falling back to `run_date`, then to the date of `requested_at`.
    """
    is_range = isnotnull("start_date") | isnotnull("end_date")
    single_day = when(isnull("run_date"), to_date("requested_at")).otherwise(
        parse_date("run_date")
    )
    rejection_reason = (
        when(isnull("start_date") != isnull("end_date"), "half_range")
        .when(isnull("first_day") | isnull("last_day"), "bad_date")
        .when(col("first_day") > col("last_day"), "reversed_range")
    )
    bounds = {
        "first_day": when(is_range, parse_date("start_date")).otherwise(single_day),
        "last_day": when(is_range, parse_date("end_date")).otherwise(single_day),
    }
    return requests_df.withColumns(bounds).withColumn("reason", rejection_reason)
