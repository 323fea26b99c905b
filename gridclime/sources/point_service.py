"""Fetch and parse hourly point time series and source availability from the JSON service.

Responses are parsed with `from_json`, so no Python UDFs are needed. A response body has one of these forms:

    {"header": {"fill_value": -999.0}, "series": {"PARAMETER": {"2022110100": 312.15}}}
    {"sources": [{"product": "flux", "cadence": "daily", "latest": "2022-11-01"}]}
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    md5,
    nanvl,
    nullif,
    posexplode,
    struct,
    to_date,
    url_encode,
    when,
)

from gridclime.functions.dates import parse_date, parse_hour
from gridclime.functions.values import all_not_null, nan_to_null
from gridclime.operators.evaluation import evaluate_once, ensure_parallelism
from gridclime.sources.download import OK, HttpClientFactory, download, web_client

# Nested fields are read as strings, which accept any JSON value. Each is then parsed separately, so one malformed
# header, parameter or number does not invalidate the whole response.
_POINT_BODY_SCHEMA = "header string, series map<string, string>"
_AVAILABILITY_BODY_SCHEMA = "sources array<string>"

# Maps each query parameter of a point request to its source column.
_POINT_QUERY_PARAMS = {
    "start": "start_day",
    "end": "end_day",
    "latitude": "latitude",
    "longitude": "longitude",
    "community": "community",
    "parameters": "parameters",
}


def fetch_responses(
    requests_df: DataFrame,
    point_uri: str,
    availability_uri: str,
    client: HttpClientFactory = web_client,
) -> DataFrame:
    """Send each request (`kind` is `point` or `availability`) and add `requested_at`, `status` and `body`."""
    query = [
        concat(lit(f"{key}="), url_encode(col(name).cast("string")))
        for key, name in _POINT_QUERY_PARAMS.items()
    ]
    point_request_uri = concat(
        lit(f"{point_uri}?"),
        concat_ws("&", *query, lit("format=json&time-standard=utc")),
    )
    with_uri_df = requests_df.withColumn(
        "uri",
        when(col("kind") == "point", point_request_uri).otherwise(availability_uri),
    )
    responses_df = download(with_uri_df, client)
    return responses_df.selectExpr(
        *requests_df.columns,
        "fetched_at AS requested_at",
        "status",
        "string(content) AS body",
    )


def parse_hourly_values(responses_df: DataFrame) -> DataFrame:
    """Return one row per point request, `parameter` and hour. `value` is null for JSON nulls and fill values."""
    request_cols = ["request_id", "requested_at", "latitude", "longitude", "community"]
    fill_value = from_json("header", "fill_value string")["fill_value"].try_cast(
        "double"
    )
    values_by_hour = from_json("hours", "map<string, string>")
    value = nullif(col("number").try_cast("double"), col("fill_value"))
    return (
        _parse_responses(responses_df, "point", _POINT_BODY_SCHEMA)
        .withColumn("fill_value", fill_value)
        .select(
            *request_cols, "fill_value", explode("series").alias("parameter", "hours")
        )
        .select(
            *request_cols,
            "fill_value",
            "parameter",
            explode(values_by_hour).alias("hour", "number"),
        )
        .select(
            *request_cols,
            "parameter",
            parse_hour("hour").alias("time"),
            nanvl(value, lit(None)).alias("value"),
        )
        .filter(isnotnull("time"))
    )


def get_latest_series(responses_df: DataFrame) -> DataFrame:
    """Deduplicate overlapping responses, keeping the latest non-null value per location, parameter and hour.

    `versions` counts the responses with a value. Grouping by hour avoids skew from frequently requested locations.
    """
    values_df = nan_to_null(parse_hourly_values(responses_df)).filter(
        all_not_null(["latitude", "longitude", "value"])
    )
    key_cols = ["latitude", "longitude", "parameter", "time"]
    return (
        values_df.groupBy(*key_cols)
        .agg(
            F.max(struct("requested_at", "request_id", "value")).alias("latest"),
            count("*").alias("versions"),
        )
        .select(*key_cols, "latest.value", "latest.request_id", "versions")
    )


def availability(responses_df: DataFrame) -> DataFrame:
    """Return one row per listed source, with the lag in days between its `latest` date and the request."""
    latest_date = parse_date("source.latest")
    return (
        _parse_responses(responses_df, "availability", _AVAILABILITY_BODY_SCHEMA)
        .select(
            "request_id",
            "requested_at",
            posexplode("sources").alias("position", "source"),
        )
        .withColumn(
            "source",
            from_json("source", "product string, cadence string, latest string"),
        )
        .select(
            "request_id",
            "position",
            "source.product",
            "source.cadence",
            latest_date.alias("latest"),
            datediff(to_date("requested_at"), latest_date).alias("lag_days"),
        )
    )


def failed_requests(responses_df: DataFrame) -> DataFrame:
    """Return requests with a non-OK status or a body that is not a valid JSON object, with the reason in `problem`."""
    failure_reason = when(col("status") != OK, "refused").when(
        ~_is_single_json_object(), "unreadable_body"
    )
    validated_df = responses_df.select(
        "request_id", "kind", "status", evaluate_once(failure_reason).alias("problem")
    )
    return validated_df.filter(isnotnull("problem"))


def _parse_responses(responses_df: DataFrame, kind: str, schema: str) -> DataFrame:
    successful_df = ensure_parallelism(
        responses_df.filter((col("kind") == kind) & (col("status") == OK)), "request_id"
    )
    parsed_body = evaluate_once(
        when(_is_single_json_object(), from_json("body", schema))
    )
    return successful_df.withColumn("parsed", parsed_body).select(
        *responses_df.columns, "parsed.*"
    )


def _is_single_json_object() -> Column:
    """Check that the body is exactly one JSON object, regardless of its fields.

    The parser ignores trailing content, so the body is wrapped in an array and followed by a sentinel. The sentinel
    is the body's own hash, which the body cannot contain. It parses as the second element only if the body is valid.
    """
    sentinel = md5("body")
    wrapped_body = concat(lit("["), "body", lit(',{"mark":"'), sentinel, lit('"}]'))
    items = from_json(
        wrapped_body, "array<struct<mark: string>>", {"allowSingleQuotes": "false"}
    )
    return (
        col("body").rlike(r"\A\s*\{") & (get(items, 1)["mark"] == sentinel)
    ).eqNullSafe(True)
