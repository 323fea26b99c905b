"""Parse city CSV exports into typed rows, retaining malformed lines."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    when,
)

from gridclime.functions.values import quoted
from gridclime.operators.evaluation import evaluate_once, ensure_parallelism
from gridclime.operators.ordering import with_ordinal

EXPORT_HEADER = "city,city_ascii,lat,lng,country,iso2,admin_name,population,id"

# Data type and validation regex for each numeric column. All other columns are strings.
_DECIMAL = ("double", r"\A-?\d+(\.\d+)?\z")
_NUMERIC_COLUMNS = {
    "lat": _DECIMAL,
    "lng": _DECIMAL,
    "population": _DECIMAL,
    "id": ("long", r"\A-?\d+\z"),
}

_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line` rows with a 1-based `line_no` that continues across files in path order."""
    lines_df = spark.read.text(path).select(
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_df = with_ordinal(
        lines_df, ["file_path", "file_block_start", "read_order"], "line_no"
    )
    return numbered_df.select((col("line_no") + 1).alias("line_no"), "line")


def get_header_line(lines_df: DataFrame) -> str | None:
    """Return the header, which is the first non-empty line."""
    return (
        lines_df.filter(col("line") != "")
        .agg(min_by("line", "line_no"))
        .collect()[0][0]
    )


def parse_header(header: str) -> Sequence[str]:
    """Parse a header line into column names."""
    return next(csv.reader([header]))


def parse_lines(lines_df: DataFrame, header: str = EXPORT_HEADER) -> DataFrame:
    """Parse each line into the header's typed columns, with any rejection reason in `problem`.

    Empty lines and header rows are skipped. Only empty fields become null; `NA`, `null` and spaces are read as strings.
    """
    columns = parse_header(header)
    if missing := [name for name in ("lat", "lng") if name not in columns]:
        raise ValueError(
            f"The city export has no column {missing}; its header is {header!r}"
        )
    schema = ", ".join(f"{quoted(name)} string" for name in [*columns, "_damaged"])
    fields = from_csv(
        "line", schema, {"escape": '"', "columnNameOfCorruptRecord": "_damaged"}
    )
    # A line with a very large number of fields would fail the job, so only parse lines with the expected field count.
    delimiter_count = regexp_count(regexp_replace("line", _QUOTED_FIELD, ""), lit(","))
    fields = evaluate_once(when(delimiter_count == len(columns) - 1, fields))
    records_df = ensure_parallelism(
        lines_df.filter(~col("line").isin("", header)), "line_no"
    )
    records_df = records_df.withColumn("_fields", fields).select(
        "line_no", "line", "_fields", "_fields.*"
    )

    rejection_reason = when(
        isnull("_fields") | isnotnull("_damaged"), "wrong_field_count"
    )
    numeric_casts = {}
    for name in (name for name in columns if name in _NUMERIC_COLUMNS):
        data_type, pattern = _NUMERIC_COLUMNS[name]
        numeric_casts[name] = when(
            col(name).rlike(pattern), col(name).try_cast(data_type)
        )
        rejection_reason = rejection_reason.when(
            isnotnull(name) & isnull(numeric_casts[name]), f"bad_{name}"
        )
    return records_df.withColumns({"problem": rejection_reason, **numeric_casts}).drop(
        "_fields", "_damaged"
    )
