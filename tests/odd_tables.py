"""Edge-case copies of a data directory: nulls, NaN, duplicates, key skew and out-of-range coordinates."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridclime.sources.tables import SCHEMAS, table_path

# Columns that are never null.
NON_NULL_COLUMNS = {
    "geos_daily": {"landed_at"},
    "flux_daily": {"landed_at"},
    "radiation_hourly": {"lon", "lat", "time"},
    "radiation_monthly": {"lon", "lat", "time"},
    "cities": {"id"},
    "city_csv_lines": {"line_no", "line"},
    "source_files": {
        "file_id",
        "product",
        "file_date",
        "tile",
        "uri",
        "fetched_at",
        "status",
    },
    "cube_objects": {"object_key", "content"},
    "point_replies": {"request_id", "requested_at", "kind", "status"},
    "run_requests": {"run_id", "requested_at"},
    "zone_points": {"point_id"},
    "query_points": {"query_id"},
}
TABLES_ALLOWING_DUPLICATES = {
    "geos_daily",
    "flux_daily",
    "radiation_hourly",
    "radiation_monthly",
    "cities",
}

# Columns set to the same value in about a third of the rows to simulate skew.
HOT_KEYS = {
    "geos_daily": ["time"],
    "flux_daily": ["lon", "lat"],
    "radiation_hourly": ["lon", "lat", "time"],
    "cities": ["city", "country"],
    "zone_points": ["lon", "lat"],
    "query_points": ["lon", "lat"],
}
EDGE_CASE_COORDINATES = {
    "lon": [180.0, 181.25, -359.375],
    "lng": [180.0, 360.5],
    "lat": [90.0, -90.0, 95.0],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        rows = table.to_pylist()
        if name == "cities":
            rows = list({row["id"]: row for row in rows}.values())
        hot_key = {
            column: rows[len(rows) // 2][column] for column in HOT_KEYS.get(name, [])
        }
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_key)
            for field in table.schema:
                random_value = rng.random()
                if random_value < 0.03 and field.name not in NON_NULL_COLUMNS[name]:
                    row[field.name] = None
                elif 0.03 <= random_value < 0.05 and pa.types.is_floating(field.type):
                    row[field.name] = float("nan")
                elif (
                    0.05 <= random_value < 0.06 and field.name in EDGE_CASE_COORDINATES
                ):
                    row[field.name] = rng.choice(EDGE_CASE_COORDINATES[field.name])
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_path(str(target_dir), name)
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(source_dir, name)).empty_table(),
            table_path(str(target_dir), name),
        )
    return str(target_dir)
