"""Queries that run the ingest and load jobs against empty storage and return the stored data or a summary of it."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    to_date,
)

from gridclime.operators.totals import mean_from_totals, total_aggregates
from gridclime.periods import end_of_day, parse_day, start_of_day
from gridclime.plans import (
    backfill,
    cities,
    export,
    fetch,
    ingest,
    load,
    maintenance,
    radiation,
    revisions,
)
from gridclime.products import FLUX, GEOS, GRID_KEY, PRODUCTS, Product
from gridclime.queries import sql_parts as sql
from gridclime.queries.parameters import (
    AUDIT_TIMESTAMP,
    HISTORY,
    MORNING_LOAD_TIME,
    REPORTING_PERIOD,
    RUN_DAY,
    split_at_morning_load,
)
from gridclime.session import checkpoint, run_concurrently, create_local_df
from gridclime.sources.city_csv import EXPORT_HEADER
from gridclime.sources.tables import read_deliveries, read_table, table_path
from gridclime.storage.lake import FlatLake, Lake
from gridclime.storage.warehouse import Warehouse


def _setup_downloads_and_storage(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Lake, Warehouse]:
    return (
        read_table(spark, data_dir, "source_files"),
        Lake.temporary(spark),
        Warehouse.temporary(spark),
    )


def initialize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize and load the fact tables, rerun the initialization, and return their columns and row counts."""
    warehouse = Warehouse.temporary(spark)

    def initialize_and_count_rows() -> list[int]:
        load.initialize_tables(warehouse)
        return run_concurrently(
            spark, *(warehouse.read(product.fact_table).count for product in PRODUCTS)
        )

    initial_counts = initialize_and_count_rows()
    append_tasks = (
        partial(load.append_facts, warehouse, p, read_deliveries(spark, data_dir, p))
        for p in PRODUCTS
    )
    run_concurrently(spark, *append_tasks)
    rerun_counts = initialize_and_count_rows()
    column_rows = [
        (
            product.fact_table,
            column.name,
            position,
            column.data_type,
            column.is_partition,
            initial_count,
            rerun_count,
        )
        for product, initial_count, rerun_count in zip(
            PRODUCTS, initial_counts, rerun_counts, strict=True
        )
        for position, column in enumerate(warehouse.columns(product.fact_table))
    ]
    schema = """table_name string, column_name string, position int, data_type string, is_partition boolean,
        rows_when_created long, rows_after_rerun long"""
    return create_local_df(spark, column_rows, schema)


INITIALIZE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{product.fact_table}' AS table_name, column_name, (place - 1)::INTEGER AS position,
               CASE column_name WHEN 'time' THEN 'timestamp' WHEN 'dt' THEN 'date' ELSE 'double' END AS data_type,
               column_name = 'dt' AS is_partition, 0::BIGINT AS rows_when_created,
               (SELECT count(*) FROM {product.name}_daily) AS rows_after_rerun
        FROM unnest({[*GRID_KEY, *product.measures, "dt"]}) WITH ORDINALITY AS t(column_name, place)"""
    for product in PRODUCTS
)


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the response body for each URI whose latest request succeeded, and skip the rest with a warning."""
    return fetch.store_latest_responses(
        Warehouse.temporary(spark), read_table(spark, data_dir, "source_files")
    )


FETCH_FILES_SQL = """
    SELECT uri, tile, count(*) OVER (PARTITION BY uri, tile) AS attempts, status,
           if(status = 200, 'fetched', 'skipped') AS outcome,
           if(status = 200, octet_length(coalesce(content, ''::BLOB)), NULL) AS size_bytes,
           if(status = 200, md5(coalesce(content, ''::BLOB)), NULL) AS content_md5
    FROM source_files
    QUALIFY row_number() OVER (PARTITION BY uri, tile ORDER BY fetched_at DESC, file_id DESC) = 1"""


def ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full history and summarise the lake's contents by product and date."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)
    ingest.ingest_range(downloads, lake, warehouse, *HISTORY)
    return ingest.summarise_lake_by_day(lake, *HISTORY)


def lake_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather deliveries to the lake and read back one day with all its variables."""
    lake = Lake.temporary(spark)
    deliveries = read_deliveries(spark, data_dir, GEOS)
    lake.write_by_time(GEOS, deliveries)
    return lake.read(GEOS, [parse_day(RUN_DAY)], deliveries.schema).drop("file_date")


LAKE_READ_SQL = f"SELECT * FROM {sql.GEOS_ROWS} WHERE time::DATE = '{RUN_DAY}'"


def _load_history(spark: SparkSession, data_dir: str, product: Product) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load.load_range(
        FlatLake(spark, table_path(data_dir, "{product}_daily")),
        warehouse,
        *HISTORY,
        [product],
    )
    return warehouse.read(product.fact_table)


def load_flux_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history and return the solar fact table."""
    return _load_history(spark, data_dir, FLUX)


def load_geos_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history and return the weather fact table."""
    return _load_history(spark, data_dir, GEOS)


LOAD_FLUX_FROM_LAKE_SQL = f"{sql.select_fact_rows(FLUX)} WHERE time::DATE BETWEEN '{HISTORY[0]}' AND '{HISTORY[1]}'"
LOAD_GEOS_FROM_LAKE_SQL = f"{sql.select_fact_rows(GEOS)} WHERE time::DATE BETWEEN '{HISTORY[0]}' AND '{HISTORY[1]}'"


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for one date and return both fact tables unpivoted to one row per value."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)
    backfill.daily_run(downloads, lake, warehouse, RUN_DAY)

    def unpivot_facts(product: Product) -> DataFrame:
        facts = warehouse.read(product.fact_table).withColumn(
            "product", lit(product.name)
        )
        return facts.unpivot(
            ["product", *GRID_KEY], list(product.measures), "measure", "value"
        )

    return reduce(DataFrame.union, map(unpivot_facts, PRODUCTS))


def backfill_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reporting period and summarise each fact table measure by month."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)
    backfill.backfill(downloads, lake, warehouse, *REPORTING_PERIOD)

    def summarise_by_month(product: Product) -> DataFrame:
        measure_stats = array(
            *(
                struct(
                    lit(measure),
                    col(f"{measure}_count").alias("values"),
                    mean_from_totals(measure),
                )
                for measure in product.measures
            )
        )
        return (
            warehouse.read(product.fact_table)
            .groupBy(lit(product.name).alias("product"), "dt")
            .agg(*total_aggregates(product.measures))
            .select(
                "*", inline(measure_stats).alias("measure", "value_count", "mean_value")
            )
            .select(
                "product",
                "dt",
                "measure",
                col("readings").alias("fact_rows"),
                "value_count",
                "mean_value",
            )
        )

    return reduce(DataFrame.union, map(summarise_by_month, PRODUCTS))


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pause a backfill after one day's lake write, resume it, and reconcile lake and fact table row counts."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)
    backfill.ResumableBackfill(downloads, lake, warehouse).run(
        *HISTORY, days_per_step=366, pause_at=RUN_DAY
    )
    backfill.ResumableBackfill(downloads, lake, warehouse).run(
        *HISTORY, days_per_step=366
    )
    return backfill.reconcile_row_counts(lake, warehouse)


def catch_up_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files fetched before the morning load, run a solar-only catch-up, and return daily row counts."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)

    def summarise_by_day(product: Product) -> DataFrame:
        group_keys = lit(product.name).alias("product"), to_date("time").alias(
            "obs_date"
        )
        grouped_facts = warehouse.read(product.fact_table).groupBy(*group_keys)
        return grouped_facts.agg(
            count("*").alias("fact_rows"), avg(product.lead_measure).alias("lead_mean")
        )

    backfill.backfill(
        downloads.filter(col("fetched_at") < MORNING_LOAD_TIME),
        lake,
        warehouse,
        *HISTORY,
    )
    stats_before = reduce(DataFrame.union, map(summarise_by_day, PRODUCTS))
    stats_before = checkpoint(
        stats_before.select(
            "product", "obs_date", col("fact_rows").alias("rows_before")
        )
    )
    backfill.catch_up(downloads, lake, warehouse, *HISTORY, [FLUX])
    stats_after = reduce(DataFrame.union, map(summarise_by_day, PRODUCTS))
    return stats_before.join(stats_after, ["product", "obs_date"], "right").fillna(
        {"rows_before": 0}
    )


def add_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads, add one measure column from the lake to each fact table, and return both tables."""
    downloads, lake, warehouse = _setup_downloads_and_storage(spark, data_dir)
    backfill.backfill_all(downloads, lake, warehouse)

    def add_measure(product: Product, measure: str) -> DataFrame:
        maintenance.add_measures(lake, warehouse, product, [measure])
        return warehouse.read(product.fact_table).select(
            lit(product.name).alias("product"),
            *GRID_KEY,
            col(product.lead_measure).alias("lead_value"),
            lit(measure).alias("added_measure"),
            col(measure).alias("added_value"),
        )

    return DataFrame.union(
        *run_concurrently(
            spark,
            partial(add_measure, FLUX, "allsky_kt"),
            partial(add_measure, GEOS, "t2mdew"),
        )
    )


def compact_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one weather file per day, as daily loads do, then compact. Return rows with their month's file count."""
    warehouse = Warehouse.temporary(spark)
    load.append_facts_by_day(warehouse, GEOS, read_deliveries(spark, data_dir, GEOS))
    report = maintenance.compact(warehouse, GEOS.fact_table)
    # The report has one row per month, so it is small enough to broadcast.
    file_counts = broadcast(
        report.selectExpr("dt AS month", "files_after AS month_files")
    )
    return (
        warehouse.read(GEOS.fact_table)
        .join(file_counts, expr("dt <=> month"))
        .drop("month")
    )


COMPACT_FACT_TABLE_SQL = f"""
    SELECT *, ceil(count(*) OVER (PARTITION BY dt) / 500000)::BIGINT AS month_files FROM ({sql.select_fact_rows(GEOS)})"""


def load_radiation_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly and monthly cube stores into tables and summarise them by grid point and month."""
    objects = read_table(spark, data_dir, "cube_objects")
    warehouse = Warehouse.temporary(spark)

    def load_cadence_table(cadence: str) -> DataFrame:
        radiation.load_stores(warehouse, cadence, objects)
        return warehouse.read(radiation.cadence_table_name(cadence)).withColumn(
            "cadence", lit(cadence)
        )

    hourly, monthly = run_concurrently(
        spark, *(partial(load_cadence_table, cadence) for cadence in radiation.CADENCES)
    )
    return (
        hourly.unionByName(monthly, allowMissingColumns=True)
        .groupBy("cadence", "lon", "lat", "dt")
        .agg(
            count("*").alias("table_rows"),
            count("airmass").alias("airmass_values"),
            avg("airmass").alias("airmass_mean"),
            count("allsky_sfc_par_tot").alias("par_values"),
            avg("allsky_sfc_par_tot").alias("par_mean"),
        )
    )


def readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather readings as of the audit timestamp, flagging those that were current at that time."""
    return revisions.get_readings_as_of(
        GEOS, read_deliveries(spark, data_dir, GEOS), AUDIT_TIMESTAMP
    )


READINGS_AS_OF_SQL = f"""
    SELECT lon, lat, time, {", ".join(GEOS.measures)}, landed_at,
           lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY lon, lat, time ORDER BY landed_at DESC, {" DESC, ".join(GEOS.measures)} DESC) AS is_current
    FROM {sql.GEOS_ROWS} WHERE landed_at <= '{AUDIT_TIMESTAMP:%F %T}'"""


def replace_days_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather fact table after two loads that overwrite each day with its latest delivery."""
    warehouse = Warehouse.temporary(spark)
    for batch in split_at_morning_load(read_deliveries(spark, data_dir, GEOS)):
        revisions.replace_days(warehouse, GEOS, batch)
    return warehouse.read(GEOS.fact_table).select(GEOS.fact_schema.names)


REPLACE_DAYS_LOAD_SQL = f"""
    {sql.select_fact_rows(GEOS)} WHERE time IS NOT NULL QUALIFY landed_at = max(landed_at) OVER (PARTITION BY time::DATE)"""


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches and return the current weather table, with one row per grid point and timestamp."""
    warehouse = Warehouse.temporary(spark)
    for batch in split_at_morning_load(read_deliveries(spark, data_dir, GEOS)):
        revisions.upsert_readings(warehouse, GEOS, batch)
    return warehouse.read(revisions.current_table_name(GEOS)).drop("dt")


UPSERT_READINGS_SQL = f"""
    SELECT * EXCLUDE (ps, t2mdew) FROM {sql.GEOS_ROWS}
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lon, lat, time
        ORDER BY landed_at DESC, {", ".join(f"{measure} DESC NULLS LAST" for measure in GEOS.measures)}) = 1"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the solar fact table and summarise the reporting period by month, using partition pruning."""
    warehouse = Warehouse.temporary(spark)
    load.append_facts(warehouse, FLUX, read_deliveries(spark, data_dir, FLUX))
    return (
        warehouse.read_period(
            FLUX.fact_table,
            start_of_day(REPORTING_PERIOD[0]),
            end_of_day(REPORTING_PERIOD[1]),
        )
        .groupBy("dt")
        .agg(
            count("*").alias("fact_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            avg(FLUX.lead_measure).alias(FLUX.lead_measure),
        )
    )


TABLE_SCAN_SQL = f"""
    SELECT {sql.DT} AS dt, count(*) AS fact_rows, min(time) AS first_time, max(time) AS last_time,
           avg(allsky_sfc_sw_dwn) AS allsky_sfc_sw_dwn
    FROM {sql.FLUX_ROWS} WHERE time::DATE BETWEEN '{REPORTING_PERIOD[0]}' AND '{REPORTING_PERIOD[1]}' GROUP BY 1"""


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV export lines and return the cities table."""
    warehouse = Warehouse.temporary(spark)
    cities.load_city_lines(warehouse, read_table(spark, data_dir, "city_csv_lines"))
    return warehouse.read(cities.CITIES_TABLE)


LOAD_CITIES_SQL = rf"""
    WITH split AS (
        SELECT line_no, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM city_csv_lines WHERE line NOT IN ('', '{EXPORT_HEADER}')),
    accepted AS MATERIALIZED (
        SELECT * FROM split
        WHERE len(f) = 9
          AND list_bool_and([coalesce(regexp_full_match(n, '-?\d+(\.\d+)?'), true) FOR n IN [f[3], f[4], f[8]]])
          AND (f[9] IS NULL OR regexp_full_match(f[9], '-?\d+') AND try_cast(f[9] AS BIGINT) IS NOT NULL))
    SELECT f[1] AS city, f[2] AS city_ascii, f[3]::DOUBLE AS lat, f[4]::DOUBLE AS lng, f[5] AS country, f[6] AS iso2,
           f[7] AS admin_name, f[8]::DOUBLE AS population, f[9]::BIGINT AS id,
           row_number() OVER (ORDER BY line_no) - 1 AS geo_id,
           'POINT (' || {sql.format_decimal("f[4]::DOUBLE")} || ' ' || {sql.format_decimal("f[3]::DOUBLE")} || ')' AS coords
    FROM accepted"""


def hourly_geo_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly cube ready for an SQL warehouse. Its schema is stored as the table `hourly_export_schema`."""
    export_df = export.build_geo_export(
        read_table(spark, data_dir, "radiation_hourly"), as_text=["clrsky_days"]
    )
    Warehouse.temporary(spark).rebuild(
        "hourly_export_schema", export.build_export_schema(export_df)
    )
    return export_df


HOURLY_GEO_EXPORT_SQL = f"""
    SELECT row_number() OVER (ORDER BY time, lat NULLS FIRST, lon NULLS FIRST, allsky_sfc_par_tot NULLS FIRST,
               airmass NULLS FIRST, toa_sw_dni NULLS FIRST, h.clrsky_days NULLS FIRST) - 1 AS geo_id,
           lon, lat, time, allsky_sfc_par_tot::DOUBLE AS allsky_sfc_par_tot, airmass::DOUBLE AS airmass,
           toa_sw_dni::DOUBLE AS toa_sw_dni, clrsky_days::VARCHAR AS clrsky_days,
           {sql.point_wkb("lon", "lat")} AS coords_wkb, {sql.point_geojson("lon", "lat")} AS coords_geojson
    FROM {sql.HOURLY_ROWS} h"""
