"""Run gridclime jobs from a scheduler or a shell. The lake is `<root>/lake` and the warehouse is `<root>/warehouse`."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridclime.periods import day_range, parse_day, period_bounds
from gridclime.plans import (
    backfill,
    cities,
    cubes,
    fetch,
    ingest,
    load,
    maintenance,
    models,
    radiation,
)
from gridclime.products import PRODUCTS, Product, product_named
from gridclime.session import build_session, create_local_df
from gridclime.sources.netcdf import read_files
from gridclime.storage.lake import Lake
from gridclime.storage.warehouse import Warehouse
from gridclime.streaming.loads import sync_from_lake, load_facts
from gridclime.streaming.runner import read_landing_stream

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "date" in args:
        args.days = _parse_date_range(parser, args)
    if (
        getattr(args, "address", None)
        and not {product.name for product in args.products} <= dict(args.address).keys()
    ):
        parser.error("give an --address for each of --products")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridclime").setLevel(logging.INFO)
    args.command(build_session(master=args.master), args)


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the fact tables, preserving any existing data."""
    load.initialize_tables(_get_warehouse(spark, args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Flatten the grid files for a date range into the lake."""
    days_by_product = dict.fromkeys(args.products, day_range(*args.days))
    ingest.ingest_days(
        _download_days(spark, args, days_by_product),
        _lake(spark, args),
        _get_warehouse(spark, args),
        days_by_product,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a date range from the lake into the fact tables, appending by default."""
    load.load_range(
        _lake(spark, args),
        _get_warehouse(spark, args),
        *args.days,
        args.products,
        args.replace,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and load a single day, or backfill a date range."""
    backfill_args = (
        partial(_download_days, spark, args),
        _lake(spark, args),
        _get_warehouse(spark, args),
    )
    if args.resumable:
        backfill.ResumableBackfill(*backfill_args).run(*args.days, args.products)
    else:
        (backfill.catch_up if args.catch_up else backfill.backfill)(
            *backfill_args, *args.days, args.products
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the fact tables and print file and row counts per month."""
    for product in args.products:
        report_df = maintenance.compact(
            _get_warehouse(spark, args),
            product.fact_table,
            args.months,
            args.rows_per_file,
        )
        report_df.orderBy("dt").show(report_df.count())


def _add_measures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add variables from the lake to a fact table as measure columns."""
    maintenance.add_measures(
        _lake(spark, args), _get_warehouse(spark, args), args.product, args.variables
    )


def _fetch_cubes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the named cube stores from a base URL."""
    stores_df = create_local_df(
        spark, [(store,) for store in args.stores], "store string"
    )
    request_fn = partial(cubes.request, args.base_address)
    cubes.fetch_stores(
        _get_warehouse(spark, args), stores_df, request_fn, args.variables, args.period
    )


def _load_radiation(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load fetched cube stores or NetCDF files into the hourly or monthly radiation table."""
    warehouse = _get_warehouse(spark, args)
    if args.files:
        radiation.load_files(
            warehouse, args.cadence, read_files(spark, args.files), args.period
        )
    else:
        radiation.load_stores(
            warehouse, args.cadence, warehouse.read(cubes.OBJECTS_TABLE), args.period
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new lake files with exactly-once semantics."""
    lake = _lake(spark, args)
    warehouse = _get_warehouse(spark, args)

    def start_stream(product: Product) -> StreamingQuery:
        if args.replace:
            return sync_from_lake(lake, warehouse, product, args.every)
        stream_df = read_landing_stream(
            spark, lake.location(product), product.grid_schema
        )
        return load_facts(warehouse, product, stream_df, args.every)

    for query in [start_stream(product) for product in args.products]:
        query.awaitTermination()


def _load_cities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a CSV export to the cities table."""
    cities.load_city_export(_get_warehouse(spark, args), args.csv)


def _build_models(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the city models and the monthly table, and print the key validation results."""
    models.build_models(
        _get_warehouse(spark, args), args.join_radius, is_test_run=not args.all_cities
    ).show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query from gridclime.queries on a data directory, and print or write the result."""
    result_df = args.name(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, f"{args.root}/lake")


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, f"{args.root}/warehouse", args.database)


def _download_days(
    spark: SparkSession, args: argparse.Namespace, days: backfill.ProductDays
) -> DataFrame:
    if args.downloads:
        return spark.read.parquet(args.downloads)
    return fetch.download_days(_get_warehouse(spark, args), days, dict(args.address))


def _parse_date_range(
    parser: argparse.ArgumentParser, args: argparse.Namespace
) -> tuple[date, date]:
    if (args.start is None) != (args.end is None) or (args.start and args.date):
        parser.error("give --date, or both --start and --end, or none of them")
    return (args.start, args.end) if args.start else (parse_day(args.date),) * 2


def _parse_url_template(text: str) -> tuple[str, str]:
    product, template = text.split("=", 1)
    return product_named(product).name, template


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"gridclime.queries.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"there is no query {name!r}; try models.city_monthly_agg"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    storage_parser = argparse.ArgumentParser(add_help=False)
    storage_parser.add_argument(
        "--root", required=True, help="folder of the lake and the warehouse"
    )
    storage_parser.add_argument(
        "--database", help="catalog database for the warehouse's tables"
    )

    date_parser = argparse.ArgumentParser(add_help=False)
    date_parser.add_argument(
        "--date", type=parse_day, help="one day, yyyy-MM-dd (default: today in UTC)"
    )
    date_parser.add_argument("--start", type=parse_day, help="first day of a range")
    date_parser.add_argument(
        "--end", type=parse_day, help="last day of a range, included"
    )

    products_parser = argparse.ArgumentParser(add_help=False)
    products_parser.add_argument(
        "--products",
        type=product_named,
        nargs="+",
        default=PRODUCTS,
        help="flux, geos or both",
    )

    mode_parser = argparse.ArgumentParser(add_help=False)
    mode_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the days instead of appending them",
    )

    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--period",
        type=period_bounds,
        help="like 2022, 2022-10 or 2022-10-01 (default: everything)",
    )

    source_parser = argparse.ArgumentParser(add_help=False)
    source_group = source_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--downloads", help="Parquet log of files that were downloaded already"
    )
    source_group.add_argument(
        "--address",
        type=_parse_url_template,
        action="append",
        metavar="PRODUCT=TEMPLATE",
        help="download a product from here",
    )

    parser = argparse.ArgumentParser(prog="gridclime", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("init", _init, storage_parser)
    add_command(
        "ingest", _ingest, storage_parser, source_parser, date_parser, products_parser
    )
    add_command(
        "load", _load, storage_parser, date_parser, products_parser, mode_parser
    )
    run_mode_group = add_command(
        "run", _run, storage_parser, source_parser, date_parser, products_parser
    ).add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--resumable",
        action="store_true",
        help="record progress, and skip what is done",
    )
    run_mode_group.add_argument(
        "--catch-up", action="store_true", help="take only the days that the lake lacks"
    )
    compact_parser = add_command("compact", _compact, storage_parser, products_parser)
    compact_parser.add_argument(
        "--months", type=parse_day, nargs="+", help="a day of each month (default: all)"
    )
    compact_parser.add_argument(
        "--rows-per-file", type=int, default=maintenance.ROWS_PER_FILE
    )
    measures_parser = add_command("add-measures", _add_measures, storage_parser)
    measures_parser.add_argument("product", type=product_named, help="flux or geos")
    measures_parser.add_argument("variables", nargs="+", help="like t2mdew")
    fetch_parser = add_command(
        "fetch-cubes", _fetch_cubes, storage_parser, period_parser
    )
    fetch_parser.add_argument(
        "base_address", help="the address below which the stores lie"
    )
    fetch_parser.add_argument("stores", nargs="+", help="their names")
    fetch_parser.add_argument(
        "--variables", nargs="+", help="arrays to fetch (default: all)"
    )
    radiation_parser = add_command(
        "load-radiation", _load_radiation, storage_parser, period_parser
    )
    radiation_parser.add_argument("cadence", choices=radiation.CADENCES)
    radiation_parser.add_argument("--files", help="NetCDF file, folder or glob")
    stream_parser = add_command(
        "stream", _stream, storage_parser, products_parser, mode_parser
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval like '10 minutes'"
    )
    add_command("load-cities", _load_cities, storage_parser).add_argument(
        "csv", help="file, folder or glob"
    )
    models_parser = add_command("build-models", _build_models, storage_parser)
    models_parser.add_argument(
        "--join-radius",
        type=float,
        default=cities.DEFAULT_RADIUS_M,
        help="metres (default: 50000)",
    )
    models_parser.add_argument(
        "--all-cities",
        action="store_true",
        help="not just the 100 cities of a test run",
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        type=_resolve_query,
        help="module and function, like models.city_monthly_agg",
    )
    query_parser.add_argument("data_dir", help="folder of the input tables")
    query_parser.add_argument("--output", help="new folder for the result, as Parquet")
    return parser
