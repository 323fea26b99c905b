"""File operations not covered by the DataFrame API. They work on any file system that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a Hadoop glob pattern."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def get_partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Return the partition columns of a directory, outermost first."""
    subdirs = glob_paths(spark, f"{location}/*=*")
    return (
        [
            subdirs[0].rpartition("/")[2].partition("=")[0],
            *get_partition_columns(spark, subdirs[0]),
        ]
        if subdirs
        else []
    )


def read_small_file(spark: SparkSession, location: str) -> bytes:
    """Read a metadata file as bytes. Needed because Spark's readers skip file names that start with a dot."""
    file_system, path = _get_filesystem_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def change_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the output files in `directory`. Spark's writers use fixed file extensions."""
    file_system, pattern = _get_filesystem_and_path(spark, f"{directory}/*{old_suffix}")
    for status in file_system.globStatus(pattern) or []:
        path = status.getPath()
        target = spark._jvm.org.apache.hadoop.fs.Path(
            path.getParent(), path.getName().removesuffix(old_suffix) + new_suffix
        )
        if not file_system.rename(path, target):
            raise OSError(f"Could not rename {path.toString()}")


def read_if_present(
    spark: SparkSession,
    pattern: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame | None:
    """Read the Parquet data matching a path or glob pattern, or return None if there is none."""
    return read_paths(spark, glob_paths(spark, pattern), schema, **options)


def read_paths(
    spark: SparkSession,
    paths: list[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame | None:
    """Read existing Parquet files and directories, or return None if they contain no data."""
    if not paths:
        return None
    try:
        return spark.read.load(paths, "parquet", schema, **options)
    except AnalysisException as error:
        if "Unable to infer schema" in str(error):
            return None
        raise


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
