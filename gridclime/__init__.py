"""Gridded weather and solar radiation analytics on Apache Spark.

Daily global grids are flattened into a Parquet lake, loaded into month-partitioned fact tables,
joined to cities by distance and aggregated for dashboards and climate reports.
"""

__version__ = "0.1.0"
