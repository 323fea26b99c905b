"""The two daily grid products and the schemas of their fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

GRID_KEY = ("lon", "lat", "time")


@dataclass(frozen=True)
class Product:
    """A daily global gridded dataset.

    `measures` are the variables stored in its fact table; the data lake retains all variables.
    `lead_measure` is the measure summarised in load reports and audits.
    """

    name: str
    measures: tuple[str, ...]
    lead_measure: str

    @property
    def fact_table(self) -> str:
        return f"{self.name}_table_partitioned"

    @property
    def grid_schema(self) -> StructType:
        """Schema of the grid key and measure columns."""
        column_types = dict.fromkeys([*GRID_KEY, *self.measures], DoubleType()) | {
            "time": TimestampType()
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in column_types.items()]
        )

    @property
    def fact_schema(self) -> StructType:
        """The grid schema plus the partition column `dt`, the first day of the month."""
        return self.grid_schema.add("dt", DateType())


# Downward irradiance in W/m² on a 1° grid: top of atmosphere, then clear-sky and all-sky, longwave and shortwave.
FLUX = Product(
    name="flux",
    measures=(
        "toa_sw_dwn",
        "clrsky_sfc_lw_dwn",
        "allsky_sfc_lw_dwn",
        "clrsky_sfc_sw_dwn",
        "allsky_sfc_sw_dwn",
    ),
    lead_measure="allsky_sfc_sw_dwn",
)

# Weather on a ½° by ⅝° grid: temperature (K) and wind (m/s) at 2 and 10 m, rain (mm/day), humidity (%), degree days.
GEOS = Product(
    name="geos",
    measures=("t2m", "t10m", "ws2m", "ws10m", "prectotcorr", "rh2m", "cdd0", "cdd10"),
    lead_measure="t2m",
)

PRODUCTS = (FLUX, GEOS)


def product_named(name: str) -> Product:
    """Look up a product by its exact name."""
    for product in PRODUCTS:
        if product.name == name:
            return product
    raise ValueError(
        f"Unknown product {name!r}; choose from {[product.name for product in PRODUCTS]}"
    )
