"""Solar geometry: day-of-year angle and daily top-of-atmosphere irradiance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    cos,
    dayofyear,
    greatest,
    least,
    lit,
    radians,
    sin,
    tan,
)

SOLAR_CONSTANT_W_M2 = 1361.0
DAYS_PER_YEAR = 365.25


def year_angle(date_col: Column | str) -> Column:
    """Return the day of year as an angle in radians."""
    return dayofyear(date_col) * (2.0 * math.pi / DAYS_PER_YEAR)


def top_of_atmosphere_irradiance(lat: Column | str, date_col: Column | str) -> Column:
    """Return daily mean top-of-atmosphere irradiance on a horizontal surface in W/m²; zero during polar night.

    Follows Allen et al., FAO Irrigation and Drainage Paper 56 (1998), equations 21 to 25.
    """
    lat = radians(lat)
    inverse_relative_distance = 1.0 + 0.033 * cos(year_angle(date_col))
    declination = 0.409 * sin(year_angle(date_col) - 1.39)
    sunset_hour_angle = acos(
        greatest(least(-tan(lat) * tan(declination), lit(1.0)), lit(-1.0))
    )
    cos_zenith_integral = sunset_hour_angle * sin(lat) * sin(declination) + cos(
        lat
    ) * cos(declination) * sin(sunset_hour_angle)
    return greatest(
        SOLAR_CONSTANT_W_M2 / math.pi * inverse_relative_distance * cos_zenith_integral,
        lit(0.0),
    )
