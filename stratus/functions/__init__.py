"""Column expressions shared by the operators. All are built-in Spark expressions."""

from stratus.functions.calendar import (
    day_of_year_date,
    days_in_month,
    hour_start,
    is_real_date,
    has_real_parts,
    is_real_hour,
    long_date_label,
    month_date,
    real_date,
    utc_date,
    utc_hour_start,
)
from stratus.functions.geo import haversine_km, unit_vector
from stratus.functions.precipitation import precip_tenths, total_tenths

__all__ = [
    "day_of_year_date",
    "days_in_month",
    "month_date",
    "hour_start",
    "is_real_date",
    "has_real_parts",
    "is_real_hour",
    "long_date_label",
    "real_date",
    "utc_date",
    "utc_hour_start",
    "haversine_km",
    "unit_vector",
    "precip_tenths",
    "total_tenths",
]
