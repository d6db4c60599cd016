"""Air quality index column builders.

Two indices are in use:

* the **banded** index, piecewise linear inside concentration bands that are
  inclusive at both ends; a concentration between two bands, below zero or
  above the top band has no sub-index, so the other pollutant decides alone;
* the **linear** index used for forecasts: the larger of pm25/35*100 and
  pm10/75*100, each truncated and capped at 500, with no lower bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Banded AQI breakpoints: (concentration low, concentration high, index low,
# index high). pm25 in ug/m3 (24 h), pm10 in ug/m3 (24 h).
PM25_BANDS = (
    (0.0, 12.0, 0, 50),
    (12.1, 35.4, 51, 100),
    (35.5, 55.4, 101, 150),
    (55.5, 150.4, 151, 200),
    (150.5, 250.4, 201, 300),
    (250.5, 500.4, 301, 500),
)
PM10_BANDS = (
    (0.0, 54.0, 0, 50),
    (55.0, 154.0, 51, 100),
    (155.0, 254.0, 101, 150),
    (255.0, 354.0, 151, 200),
    (355.0, 424.0, 201, 300),
    (425.0, 604.0, 301, 500),
)

# Category labels and the upper index bound of each.
CATEGORIES = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for Sensitive Groups"),
    (200, "Unhealthy"),
    (300, "Very Unhealthy"),
)
TOP_CATEGORY = "Hazardous"

LINEAR_PM25_SCALE = 35.0
LINEAR_PM10_SCALE = 75.0
LINEAR_CAP = 500.0


def banded_subindex(conc: Column, bands=PM25_BANDS) -> Column:
    """Sub-index of one pollutant: (Ih-Il)/(Ch-Cl)*(C-Cl)+Il, rounded half to even.

    NULL when ``conc`` is NULL or lies outside every band.
    """
    expr = None
    for c_lo, c_hi, i_lo, i_hi in bands:
        value = F.lit(float(i_hi - i_lo)) / F.lit(c_hi - c_lo) * (conc - F.lit(c_lo)) + F.lit(float(i_lo))
        cond = (conc >= F.lit(c_lo)) & (conc <= F.lit(c_hi))
        expr = F.when(cond, F.bround(value, 0)) if expr is None else expr.when(cond, F.bround(value, 0))
    return expr.cast("int")


def banded_aqi(pm25: Column, pm10: Column, zero_is_missing: bool = False) -> Column:
    """The larger non-NULL banded sub-index of pm25 and pm10.

    With ``zero_is_missing`` a concentration of 0 or a sub-index of 0 is
    treated as missing, as the block statistics do.
    """
    if zero_is_missing:
        i25 = F.nullif(banded_subindex(F.nullif(pm25, F.lit(0.0)), PM25_BANDS), F.lit(0))
        i10 = F.nullif(banded_subindex(F.nullif(pm10, F.lit(0.0)), PM10_BANDS), F.lit(0))
    else:
        i25 = banded_subindex(pm25, PM25_BANDS)
        i10 = banded_subindex(pm10, PM10_BANDS)
    return F.greatest(i25, i10)


def banded_category(aqi: Column) -> Column:
    """Category of a banded index: 0-50 Good ... 201-300 Very Unhealthy, else Hazardous."""
    expr = F.when(aqi.isNull(), F.lit(None).cast("string"))
    lower = 0
    for upper, label in CATEGORIES:
        expr = expr.when((aqi >= lower) & (aqi <= upper), F.lit(label))
        lower = upper + 1
    return expr.otherwise(F.lit(TOP_CATEGORY))


def linear_category(aqi: Column) -> Column:
    """Category of a linear index: <=50 Good (negatives too) ... else Hazardous."""
    expr = F.when(aqi.isNull(), F.lit(None).cast("string"))
    for upper, label in CATEGORIES:
        expr = expr.when(aqi <= upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_CATEGORY))


def _linear_part(conc: Column, scale: float) -> Column:
    capped = F.least(conc / F.lit(scale) * F.lit(100.0), F.lit(LINEAR_CAP))
    # Casting a double to int truncates toward zero; an index below the int
    # range cannot be represented and is NULL.
    return F.when(capped >= F.lit(-2147483648.0), capped.cast("int"))


def linear_aqi(pm25: Column, pm10: Column) -> Column:
    """Linear forecast index; NULL if either input is NULL."""
    both = pm25.isNotNull() & pm10.isNotNull()
    return F.when(both, F.greatest(_linear_part(pm25, LINEAR_PM25_SCALE),
                                   _linear_part(pm10, LINEAR_PM10_SCALE)))
