"""Great-circle distance and distance bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the distance report.
EARTH_RADIUS_M = 6371000.0

# Upper bounds (inclusive, metres) of the distance bands, nearest first;
# anything further falls in the open band labelled OPEN_BAND.
DISTANCE_BOUNDS = (100, 300, 600, 900, 1200, 1500)
OPEN_BAND = ">1500"


def haversine_m(*, lat1: Column, lon1: Column, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    ``lat2``/``lon2`` may be Python floats, in which case their trigonometry
    folds to constants.  The haversine term is clamped to 1 so rounding can
    never push ``asin`` out of its domain.  NULL or NaN in, NULL out.
    """
    rlat1 = F.radians(lat1)
    if isinstance(lat2, (int, float)):
        rlat2 = F.lit(math.radians(lat2))
        cos_lat2 = F.lit(math.cos(math.radians(lat2)))
    else:
        rlat2 = F.radians(lat2)
        cos_lat2 = F.cos(rlat2)
    rlon_delta = (F.lit(math.radians(lon2)) if isinstance(lon2, (int, float)) else F.radians(lon2)) - F.radians(lon1)
    half_dlat = F.sin((rlat2 - rlat1) / 2)
    half_dlon = F.sin(rlon_delta / 2)
    a = half_dlat * half_dlat + F.cos(rlat1) * cos_lat2 * half_dlon * half_dlon
    # Spark orders NaN above every number, so NaN must be caught before the clamp.
    a = F.when(F.isnan(a), F.lit(None).cast("double")).when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(a))


def distance_band(d: Column, bounds=DISTANCE_BOUNDS, open_label: str = OPEN_BAND) -> Column:
    """Label of the first bound with ``d <= bound``; ``open_label`` beyond.

    NULL and NaN distances give a NULL band, never the open band.
    """
    expr = F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string"))
    for b in bounds:
        expr = expr.when(d <= F.lit(float(b)), F.lit(str(b)))
    return expr.otherwise(F.lit(open_label))


def band_rank(band: Column, bounds=DISTANCE_BOUNDS, open_label: str = OPEN_BAND) -> Column:
    """Sort position of a band label: by bound, the open band last but one, NULL last."""
    expr = F.when(band.isNull(), F.lit(len(bounds) + 1))
    for i, b in enumerate(bounds):
        expr = expr.when(band == F.lit(str(b)), F.lit(i))
    return expr.when(band == F.lit(open_label), F.lit(len(bounds))).otherwise(F.lit(len(bounds) + 2))
