"""Great-circle distance by the spherical law of cosines.

The distance is the central angle in degrees times 60 nautical miles per
degree, converted to statute miles and then to kilometres, which is
111.18957696 km per degree.  The cosine of the angle is clamped to [-1, 1]
so that equal points give 0 rather than NaN from rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes of arc per degree, statute miles per nautical mile, km per statute mile.
ARC_MINUTES_PER_DEGREE = 60.0
MILES_PER_NAUTICAL_MILE = 1.1515
KM_PER_MILE = 1.609344
KM_PER_DEGREE = ARC_MINUTES_PER_DEGREE * MILES_PER_NAUTICAL_MILE * KM_PER_MILE


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points given in degrees; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    cos_angle = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1 - lon2))
    # least/greatest skip NULLs, so clamp only known values.
    clamped = F.when(cos_angle.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos_angle)))
    return F.degrees(F.acos(clamped)) * F.lit(KM_PER_DEGREE)


def great_circle_km_scalar(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance for plain floats, used inside the per-card fold."""
    p1 = math.radians(lat1)
    p2 = math.radians(lat2)
    c = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(lon1 - lon2))
    if c > 1.0:
        c = 1.0
    elif c < -1.0:
        c = -1.0
    return math.degrees(math.acos(c)) * KM_PER_DEGREE
