"""Geographic code rules: commune-code repair, IRIS suffix, match quality, area key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match-quality flags of a geocoded row.
QUALITY_AREA = 1
QUALITY_COMMUNE = 2
QUALITY_POSTCODE = 3
QUALITY_NONE = 8


def repair_insee(code: Column) -> Column:
    """Restore the leading zero that 4-character commune codes lost; other lengths pass."""
    return F.when(F.length(code) == 4, F.concat(F.lit("0"), code)).otherwise(code)


def iris_suffix(code_iris: Column) -> Column:
    """Last four characters of an IRIS code, ``0000`` when there is none."""
    return F.coalesce(F.right(code_iris, F.lit(4)), F.lit("0000"))


def match_quality(c_insee: Column, code_iris: Column) -> Column:
    """1 with commune and area, 2 with a commune only, 8 without a commune."""
    return (
        F.when(c_insee.isNotNull() & code_iris.isNotNull(), F.lit(QUALITY_AREA))
        .when(c_insee.isNotNull(), F.lit(QUALITY_COMMUNE))
        .otherwise(F.lit(QUALITY_NONE))
    )


def area_key(c_insee: Column, c_iris: Column) -> Column:
    """Area code: commune code (or empty) followed by the IRIS suffix."""
    return F.concat(F.coalesce(c_insee, F.lit("")), c_iris)
