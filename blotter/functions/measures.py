"""Rates and intensity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_per(count: Column, population: Column, base: float = 1000.0) -> Column:
    """``count / population * base``, unrounded; NULL for a zero or NULL population."""
    return F.try_divide(count.cast("double"), population.cast("double")) * F.lit(float(base))


def intensity_class(count: Column, upper: int = 50, classes: int = 9) -> Column:
    """Equal-width class 1..classes of a count over [0, upper].

    ``least(classes, floor(count * classes / upper) + 1)``: counts at or above
    the top class's lower edge all share the top class.
    """
    return F.least(
        F.lit(classes),
        (F.floor(count * F.lit(classes) / F.lit(upper)) + 1).cast("int"),
    ).cast("int")
