"""Cyclic encodings of periodic features (hour, weekday, angle)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.functions.text import col_of


def cycle_x(c, period: float) -> Column:
    return F.cos(F.lit(2 * math.pi) * col_of(c) / F.lit(float(period)))


def cycle_y(c, period: float) -> Column:
    return F.sin(F.lit(2 * math.pi) * col_of(c) / F.lit(float(period)))


def cycle_sql(name: str, period: float, prefix: str | None = None) -> str:
    """SQL select items ``prefix_x, prefix_y`` for a saved feature transform."""
    p = prefix or name
    k = repr(2 * math.pi / float(period))
    return f"cos({k} * {name}) AS {p}_x, sin({k} * {name}) AS {p}_y"
