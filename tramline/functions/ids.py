"""Realtime and timetable identifiers.

Route ids have four '-'-separated parts; trip ids have five '.'-separated
parts: number, block token, route id, pattern number and direction ('I' for
inbound).  The realtime feed and the timetable spell part three of a route id
differently for some routes, so matching maps it onto one canonical code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tramline.functions.text import col_of

# Part-three route codes that name the same route: each pair is one route
# code as the realtime feed and the timetable may write it.
ROUTE_CODE_ALIASES = (("b12", "d12"), ("gad", "ga2"))


def split_parts(c, sep_regex: str) -> Column:
    """All parts of the text, trailing empty parts included."""
    return F.split(col_of(c), sep_regex, -1)


def trip_parts(c) -> Column:
    return split_parts(c, "[.]")


def route_parts(c) -> Column:
    return split_parts(c, "-")


def part(parts: Column, i: int) -> Column:
    """1-based part of a split array, null when absent."""
    return F.try_element_at(parts, F.lit(i))


def canonical_route_code(code: Column) -> Column:
    """Map an aliased part-three code onto the first spelling of its pair."""
    expr = code
    for first, second in ROUTE_CODE_ALIASES:
        expr = F.when(code == second, F.lit(first)).otherwise(expr)
    return expr


def canonical_route_id(c) -> Column:
    """Route id with part three mapped to its canonical code.

    Ids with fewer than three parts are returned unchanged.
    """
    c = col_of(c)
    parts = route_parts(c)
    canon = F.transform(parts, lambda x, i: F.when(i == 2, canonical_route_code(x)).otherwise(x))
    return F.when(F.size(parts) >= 3, F.array_join(canon, "-")).otherwise(c)


def direction_from_trip_id(c) -> Column:
    """1 when the fifth part of a five-part trip id is exactly 'I', else 0.

    Null for ids that do not have exactly five parts.
    """
    parts = trip_parts(c)
    return F.when(F.size(parts) == 5,
                  F.when(part(parts, 5) == "I", F.lit(1)).otherwise(F.lit(0)))


def has_five_parts(c) -> Column:
    return F.size(trip_parts(c)) == 5
