"""Shared measure expressions: rates, money, device family, text tokens and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

# Lower-cased user-agent fragments and the device family they mean, first match wins;
# a null agent is "Unknown" and an agent matching none is "Other".
DEVICE_FAMILY_RULES = (
    (("iphone", "ipad"), "iOS"),
    (("android",), "Android"),
    (("windows",), "Windows"),
    (("mac",), "macOS"),
)

# Token separators for product search: runs of characters that are neither letters nor digits.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}]+"


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, or 0 when whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * part.cast("double") / whole.cast("double"))


def amount() -> Column:
    """Purchase amount in either dialect: ``amount`` if set, else ``total_amount``."""
    return F.coalesce(F.col("amount"), F.col("total_amount"))


def money_sum(c: Column) -> Column:
    """Sum where a missing amount adds 0, so no rows sum to 0 rather than NULL."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def device_family(agent: Column) -> Column:
    """Device family from a user agent, by the first matching fragment."""
    low = F.lower(agent)
    expr = F.when(agent.isNull(), F.lit("Unknown"))
    for fragments, family in DEVICE_FAMILY_RULES:
        cond = None
        for frag in fragments:
            c = low.contains(frag)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit("Other"))


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text``, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), TOKEN_SEPARATOR), lambda t: t != F.lit(""))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
