"""Event-time parsing and epoch conversions as JVM-side column expressions.

Stored event times are text. Two text rules are used:

- ``event_ts``: the stored-event rule. ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an
  optional fraction and an optional ``Z`` or ``+00:00``; no zone means UTC. Anything
  else (padded text, day-first dates, words, impossible dates) gives NULL.
- ``iso_millis``: the ingest-service rule for a request's ``timestamp`` field. Numbers
  above 10^12 are milliseconds, other numbers are seconds; text is trimmed and read as
  ISO-8601 with an optional zone offset; anything else falls back to ``now``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebay.functions.jsonvals import json_type, is_number_type

# The strict form stored event times must have to be read as an instant.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?\z"

# The looser ISO-8601 form accepted from ingest requests (after trimming).
REQUEST_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
)

# Epoch milliseconds above this are taken as milliseconds, others as seconds.
MILLIS_THRESHOLD = 10**12

# Milliseconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59.999Z.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_ts(text: Column | str) -> Column:
    """Parse stored event-time text to a UTC instant, NULL when it has another form."""
    s = _col(text)
    utc = F.concat(F.regexp_replace(s, r"(Z|\+00:00)\z", ""), F.lit("Z"))
    return F.when(s.rlike(EVENT_TIME_PATTERN), utc.try_cast("timestamp"))


def request_text_millis(text: Column) -> Column:
    """Epoch ms of trimmed ISO-8601 request text; zone-less text is UTC; else NULL."""
    s = F.trim(text)
    with_time = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}($|Z|[+-]\d{2}:\d{2}$)"),
                       F.concat(F.substring(s, 1, 10), F.lit("T00:00:00"), F.substring(s, 11, 10))
                       ).otherwise(s)
    zoned = F.when(with_time.rlike(r"(Z|[+-]\d{2}:\d{2})$"), with_time).otherwise(
        F.concat(with_time, F.lit("Z")))
    return F.when(s.rlike(REQUEST_TIME_PATTERN), F.unix_millis(zoned.try_cast("timestamp")))


def number_millis(value: Column) -> Column:
    """Epoch ms from a numeric variant: above 10^12 it is ms, else seconds; truncated."""
    as_long = F.try_variant_get(value, "$", "bigint")
    as_double = F.try_variant_get(value, "$", "double")
    integral = json_type(value) == F.lit("BIGINT")
    from_long = F.when(as_long > F.lit(MILLIS_THRESHOLD), as_long).otherwise(
        F.try_multiply(as_long, F.lit(1000).cast("bigint")))
    from_double = F.when(as_double > F.lit(float(MILLIS_THRESHOLD)), as_double).otherwise(
        as_double * F.lit(1000.0)).try_cast("bigint")
    return F.when(integral, from_long).otherwise(from_double)


def request_millis(value: Column, now_ms: Column) -> Column:
    """The ingest service's timestamp rule for a variant field, falling back to ``now_ms``."""
    typ = json_type(value)
    parsed = (F.when(is_number_type(typ), number_millis(value))
              .when(typ == F.lit("STRING"),
                    request_text_millis(F.try_variant_get(value, "$", "string"))))
    return F.coalesce(parsed, now_ms)


def with_request_millis(df: DataFrame, value: str, out: str, now_ms: Column) -> DataFrame:
    """Add column ``out``: ``request_millis`` of the variant column ``value``, staged
    in projections of their own so the trimmed text and the JSON type are computed
    once and the generated code stays small."""
    typ, num, text = f"{out}__type", f"{out}__num", f"{out}__text"
    staged = df.withColumn(typ, json_type(F.col(value)))
    staged = (staged.withColumn(num, F.when(is_number_type(F.col(typ)), number_millis(F.col(value))))
              .withColumn(text, F.when(F.col(typ) == F.lit("STRING"),
                                       F.trim(F.try_variant_get(F.col(value), "$", "string")))))
    parsed = request_text_millis(F.col(text))
    return (staged.withColumn(out, F.coalesce(F.col(num), parsed, now_ms))
            .drop(typ, num, text))


def iso_from_millis(millis: Column) -> Column:
    """UTC ISO text of epoch ms: ``yyyy-MM-ddTHH:mm:ss`` plus six fraction digits
    unless the value is a whole second; NULL outside years 1-9999."""
    in_range = millis.between(F.lit(_MIN_MILLIS), F.lit(_MAX_MILLIS))
    ts = F.timestamp_millis(F.when(in_range, millis))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(millis, F.lit(1000))
    return F.when(frac == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad((frac * 1000).cast("string"), 6, "0")))


def week_label(day: Column) -> Column:
    """``YYYY-Www`` with weeks starting on Sunday; days before the first Sunday are 00."""
    week = F.floor((F.dayofyear(day) + F.lit(7) - F.dayofweek(day)) / F.lit(7))
    return F.format_string("%04d-W%02d", F.year(day), week.cast("int"))
