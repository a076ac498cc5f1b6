"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from pulsebay.functions.jsonvals import (
    has_key,
    is_number,
    is_object,
    is_string,
    json_object,
    json_type,
    json_value,
    member,
    number_member,
    string_member,
)
from pulsebay.functions.measures import (
    amount,
    device_family,
    haversine_m,
    money_sum,
    pct,
    tokens,
)
from pulsebay.functions.times import (
    event_ts,
    iso_from_millis,
    request_millis,
    week_label,
)

__all__ = [
    "amount", "device_family", "event_ts", "has_key", "haversine_m", "is_number",
    "is_object", "is_string", "iso_from_millis", "json_object", "json_type", "json_value",
    "member", "money_sum", "number_member", "pct", "request_millis", "string_member",
    "tokens", "week_label",
]
