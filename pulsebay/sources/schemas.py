"""Declared schemas of the stored tables and the raw inputs. Tables are never read
with schema inference: a declared schema keeps types stable across files and lets
the scan prune columns and push filters."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name: str) -> StructField:
    return StructField(name, StringType())


GEO_POINT = StructType([_s("type"), StructField("coordinates", ArrayType(DoubleType()))])
LAT_LON = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])
PLACE = StructType([_s("country"), _s("city")])

SHOP_EVENTS = StructType([
    _s("event_id"), _s("user_id"), _s("session_id"), _s("event_type"), _s("timestamp"),
    _s("product_id"), _s("product_name"), _s("product_category"),
    StructField("product_price", DoubleType()), StructField("quantity", LongType()),
    StructField("total_amount", DoubleType()), StructField("amount", DoubleType()),
    _s("city"), _s("device_type"), _s("user_agent"), _s("ip_address"), _s("search_query"),
    _s("data_source"), _s("stream"), _s("inserted_at"), StructField("processed", BooleanType()),
])

SENSOR_READINGS = StructType([
    _s("sensor_id"), _s("timestamp"), _s("sensor_type"), _s("city"),
    StructField("value", DoubleType()), _s("unit"), StructField("location", GEO_POINT),
    StructField("coordinates", LAT_LON), _s("status"), _s("event_id"), _s("data_source"),
    _s("stream"), _s("inserted_at"), _s("processed_by"),
])

MOBILE_EVENTS = StructType([
    _s("event_id"), _s("user_id"), _s("session_id"), _s("event_type"), _s("timestamp"),
    _s("platform"), _s("app_version"), _s("device_model"), _s("screen_name"),
    _s("crash_reason"), StructField("session_duration_sec", LongType()),
    StructField("load_time_ms", LongType()), StructField("memory_mb", LongType()),
    StructField("location", PLACE), _s("stream"), _s("data_source"), _s("inserted_at"),
    _s("priority"), StructField("requires_review", BooleanType()),
])

FEED_MESSAGES = StructType([
    _s("topic"), StructField("partition", IntegerType()), StructField("offset", LongType()),
    _s("key"), _s("value"), StructField("msg_ts", TimestampType()),
])

API_REQUESTS = StructType([
    StructField("request_seq", LongType()), StructField("received_at", TimestampType()),
    _s("body"),
])

AIRCRAFT_RESPONSES = StructType([
    StructField("fetch_seq", LongType()), StructField("fetched_at", TimestampType()),
    _s("query_code"), StructField("status_code", IntegerType()), _s("body"),
])

TABLES = {
    "shop_events": SHOP_EVENTS,
    "sensor_readings": SENSOR_READINGS,
    "mobile_events": MOBILE_EVENTS,
    "feed_messages": FEED_MESSAGES,
    "api_requests": API_REQUESTS,
    "aircraft_responses": AIRCRAFT_RESPONSES,
}

# Enumerations of the stored tables' rule sets.
SENSOR_TYPES = ("temperature", "humidity", "air_quality", "noise_level",
                "traffic_density", "parking_occupancy", "energy_consumption")
SHOP_EVENT_TYPES = ("page_view", "product_view", "add_to_cart", "remove_from_cart",
                    "purchase", "search", "login", "logout")
MOBILE_EVENT_TYPES = ("session_start", "session_end", "screen_view", "user_action",
                      "crash", "performance")

# Producer-dialect mobile event names and the stored names they map to.
MOBILE_TYPE_ALIASES = {
    "app_launch": "session_start",
    "app_close": "session_end",
    "performance_metric": "performance",
    "button_click": "user_action",
}

# Topic names of the three event streams and of the raw envelope stream.
SENSOR_TOPIC = "smart-city-sensors"
SHOP_TOPIC = "ecommerce.events"
MOBILE_TOPIC = "mobile-analytics"
RAW_TOPIC = "events.raw"

_TEXT = {"type": "string"}
_NUMBER = {"type": "number"}

# What the stores ask of an event, as JSON-schema documents.
STORED_RULES = {
    SENSOR_TOPIC: {
        "type": "object",
        "required": ["sensor_id", "sensor_type", "city", "timestamp"],
        "properties": {"sensor_id": _TEXT, "sensor_type": {"type": "string", "enum": list(SENSOR_TYPES)}, "city": _TEXT,
                       "timestamp": _TEXT, "value": _NUMBER, "location": {"type": "object"}},
    },
    SHOP_TOPIC: {
        "type": "object",
        "required": ["event_id", "user_id", "event_type", "timestamp"],
        "properties": {"event_id": _TEXT, "user_id": _TEXT,
                       "event_type": {"type": "string", "enum": list(SHOP_EVENT_TYPES)}, "timestamp": _TEXT,
                       "product_name": _TEXT, "amount": _NUMBER, "total_amount": _NUMBER},
    },
    MOBILE_TOPIC: {
        "type": "object",
        "required": ["event_id", "user_id", "event_type", "timestamp"],
        "properties": {"event_id": _TEXT, "user_id": _TEXT,
                       "event_type": {"type": "string", "enum": list(MOBILE_EVENT_TYPES)}, "timestamp": _TEXT,
                       "platform": _TEXT, "app_version": _TEXT},
    },
}
