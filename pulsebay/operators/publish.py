"""Stored events as topic records, the way the producer publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.sources.schemas import MOBILE_TOPIC, SENSOR_TOPIC, SHOP_TOPIC

# Columns tried in order for a record's key; the first non-empty one wins.
KEY_COLUMNS = ("user_id", "sensor_id", "event_id")


def as_records(events: DataFrame, topic: str) -> DataFrame:
    """``topic, key, value`` records of one table: the value is the row as a JSON
    object with null columns omitted and structs nested; the key is the first
    non-empty of user id, sensor id and event id that the row has."""
    keys = [F.nullif(F.col(c), F.lit("")) for c in KEY_COLUMNS if c in events.columns]
    key = F.coalesce(*keys) if keys else F.lit(None).cast("string")
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]))
    return events.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"))


def publish_events(sensors: DataFrame, shop: DataFrame, mobile: DataFrame) -> DataFrame:
    """Records of the three stored tables routed to their topics."""
    return (as_records(sensors, SENSOR_TOPIC)
            .unionByName(as_records(shop, SHOP_TOPIC))
            .unionByName(as_records(mobile, MOBILE_TOPIC)))
