"""Sensor analytics over the stored reading table (keyed by sensor id and time text)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebay.functions import event_ts, haversine_m, pct
from pulsebay.functions.measures import EARTH_RADIUS_M

# Parameter defaults of the city and type filters.
DEFAULT_CITY = "Ciudad de México"
DEFAULT_TYPE = "temperature"


def _of_type(t: str):
    return F.col("sensor_type") == F.lit(t)


def reading_count(sensors: DataFrame) -> DataFrame:
    """All readings, whatever their value or time; 0 for an empty table."""
    return sensors.agg(F.count(F.lit(1)).alias("total"))


def readings_by_type(sensors: DataFrame) -> DataFrame:
    return (sensors.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("sensor_type")))


def readings_by_city(sensors: DataFrame) -> DataFrame:
    """Readings per city text; spellings are not merged."""
    return (sensors.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last("city")))


def air_quality_by_city(sensors: DataFrame) -> DataFrame:
    """AQI statistics per city; ``count`` includes readings without a value."""
    return (sensors.where(_of_type("air_quality")).groupBy("city")
            .agg(F.avg("value").alias("avg_aqi"), F.min("value").alias("min_aqi"),
                 F.max("value").alias("max_aqi"), F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc_nulls_last("avg_aqi"), F.asc_nulls_last("city")))


def temperature_stats(sensors: DataFrame) -> DataFrame:
    """Global temperature statistics; no row when there is no temperature reading."""
    return (sensors.where(_of_type("temperature"))
            .agg(F.avg("value").alias("avg_temp"), F.min("value").alias("min_temp"),
                 F.max("value").alias("max_temp"), F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 0))


def poor_air_cities(sensors: DataFrame, threshold: float = 100) -> DataFrame:
    """Cities with AQI readings strictly above ``threshold``, most such readings first."""
    return (sensors.where(_of_type("air_quality") & (F.col("value") > F.lit(threshold)))
            .groupBy("city")
            .agg(F.count(F.lit(1)).alias("dangerous_readings"), F.max("value").alias("max_aqi"))
            .orderBy(F.desc("dangerous_readings"), F.asc_nulls_last("city")))


def sensor_data_quality(sensors: DataFrame) -> DataFrame:
    """Completeness: readings without a value and readings with a GeoJSON location."""
    counts = sensors.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("value").isNull()).alias("missing_value"),
        F.count_if(F.col("location").isNotNull()).alias("with_location"),
    )
    return counts.select(
        "total", "missing_value", "with_location",
        pct(F.col("missing_value"), F.col("total")).alias("missing_value_pct"),
        pct(F.col("with_location"), F.col("total")).alias("with_location_pct"),
    )


def events_per_minute(sensors: DataFrame, n: int = 10) -> DataFrame:
    """Readings per UTC minute of event time; the ``n`` latest minutes with readings.
    Grouping is on the truncated instant; the text label is made after aggregation."""
    minute = F.date_trunc("minute", event_ts("timestamp"))
    return (sensors.select(minute.alias("m")).where(F.col("m").isNotNull())
            .groupBy("m").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(F.desc("m")).limit(n)
            .select(F.date_format("m", "yyyy-MM-dd HH:mm").alias("minute"), "event_count"))


def recent_readings(sensors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest readings by event time; unparseable times sort last."""
    return (sensors.select("sensor_id", event_ts("timestamp").alias("ts"), "city",
                           "sensor_type", "value")
            .orderBy(F.desc_nulls_last("ts"), F.asc_nulls_last("sensor_id")).limit(n))


def readings_in_city(sensors: DataFrame, city: str = DEFAULT_CITY, n: int = 5) -> DataFrame:
    """First ``n`` readings of one city text (exact match), by sensor then time text."""
    return (sensors.where(F.col("city") == F.lit(city))
            .select("sensor_id", "timestamp", "city", "sensor_type", "value")
            .orderBy("sensor_id", "timestamp").limit(n))


def readings_above(sensors: DataFrame, sensor_type: str = DEFAULT_TYPE,
                   threshold: float = 25, n: int = 10) -> DataFrame:
    """First ``n`` readings of a type with value strictly above ``threshold``."""
    return (sensors.where(_of_type(sensor_type) & (F.col("value") > F.lit(threshold)))
            .select("sensor_id", "timestamp", "city", "value")
            .orderBy("sensor_id", "timestamp").limit(n))


def readings_for(sensors: DataFrame, city: str = DEFAULT_CITY,
                 sensor_type: str = DEFAULT_TYPE) -> DataFrame:
    """All readings of one type in one city; both equalities reach the Parquet scan."""
    return (sensors.where((F.col("city") == F.lit(city)) & _of_type(sensor_type))
            .select("sensor_id", "timestamp", "value"))


def readings_since(sensors: DataFrame, since: str = "2025-11-15T00:00:00Z",
                   n: int = 100) -> DataFrame:
    """First ``n`` readings at or after ``since`` by event time, ties by sensor.

    Any readable time text starts with its UTC ``yyyy-MM-dd`` date, so a text
    comparison with the UTC date of ``since`` is a safe extra filter that Parquet
    statistics can use to skip row groups before times are parsed."""
    moment = dt.datetime.fromisoformat(since.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    moment = moment.astimezone(dt.timezone.utc)
    since_ts = F.lit(moment.strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
    day = moment.strftime("%Y-%m-%d")
    return (sensors.where(F.col("timestamp") >= F.lit(day))
            .select("sensor_id", event_ts("timestamp").alias("ts"), "sensor_type", "value")
            .where(F.col("ts") >= since_ts)
            .orderBy("ts", "sensor_id").limit(n))


def sensors_near(sensors: DataFrame, lon: float = -99.1332, lat: float = 19.4326,
                 max_m: float = 50000, n: int = 5) -> DataFrame:
    """The ``n`` readings nearest to a point within ``max_m`` metres (haversine).

    A latitude band of the radius is checked before the trigonometry; readings
    without a location are excluded."""
    band = math.degrees(max_m / EARTH_RADIUS_M)
    pt_lon = F.get(F.col("location.coordinates"), 0)
    pt_lat = F.get(F.col("location.coordinates"), 1)
    near = (sensors.where(F.col("location").isNotNull())
            .select("sensor_id", "timestamp", "city", pt_lon.alias("_lon"), pt_lat.alias("_lat"))
            .where(F.abs(F.col("_lat") - F.lit(lat)) <= F.lit(band))
            .withColumn("distance_m", haversine_m(F.lit(lon), F.lit(lat), F.col("_lon"), F.col("_lat")))
            .where(F.col("distance_m") <= F.lit(float(max_m))))
    return (near.orderBy("distance_m", "sensor_id", "timestamp").limit(n)
            .select("sensor_id", "timestamp", "city", "distance_m"))


def sensor_outliers(sensors: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` standard deviations from their sensor's mean.

    Mean and deviation come from an aggregate that combines map-side and are joined back,
    so a sensor with very many readings is not gathered in one task."""
    keys = ["sensor_id", "sensor_type"]
    finite = F.abs("value") < F.lit(math.inf)  # false for NaN too, which counts as the largest number
    readings = sensors.where(finite).select(*keys, "timestamp", "city", "value")
    usual = (readings.groupBy(*keys)
             .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"),
                  (F.min("value") < F.max("value")).alias("varies"))
             .where("varies"))
    away = F.col("value") - F.col("mean")
    return (readings.join(usual, keys).where(F.abs(away) > F.lit(limit) * F.col("stddev"))
            .select("sensor_id", "timestamp", "sensor_type", "city", "value", "mean", "stddev",
                    (away / F.col("stddev")).alias("deviation")))
