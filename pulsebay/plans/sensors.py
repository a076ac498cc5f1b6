"""Sensor analytics jobs over ``sensor_readings``, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsebay.operators import nearest
from pulsebay.operators import sensors as ops
from pulsebay.plans.common import event_ts_sql, pct_sql
from pulsebay.session import apply_settings, run_folder
from pulsebay.sources import read_table
from pulsebay.sources.sinks import materialise

TS = event_ts_sql()


def _sensors(spark: SparkSession, root: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, root, "sensor_readings")


def reading_count(spark: SparkSession, root: str) -> DataFrame:
    return ops.reading_count(_sensors(spark, root))


READING_COUNT_SQL = "SELECT count(*) AS total FROM sensor_readings"


def readings_by_type(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_by_type(_sensors(spark, root))


READINGS_BY_TYPE_SQL = """
SELECT sensor_type, count(*) AS count FROM sensor_readings GROUP BY 1
ORDER BY count DESC, sensor_type NULLS LAST
"""


def readings_by_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_by_city(_sensors(spark, root))


READINGS_BY_CITY_SQL = """
SELECT city, count(*) AS count FROM sensor_readings GROUP BY 1 ORDER BY count DESC, city NULLS LAST
"""


def air_quality_by_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.air_quality_by_city(_sensors(spark, root))


AIR_QUALITY_BY_CITY_SQL = """
SELECT city, avg(value) AS avg_aqi, min(value) AS min_aqi, max(value) AS max_aqi, count(*) AS count
FROM sensor_readings WHERE sensor_type = 'air_quality' GROUP BY city
ORDER BY avg_aqi DESC NULLS LAST, city NULLS LAST
"""


def temperature_stats(spark: SparkSession, root: str) -> DataFrame:
    return ops.temperature_stats(_sensors(spark, root))


TEMPERATURE_STATS_SQL = """
SELECT avg(value) AS avg_temp, min(value) AS min_temp, max(value) AS max_temp, count(*) AS count
FROM sensor_readings WHERE sensor_type = 'temperature' HAVING count(*) > 0
"""


def poor_air_cities(spark: SparkSession, root: str) -> DataFrame:
    return ops.poor_air_cities(_sensors(spark, root))


POOR_AIR_CITIES_SQL = """
SELECT city, count(*) AS dangerous_readings, max(value) AS max_aqi FROM sensor_readings
WHERE sensor_type = 'air_quality' AND value > 100 GROUP BY city
ORDER BY dangerous_readings DESC, city NULLS LAST
"""


def sensor_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return ops.sensor_data_quality(_sensors(spark, root))


SENSOR_DATA_QUALITY_SQL = f"""
SELECT t AS total, m AS missing_value, l AS with_location,
       {pct_sql('m', 't')} AS missing_value_pct, {pct_sql('l', 't')} AS with_location_pct
FROM (SELECT count(*) AS t, count(*) FILTER (WHERE value IS NULL) AS m,
             count(*) FILTER (WHERE location IS NOT NULL) AS l FROM sensor_readings)
"""


def events_per_minute(spark: SparkSession, root: str) -> DataFrame:
    return ops.events_per_minute(_sensors(spark, root))


EVENTS_PER_MINUTE_SQL = f"""
SELECT strftime(m, '%Y-%m-%d %H:%M') AS minute, count(*) AS event_count
FROM (SELECT date_trunc('minute', {TS}) AS m FROM sensor_readings) WHERE m IS NOT NULL
GROUP BY m ORDER BY m DESC LIMIT 10
"""


def recent_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.recent_readings(_sensors(spark, root))


RECENT_READINGS_SQL = f"""
SELECT sensor_id, {TS} AS ts, city, sensor_type, value FROM sensor_readings
ORDER BY ts DESC NULLS LAST, sensor_id NULLS LAST LIMIT 10
"""


def readings_in_city(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_in_city(_sensors(spark, root))


READINGS_IN_CITY_SQL = """
SELECT sensor_id, "timestamp", city, sensor_type, value FROM sensor_readings
WHERE city = 'Ciudad de México' ORDER BY sensor_id, "timestamp" LIMIT 5
"""


def readings_above(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_above(_sensors(spark, root))


READINGS_ABOVE_SQL = """
SELECT sensor_id, "timestamp", city, value FROM sensor_readings
WHERE sensor_type = 'temperature' AND value > 25 ORDER BY sensor_id, "timestamp" LIMIT 10
"""


def readings_for(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_for(_sensors(spark, root))


READINGS_FOR_SQL = """
SELECT sensor_id, "timestamp", value FROM sensor_readings
WHERE city = 'Ciudad de México' AND sensor_type = 'temperature'
"""


def readings_since(spark: SparkSession, root: str) -> DataFrame:
    return ops.readings_since(_sensors(spark, root))


READINGS_SINCE_SQL = f"""
SELECT sensor_id, ts, sensor_type, value
FROM (SELECT sensor_id, {TS} AS ts, sensor_type, value FROM sensor_readings)
WHERE ts >= TIMESTAMP '2025-11-15 00:00:00' ORDER BY ts, sensor_id LIMIT 100
"""


def sensors_near(spark: SparkSession, root: str) -> DataFrame:
    return ops.sensors_near(_sensors(spark, root))


SENSORS_NEAR_SQL = """
WITH p AS (SELECT sensor_id, "timestamp", city, location.coordinates[1] AS lon,
                  location.coordinates[2] AS lat FROM sensor_readings WHERE location IS NOT NULL),
d AS (SELECT sensor_id, "timestamp", city,
             2 * 6371008.8 * asin(sqrt(least(
               pow(sin(radians(lat - 19.4326) / 2), 2)
               + cos(radians(19.4326)) * cos(radians(lat)) * pow(sin(radians(lon - -99.1332) / 2), 2),
               1.0))) AS distance_m FROM p)
SELECT * FROM d WHERE distance_m <= 50000 ORDER BY distance_m, sensor_id, "timestamp" LIMIT 5
"""


def sensor_outliers(spark: SparkSession, root: str) -> DataFrame:
    return ops.sensor_outliers(_sensors(spark, root))


SENSOR_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE isfinite(value)),
s AS (SELECT sensor_id, sensor_type, avg(value) AS mean, stddev_pop(value) AS stddev
      FROM r GROUP BY ALL HAVING min(value) < max(value))
SELECT sensor_id, "timestamp", sensor_type, city, value, mean, stddev, (value - mean) / stddev AS deviation
FROM r JOIN s USING (sensor_id, sensor_type) WHERE abs(value - mean) > 3 * stddev
"""


def sensor_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other sensors of every sensor."""
    places = materialise(nearest.sensor_places(_sensors(spark, root)), run_folder(spark, "sensor_places"))
    return nearest.nearest_sensors(places)
