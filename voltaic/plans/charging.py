"""Charging and range jobs over the readings of charge monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import charging as ops
from voltaic.plans.common import load, utc

_SESSION_COLUMNS = ["signal_id", "vehicle_id", "timestamp", "location", "battery_pct", "charging", "charge_kwh"]

_READINGS_SQL = f"""
readings AS (
    SELECT signal_id, any_value(vehicle_id) AS vehicle_id, any_value({utc('timestamp')}) AS ts,
           any_value(location) AS location, any_value(battery_pct) AS pct, any_value(charging) AS charging,
           any_value(odometer_km) AS km, any_value(charge_kwh) AS kwh
    FROM vehicle_signals GROUP BY signal_id)"""

_SESSIONS_SQL = f"""{_READINGS_SQL},
marked AS (
    SELECT *, sum(CASE WHEN charging THEN 0 ELSE 1 END)
                  OVER (PARTITION BY vehicle_id ORDER BY ts, signal_id) AS stops
    FROM readings WHERE charging IS NOT NULL),
sessions AS (
    SELECT arg_min(signal_id, (ts, signal_id)) AS session_id, vehicle_id, min(ts) AS started_at, max(ts) AS ended_at,
           arg_min(location, (ts, signal_id)) FILTER (location IS NOT NULL) AS location,
           arg_min(pct, (ts, signal_id)) FILTER (pct BETWEEN 0 AND 100) AS start_pct,
           arg_max(pct, (ts, signal_id)) FILTER (pct BETWEEN 0 AND 100) AS end_pct,
           CAST(sum(kwh) AS DECIMAL(17,3)) AS energy_kwh, count(*) AS readings
    FROM marked WHERE charging GROUP BY vehicle_id, stops)"""

CHARGING_SESSIONS_SQL = f"WITH {_SESSIONS_SQL} SELECT * FROM sessions"


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging sessions with place, battery rise and energy."""
    return ops.charging_sessions(load(spark, data_dir, "vehicle_signals", _SESSION_COLUMNS))


BATTERY_HEALTH_SQL = f"""
WITH {_SESSIONS_SQL},
totals AS (
    SELECT vehicle_id, count(*) AS sessions, CAST(sum(energy_kwh) AS DOUBLE) AS energy_kwh,
           100 * CAST(sum(energy_kwh) AS DOUBLE) / sum(end_pct - start_pct) AS capacity_kwh
    FROM sessions WHERE energy_kwh IS NOT NULL AND end_pct > start_pct GROUP BY vehicle_id)
SELECT vehicle_id, sessions, energy_kwh, capacity_kwh, battery_kwh AS rated_kwh,
       100 * capacity_kwh / nullif(battery_kwh, 0) AS health_pct
FROM totals LEFT JOIN fleet USING (vehicle_id)"""


def battery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable against rated battery capacity of every vehicle that charged."""
    return ops.battery_health(charging_sessions(spark, data_dir),
                              load(spark, data_dir, "fleet", ["vehicle_id", "battery_kwh"]))


CHARGER_PEAK_LOAD_SQL = f"""
WITH {_SESSIONS_SQL},
daily AS (
    SELECT location, day, greatest(started_at, day) AS a, least(ended_at, day + INTERVAL 1 DAY) AS b, ended_at
    FROM (SELECT *, unnest(generate_series(date_trunc('day', started_at), date_trunc('day', ended_at),
                                           INTERVAL 1 DAY)) AS day FROM sessions)),
moments AS (
    SELECT x.location, x.day, x.a, count(*) AS load
    FROM (SELECT DISTINCT location, day, a FROM daily) x
    JOIN daily y ON x.location IS NOT DISTINCT FROM y.location AND x.day = y.day AND x.a BETWEEN y.a AND y.ended_at
    GROUP BY ALL),
peaks AS (SELECT location, day, max(load) AS load, arg_max(a, (load, -epoch_us(a))) AS peak_at
          FROM moments GROUP BY location, day)
SELECT d.location, CAST(d.day AS DATE) AS day, count(*) AS sessions, any_value(load) AS peak_sessions,
       any_value(peak_at) AS peak_at, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS charging_hours
FROM daily d JOIN peaks p ON d.location IS NOT DISTINCT FROM p.location AND d.day = p.day
GROUP BY d.location, d.day"""


def charger_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most vehicles charging at once, per location and day."""
    return ops.charger_peak_load(charging_sessions(spark, data_dir))


REAL_RANGE_BY_MODEL_SQL = f"""
WITH {_READINGS_SQL},
steps AS (
    SELECT vehicle_id, ts, charging, km, pct, lag(charging) OVER w AS charging0, lag(km) OVER w AS km0,
           lag(pct) OVER w AS pct0
    FROM readings WHERE charging IS NOT NULL AND km IS NOT NULL AND pct BETWEEN 0 AND 100
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts, signal_id))
SELECT model, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT vehicle_id) AS vehicles,
       CAST(sum(km - km0) AS DOUBLE) AS driven_km,
       100 * CAST(sum(km - km0) AS DOUBLE) / nullif(sum(pct0 - pct), 0) AS range_km
FROM steps JOIN fleet USING (vehicle_id)
WHERE NOT charging AND NOT charging0 AND km >= km0 AND pct <= pct0
GROUP BY ALL"""


def real_range_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real driving range on a full charge, per model and month."""
    return ops.real_range_by_model(load(spark, data_dir, "vehicle_signals"),
                                   load(spark, data_dir, "fleet", ["vehicle_id", "model"]))
