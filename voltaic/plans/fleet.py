"""Fleet jobs: telemetry and trip analytics over a folder of tables.

Each job reads only the columns it needs (Catalyst prunes the Parquet
scan) and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the test-suite
compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators import fleet as ops
from voltaic.operators.forecast import forecast_energy
from voltaic.plans.common import TELEMETRY_SQL_COLUMNS, dround, load, utc

TRIP_COLUMNS = ("trip_id", "vehicle_id", "trip_date", "distance_km", "energy_kwh",
                "avg_speed_kmh", "battery_temp_c", "regen_kwh")


# ------------------------------------------------------------ telemetry jobs

def low_battery_readings(spark: SparkSession, data_dir: str, threshold: float = 30,
                         inclusive: bool = True) -> DataFrame:
    """Readings at or below a battery level (no range rule, nulls never kept)."""
    return ops.low_battery(load(spark, data_dir, "telemetry"), threshold, inclusive)


LOW_BATTERY_READINGS_SQL = f"SELECT {TELEMETRY_SQL_COLUMNS} FROM telemetry WHERE battery_pct <= 30"


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average battery and reading count per location over raw telemetry."""
    return ops.location_summary(load(spark, data_dir, "telemetry", ["location", "battery_pct"]))


LOCATION_SUMMARY_SQL = f"""
SELECT location, {dround('avg(battery_pct)', 1)} AS avg_battery, count(*) AS log_count
FROM telemetry GROUP BY location
ORDER BY avg_battery ASC NULLS FIRST, location ASC NULLS FIRST
"""


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed for each UTC hour of the day."""
    return ops.speed_by_hour(load(spark, data_dir, "telemetry", ["timestamp", "speed_kmh"]))


SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour({utc('timestamp')}) AS INTEGER) AS hour, avg(speed_kmh) AS avg_speed_kmh,
       count(*) AS readings
FROM telemetry GROUP BY 1 ORDER BY 1
"""


def readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per UTC calendar month."""
    return ops.readings_by_month(load(spark, data_dir, "telemetry", ["timestamp"]))


READINGS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {utc('timestamp')}) AS DATE) AS month, count(*) AS readings
FROM telemetry GROUP BY 1 ORDER BY 1
"""


def telemetry_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` readings by log id."""
    return ops.preview(load(spark, data_dir, "telemetry"), n, ["log_id"])


TELEMETRY_PREVIEW_SQL = f"SELECT {TELEMETRY_SQL_COLUMNS} FROM telemetry ORDER BY log_id LIMIT 10"


def late_reading_report(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Per reading day: late arrivals (received more than ``delay`` after the reading)."""
    return ops.late_reading_report(
        load(spark, data_dir, "telemetry", ["timestamp", "received_at"]), delay_seconds)


LATE_READING_REPORT_SQL = f"""
WITH l AS (
  SELECT CAST({utc('timestamp')} AS DATE) AS reading_date,
         epoch_us(received_at) - epoch_us(timestamp) AS lag_us
  FROM telemetry)
SELECT reading_date, count(*) AS readings,
       count(*) FILTER (WHERE lag_us > 600000000) AS late_readings,
       {dround('count(*) FILTER (WHERE lag_us > 600000000) * 100.0 / count(*)', 2)} AS late_pct,
       CAST(trunc(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY reading_date ORDER BY reading_date
"""


def vehicle_battery_daily(spark: SparkSession, data_dir: str, threshold: float = 30) -> DataFrame:
    """Per vehicle and day: valid readings, battery min/mean/max and low readings."""
    return ops.vehicle_battery_daily(
        load(spark, data_dir, "telemetry", ["vehicle_id", "timestamp", "battery_pct"]), threshold)


VEHICLE_BATTERY_DAILY_SQL = f"""
SELECT vehicle_id, CAST({utc('timestamp')} AS DATE) AS reading_date, count(*) AS readings,
       min(battery_pct) AS min_battery, avg(battery_pct) AS avg_battery,
       max(battery_pct) AS max_battery,
       count(*) FILTER (WHERE battery_pct <= 30) AS low_readings
FROM telemetry WHERE battery_pct BETWEEN 0 AND 100
GROUP BY 1, 2
"""


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with each delivered reading once."""
    return ops.dedup_readings(load(spark, data_dir, "telemetry"))


TELEMETRY_DEDUP_SQL = f"SELECT DISTINCT {TELEMETRY_SQL_COLUMNS} FROM telemetry"


def unknown_vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids in telemetry or trips missing from the fleet master."""
    return ops.unknown_vehicles(load(spark, data_dir, "telemetry", ["vehicle_id", "timestamp"]),
                                load(spark, data_dir, "trips", ["vehicle_id"]),
                                load(spark, data_dir, "fleet", ["vehicle_id"]))


UNKNOWN_VEHICLE_REPORT_SQL = f"""
WITH t AS (SELECT vehicle_id, count(*) AS telemetry_rows, min({utc('timestamp')}) AS first_seen
           FROM telemetry GROUP BY 1),
     r AS (SELECT vehicle_id, count(*) AS trip_rows FROM trips GROUP BY 1)
SELECT coalesce(t.vehicle_id, r.vehicle_id) AS vehicle_id,
       coalesce(t.telemetry_rows, 0) AS telemetry_rows, coalesce(r.trip_rows, 0) AS trip_rows,
       t.first_seen
FROM t FULL OUTER JOIN r ON t.vehicle_id = r.vehicle_id
WHERE coalesce(t.vehicle_id, r.vehicle_id) NOT IN (SELECT vehicle_id FROM fleet)
"""


# ----------------------------------------------------------------- trip jobs

def trip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with kWh/km and Wh/km."""
    return ops.with_efficiency(load(spark, data_dir, "trips", TRIP_COLUMNS))


TRIP_EFFICIENCY_SQL = """
SELECT *, CASE WHEN distance_km <> 0
               THEN CAST(energy_kwh AS DOUBLE) / CAST(distance_km AS DOUBLE) END AS kwh_per_km,
          CASE WHEN distance_km <> 0
               THEN CAST(energy_kwh AS DOUBLE) / CAST(distance_km AS DOUBLE) * 1000 END AS wh_per_km
FROM trips
"""


def trips_with_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with their vehicle's model, year, capacity and drivetrain."""
    return ops.trips_with_vehicle(load(spark, data_dir, "trips", TRIP_COLUMNS),
                                  load(spark, data_dir, "fleet"))


TRIPS_WITH_VEHICLE_SQL = """
SELECT t.*, f.model, f.year, f.battery_kwh, f.drivetrain
FROM trips t JOIN fleet f ON t.vehicle_id = f.vehicle_id
"""


def average_distance_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance per vehicle model."""
    return ops.average_distance_by_model(
        load(spark, data_dir, "trips", ["vehicle_id", "distance_km", "energy_kwh"]),
        load(spark, data_dir, "fleet", ["vehicle_id", "model"]))


AVERAGE_DISTANCE_BY_MODEL_SQL = """
SELECT f.model, avg(CAST(t.distance_km AS DOUBLE)) AS avg_distance_km, count(*) AS trips
FROM trips t JOIN fleet f ON t.vehicle_id = f.vehicle_id GROUP BY f.model
"""


def fleet_average_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide mean trip distance over all trips."""
    return ops.fleet_average_distance(load(spark, data_dir, "trips", ["distance_km"]))


FLEET_AVERAGE_DISTANCE_SQL = """
SELECT avg(CAST(distance_km AS DOUBLE)) AS avg_distance_km, count(*) AS trips,
       count(*) FILTER (WHERE distance_km IS NULL) AS null_distance_trips
FROM trips
"""


def efficiency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """kWh/km per model, as ratio of sums and as mean of per-trip ratios."""
    return ops.efficiency_by_model(
        load(spark, data_dir, "trips", ["vehicle_id", "distance_km", "energy_kwh"]),
        load(spark, data_dir, "fleet", ["vehicle_id", "model"]))


_USABLE = "t.energy_kwh IS NOT NULL AND t.distance_km > 0"
EFFICIENCY_BY_MODEL_SQL = f"""
SELECT f.model,
       CAST(sum(t.energy_kwh) FILTER (WHERE {_USABLE}) AS DOUBLE)
         / CAST(sum(t.distance_km) FILTER (WHERE {_USABLE}) AS DOUBLE) AS kwh_per_km_ratio,
       avg(CAST(t.energy_kwh AS DOUBLE) / CAST(t.distance_km AS DOUBLE))
         FILTER (WHERE {_USABLE}) AS kwh_per_km_mean,
       count(*) FILTER (WHERE {_USABLE}) AS usable_trips,
       count(*) AS trips
FROM trips t JOIN fleet f ON t.vehicle_id = f.vehicle_id GROUP BY f.model
"""


def most_efficient_model(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` models with the lowest energy use per km."""
    return ops.most_efficient_models(
        load(spark, data_dir, "trips", ["vehicle_id", "distance_km", "energy_kwh"]),
        load(spark, data_dir, "fleet", ["vehicle_id", "model"]), k)


MOST_EFFICIENT_MODEL_SQL = f"""
WITH e AS ({EFFICIENCY_BY_MODEL_SQL})
SELECT CAST(row_number() OVER (ORDER BY kwh_per_km_ratio, model) AS INTEGER) AS rank,
       model, kwh_per_km_ratio, usable_trips
FROM e WHERE model IS NOT NULL AND usable_trips > 0
ORDER BY kwh_per_km_ratio, model LIMIT 1
"""


def most_efficient_vehicles(spark: SparkSession, data_dir: str, k: int = 10,
                            min_trips: int = 5) -> DataFrame:
    """The ``k`` vehicles with the lowest kWh/km over at least ``min_trips`` usable trips."""
    return ops.most_efficient_vehicles(
        load(spark, data_dir, "trips", ["vehicle_id", "distance_km", "energy_kwh"]), k, min_trips)


MOST_EFFICIENT_VEHICLES_SQL = """
WITH v AS (
  SELECT vehicle_id, CAST(sum(energy_kwh) AS DOUBLE) / CAST(sum(distance_km) AS DOUBLE) AS kwh_per_km,
         count(*) AS usable_trips
  FROM trips WHERE energy_kwh IS NOT NULL AND distance_km > 0 GROUP BY vehicle_id
  HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY kwh_per_km, vehicle_id) AS INTEGER) AS rank,
       vehicle_id, kwh_per_km, usable_trips
FROM v ORDER BY kwh_per_km, vehicle_id LIMIT 10
"""


def battery_temp_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and maximum battery temperature over trips."""
    return ops.battery_temp_by_day(load(spark, data_dir, "trips", ["trip_date", "battery_temp_c"]))


BATTERY_TEMP_BY_DAY_SQL = """
SELECT trip_date, avg(CAST(battery_temp_c AS DOUBLE)) AS avg_battery_temp_c,
       max(battery_temp_c) AS max_battery_temp_c, count(*) AS trips
FROM trips GROUP BY trip_date ORDER BY trip_date
"""


def hot_battery_days(spark: SparkSession, data_dir: str, min_temp: float = 40.0) -> DataFrame:
    """Days on which some trip's battery temperature reached ``min_temp``."""
    return ops.battery_temp_by_day(
        load(spark, data_dir, "trips", ["trip_date", "battery_temp_c"]), min_temp)


HOT_BATTERY_DAYS_SQL = """
SELECT trip_date, avg(CAST(battery_temp_c AS DOUBLE)) AS avg_battery_temp_c,
       max(battery_temp_c) AS max_battery_temp_c, count(*) AS trips,
       count(*) FILTER (WHERE battery_temp_c >= 40.0) AS hot_trips
FROM trips GROUP BY trip_date HAVING max(battery_temp_c) >= 40.0 ORDER BY trip_date
"""


def hottest_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` distinct trips with the highest battery temperature."""
    return ops.hottest_trips(
        load(spark, data_dir, "trips", ["trip_id", "vehicle_id", "trip_date", "battery_temp_c"]), k)


HOTTEST_TRIPS_SQL = """
WITH d AS (SELECT DISTINCT trip_id, vehicle_id, trip_date, battery_temp_c FROM trips)
SELECT CAST(row_number() OVER (ORDER BY battery_temp_c DESC NULLS LAST, trip_id) AS INTEGER) AS rank,
       trip_id, vehicle_id, trip_date, battery_temp_c
FROM d ORDER BY battery_temp_c DESC NULLS LAST, trip_id LIMIT 10
"""


def top_distance_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most total distance."""
    return ops.top_distance_vehicles(load(spark, data_dir, "trips", ["vehicle_id", "distance_km"]), k)


TOP_DISTANCE_VEHICLES_SQL = """
WITH v AS (SELECT vehicle_id, CAST(sum(distance_km) AS DECIMAL(15,1)) AS total_distance_km,
                  count(*) AS trips FROM trips GROUP BY vehicle_id)
SELECT CAST(row_number() OVER (ORDER BY total_distance_km DESC NULLS LAST, vehicle_id) AS INTEGER)
         AS rank, vehicle_id, total_distance_km, trips
FROM v ORDER BY total_distance_km DESC NULLS LAST, vehicle_id LIMIT 10
"""


def daily_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance, energy, regen and efficiency per vehicle model."""
    return ops.daily_fleet_kpis(
        load(spark, data_dir, "trips",
             ["trip_date", "vehicle_id", "distance_km", "energy_kwh", "regen_kwh"]),
        load(spark, data_dir, "fleet", ["vehicle_id", "model"]))


DAILY_FLEET_KPIS_SQL = f"""
SELECT t.trip_date, f.model, count(*) AS trips, count(DISTINCT t.vehicle_id) AS vehicles,
       CAST(sum(t.distance_km) AS DECIMAL(15,1)) AS distance_km,
       CAST(sum(t.energy_kwh) AS DECIMAL(14,1)) AS energy_kwh,
       CAST(sum(t.regen_kwh) AS DECIMAL(13,1)) AS regen_kwh,
       CAST(sum(t.energy_kwh) FILTER (WHERE {_USABLE}) AS DOUBLE)
         / CAST(sum(t.distance_km) FILTER (WHERE {_USABLE}) AS DOUBLE) AS kwh_per_km
FROM trips t JOIN fleet f ON t.vehicle_id = f.vehicle_id GROUP BY 1, 2
"""


def trip_energy_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Trips with unusual energy use for their model, for maintenance follow-up."""
    return ops.trip_energy_outliers(
        load(spark, data_dir, "trips", ["trip_id", "vehicle_id", "trip_date", "distance_km",
                                        "energy_kwh"]),
        load(spark, data_dir, "fleet", ["vehicle_id", "model"]), threshold)


def list_vehicles(spark: SparkSession, data_dir: str,
                  ids: Sequence[str] | None = None) -> DataFrame:
    """Vehicles with model and year; all of them unless ``ids`` is given."""
    return ops.list_vehicles(load(spark, data_dir, "fleet", ["vehicle_id", "model", "year"]), ids)


LIST_VEHICLES_SQL = "SELECT vehicle_id, model, year FROM fleet"


def vehicle_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery, range, temperature, last trip and efficiency of every fleet vehicle."""
    return ops.vehicle_status(
        load(spark, data_dir, "fleet", ["vehicle_id", "model", "battery_kwh"]),
        load(spark, data_dir, "telemetry", ["vehicle_id", "battery_pct", "timestamp", "log_id"]),
        load(spark, data_dir, "trips", ["vehicle_id", "trip_date", "trip_id", "battery_temp_c",
                                        "distance_km", "energy_kwh"]))


VEHICLE_STATUS_REPORT_SQL = f"""
WITH r AS (
  SELECT vehicle_id, battery_pct AS pct FROM (
    SELECT vehicle_id, battery_pct,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, log_id DESC) AS rn
    FROM telemetry WHERE battery_pct BETWEEN 0 AND 100) WHERE rn = 1),
t AS (
  SELECT vehicle_id, battery_temp_c, distance_km, energy_kwh FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY trip_date DESC, trip_id DESC) AS rn
    FROM trips) WHERE rn = 1),
j AS (
  SELECT f.vehicle_id, f.model, f.battery_kwh, r.pct, t.battery_temp_c, t.distance_km,
         CASE WHEN t.distance_km <> 0
              THEN CAST(t.energy_kwh AS DOUBLE) / CAST(t.distance_km AS DOUBLE) END AS eff
  FROM fleet f LEFT JOIN r ON f.vehicle_id = r.vehicle_id
               LEFT JOIN t ON f.vehicle_id = t.vehicle_id)
SELECT vehicle_id, model, {dround('pct', 1)} AS battery_pct,
       {dround('CASE WHEN eff <> 0 THEN battery_kwh * pct / 100 / eff END', 0)} AS range_km,
       CAST(round(battery_temp_c, 1) AS DOUBLE) AS battery_temp_c,
       CAST(round(distance_km, 1) AS DOUBLE) AS last_trip_km,
       {dround('eff', 3)} AS efficiency_kwh_per_km
FROM j
"""


def trip_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy that each trip of the last two weeks was to need, from what was known before departure."""
    return forecast_energy(load(spark, data_dir, "trips", ["trip_id", "vehicle_id", "trip_date", "distance_km",
                                                          "energy_kwh"]),
                           load(spark, data_dir, "fleet", ["vehicle_id", "model"]))
