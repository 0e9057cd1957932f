"""Jobs of those who answer for the tables: releases to production, personal data, erasure on request."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators.governance import DEFAULT_TELEMETRY_TAGS
from voltaic.operators.privacy import erase_people, personal_columns_of
from voltaic.operators.release import release_fleet
from voltaic.plans.common import folder_key, load
from voltaic.session import work_path
from voltaic.sources.releases import Notes
from voltaic.sources.tables import PROJECT_TABLES

TELEMETRY_NOTES = Notes(
    comment="Readings delivered by the vehicles, one row per reading",
    comments={"battery_pct": "Battery level in percent, 0 to 100", "speed_kmh": "Speed in km/h",
              "temperature_c": "Outside temperature in degrees Celsius"},
    tags=DEFAULT_TELEMETRY_TAGS)

RELEASE_FLEET_TABLES_SQL = """
WITH readings AS (SELECT any_value(vehicle_id) AS vehicle_id, any_value(battery_pct) AS pct
                  FROM telemetry GROUP BY log_id),
journeys AS (SELECT any_value(vehicle_id) AS vehicle_id FROM trips GROUP BY trip_id),
counts AS (
    SELECT 'telemetry' AS table_name, (SELECT count(*) FROM telemetry) AS staged, count(*) AS kept,
           count(*) FILTER (pct BETWEEN 0 AND 100 AND vehicle_id IN (SELECT vehicle_id FROM fleet)) AS released
    FROM readings
    UNION ALL SELECT 'fleet', count(*), count(*), count(*) FROM fleet
    UNION ALL SELECT 'trips', (SELECT count(*) FROM trips), count(*),
           count(*) FILTER (vehicle_id IN (SELECT vehicle_id FROM fleet)) FROM journeys)
SELECT table_name, staged, staged - kept AS copies, kept - released AS quarantined, released FROM counts"""


def release_fleet_tables(spark: SparkSession, data_dir: str, notes: Mapping[str, Notes] | None = None,
                         root: str | None = None) -> DataFrame:
    """Promote telemetry, fleet and trips to production together, and count what was held back.

    Production lies below the shared folder by default; ``voltaic.sources.releases.published`` reads it.
    """
    tables = [load(spark, data_dir, name) for name in ("telemetry", "fleet", "trips")]
    return release_fleet(*tables, root or work_path(spark, "production", folder_key(data_dir)),
                         {"telemetry": TELEMETRY_NOTES} if notes is None else notes)


def find_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the project's tables hold personal data or secrets, and in how many rows."""
    return reduce(DataFrame.unionAll, [personal_columns_of(load(spark, data_dir, name), name)
                                       for name in (*PROJECT_TABLES, "vehicle_signals", "model_answers")])


# Where each table that mentions people names the row's user; replies go by their question.
USER_COLUMNS = {"gateway_usage": "user_name", "gateway_payload": "client_user_id", "questions": "user_name",
                "model_answers": "user_name"}


def erase_user_data(spark: SparkSession, data_dir: str, addresses: Sequence[str] = ("fleet.bot@ops.example",),
                    root: str | None = None) -> DataFrame:
    """Erase people from the gateway logs, questions and answers, and count what went and what was redacted.

    The cleaned tables lie below the shared folder by default; ``voltaic.sources.releases.published`` reads them.
    """
    tables = {name: load(spark, data_dir, name) for name in (*USER_COLUMNS, "model_replies")}
    return erase_people(tables, USER_COLUMNS, root or work_path(spark, "erased", folder_key(data_dir)), addresses)
