"""Helpers shared by the jobs: table loading in a UTC session, principals."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltaic.operators.governance import ADMINS, PII_READERS, principal
from voltaic.session import use_utc
from voltaic.sources.tables import read_table

# Callers the ready-made jobs run as: an analyst with no special group,
# an administrator, and a member of the personal-data readers group.
ANALYST = principal("analyst@ops.example")
ADMIN = principal("admin@ops.example", [ADMINS])
PII_READER = principal("auditor@ops.example", [PII_READERS])


def folder_key(data_dir: str) -> str:
    """A short stable name for a data folder, to keep tables derived from it apart."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def load(spark: SparkSession, data_dir: str, name: str,
         columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table of ``data_dir`` in a session that renders times in UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name, columns)


# DuckDB reference SQL helpers.  Timestamps read from Parquet are
# time-zone aware there, so every calendar field is taken in UTC, and
# doubles are rounded through DECIMAL(38,10) so ties round half away from
# zero on the decimal value, as Spark does.
def utc(col: str) -> str:
    return f"({col} AT TIME ZONE 'UTC')"


def dround(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {places}) AS DOUBLE)"


# Telemetry's columns with both times as plain UTC timestamps, as Spark
# returns them in a UTC session.
TELEMETRY_SQL_COLUMNS = ("log_id, vehicle_id, location, battery_pct, speed_kmh, temperature_c, "
                         f"{utc('timestamp')} AS timestamp, {utc('received_at')} AS received_at")
