"""Governance and data-quality jobs over telemetry, and table row counts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from voltaic.operators import fleet
from voltaic.operators import governance as gov
from voltaic.operators import quality
from voltaic.plans.common import (ADMIN, ANALYST, TELEMETRY_SQL_COLUMNS, dround, folder_key,
                                  load, utc)
from voltaic.session import work_path
from voltaic.sources.tables import PROJECT_TABLES

TOKYO_FILTER = f"location = '{gov.DEFAULT_VISIBLE_LOCATION}'"


# ------------------------------------------------------------ policy views

def row_filter_view(spark: SparkSession, data_dir: str,
                    who: gov.Principal = ANALYST) -> DataFrame:
    """Telemetry as ``who`` sees it under the location row filter."""
    return gov.filter_rows(load(spark, data_dir, "telemetry"), gov.DEFAULT_ROW_FILTER, who)


ROW_FILTER_VIEW_SQL = f"SELECT {TELEMETRY_SQL_COLUMNS} FROM telemetry WHERE {TOKYO_FILTER}"


def column_mask_view(spark: SparkSession, data_dir: str,
                     who: gov.Principal = ANALYST) -> DataFrame:
    """Telemetry with the vehicle id masked unless ``who`` is an administrator."""
    return gov.mask_columns(load(spark, data_dir, "telemetry"), [gov.DEFAULT_MASK], who)


_MASKED_COLUMNS = (f"log_id, '{gov.VEHICLE_ID_MASK}' AS vehicle_id, location, battery_pct, "
                   f"speed_kmh, temperature_c, {utc('timestamp')} AS timestamp, "
                   f"{utc('received_at')} AS received_at")
COLUMN_MASK_VIEW_SQL = f"SELECT {_MASKED_COLUMNS} FROM telemetry"


def governed_view(spark: SparkSession, data_dir: str, who: gov.Principal = ANALYST,
                  policies=("row_filter", "mask")) -> DataFrame:
    """One uncopied telemetry table through the row filter and the id mask."""
    return gov.governed(load(spark, data_dir, "telemetry"), who, policies)


GOVERNED_VIEW_SQL = f"SELECT {_MASKED_COLUMNS} FROM telemetry WHERE {TOKYO_FILTER}"


def tag_masked_view(spark: SparkSession, data_dir: str, who: gov.Principal = ANALYST,
                    tags: gov.Tags = gov.DEFAULT_TELEMETRY_TAGS) -> DataFrame:
    """Telemetry with every column tagged as personal data masked for ``who``."""
    return gov.mask_by_tag(load(spark, data_dir, "telemetry"), who, tags)


TAG_MASKED_VIEW_SQL = f"""
SELECT log_id, '{gov.PII_MASK}' AS vehicle_id, '{gov.PII_MASK}' AS location, battery_pct,
       speed_kmh, temperature_c, {utc('timestamp')} AS timestamp,
       {utc('received_at')} AS received_at
FROM telemetry
"""


def location_counts(spark: SparkSession, data_dir: str,
                    who: gov.Principal = ANALYST) -> DataFrame:
    """Readings per location as ``who`` sees them through the row filter."""
    visible = gov.filter_rows(load(spark, data_dir, "telemetry", ["location"]),
                              gov.DEFAULT_ROW_FILTER, who)
    return fleet.location_counts(visible)


LOCATION_COUNTS_SQL = f"SELECT location, count(*) AS cnt FROM telemetry WHERE {TOKYO_FILTER} GROUP BY 1"


def governed_battery_by_location(spark: SparkSession, data_dir: str,
                                 who: gov.Principal = ANALYST) -> DataFrame:
    """Average battery per location on the governed, quality-checked telemetry."""
    silver = quality.expect_or_drop(
        load(spark, data_dir, "telemetry", ["vehicle_id", "location", "battery_pct"]),
        quality.telemetry_rules())
    return fleet.location_summary(gov.governed(silver, who)).select(
        "location", "avg_battery", "log_count")


GOVERNED_BATTERY_BY_LOCATION_SQL = f"""
SELECT location, {dround('avg(battery_pct)', 1)} AS avg_battery, count(*) AS log_count
FROM telemetry WHERE battery_pct BETWEEN 0 AND 100 AND {TOKYO_FILTER}
GROUP BY location ORDER BY avg_battery, location
"""


def governed_battery_by_location_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The administrators' view of the governed battery summary (every location)."""
    return governed_battery_by_location(spark, data_dir, ADMIN)


# ---------------------------------------------------------------- quality

def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passing and failing telemetry rows per named quality rule."""
    return quality.expectation_report(load(spark, data_dir, "telemetry", ["battery_pct"]),
                                      quality.telemetry_rules())


EXPECTATION_REPORT_SQL = f"""
SELECT 'valid_battery' AS rule,
       count(*) FILTER (WHERE battery_pct BETWEEN 0 AND 100) AS passed,
       count(*) FILTER (WHERE NOT coalesce(battery_pct BETWEEN 0 AND 100, false)) AS failed,
       {dround('count(*) FILTER (WHERE NOT coalesce(battery_pct BETWEEN 0 AND 100, false)) * 100.0 / count(*)', 2)}
         AS failed_pct
FROM telemetry
"""


def column_profile(spark: SparkSession, data_dir: str,
                   comments: Mapping[str, str] | None = None) -> DataFrame:
    """Data dictionary with statistics for the telemetry table."""
    return quality.profile(load(spark, data_dir, "telemetry"), comments)


def _profile_sql() -> str:
    def text(expr: str, kind: str) -> str:
        if kind == "timestamp":
            # Spark renders timestamps without a zone and trims a zero fraction.
            s = f"strftime({expr} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"
            return f"regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', '')"
        return f"CAST({expr} AS VARCHAR)"
    kinds = [("log_id", "string"), ("vehicle_id", "string"), ("location", "string"),
             ("battery_pct", "double"), ("speed_kmh", "int"), ("temperature_c", "double"),
             ("timestamp", "timestamp"), ("received_at", "timestamp")]
    parts = []
    for i, (c, kind) in enumerate(kinds):
        parts.append(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, '{kind}' AS data_type, "
            f"CAST(NULL AS VARCHAR) AS comment, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(DISTINCT {c}) AS distinct_count, {text(f'min({c})', kind)} AS min_value, "
            f"{text(f'max({c})', kind)} AS max_value FROM telemetry")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every project table, as the load checks print them."""
    counts = [quality.row_count(load(spark, data_dir, name))
              .select(F.lit(name).alias("table_name"), "cnt") for name in PROJECT_TABLES]
    return reduce(DataFrame.unionByName, counts)


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS cnt FROM {name}" for name in PROJECT_TABLES)


# ------------------------------------------------------------- loading

# The vehicle_logs table: seven declared fields, none of them nullable.
VEHICLE_LOGS_SCHEMA = StructType([
    StructField("log_id", StringType(), False),
    StructField("vehicle_id", StringType(), False),
    StructField("location", StringType(), False),
    StructField("battery_pct", DoubleType(), False),
    StructField("speed_kmh", IntegerType(), False),
    StructField("temperature_c", DoubleType(), False),
    StructField("timestamp", TimestampType(), False),
])


def vehicle_logs_load(spark: SparkSession, data_dir: str, target: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Load telemetry into vehicle_logs under its non-null schema.

    Rows with a null in a declared field go to the quarantine table with
    the names of those fields.  Both tables are replaced whole on each run.
    """
    base = work_path(spark, "tables", folder_key(data_dir))
    target = target or f"{base}/vehicle_logs"
    quarantine = quarantine or f"{base}/vehicle_logs_quarantine"
    loaded, rejected = quality.split_non_null(load(spark, data_dir, "telemetry"),
                                              VEHICLE_LOGS_SCHEMA)
    loaded.write.mode("overwrite").parquet(target)
    rejected.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(target)


VEHICLE_LOGS_LOAD_SQL = f"""
SELECT log_id, vehicle_id, location, battery_pct, speed_kmh, temperature_c,
       {utc('timestamp')} AS timestamp
FROM telemetry
WHERE log_id IS NOT NULL AND vehicle_id IS NOT NULL AND location IS NOT NULL
  AND battery_pct IS NOT NULL AND speed_kmh IS NOT NULL AND temperature_c IS NOT NULL
  AND timestamp IS NOT NULL
"""
