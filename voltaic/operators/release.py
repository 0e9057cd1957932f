"""Promoting the fleet's staging tables to production as one release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.functions.columns import valid_battery
from voltaic.functions.lookup import bounded_broadcast
from voltaic.sources.releases import OUTCOME, Notes, publish

RELEASED = "released"


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest by all columns, whatever the order of arrival.  Rows without a key all stay."""
    rest = [c for c in df.columns if c != key]
    chosen = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*rest)).alias("__row"))
    return (chosen.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in df.columns])
            .unionByName(df.where(F.col(key).isNull())))


def with_outcome(df: DataFrame, fleet: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``df`` with its outcome: "released", or the names of the rules that a row breaks.

    A vehicle that isn't in ``fleet`` breaks a rule of its own.
    """
    known = (fleet.select(F.col("vehicle_id").alias("__known")).where("__known is not null").distinct())
    joined = df.join(bounded_broadcast(known), F.col("vehicle_id") == F.col("__known"), "left")
    broken = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(reason)) for reason, rule in
              {**rules, "unknown vehicle": F.col("__known").isNotNull()}.items()]
    reasons = F.concat_ws(", ", *broken)
    return joined.select(*[df[c] for c in df.columns],
                         F.when(reasons == "", RELEASED).otherwise(reasons).alias(OUTCOME))


def release_fleet(telemetry: DataFrame, fleet: DataFrame, trips: DataFrame, root: str,
                  notes: Mapping[str, Notes]) -> DataFrame:
    """Publish the three tables below ``root`` together: ``table_name, staged, copies, quarantined, released``.

    Of rows with the same ``log_id`` or ``trip_id`` one stays.  Readings without a battery level from 0 to 100, and
    readings and trips of vehicles that aren't in ``fleet``, are held back with their reasons.
    """
    staged = {"telemetry": telemetry, "fleet": fleet, "trips": trips}
    checked = {
        "telemetry": with_outcome(one_per_key(telemetry, "log_id"), fleet, {"battery level": valid_battery()}),
        "fleet": fleet.withColumn(OUTCOME, F.lit(RELEASED)),
        "trips": with_outcome(one_per_key(trips, "trip_id"), fleet, {}),
    }
    spark = telemetry.sparkSession
    counts = publish(spark, root, checked, [RELEASED], notes)
    rows = []
    for name, df in staged.items():
        before, kept, released = df.count(), sum(counts[name].values()), counts[name].get(RELEASED, 0)
        rows.append((name, before, before - kept, kept - released, released))
    return spark.createDataFrame(rows, "table_name string, staged bigint, copies bigint, quarantined bigint, "
                                       "released bigint")
