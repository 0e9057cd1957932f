"""Charging sessions, battery health, charger load and real range from charge-monitor readings.

Sessions and driving steps follow from the order of a vehicle's readings.  One vehicle may send a
large share of all readings, so no task orders a whole vehicle: its readings are cut into pieces of
a day, each piece is worked on alone, and only what touches a piece's border (two rows at most) meets the
neighbouring pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import valid_battery

PIECE_SECONDS = 86_400
SLOT = "hour"


def _pieces(signals: DataFrame, seconds: int) -> tuple[DataFrame, Window]:
    """Readings with their piece, and the window that orders a piece; repeated deliveries go."""
    place = F.floor(F.unix_seconds("timestamp") / seconds)
    in_piece = Window.partitionBy("vehicle_id", "piece").orderBy("timestamp", "signal_id")
    # Copies of a reading share its time, so they stand next to each other.
    copy = F.lag("signal_id").over(in_piece) == F.col("signal_id")
    return (signals.withColumn("piece", place).withColumn("copy", F.coalesce(copy, F.lit(False)))
            .where(~F.col("copy")).drop("copy")), in_piece


def _merged(*, energy: Column, readings: Column) -> list[Column]:
    """Aggregates that describe a run; applied to parts of a run they describe the whole."""
    return [F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.min("place").alias("place"),
            F.min("low").alias("low"), F.max("high").alias("high"),
            F.sum(energy).alias("energy_kwh"), F.sum(readings).alias("readings")]


def charging_sessions(signals: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """One row per unbroken run of charging readings of a vehicle.

    ``signals`` needs ``signal_id, vehicle_id, timestamp, location, battery_pct, charging, charge_kwh``.
    Readings that don't say whether the vehicle charges are ignored.  ``start_pct`` and ``end_pct`` are the
    earliest and latest battery levels within 0..100, ``location`` the earliest one given.
    """
    known, in_piece = _pieces(signals.where(F.col("charging").isNotNull()), piece_seconds)
    turned = F.coalesce(F.lag("charging").over(in_piece) != F.col("charging"), F.lit(False))
    at = [F.col("timestamp"), F.col("signal_id")]
    level = F.when(valid_battery(), F.struct(*at, "battery_pct"))
    runs = (known.withColumn("turned", turned)
            .withColumn("run", F.sum(F.col("turned").cast("int")).over(in_piece))
            .select("vehicle_id", "piece", "run", "charging", F.struct(*at).alias("first"),
                    F.col("timestamp").alias("ended_at"),
                    F.when(F.col("location").isNotNull(), F.struct(*at, "location")).alias("place"),
                    level.alias("low"), level.alias("high"), "charge_kwh")
            .groupBy("vehicle_id", "piece", "run", "charging")
            .agg(*_merged(energy=F.col("charge_kwh"), readings=F.lit(1)))
            .withColumn("last_run", F.max("run").over(Window.partitionBy("vehicle_id", "piece"))))
    at_border = (F.col("run") == 0) | (F.col("run") == F.col("last_run"))
    # Of these there are two per vehicle and piece at most, so a vehicle's fit into one task.
    in_vehicle = Window.partitionBy("vehicle_id").orderBy("piece", "run")
    goes_on = (F.col("charging") & F.lag("charging").over(in_vehicle)
               & (F.lag("piece").over(in_vehicle) != F.col("piece")))
    joined = (runs.where(at_border)
              .withColumn("fresh", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
              .withColumn("session", F.sum("fresh").over(in_vehicle))
              .where("charging").groupBy("vehicle_id", "session")
              .agg(*_merged(energy=F.col("energy_kwh"), readings=F.col("readings"))).drop("session"))
    whole = runs.where(F.col("charging") & ~at_border).select(joined.columns)
    return whole.unionByName(joined).select(
        F.col("first.signal_id").alias("session_id"), "vehicle_id", F.col("first.timestamp").alias("started_at"),
        "ended_at", F.col("place.location").alias("location"), F.col("low.battery_pct").alias("start_pct"),
        F.col("high.battery_pct").alias("end_pct"), F.col("energy_kwh").cast("decimal(17,3)").alias("energy_kwh"),
        "readings")


def battery_health(sessions: DataFrame, fleet: DataFrame) -> DataFrame:
    """Usable capacity per vehicle, from what its sessions charged and gained, against the rated one."""
    gain = F.col("end_pct") - F.col("start_pct")
    per_vehicle = (sessions.where(F.col("energy_kwh").isNotNull() & (gain > 0)).groupBy("vehicle_id")
                   .agg(F.count(F.lit(1)).alias("sessions"), F.sum("energy_kwh").cast("double").alias("energy_kwh"),
                        F.sum(gain).alias("gain")))
    capacity = 100 * F.col("energy_kwh") / F.col("gain")
    return (per_vehicle.join(fleet.select("vehicle_id", F.col("battery_kwh").cast("double").alias("rated_kwh")),
                             "vehicle_id", "left")
            .select("vehicle_id", "sessions", "energy_kwh", capacity.alias("capacity_kwh"), "rated_kwh",
                    F.try_divide(100 * capacity, F.col("rated_kwh")).alias("health_pct")))


def charger_peak_load(sessions: DataFrame) -> DataFrame:
    """Most vehicles that charged at one moment, per location and UTC day.

    Sessions are cut at full hours, and each hour's peak is found alone.  Both ends of a
    session count as charging, so at equal times arrivals go before departures.
    """
    slots = F.explode(F.sequence(F.date_trunc(SLOT, "started_at"), F.date_trunc(SLOT, "ended_at"),
                                 F.expr(f"INTERVAL 1 {SLOT}")))
    cut = (sessions.select("location", "started_at", "ended_at", slots.alias("slot"))
           .withColumn("slot_end", F.col("slot") + F.expr(f"INTERVAL 1 {SLOT}"))
           .withColumn("from", F.greatest("started_at", "slot"))
           .withColumn("to", F.least("ended_at", "slot_end")))
    day = F.to_date("slot")
    first_today = F.col("slot") == F.greatest(F.date_trunc(SLOT, "started_at"), F.date_trunc("day", "slot"))
    totals = cut.groupBy("location", day.alias("day")).agg(
        F.count_if(first_today).alias("sessions"),
        (F.sum(F.unix_micros("to") - F.unix_micros("from")) / 3.6e9).alias("charging_hours"))
    leaves = F.when(F.col("ended_at") < F.col("slot_end"), F.struct(F.col("to").alias("at"), F.lit(-1).alias("step")))
    moves = (cut.select("location", "slot", F.explode(F.array_compact(F.array(
        F.struct(F.col("from").alias("at"), F.lit(1).alias("step")), leaves))).alias("move"))
        .groupBy("location", "slot", "move.at", "move.step").agg(F.sum("move.step").alias("change")))
    in_slot = Window.partitionBy("location", "slot").orderBy("at", F.desc("step"))
    peaks = (moves.withColumn("load", F.sum("change").over(in_slot)).where("step > 0")
             .groupBy("location", day.alias("day"))
             .agg(F.max(F.struct("load", (-F.unix_micros("at")).alias("earliest"))).alias("peak")))
    same = totals["location"].eqNullSafe(peaks["location"]) & (totals["day"] == peaks["day"])
    return totals.join(peaks, same).select(
        totals["location"], totals["day"], "sessions", F.col("peak.load").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"), "charging_hours")


def real_range_by_model(signals: DataFrame, fleet: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Kilometres that a full charge really gives, per vehicle model and month.

    Each two successive readings of a vehicle are a step.  Steps while driving, where the odometer
    doesn't fall and the battery doesn't rise, give distance and use.
    """
    usable = signals.where(F.col("charging").isNotNull() & F.col("odometer_km").isNotNull() & valid_battery())
    known, in_piece = _pieces(usable.select("signal_id", "vehicle_id", "timestamp", "charging", "odometer_km",
                                            "battery_pct"), piece_seconds)
    reading = F.struct("timestamp", "signal_id", "charging", "odometer_km", "battery_pct")
    within = known.select("vehicle_id", F.lag(reading).over(in_piece).alias("a"), reading.alias("b"))
    # The last reading of a piece and the first of the next one are a step too.
    in_vehicle = Window.partitionBy("vehicle_id").orderBy("piece")
    across = (known.groupBy("vehicle_id", "piece").agg(F.min(reading).alias("b"), F.max(reading).alias("last"))
              .select("vehicle_id", F.lag("last").over(in_vehicle).alias("a"), "b"))
    driven, used = F.col("b.odometer_km") - F.col("a.odometer_km"), F.col("a.battery_pct") - F.col("b.battery_pct")
    monthly = (within.unionByName(across)
               .where(~F.col("a.charging") & ~F.col("b.charging") & (driven >= 0) & (used >= 0))
               .groupBy("vehicle_id", F.trunc("b.timestamp", "month").alias("month"))
               .agg(F.sum(driven).alias("km"), F.sum(used).alias("used")))
    return (monthly.join(fleet.select("vehicle_id", "model"), "vehicle_id").groupBy("model", "month")
            .agg(F.count(F.lit(1)).alias("vehicles"), F.sum("km").cast("double").alias("driven_km"),
                 F.sum("used").alias("used"))
            .select("model", "month", "vehicles", "driven_km",
                    F.try_divide(100 * F.col("driven_km"), F.col("used")).alias("range_km")))
