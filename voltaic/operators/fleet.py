"""Fleet analytics over telemetry readings, trips and the fleet master.

Skew: one vehicle may send a large share of all readings and trips.  Every
per-vehicle or per-group measure here is an aggregate that Spark splits into
a partial (map-side) and a final step, so a hot key costs one partial row
per input partition, never one giant task.  Joins with the fleet master are
made after trips are reduced to one row per vehicle (or per vehicle and
day), so the join input no longer grows with the trip count and carries no
hot key; the row-level join (``trips_with_vehicle``) is left to adaptive
execution, which broadcasts the fleet side when it is small and splits
skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.columns import as_double_ratio, round_to_double, valid_battery
from voltaic.functions.lookup import bounded_broadcast

def remainder_counts(spark, n: int = 1_000_000, m: int = 7) -> DataFrame:
    """The environment check's group-by: ``id * 2`` and ``id % m`` over a range, counted.

    The doubled column is never used, so Catalyst prunes it away.
    """
    return (spark.range(n).select((F.col("id") * 2).alias("doubled"),
                                  (F.col("id") % m).alias("remainder"))
            .groupBy("remainder").count())


# ---------------------------------------------------------------- telemetry


def low_battery(logs: DataFrame, threshold: float = 30, inclusive: bool = True) -> DataFrame:
    """Readings at (or, with ``inclusive=False``, strictly below) a battery level.

    A null level never qualifies; no range rule applies.
    """
    b = F.col("battery_pct")
    return logs.filter(b <= threshold if inclusive else b < threshold)


def location_summary(logs: DataFrame) -> DataFrame:
    """Average battery (1 place) and reading count per location, lowest first."""
    return (logs.groupBy("location")
            .agg(round_to_double(F.avg("battery_pct"), 1).alias("avg_battery"),
                 F.count(F.lit(1)).alias("log_count"))
            .orderBy(F.col("avg_battery").asc_nulls_first(), F.col("location").asc_nulls_first()))


def location_counts(logs: DataFrame) -> DataFrame:
    """Readings per location."""
    return logs.groupBy("location").agg(F.count(F.lit(1)).alias("cnt"))


def speed_by_hour(logs: DataFrame) -> DataFrame:
    """Mean speed per hour of day (0..23) of the reading time."""
    return (logs.groupBy(F.hour("timestamp").alias("hour"))
            .agg(F.avg(F.col("speed_kmh").cast("double")).alias("avg_speed_kmh"),
                 F.count(F.lit(1)).alias("readings"))
            .orderBy("hour"))


def readings_by_month(logs: DataFrame) -> DataFrame:
    """Readings per calendar month, keyed by the month's first day."""
    return (logs.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"))
            .orderBy("month"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ("log_id",)) -> DataFrame:
    """First ``n`` rows in a stable order (a distributed top-n, not a sort)."""
    return df.orderBy(*order_by).limit(n)


def late_reading_report(logs: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Per reading day: readings, late arrivals, their share and the worst lag."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("timestamp")
    return (logs.select(F.to_date("timestamp").alias("reading_date"), lag_us.alias("lag_us"))
            .groupBy("reading_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("lag_us") > delay_seconds * 1_000_000).alias("late_readings"),
                 F.max("lag_us").alias("max_lag_us"))
            .select("reading_date", "readings", "late_readings",
                    F.round(F.col("late_readings") * 100.0 / F.col("readings"), 2).alias("late_pct"),
                    (F.col("max_lag_us") / 1_000_000).cast("bigint").alias("max_lag_seconds"))
            .orderBy("reading_date"))


def vehicle_battery_daily(logs: DataFrame, threshold: float = 30) -> DataFrame:
    """Per vehicle and UTC day: valid readings, min/mean/max battery, low readings."""
    b = F.col("battery_pct")
    return (logs.filter(valid_battery(b))
            .groupBy("vehicle_id", F.to_date("timestamp").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min(b).alias("min_battery"),
                 F.avg(b).alias("avg_battery"),
                 F.max(b).alias("max_battery"),
                 F.count_if(b <= threshold).alias("low_readings")))


def dedup_readings(logs: DataFrame) -> DataFrame:
    """One row per log_id; copies of a reading are identical, so any one is kept."""
    return logs.dropDuplicates(["log_id"])


def unknown_vehicles(telemetry: DataFrame, trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Vehicle ids used by telemetry or trips but absent from the fleet master.

    Both logs are first reduced to one row per vehicle id, so the outer and
    anti joins run on vehicle-sized inputs.
    """
    t = (telemetry.groupBy("vehicle_id")
         .agg(F.count(F.lit(1)).alias("telemetry_rows"), F.min("timestamp").alias("first_seen")))
    r = trips.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("trip_rows"))
    known = fleet.select("vehicle_id")
    return (t.join(r, "vehicle_id", "full_outer")
            .join(known, "vehicle_id", "left_anti")
            .select("vehicle_id",
                    F.coalesce("telemetry_rows", F.lit(0)).alias("telemetry_rows"),
                    F.coalesce("trip_rows", F.lit(0)).alias("trip_rows"),
                    "first_seen"))


# -------------------------------------------------------------------- trips

def with_efficiency(trips: DataFrame) -> DataFrame:
    """Add kWh/km and Wh/km per trip; null when a value is missing or distance is 0."""
    kwh = as_double_ratio("energy_kwh", "distance_km")
    return trips.withColumns({"kwh_per_km": kwh, "wh_per_km": kwh * 1000})


def trips_with_vehicle(trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Inner many-to-one join of trips to the fleet master on the exact id."""
    return trips.join(fleet.select("vehicle_id", "model", "year", "battery_kwh", "drivetrain"),
                      "vehicle_id", "inner").select(*trips.columns, "model", "year",
                                                    "battery_kwh", "drivetrain")


def _usable(trips: DataFrame) -> DataFrame:
    """Flag trips whose energy is known and distance positive."""
    return trips.withColumn(
        "usable", F.col("energy_kwh").isNotNull() & (F.col("distance_km") > 0))


def _per_vehicle_trip_totals(trips: DataFrame) -> DataFrame:
    """One row per vehicle: distance and energy totals, ratio sums and counts."""
    u = F.col("usable")
    return (_usable(trips).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("distance_sum"),
        F.count("distance_km").alias("distance_n"),
        F.sum(F.when(u, F.col("energy_kwh"))).alias("usable_energy"),
        F.sum(F.when(u, F.col("distance_km"))).alias("usable_distance"),
        F.sum(F.when(u, as_double_ratio("energy_kwh", "distance_km"))).alias("ratio_sum"),
        F.count_if(u).alias("usable_trips")))


def average_distance_by_model(trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Mean trip distance per fleet model (trips of unknown vehicles left out)."""
    per_vehicle = _per_vehicle_trip_totals(trips)
    return (per_vehicle.join(fleet.select("vehicle_id", "model"), "vehicle_id", "inner")
            .groupBy("model")
            .agg(F.try_divide(F.sum("distance_sum").cast("double"),
                              F.sum("distance_n")).alias("avg_distance_km"),
                 F.sum("trips").cast("bigint").alias("trips")))


def fleet_average_distance(trips: DataFrame) -> DataFrame:
    """Fleet-wide mean distance over every trip row, known vehicle or not."""
    d = F.col("distance_km")
    return trips.agg(F.try_divide(F.sum(d).cast("double"), F.count(d)).alias("avg_distance_km"),
                     F.count(F.lit(1)).alias("trips"),
                     F.count_if(d.isNull()).alias("null_distance_trips"))


def efficiency_by_model(trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """kWh/km per model as ratio of sums and as mean of per-trip ratios."""
    per_vehicle = _per_vehicle_trip_totals(trips)
    return (per_vehicle.join(fleet.select("vehicle_id", "model"), "vehicle_id", "inner")
            .groupBy("model")
            .agg(as_double_ratio(F.sum("usable_energy"), F.sum("usable_distance"))
                 .alias("kwh_per_km_ratio"),
                 F.try_divide(F.sum("ratio_sum"), F.sum("usable_trips")).alias("kwh_per_km_mean"),
                 F.sum("usable_trips").cast("bigint").alias("usable_trips"),
                 F.sum("trips").cast("bigint").alias("trips")))


def _ranked(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """Top ``k`` rows by a total order, numbered 1..k.

    The limit is a distributed top-k (``TakeOrderedAndProject``); the
    numbering window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_efficient_models(trips: DataFrame, fleet: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` named models with the lowest kWh/km (ratio of sums)."""
    eff = efficiency_by_model(trips, fleet).filter(
        F.col("model").isNotNull() & (F.col("usable_trips") > 0))
    return _ranked(eff, [F.col("kwh_per_km_ratio").asc(), F.col("model").asc()], k).select(
        F.col("rank").cast("int"), "model", "kwh_per_km_ratio", "usable_trips")


def most_efficient_vehicles(trips: DataFrame, k: int = 10, min_trips: int = 5) -> DataFrame:
    """The ``k`` vehicles with the lowest kWh/km over at least ``min_trips`` usable trips."""
    per_vehicle = (_per_vehicle_trip_totals(trips)
                   .filter(F.col("usable_trips") >= min_trips)
                   .select("vehicle_id", as_double_ratio("usable_energy", "usable_distance")
                           .alias("kwh_per_km"), "usable_trips"))
    return _ranked(per_vehicle, [F.col("kwh_per_km").asc(), F.col("vehicle_id").asc()], k).select(
        F.col("rank").cast("int"), "vehicle_id", "kwh_per_km", "usable_trips")


def battery_temp_by_day(trips: DataFrame, min_temp: float | None = None) -> DataFrame:
    """Daily mean and max battery temperature; with ``min_temp`` only hot days.

    With a threshold, ``hot_trips`` counts that day's trips at or above it.
    """
    t = F.col("battery_temp_c")
    aggs = [F.try_divide(F.sum(t).cast("double"), F.count(t)).alias("avg_battery_temp_c"),
            F.max(t).alias("max_battery_temp_c"),
            F.count(F.lit(1)).alias("trips")]
    if min_temp is not None:
        aggs.append(F.count_if(t >= min_temp).alias("hot_trips"))
    out = trips.groupBy("trip_date").agg(*aggs)
    if min_temp is not None:
        out = out.filter(F.col("max_battery_temp_c") >= min_temp)
    return out.orderBy("trip_date")


def hottest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` trips with the highest battery temperature; copies count once."""
    distinct_trips = trips.select("trip_id", "vehicle_id", "trip_date", "battery_temp_c") \
        .dropDuplicates(["trip_id"])
    return _ranked(distinct_trips,
                   [F.col("battery_temp_c").desc_nulls_last(), F.col("trip_id").asc()], k).select(
        F.col("rank").cast("int"), "trip_id", "vehicle_id", "trip_date", "battery_temp_c")


def top_distance_vehicles(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most total distance (as logged)."""
    per_vehicle = trips.groupBy("vehicle_id").agg(
        F.sum("distance_km").alias("total_distance_km"), F.count(F.lit(1)).alias("trips"))
    return _ranked(per_vehicle, [F.col("total_distance_km").desc_nulls_last(),
                                 F.col("vehicle_id").asc()], k).select(
        F.col("rank").cast("int"), "vehicle_id",
        F.col("total_distance_km").cast("decimal(15,1)"), "trips")


def daily_fleet_kpis(trips: DataFrame, fleet: DataFrame) -> DataFrame:
    """Per trip date and model: trips, vehicles, distance, energy, regen and kWh/km."""
    both = F.col("energy_kwh").isNotNull() & (F.col("distance_km") > 0)
    per_vehicle_day = trips.groupBy("trip_date", "vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("distance_km").alias("distance_km"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("regen_kwh").alias("regen_kwh"),
        F.sum(F.when(both, F.col("energy_kwh"))).alias("e_both"),
        F.sum(F.when(both, F.col("distance_km"))).alias("d_both"))
    return (per_vehicle_day.join(fleet.select("vehicle_id", "model"), "vehicle_id", "inner")
            .groupBy("trip_date", "model")
            .agg(F.sum("trips").cast("bigint").alias("trips"),
                 F.count(F.lit(1)).alias("vehicles"),
                 F.sum("distance_km").cast("decimal(15,1)").alias("distance_km"),
                 F.sum("energy_kwh").cast("decimal(14,1)").alias("energy_kwh"),
                 F.sum("regen_kwh").cast("decimal(13,1)").alias("regen_kwh"),
                 as_double_ratio(F.sum("e_both"), F.sum("d_both")).alias("kwh_per_km")))


def trip_energy_outliers(trips: DataFrame, fleet: DataFrame, threshold: float = 3.5,
                         accuracy: int = 10_000) -> DataFrame:
    """Trips whose kWh/km lies far from their model's norm (robust z-score).

    Per model: the median kWh/km and the median absolute deviation (MAD)
    from it, both by ``percentile_approx`` (bounded memory per model, the
    value at rank ceil(n/2)); a trip is an outlier when
    ``0.6745 * |x - median| / MAD`` exceeds ``threshold``.  Copies of a trip
    count once; trips without a usable ratio or a known model are left out,
    and a model whose MAD is 0 has no score, so flags nothing.  The
    per-model statistics are a small table, broadcast after a size check.
    """
    kwh = as_double_ratio("energy_kwh", "distance_km")
    rated = (trips.dropDuplicates(["trip_id"])
             .join(fleet.select("vehicle_id", "model"), "vehicle_id", "inner")
             .filter(F.col("model").isNotNull())
             .select("trip_id", "vehicle_id", "trip_date", "model", kwh.alias("kwh_per_km"))
             .filter(F.col("kwh_per_km").isNotNull()))
    medians = bounded_broadcast(rated.groupBy("model").agg(
        F.percentile_approx("kwh_per_km", 0.5, accuracy).alias("model_median")))
    deviations = rated.join(medians, "model").withColumn(
        "abs_dev", F.abs(F.col("kwh_per_km") - F.col("model_median")))
    mads = bounded_broadcast(deviations.groupBy("model").agg(
        F.percentile_approx("abs_dev", 0.5, accuracy).alias("model_mad")))
    score = F.try_divide(0.6745 * (F.col("kwh_per_km") - F.col("model_median")), F.col("model_mad"))
    return (deviations.join(mads, "model")
            .withColumn("robust_z", score)
            .filter(F.abs("robust_z") > threshold)
            .select("trip_id", "vehicle_id", "trip_date", "model", "kwh_per_km", "model_median",
                    "model_mad", "robust_z"))


def list_vehicles(fleet: DataFrame, ids: Sequence[str] | None = None) -> DataFrame:
    """Vehicles with model and year; with ``ids`` only those (exact match)."""
    out = fleet.select("vehicle_id", "model", "year")
    if ids is not None:
        out = out.filter(F.col("vehicle_id").isin(sorted(set(ids))))
    return out


def vehicle_status(fleet: DataFrame, telemetry: DataFrame, trips: DataFrame) -> DataFrame:
    """Current status per fleet vehicle: battery, range, temperature, last trip.

    The latest valid reading and the latest trip are found with ``max_by``
    aggregates (partial aggregation, so a hot vehicle is no straggler);
    the fleet then left-joins two vehicle-sized tables.
    """
    latest_reading = (telemetry.filter(valid_battery("battery_pct"))
                      .groupBy("vehicle_id")
                      .agg(F.max_by("battery_pct", F.struct("timestamp", "log_id"))
                           .alias("pct")))
    latest_trip = (trips.groupBy("vehicle_id")
                   .agg(F.max_by(F.struct("battery_temp_c", "distance_km", "energy_kwh"),
                                 F.struct("trip_date", "trip_id")).alias("t")))
    eff = as_double_ratio("t.energy_kwh", "t.distance_km")
    range_km = F.try_divide(F.col("battery_kwh") * F.col("pct") / 100, eff)
    return (fleet.select("vehicle_id", "model", "battery_kwh")
            .join(latest_reading, "vehicle_id", "left")
            .join(latest_trip, "vehicle_id", "left")
            .select("vehicle_id", "model",
                    round_to_double("pct", 1).alias("battery_pct"),
                    round_to_double(range_km, 0).alias("range_km"),
                    round_to_double("t.battery_temp_c", 1).alias("battery_temp_c"),
                    round_to_double("t.distance_km", 1).alias("last_trip_km"),
                    round_to_double(eff, 3).alias("efficiency_kwh_per_km")))
