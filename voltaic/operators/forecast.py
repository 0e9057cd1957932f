"""Energy forecasts for trips, from what is known before departure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.functions.lookup import bounded_broadcast


def forecast_energy(trips: DataFrame, fleet: DataFrame, days: int = 14, trust_km: float = 5000.0) -> DataFrame:
    """``trip_id, vehicle_id, trip_date, distance_km, predicted_kwh`` for the trips of the last ``days`` days.

    The forecast is the distance times a consumption learned from earlier trips.  A vehicle's own consumption counts
    by the distance it has driven, against that of its model, which counts against the fleet's in the same way;
    at ``trust_km`` both sides weigh the same.  So new vehicles get their model's value, and unknown ones the
    fleet's.  Without earlier trips of known distance and energy there are no rows.
    """
    known = (trips.groupBy("trip_id")
             .agg(F.min(F.struct("trip_date", "vehicle_id", "distance_km", "energy_kwh")).alias("t"))
             .select("trip_id", "t.*"))
    latest = trips.agg(F.max("trip_date")).first()[0]
    first_day = F.date_sub(F.lit(latest).cast("date"), days - 1)
    models = fleet.groupBy("vehicle_id").agg(F.min("model").alias("model"))

    # Every table from here on has one row per vehicle or fewer.
    driven = (known.where((F.col("trip_date") < first_day) & F.col("distance_km").isNotNull()
                          & F.col("energy_kwh").isNotNull())
              .groupBy("vehicle_id").agg(F.sum("distance_km").cast("double").alias("km"),
                                         F.sum("energy_kwh").cast("double").alias("kwh"))
              .join(models, "vehicle_id", "left"))
    by_model = driven.groupBy("model").agg(F.sum("km").alias("model_km"), F.sum("kwh").alias("model_kwh"))
    km, kwh = by_model.agg(F.sum("model_km"), F.sum("model_kwh")).first()
    if km is None:
        return known.limit(0).select("trip_id", "vehicle_id", "trip_date", "distance_km",
                                     F.lit(0.0).alias("predicted_kwh"))
    fleet_rate = F.lit(kwh / km if km else 0.0)
    model_rate = ((F.coalesce("model_kwh", F.lit(0.0)) + trust_km * fleet_rate)
                  / (F.coalesce("model_km", F.lit(0.0)) + trust_km))
    rates = (driven.select("vehicle_id", "km", "kwh").join(models, "vehicle_id", "full")
             .join(bounded_broadcast(by_model.where("model is not null")), "model", "left")
             .select("vehicle_id", ((F.coalesce("kwh", F.lit(0.0)) + trust_km * model_rate)
                                    / (F.coalesce("km", F.lit(0.0)) + trust_km)).alias("rate")))
    return (known.where((F.col("trip_date") >= first_day) & F.col("distance_km").isNotNull())
            .join(bounded_broadcast(rates), "vehicle_id", "left")
            .select("trip_id", "vehicle_id", "trip_date", "distance_km",
                    (F.col("distance_km").cast("double") * F.coalesce("rate", fleet_rate)).alias("predicted_kwh")))
