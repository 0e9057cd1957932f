"""Trip energy forecasts: their error, and that they use nothing learned after departure."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltaic.operators.forecast import forecast_energy
from voltaic.plans import fleet as jobs

TRIPS = "trip_id bigint, vehicle_id string, trip_date date, distance_km decimal(5,1), energy_kwh decimal(4,1)"


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_error_is_near_that_of_the_plain_rule(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = jobs.trip_energy_forecast(spark, data).toPandas()
    trips = jobs.load(spark, data, "trips").dropDuplicates(["trip_id"]).toPandas()
    trips = trips.astype({"distance_km": float, "energy_kwh": float})
    first = trips.trip_date.max() - dt.timedelta(days=13)
    late = trips[(trips.trip_date >= first) & trips.distance_km.notna()]
    early = trips[trips.trip_date < first].dropna(subset=["distance_km", "energy_kwh"])
    assert sorted(found.trip_id) == sorted(late.trip_id) and (found.predicted_kwh >= 0).all()
    rate = early.energy_kwh.sum() / early.distance_km.sum()
    both = late.dropna(subset=["energy_kwh"]).merge(found[["trip_id", "predicted_kwh"]], on="trip_id")
    plain = (both.energy_kwh - rate * both.distance_km).abs().mean()
    assert (both.energy_kwh - both.predicted_kwh).abs().mean() <= 1.1 * plain


def test_later_energy_changes_nothing(spark, sf_tiny):
    trips, fleet = jobs.load(spark, sf_tiny, "trips"), jobs.load(spark, sf_tiny, "fleet")
    latest = trips.agg(F.max("trip_date")).first()[0]
    changed = trips.withColumn("energy_kwh", F.when(F.col("trip_date") <= F.date_sub(F.lit(latest), 14),
                                                    F.col("energy_kwh")))
    want, got = (sorted(map(tuple, forecast_energy(t, fleet).collect())) for t in (trips, changed))
    assert [r[:4] for r in want] == [r[:4] for r in got]
    assert [r[4] for r in want] == pytest.approx([r[4] for r in got])


def test_vehicles_lean_on_their_model_and_the_fleet(spark):
    early, late = dt.date(2025, 1, 1), dt.date(2025, 1, 20)
    rows = [(i, "heavy", early, 900, 450) for i in range(100)] + [(i, "light", early, 900, 90) for i in range(100, 200)]
    rows += [(200 + i, v, late, 100, None) for i, v in enumerate(["heavy", "light", "sister", "stranger", None])]
    rows += [(300, "heavy", late, None, 1), (301, "heavy", None, 5, 1), (302, "light", early, 0, None)]
    fleet = spark.createDataFrame([("heavy", "H"), ("light", "L"), ("sister", "H")], "vehicle_id string, model string")
    trips = spark.createDataFrame(rows,
                                  "trip_id bigint, vehicle_id string, trip_date date, distance_km int, energy_kwh int")
    found = {r["trip_id"]: r["predicted_kwh"] for r in forecast_energy(trips, fleet).collect()}
    assert len(found) == 5
    assert found[200] == pytest.approx(50, abs=1) and found[201] == pytest.approx(10, abs=1)
    assert 45 < found[202] < found[200] and found[203] == found[204] == pytest.approx(30, abs=0.1)


def test_nothing_to_learn_from(spark):
    fleet = spark.createDataFrame([], "vehicle_id string, model string")
    day = dt.date(2025, 1, 1)
    for rows in ([], [(1, "a", day, None, None)]):
        assert forecast_energy(spark.createDataFrame(rows, TRIPS), fleet).collect() == []
