"""Trip energy outliers against a brute-force computation in pandas."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from voltaic.plans import fleet


def _lower_median(values):
    ordered = sorted(values)
    return ordered[math.ceil(len(ordered) / 2) - 1]


def brute_force(data_dir: str, threshold: float = 3.5) -> dict[int, float]:
    trips = pd.read_parquet(os.path.join(data_dir, "trips.parquet")).drop_duplicates("trip_id")
    models = pd.read_parquet(os.path.join(data_dir, "fleet.parquet"))[["vehicle_id", "model"]]
    rated = trips.merge(models, on="vehicle_id").dropna(subset=["model"])
    rated = rated[rated["energy_kwh"].notna() & rated["distance_km"].notna()
                  & (rated["distance_km"].astype(float) != 0)]
    rated = rated.assign(kwh=rated["energy_kwh"].astype(float) / rated["distance_km"].astype(float))
    out = {}
    for _, group in rated.groupby("model"):
        med = _lower_median(group["kwh"].tolist())
        mad = _lower_median((group["kwh"] - med).abs().tolist())
        if mad == 0:
            continue
        for trip_id, x in zip(group["trip_id"], group["kwh"]):
            z = 0.6745 * (x - med) / mad
            if abs(z) > threshold:
                out[int(trip_id)] = z
    return out


@pytest.mark.parametrize("threshold", [3.5, 1.0])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_outliers_match_brute_force(spark, request, which, threshold):
    data_dir = request.getfixturevalue(which)
    got = {r["trip_id"]: r["robust_z"]
           for r in fleet.trip_energy_outliers(spark, data_dir, threshold).collect()}
    want = brute_force(data_dir, threshold)
    assert set(got) == set(want)
    assert all(math.isclose(got[t], want[t], rel_tol=1e-9) for t in want)


def test_an_injected_outlier_is_flagged(spark):
    import datetime as dt
    from decimal import Decimal

    from voltaic.operators import fleet as ops

    # Trips made up for the test: 40 ordinary ones and one far off the norm.
    day = dt.date(2025, 1, 1)
    rows = [(i, "V1", day, Decimal("100.0"), Decimal(f"{18 + i % 5}.0")) for i in range(40)]
    rows.append((99, "V1", day, Decimal("10.0"), Decimal("9.0")))  # 0.9 kWh/km
    rows.append((99, "V1", day, Decimal("10.0"), Decimal("9.0")))  # a copy counts once
    trips = spark.createDataFrame(rows, "trip_id bigint, vehicle_id string, trip_date date, "
                                        "distance_km decimal(5,1), energy_kwh decimal(4,1)")
    fleet_df = spark.createDataFrame([("V1", "EV-A")], "vehicle_id string, model string")
    got = ops.trip_energy_outliers(trips, fleet_df).collect()
    assert [r["trip_id"] for r in got] == [99] and got[0]["robust_z"] > 3.5
