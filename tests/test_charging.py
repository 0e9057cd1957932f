"""Charging jobs against their SQL, and on made-up readings with borders, copies and a hot vehicle."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from voltaic.operators import charging as ops
from voltaic.plans import charging as jobs

from oracle import assert_same, duckdb_for, rows_of

CASES = [
    (jobs.charging_sessions, jobs.CHARGING_SESSIONS_SQL),
    (jobs.battery_health, jobs.BATTERY_HEALTH_SQL),
    (jobs.charger_peak_load, jobs.CHARGER_PEAK_LOAD_SQL),
    (jobs.real_range_by_model, jobs.REAL_RANGE_BY_MODEL_SQL),
]
SIGNALS = ("signal_id bigint, vehicle_id string, timestamp timestamp, location string, battery_pct double, "
           "charging boolean, odometer_km decimal(9,1), charge_kwh decimal(7,3)")
START = dt.datetime(2025, 1, 31, 22, 0)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)


def readings(rng):
    """One vehicle with most readings, several with few; long charges, ties in time, nulls."""
    rows, number = [], 0
    for vehicle, n in (("hot", 600), ("b", 40), ("c", 3), ("d", 1)):
        at, charging = START, False
        for _ in range(n):
            at += dt.timedelta(minutes=rng.choice([0, 5, 30, 400]))
            charging = charging != (rng.random() < 0.2)
            number += 1
            rows.append((number, vehicle, at, rng.choice([None, "x", "y"]), rng.choice([None, -1.0, 20.0, 60.0, 101.0]),
                         rng.choice([charging] * 9 + [None]), Decimal(number), Decimal("1.5")))
    return rows


def plain_sessions(rows):
    out = []
    for vehicle in {r[1] for r in rows}:
        run = []
        for r in [*sorted((r for r in set(rows) if r[1] == vehicle and r[5] is not None), key=lambda r: (r[2], r[0])),
                  None]:
            if r and r[5]:
                run.append(r)
            elif run:
                levels = [x[4] for x in run if x[4] is not None and 0 <= x[4] <= 100] or [None]
                out.append((run[0][0], vehicle, run[0][2], run[-1][2], next((x[3] for x in run if x[3]), None),
                            levels[0], levels[-1], float(sum(x[7] for x in run)), len(run)))
                run = []
    return sorted(out)


def test_pieces_and_order_change_nothing(spark):
    rng = random.Random(6)
    rows = readings(rng)
    shuffled = rows + rng.sample(rows, 100)
    rng.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, SIGNALS)
    want = plain_sessions(rows)
    fleet = spark.createDataFrame([("hot", "M"), ("b", "M"), ("c", None)], "vehicle_id string, model string")
    ranges = set()
    for seconds in (600, 86_400, 10**9):
        found = ops.charging_sessions(df, seconds)
        assert sorted(rows_of([r.asDict() for r in found.collect()], found.columns)) == want
        ranges.add(tuple(sorted(map(str, ops.real_range_by_model(df, fleet, seconds).collect()))))
    assert len(ranges) == 1
    assert ops.charging_sessions(df.limit(0)).collect() == []


def test_peak_counts_both_ends(spark):
    day = dt.datetime(2025, 2, 1)
    hours = [(-1, 1), (0.5, 2)]
    rows = [("x", day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in hours]
    rows += [(None, day, day), (None, day, day)]
    df = spark.createDataFrame(rows, "location string, started_at timestamp, ended_at timestamp")
    got = {(r["location"], r["day"].day): tuple(r)[2:] for r in ops.charger_peak_load(df).collect()}
    assert got == {("x", 31): (1, 1, day - dt.timedelta(hours=1), 1.0),
                   ("x", 1): (2, 2, day + dt.timedelta(hours=0.5), 2.5), (None, 1): (2, 2, day, 0.0)}
