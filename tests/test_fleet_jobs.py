"""Fleet jobs against their reference SQL, on the standard and the odd tables."""

from __future__ import annotations

import pytest

from voltaic.plans import fleet as jobs

from oracle import assert_same, duckdb_for

CASES = [
    (jobs.low_battery_readings, jobs.LOW_BATTERY_READINGS_SQL),
    (jobs.location_summary, jobs.LOCATION_SUMMARY_SQL),
    (jobs.speed_by_hour, jobs.SPEED_BY_HOUR_SQL),
    (jobs.readings_by_month, jobs.READINGS_BY_MONTH_SQL),
    (jobs.telemetry_preview, jobs.TELEMETRY_PREVIEW_SQL),
    (jobs.late_reading_report, jobs.LATE_READING_REPORT_SQL),
    (jobs.vehicle_battery_daily, jobs.VEHICLE_BATTERY_DAILY_SQL),
    (jobs.telemetry_dedup, jobs.TELEMETRY_DEDUP_SQL),
    (jobs.unknown_vehicle_report, jobs.UNKNOWN_VEHICLE_REPORT_SQL),
    (jobs.trip_efficiency, jobs.TRIP_EFFICIENCY_SQL),
    (jobs.trips_with_vehicle, jobs.TRIPS_WITH_VEHICLE_SQL),
    (jobs.average_distance_by_model, jobs.AVERAGE_DISTANCE_BY_MODEL_SQL),
    (jobs.fleet_average_distance, jobs.FLEET_AVERAGE_DISTANCE_SQL),
    (jobs.efficiency_by_model, jobs.EFFICIENCY_BY_MODEL_SQL),
    (jobs.most_efficient_model, jobs.MOST_EFFICIENT_MODEL_SQL),
    (jobs.most_efficient_vehicles, jobs.MOST_EFFICIENT_VEHICLES_SQL),
    (jobs.battery_temp_by_day, jobs.BATTERY_TEMP_BY_DAY_SQL),
    (jobs.hot_battery_days, jobs.HOT_BATTERY_DAYS_SQL),
    (jobs.hottest_trips, jobs.HOTTEST_TRIPS_SQL),
    (jobs.top_distance_vehicles, jobs.TOP_DISTANCE_VEHICLES_SQL),
    (jobs.daily_fleet_kpis, jobs.DAILY_FLEET_KPIS_SQL),
    (jobs.list_vehicles, jobs.LIST_VEHICLES_SQL),
    (jobs.vehicle_status_report, jobs.VEHICLE_STATUS_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duckdb_for(data_dir), sql)
