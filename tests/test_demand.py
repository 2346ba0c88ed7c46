"""Forecasts and predicted durations look only at what they may know. All trips here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from cabflow import storage
from cabflow.ml import duration_model
from cabflow.plans import demand
from tables import source_folder

ZONES = [{"LocationID": i, "Borough": "Unknown" if i == 3 else "Queens", "Zone": f"zone {i}"} for i in (1, 2, 3)]
MONDAY = dt.datetime(2020, 6, 1, 8)


def yellow(start, minutes=10.0, zone=1, **more):
    end = None if minutes is None else start + dt.timedelta(minutes=minutes)
    return {"VendorID": 1, "tpep_pickup_datetime": start, "tpep_dropoff_datetime": end, "PULocationID": zone, "DOLocationID": 2, "trip_distance": minutes and minutes / 5} | more


def test_forecast_follows_weekdays_and_ignores_the_month_itself(spark):
    past = [yellow(MONDAY + dt.timedelta(weeks=w), zone=zone) for w in range(27) for zone in (1, 1, 1, 1, 3)]
    december = [yellow(dt.datetime(2020, 12, 7, h)) for h in range(3)]
    before, after = ({(r["LocationID"], r["pickup_date"]): r for r in demand.zone_demand_forecast(spark, source_folder(taxi_zones=ZONES, yellow_trips=rows)).collect()}
                     for rows in (past, past + december))
    assert len(after) == 2 * 31 and {r["expected_trips"] for (zone, _), r in after.items() if zone == 2} == {0.0}
    assert {k: r["expected_trips"] for k, r in before.items()} == {k: r["expected_trips"] for k, r in after.items()}
    assert after[1, dt.date(2020, 12, 7)]["actual_trips"] == 3 and before[1, dt.date(2020, 12, 7)]["actual_trips"] == 0
    assert abs(after[1, dt.date(2020, 12, 7)]["expected_trips"] - 4) < 0.01 and after[1, dt.date(2020, 12, 8)]["expected_trips"] < 0.01


def test_forecast_without_any_trip_is_zero(spark):
    rows = demand.zone_demand_forecast(spark, source_folder(taxi_zones=ZONES)).collect()
    assert len(rows) == 62 and {(r["expected_trips"], r["actual_trips"]) for r in rows} == {(0.0, 0)}


def test_durations_are_predicted_from_plans_alone(spark):
    past = [yellow(dt.datetime(2019, 1, 1) + dt.timedelta(hours=7 * i), minutes=2.0 + i % 40) for i in range(1000)]
    new = dt.datetime(2020, 3, 1, 9)
    odd = [dict.fromkeys(yellow(new)) | {"tpep_pickup_datetime": new}, yellow(new, trip_distance=float("nan"), PULocationID=-7), yellow(new, trip_distance=1e9, VendorID=2**40)]
    trips = [yellow(new, minutes=m) for m in (5.0, 20.0, 35.0)]
    changed = [t | {"tpep_dropoff_datetime": None, "total_amount": 99.0} for t in trips]
    folder = source_folder(yellow_trips=past + odd + trips)
    scored = duration_model.trip_duration_model(spark, folder).collect()
    assert len(scored) == 6 and all(0 < r["predicted_minutes"] <= 360 for r in scored)
    assert all(abs(r["predicted_minutes"] / r["actual_minutes"] - 1) < 0.1 for r in scored[-3:])
    again = duration_model.trip_duration_model(spark, source_folder(yellow_trips=past + odd + changed)).collect()
    assert [round(r["predicted_minutes"], 6) for r in again] == [round(r["predicted_minutes"], 6) for r in scored]
    errors = spark.table(f"`{storage.database_for(spark, folder)}`.trip_duration_errors").first()
    assert errors["trips"] == 5 and errors["mean_absolute_error"] < errors["error_of_the_median"]
