"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

from cabflow.plans import models, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_joins_broadcast_zones_and_dedup_limits_before_shuffle(spark, sf001):
    zones = models.dim_zones(spark, sf001)
    fact = models.build_fact_trips(models.stg_green_trips(spark, sf001), models.stg_yellow_trips(spark, sf001), zones)
    plan = fact._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_mart_aggregates_partially_before_the_shuffle(spark, sf001):
    mart = models.build_monthly_zone_revenue(models.fact_trips(spark, sf001))
    plan = mart._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_date_filters_reach_the_scan(spark, sf001):
    plan = plan_of(reports.same_day_trip_count(spark, sf001))
    assert "PushedFilters" in plan and "lpep_pickup_datetime" in plan.split("PushedFilters")[1]


def test_projection_prunes_columns(spark, sf001):
    plan = plan_of(reports.keyed_reduce_revenue(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\\n")[0]
    assert "total_amount" in schema and "trip_distance" not in schema and "tip_amount" not in schema
