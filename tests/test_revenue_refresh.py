"""The refreshed mart equals one built from all trips, and untouched months stay as they are."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabflow.plans import models
from cabflow.plans.revenue_refresh import RevenueMart
from cabflow.sources import tables


def test_deliveries_in_parts_and_twice_equal_one_build(spark, sf001, tmp_path):
    green, yellow = tables.green_trips(spark, sf001), tables.yellow_trips(spark, sf001)
    mart = RevenueMart(spark, str(tmp_path), tables.taxi_zones(spark, sf001))

    def part(first, last):
        return [t.where((F.col(c) >= first) & (F.col(c) < last)) for t, c in ((green, "lpep_pickup_datetime"), (yellow, "tpep_pickup_datetime"))]

    mart.deliver(*part("2019-06-01", "2020-12-01"))
    files = set(mart.mart.read().inputFiles())
    touched = mart.deliver(*part("2020-12-01", "2100-01-01"))
    assert touched and "year=2020/month=11" not in touched and files <= set(mart.mart.read().inputFiles())
    mart.deliver(*part("1900-01-01", "2019-06-01"))
    before = mart.mart.manifest()
    assert mart.deliver(*part("2019-01-01", "2020-03-01")) == [] and mart.mart.manifest() == before
    staged = models.stage_green(green), models.stage_yellow(yellow)
    wanted = models.build_monthly_zone_revenue(models.build_fact_trips(*staged, models.build_dim_zones(tables.taxi_zones(spark, sf001))))
    key = ["revenue_zone", "revenue_month", "service_type", "total_monthly_trips"]
    assert mart.read().columns == wanted.columns
    assert sorted(map(tuple, mart.read().select(key).collect())) == sorted(map(tuple, wanted.select(key).collect()))


def test_a_broken_delivery_is_made_up_for(spark, sf001, tmp_path, monkeypatch):
    mart = RevenueMart(spark, str(tmp_path), tables.taxi_zones(spark, sf001))
    green, yellow = tables.green_trips(spark, sf001), tables.yellow_trips(spark, sf001).limit(0)
    monkeypatch.setattr(mart.mart, "commit", None)  # the first write succeeds, the second fails
    try:
        mart.deliver(green, yellow)
    except TypeError:
        monkeypatch.undo()
    assert mart.read().count() == 0
    mart.deliver(green.limit(0), yellow)
    assert mart.read().agg(F.sum("total_monthly_trips")).first()[0] > 0
