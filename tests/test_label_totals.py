"""Totals over all cars with the same labels, against a brute-force pair join."""

import re

import pytest
from pyspark.sql import functions as F

from fleetcube.functions.durations import whole_days
from fleetcube.operators import pairs
from fleetcube.operators.pairs import label_pair_totals
from fleetcube.operators.profiling import office_pair_days
from small_tables import build
from test_pair_totals import assert_same_rows, random_events


def events(spark, seed, office):
    cars = [1] * 30 + list(range(2, 20)) + [None]
    return spark.createDataFrame(random_events(seed, 500, cars, 4), f"car long, {office} long, ts timestamp_ntz")


@pytest.mark.parametrize("labels,pk,rk", [(["brand", "year"], ["po"], ["ro"]), (["brand"], [], []), ([], ["po"], ["ro"])])
def test_totals_by_label_match_brute_force(spark, labels, pk, rk):
    p, r = events(spark, 11, "po"), events(spark, 12, "ro")
    # Car 3 has one row twice, car 4 two labels, and busy car 1 shares its label with others.
    rows = [(c, "ab"[c % 2], 2020 if c % 3 else None) for c in range(1, 18)] + [(3, "b", None), (4, "b", 2021), (None, "a", 2020)]
    cars = spark.createDataFrame(rows, "car long, brand string, year int").select("car", *labels)
    want = (p.withColumnRenamed("ts", "pts").join(r.withColumnRenamed("ts", "rts"), "car").join(cars, "car")
            .groupBy(*labels, *pk, *rk)
            .agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum(whole_days("pts", "rts")), F.lit(0)).alias("rental_days")))
    for most in (500, 10**9):
        assert_same_rows(label_pair_totals(p, r, cars, pk, rk, key="car", max_direct_pairs=most), want)


def test_nothing_is_moved_after_pairing(spark):
    p, r = events(spark, 13, "po"), events(spark, 14, "ro")
    cars = spark.range(1, 20).selectExpr("id as car", "id % 3 as brand")
    totals = label_pair_totals(p, r, cars, ["po"], ["ro"], key="car", max_direct_pairs=10**9)
    after_pairing = totals._jdf.queryExecution().executedPlan().toString().split("Generate inline")[0]
    assert "HashAggregate" in after_pairing and "Exchange" not in after_pairing


def test_office_flows_move_no_totals_of_single_cars(spark):
    plan = office_pair_days(build(spark))._jdf.queryExecution().executedPlan().toString()
    after_pairing, *pairing = plan.split("Generate inline")
    assert pairing and "rental_car_id" not in after_pairing


def test_cars_are_summed_before_labels_are_joined_without_return_keys(spark):
    p, r = events(spark, 15, "po"), events(spark, 16, "ro").drop("ro")
    cars = spark.createDataFrame([(c, "ab"[c % 2]) for c in range(1, 20)], "car long, brand string")
    totals = label_pair_totals(p, r, cars, ["po"], key="car", max_direct_pairs=500)
    assert "collect_list" not in totals._jdf.queryExecution().executedPlan().toString()
    want = (p.withColumnRenamed("ts", "pts").join(r.withColumnRenamed("ts", "rts"), "car").join(cars, "car").groupBy("brand", "po")
            .agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum(whole_days("pts", "rts")), F.lit(0)).alias("rental_days")))
    assert_same_rows(totals, want)


def test_more_events_are_paired_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_TASK_EVENTS", 20)
    p, r = events(spark, 17, "po"), events(spark, 18, "ro")
    cars = spark.range(1, 20).selectExpr("id as car", "id % 3 as brand")
    tasks = (p.where("car is not null").count() + r.where("car is not null").count()) // 20
    plan = label_pair_totals(p, r, cars, ["po"], ["ro"], key="car", max_direct_pairs=10**9)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(car#\d+L, {tasks}\), REPARTITION_BY_NUM", plan)
