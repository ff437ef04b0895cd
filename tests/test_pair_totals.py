"""pair_totals and negative_pair_totals against a brute-force pair join, on random and hand-built events."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetcube.functions.durations import whole_days
from fleetcube.operators.pairs import negative_pair_totals, pair_rows, pair_totals


def brute(p, r, pk, rk):
    pairs = p.withColumnRenamed("ts", "pts").join(r.withColumnRenamed("ts", "rts"), "car")
    return (pairs.groupBy("car", *pk, *rk)
            .agg(F.count(F.lit(1)).cast("long").alias("pairs"),
                 F.coalesce(F.sum(whole_days("pts", "rts")), F.lit(0)).cast("long").alias("rental_days")))


def random_events(seed, n, cars, offices, null_rate=0.05):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for _ in range(n):
        car = rng.choice(cars)
        office = None if rng.random() < null_rate else rng.randint(1, offices)
        when = None if rng.random() < null_rate else base + dt.timedelta(
            days=rng.randint(0, 60), minutes=rng.choice([0, 0, 0, rng.randint(0, 1439)]),
            microseconds=rng.choice([0, 0, rng.randint(0, 999_999)]))
        rows.append((car, office, when))
        if rng.random() < 0.05:
            rows.append((car, office, when))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("facets", [(), ("po",), ("po", "ro")])
def test_matches_brute_force(spark, seed, facets):
    # One hot car (id 1) with many events, so both the listing and the
    # counting paths run; a null car id matches nothing.
    cars = [1] * 30 + list(range(2, 40)) + [None]
    p = spark.createDataFrame(random_events(seed, 900, cars, 5), "car long, po long, ts timestamp_ntz")
    r = spark.createDataFrame(random_events(seed + 100, 700, cars, 5), "car long, ro long, ts timestamp_ntz")
    pk = [c for c in facets if c == "po"]
    rk = [c for c in facets if c == "ro"]
    if not pk:
        p = p.drop("po")
    if not rk:
        r = r.drop("ro")
    got = pair_totals(p, r, pk, rk, key="car", direct_cost_ratio=1, max_direct_pairs=500)
    want = brute(p, r, pk, rk)
    cols = ["car", *pk, *rk, "pairs", "rental_days"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def test_everything_by_counting_or_everything_listed(spark):
    p = spark.createDataFrame(random_events(7, 400, [1, 2, 3], 3), "car long, po long, ts timestamp_ntz")
    r = spark.createDataFrame(random_events(8, 400, [1, 2, 3], 3), "car long, ro long, ts timestamp_ntz")
    want = brute(p, r, ["po"], ["ro"])
    for ratio, cap in ((0, 0), (10**9, 10**12)):
        got = pair_totals(p, r, ["po"], ["ro"], key="car", direct_cost_ratio=ratio, max_direct_pairs=cap)
        assert got.exceptAll(want.select(got.columns)).count() == 0
        assert want.select(got.columns).exceptAll(got).count() == 0


def test_salted_pair_rows_are_complete(spark):
    p = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (None, 5)], "car long, a long")
    r = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (None, 5)], "car long, b long")
    out = pair_rows(p, r, key="car", max_pairs_per_task=1000)
    assert out.count() == 300 * 50 + 1
    assert out.distinct().count() == 300 * 50 + 1


def brute_negative(p, r):
    pairs = (p.where(F.col("ts").isNotNull()).withColumnRenamed("ts", "pts")
             .join(r.where(F.col("ts").isNotNull()).withColumnRenamed("ts", "rts"), "car")
             .withColumn("w", whole_days("pts", "rts")))
    return pairs.groupBy("car").agg(
        F.count(F.lit(1)).cast("long").alias("dated_pairs"),
        F.count(F.when(F.col("w") < 0, True)).cast("long").alias("negative_pairs"),
        F.coalesce(F.sum(F.when(F.col("w") < 0, F.col("w"))), F.lit(0)).cast("long").alias("negative_days"))


def assert_same_rows(got, want):
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert want.select(got.columns).exceptAll(got).count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_negative_pairs_match_brute_force(spark, seed):
    cars = [1] * 30 + list(range(2, 40)) + [None]
    p = spark.createDataFrame(random_events(seed, 900, cars, 1), "car long, po long, ts timestamp_ntz").drop("po")
    r = spark.createDataFrame(random_events(seed + 50, 700, cars, 1), "car long, ro long, ts timestamp_ntz").drop("ro")
    want = brute_negative(p, r)
    for ratio, cap in ((1, 500), (0, 0), (10**9, 10**12)):
        got = negative_pair_totals(p, r, key="car", direct_cost_ratio=ratio, max_direct_pairs=cap)
        assert_same_rows(got, want)


def test_negative_pair_edges(spark):
    t = dt.datetime
    pickups = [(1, t(2020, 3, 2, 12, 0))] * 2 + [(1, t(1969, 12, 31, 23, 0)), (2, t(2020, 1, 1)), (3, None)]
    returns = [
        (1, t(2020, 3, 1, 12, 0)),               # exactly 24 h before: -1
        (1, t(2020, 3, 1, 12, 0, 0, 1)),         # a microsecond less: 0
        (1, t(2020, 2, 28, 12, 0)),              # across 29 February: -3
        (1, t(1950, 6, 1, 8, 30)),               # before 1970, decades earlier
        (1, t(2020, 3, 2, 11, 59)),              # a minute before: 0
        (2, t(2020, 1, 1, 1)),                   # after the pickup only
        (3, t(2020, 1, 1)),                      # pickup without a time
    ]
    p = spark.createDataFrame(pickups, "car long, ts timestamp_ntz")
    r = spark.createDataFrame(returns, "car long, ts timestamp_ntz")
    want = brute_negative(p, r)
    for ratio, cap in ((0, 0), (10**9, 10**12)):
        assert_same_rows(negative_pair_totals(p, r, key="car", direct_cost_ratio=ratio, max_direct_pairs=cap), want)
    rows = {row["car"]: row for row in want.collect()}
    assert rows[2]["negative_pairs"] == 0 and 3 not in rows


def test_a_hot_car_is_dealt_out_by_bucket(spark):
    """Without broadcast joins the running counts still start from a shuffle by bucket."""
    events = spark.range(50).selectExpr("1L as rental_car_id", "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(int(id)) as ts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        totals = pair_totals(events, events, max_direct_pairs=0)
        plan = totals._jdf.queryExecution().executedPlan().toString()
        assert totals.collect()[0]["rental_days"] == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line and "_b#" in line]
    assert len(dealt) >= 2
