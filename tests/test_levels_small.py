"""Level totals on the hand-built dataset, its dirty variants, and the level laws."""

import pytest
from pyspark.sql import functions as F

import small_tables as st
from fleetcube.operators import levels as L
from fleetcube.plans import jobs
from fleetcube.schemas import LEVEL_KEYS, level_keys


def totals_per_level(stacked):
    rows = stacked.groupBy("level").agg(F.sum("rental_days").alias("d")).collect()
    got = {r["level"]: r["d"] for r in rows}
    return [got.get(n, 0) for n in range(1, 7)]


def test_level6_rows_and_totals(spark):
    tables = st.build(spark)
    got = sorted(tuple(r) for r in L.level_totals(tables, 6).collect())
    assert got == sorted(st.LEVEL6)
    stacked = jobs.all_joins_levels(tables)
    assert totals_per_level(stacked) == [60] * 6
    counts = {r["level"]: r["count"] for r in stacked.groupBy("level").count().collect()}
    assert [counts[n] for n in range(1, 7)] == [2, 3, 4, 5, 6, 8]


def test_level1_merges_shared_labels(spark):
    got = {(r["trade_mark"], r["model"]): r["rental_days"] for r in L.level_totals(st.build(spark), 1).collect()}
    assert got == {("Bisonte", "B1"): 14, ("Águila", "A1"): 46}


def test_every_level_is_the_sum_of_the_next(spark):
    stacked = jobs.all_joins_levels(st.build(spark)).cache()
    for n in range(1, 6):
        keys = level_keys(n)
        upper = {tuple(r[k] for k in keys): r["rental_days"] for r in stacked.where(F.col("level") == n).collect()}
        lower = (stacked.where(F.col("level") == n + 1).groupBy(*keys)
                 .agg(F.sum("rental_days").alias("d")).collect())
        assert upper == {tuple(r[k] for k in keys): r["d"] for r in lower}


def test_modes_agree_on_clean_input(spark):
    tables = st.build(spark)
    a = sorted(tuple(r) for r in jobs.all_joins_levels(tables).collect())
    n = sorted(tuple(r) for r in jobs.needed_joins_levels(tables).collect())
    assert a == n


# One change to the small dataset, and the totals of levels 1-6 in each mode.
DIRTY = [
    ("car 4 has an unknown car type", dict(cars=st.with_car(4, car_type_id=99)),
     [20] * 6, [60, 60, 20, 20, 20, 20]),
    ("car 4 has an unknown motor", dict(cars=st.with_car(4, motor_type_id=99)),
     [20] * 6, [60, 60, 60, 20, 20, 20]),
    ("car 4 has an unknown brand", dict(cars=st.with_car(4, trade_mark_type_id=99)),
     [20] * 6, [20] * 6),
    ("car 1's pickup is repeated", dict(pickups=st.PICKUPS + [st.PICKUPS[0]]),
     [63] * 6, [63] * 6),
    ("car 4's pickup office is unknown", dict(pickups=[(4, 99, r[2]) if r[0] == 4 else r for r in st.PICKUPS]),
     [20] * 6, [60, 60, 60, 60, 20, 20]),
    ("car 4's return office is unknown", dict(returns=[(4, 99, r[2]) if r[0] == 4 else r for r in st.RETURNS]),
     [20] * 6, [60, 60, 60, 60, 60, 20]),
    ("car 4's year is null", dict(cars=st.with_car(4, year=None)),
     [60, 20, 20, 20, 20, 20], [60, 20, 20, 20, 20, 20]),
    ("car 4's return time is null", dict(returns=[(4, 2, None) if r[0] == 4 else r for r in st.RETURNS]),
     [20] * 6, [20] * 6),
    ("car 4's row is repeated", dict(cars=st.CARS + [st.CARS[3]]),
     [100] * 6, [100] * 6),
    ("car 4's model is too long", dict(cars=st.with_car(4, model="A1" + " " * 19)),
     [60] * 6, [60] * 6),
]


@pytest.mark.parametrize("change,kwargs,all_totals,needed_totals", DIRTY, ids=[d[0] for d in DIRTY])
def test_dirty_variants(spark, change, kwargs, all_totals, needed_totals):
    tables = st.build(spark, **kwargs)
    assert totals_per_level(jobs.all_joins_levels(tables)) == all_totals
    assert totals_per_level(jobs.needed_joins_levels(tables)) == needed_totals


def test_level_out_of_range_is_rejected(spark):
    tables = st.build(spark)
    for bad in (-1, 7, 1.5, True):
        with pytest.raises(ValueError):
            L.level_totals(tables, bad)


def test_brand_level_is_level_zero(spark):
    got = {r["trade_mark"]: r["rental_days"] for r in L.sum_by_level_of(st.build(spark)).where("level = 0").collect()}
    assert got == {"Bisonte": 14, "Águila": 46}


def test_sorted_positions_follow_code_points(spark):
    rows = L.sorted_level_totals_of(st.build(spark)).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 9))
    # 'Á' sorts after 'B' by code point.
    assert [tuple(r[k] for k in LEVEL_KEYS) + (r["rental_days"],) for r in rows] == st.LEVEL6


def test_levels_read_the_stored_totals_once_besides_the_last(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(days):
        read.add(1)
        return days

    base = L.flagged_base(st.build(spark)).withColumn("rental_days", counted("rental_days"))
    assert totals_per_level(L.needed_levels(base)) == [60] * 6
    assert read.value == 2 * len(st.LEVEL6)


def test_both_modes_start_lower_levels_from_totals_without_return_offices(spark):
    offices = [o for o in st.OFFICES if o[0] != 2]
    tables = st.build(spark, offices=offices)
    base = L.flagged_base(tables)
    few = L.without_return_offices(base)
    assert few.count() < base.count()
    got, want = L.matched_levels(base, few), L.rollup_levels(L.all_matched(base))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    files = L.matched_levels(base, few).where("level < 6").inputFiles()
    assert files and all("pickup-office-base" in f for f in files)
