"""Rental history, agreement reports and their published tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import small_tables as st
from compare import assert_same, duck, rows_of_spark
from data_folders import data_dir
from fleetcube.operators import rental_sql, scans
from fleetcube.sources.tables import read_parquet_tables

QUERIES = [
    (scans.matched_rentals, rental_sql.MATCHED_RENTALS_SQL),
    (scans.car_moves_between_rentals, rental_sql.CAR_MOVES_SQL),
    (scans.office_cars_on_hand, rental_sql.CARS_ON_HAND_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql, float_digits=6)


def test_busy_cars_give_the_same_rentals_in_slices(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    events = tables.rental_moment_data, tables.delivery_moment_data
    whole, sliced = (scans.rentals_from_scans(*events, scans_per_task=n) for n in (10 ** 9, 20))
    assert rows_of_spark(whole) == rows_of_spark(sliced)
    # Every distinct dated scan stands in exactly one row.
    ends = whole.agg(F.count("pickup_ts"), F.count("return_ts")).first()
    assert sum(ends) == scans.dated_scans(*events).count()


def test_each_event_is_read_once_however_busy_its_car(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(office):
        read.add(1)
        return office

    tables = st.build(spark)
    events = [df.withColumn("office_data_id", counted("office_data_id")) for df in (tables.rental_moment_data, tables.delivery_moment_data)]
    assert scans.rentals_from_scans(*events, scans_per_task=2).count() == 8
    assert read.value == len(st.PICKUPS) + len(st.RETURNS)


def test_scans_without_a_car_id_are_one_car_of_their_own(spark):
    tables = st.build(spark)
    known = tables.rental_moment_data, tables.delivery_moment_data
    unknown = [df.withColumn("rental_car_id", F.expr("nullif(rental_car_id, 5)")) for df in known]
    for n in (10 ** 9, 2):
        want = scans.rentals_from_scans(*known).withColumn("rental_car_id", F.expr("nullif(rental_car_id, 5)"))
        assert rows_of_spark(scans.rentals_from_scans(*unknown, scans_per_task=n)) == rows_of_spark(want)


def test_published_history_is_replaced_and_old_readers_go_on(spark):
    first = scans.matched_rentals(spark, data_dir("sf0.001"))
    n = spark.read.parquet(*first.inputFiles()).count()
    scans.matched_rentals(spark, data_dir("odd"))
    assert first.count() == n
    assert spark.table("matched_rentals").count() > n


def rental(revision, number, car, out, back, offices=(1, 2)):
    return revision, number, car, offices[0], out and st.ts(out), offices[1], back and st.ts(back)
