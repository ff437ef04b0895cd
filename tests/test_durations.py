"""Whole days and the other duration measures on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcube.functions.durations import elapsed_micros, fractional_days, interval_day_part, whole_days

CASES = [
    ("2021-01-01 10:00:00", "2021-01-01 10:00:00", 0),
    ("2021-01-01 23:00:00", "2021-01-02 01:00:00", 0),
    ("2021-01-01 10:00:00", "2021-01-02 09:59:59.999999", 0),
    ("2021-01-01 10:00:00", "2021-01-02 10:00:00", 1),
    ("2021-01-01 10:00:00", "2021-01-03 09:00:00", 1),
    ("2021-01-02 01:00:00", "2021-01-01 23:00:00", 0),
    ("2021-01-03 06:00:00", "2021-01-01 18:00:00", -1),
    ("2020-02-28 12:00:00", "2020-03-01 12:00:00", 2),
    ("2020-01-01 00:00:00", "2021-02-04 00:00:00", 400),
    ("2021-04-03 12:00:00", "2021-04-04 12:00:00", 1),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Mexico_City"])
def test_duration_edge_cases(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime.fromisoformat(p), dt.datetime.fromisoformat(r), e) for p, r, e in CASES],
                                   "p timestamp_ntz, r timestamp_ntz, e int")
        rows = df.select("e", whole_days("p", "r").alias("w"), interval_day_part("p", "r").alias("d"),
                         elapsed_micros("p", "r").alias("us"), fractional_days("p", "r").alias("f"),
                         "p", "r").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in rows:
        assert row["w"] == row["e"] and row["d"] == row["e"]
        expected_us = (row["r"] - row["p"]) // dt.timedelta(microseconds=1)
        assert row["us"] == expected_us
        assert row["f"] == pytest.approx(expected_us / 86_400_000_000)


def test_null_time_gives_null(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1), None)], "p timestamp_ntz, r timestamp_ntz")
    row = df.select(whole_days("p", "r").alias("w"), elapsed_micros("p", "r").alias("u")).first()
    assert row["w"] is None and row["u"] is None
