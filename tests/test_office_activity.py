"""Forecast, clusters and distinct cars of offices."""

import datetime as dt

import small_tables as st
from fleetcube.operators import activity, graph
from fleetcube.sources.tables import read_parquet_tables

from data_folders import data_dir


def test_forecast_beats_each_offices_own_recent_mean(spark):
    tables = read_parquet_tables(spark, data_dir("sf0.01"))
    cuts = [dt.date(year, month, 1) for year in (2021, 2022, 2023) for month in (4, 10)]
    errors = [activity.forecast_error(tables, cut).first() for cut in cuts]
    assert sum(e["mae"] for e in errors) < 0.97 * sum(e["mae_flat"] for e in errors), errors


def test_forecast_of_a_steady_office_continues_it(spark):
    start = dt.datetime(2021, 1, 4, 9)
    steady = [(1, 1, start + dt.timedelta(days=i)) for i in range(70)] * 2
    rows = activity.forecast_pickups(st.build(spark, pickups=steady), horizon=7).collect()
    assert len(rows) == 3 * 7
    assert all(abs(r["forecast_pickups"] - (2 if r["office_data_id"] == 1 else 0)) < 0.05 for r in rows)
    assert activity.forecast_pickups(st.build(spark, pickups=[])).count() == 0


def test_offices_with_the_same_week_share_a_cluster(spark):
    monday, saturday = dt.datetime(2021, 1, 4, 9), dt.datetime(2021, 7, 3, 9)
    events = [(1, office, day + dt.timedelta(weeks=i)) for office, day in ((1, monday), (2, monday), (3, saturday)) for i in range(3)]
    found = {r["office_data_id"]: r["cluster"] for r in
             activity.activity_clusters(st.build(spark, pickups=events, returns=events), k=2).collect()}
    assert found[1] == found[2] != found[3]


def test_distinct_cars_and_pickups_of_each_office(spark):
    rows = graph.distinct_cars_by_office(st.build(spark)).collect()
    assert {r["office_data_id"]: (r["cars"], r["pickups"]) for r in rows} == {1: (6, 6), 2: (2, 2)}
