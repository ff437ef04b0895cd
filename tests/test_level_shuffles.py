"""The level totals move ids between tasks, and no copy of an event per office."""

import datetime as dt

from fleetcube.operators.levels import level_totals
from small_tables import build


def test_one_row_per_event_reaches_the_pairing_of_a_busy_car(spark):
    start = dt.datetime(2021, 1, 1)
    offices = [(i, f"Office {i}", "", "", 1000, "", "") for i in range(1, 21)]
    events = [(1, i % 20 + 1, start + dt.timedelta(hours=7 * i)) for i in range(1200)]
    tables = build(spark, pickups=events, returns=events, offices=offices)
    totals = level_totals(tables, 6)
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan
    # Every pair has its mirror image, so the days cancel out.
    assert totals.agg({"rental_days": "sum"}).first()[0] == 0
    assert totals.count() == 400
