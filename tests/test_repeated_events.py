"""Extra pairs and days of repeated scans come from the extra copies alone."""

import small_tables as st
from fleetcube.operators import profiling


def test_only_the_extra_copies_are_paired(spark, monkeypatch):
    paired = []

    def counted(pickups, returns, cars):
        paired.append((pickups.count(), returns.count()))
        return totals(pickups, returns, cars)

    totals = profiling.label_pair_totals
    monkeypatch.setattr(profiling, "label_pair_totals", counted)
    # Car 4's pickup three times, and one return of car 5 twice.
    tables = st.build(spark, pickups=st.PICKUPS + [st.PICKUPS[3]] * 2, returns=st.RETURNS + [st.RETURNS[4]])
    got = {r["table_name"]: tuple(r)[1:] for r in profiling.repeated_events(tables).collect()}
    assert got == {"rental_moment_data": (2, 2, 80), "delivery_moment_data": (1, 2, -5)}
    assert paired == [(2, len(st.RETURNS) + 1), (len(st.PICKUPS) + 2, 1)]
