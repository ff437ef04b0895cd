"""Every query that SQL can state is compared with its reference SQL in DuckDB.

The odd folder holds nulls, repeated rows and repeated keys; sf0.001 is a
small clean-ish sample.  Pair listings are checked on sf0.001 only, since
their output is the full pair set.
"""

import pytest

from compare import assert_same, duck
from data_folders import data_dir

from fleetcube.operators import audit_sql, audits, level_sql, profiling, profiling_sql
from fleetcube.operators.dimensions import car_dimension_view
from fleetcube.plans import jobs, reports
from fleetcube.sources.tables import load_rental_tables

AGGREGATE_QUERIES = [
    (load_rental_tables, audit_sql.TABLE_ROW_COUNTS_SQL),
    (audits.audit_not_null, audit_sql.NOT_NULL_SQL),
    (audits.audit_primary_keys, audit_sql.PRIMARY_KEY_SQL),
    (audits.audit_foreign_keys, audit_sql.FOREIGN_KEY_SQL),
    (audits.audit_type_bounds, audit_sql.TYPE_BOUNDS_SQL),
    (audits.data_quality_report, audit_sql.QUALITY_REPORT_SQL),
    (audits.quarantine_bad_rows, audit_sql.QUARANTINE_SQL),
    (profiling.duplicate_catalog_labels, profiling_sql.DUPLICATE_LABELS_SQL),
    (profiling.model_label_variants, profiling_sql.LABEL_VARIANTS_SQL),
    (profiling.pair_fanout_by_car, profiling_sql.CAR_FANOUT_SQL),
    (profiling.top_cars_by_pairs, profiling_sql.TOP_CARS_SQL),
    (profiling.never_rented_cars, profiling_sql.NEVER_RENTED_SQL),
    (profiling.cars_never_returned, profiling_sql.NEVER_RETURNED_SQL),
    (profiling.negative_pairs_by_car, profiling_sql.NEGATIVE_PAIRS_SQL),
    (profiling.approx_pair_days_quantiles, profiling_sql.PAIR_DAYS_QUANTILES_SQL),
    (profiling.repeated_event_impact, profiling_sql.REPEATED_EVENTS_SQL),
    (profiling.inactive_catalog_days, profiling_sql.INACTIVE_CATALOG_SQL),
    (profiling.fleet_by_catalog, profiling_sql.FLEET_SQL),
    (profiling.days_by_office_pair, profiling_sql.OFFICE_PAIR_SQL),
    (profiling.pickups_per_office_day, profiling_sql.OFFICE_DAY_SQL),
    (profiling.office_weekly_net_flow, profiling_sql.OFFICE_WEEK_SQL),
    (profiling.days_by_pickup_month, profiling_sql.BRAND_MONTH_SQL),
    (car_dimension_view, profiling_sql.CAR_DIMENSION_SQL),
    (reports.acc_table_1, level_sql.PUBLISHED_LEVEL_SQL[1]),
    (reports.acc_table_2, level_sql.PUBLISHED_LEVEL_SQL[2]),
    (reports.acc_table_3, level_sql.PUBLISHED_LEVEL_SQL[3]),
    (reports.acc_table_4, level_sql.PUBLISHED_LEVEL_SQL[4]),
    (reports.acc_table_5, level_sql.PUBLISHED_LEVEL_SQL[5]),
    (reports.acc_table_6, level_sql.PUBLISHED_LEVEL_SQL[6]),
    (reports.rollup_all_levels, level_sql.ALL_JOIN_LEVELS_SQL),
    (reports.sum_by_level, level_sql.ALL_JOIN_LEVELS_FROM_BRAND_SQL),
    (reports.sorted_level_totals, level_sql.SORTED_LEVEL_SQL),
    (jobs.rental_days_all_joins, level_sql.ALL_JOIN_LEVELS_SQL),
    (jobs.rental_days_needed_joins, level_sql.NEEDED_JOIN_LEVELS_SQL),
    (jobs.join_mode_reconciliation, level_sql.JOIN_MODE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", AGGREGATE_QUERIES, ids=[q.__name__ for q, _ in AGGREGATE_QUERIES])
def test_aggregate_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql)
