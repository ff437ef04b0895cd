"""Planning reports and the clean fleet: reference SQL, laws and small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import small_tables as st
from compare import assert_same, duck, rows_of_spark
from data_folders import data_dir
from fleetcube.operators import cleaning, planning_sql
from fleetcube.schemas import AGREEMENTS_SCHEMA, CATALOGS
from fleetcube.sources.tables import read_parquet_tables

QUERIES = [
    (cleaning.clean_fleet_tables, planning_sql.CLEAN_CARS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, folder, query, sql):
    path = data_dir(folder)
    assert_same(query(spark, path), duck(path), sql, float_digits=6)


def agreements(spark, *rows):
    """Rows of (rental, car, from office, start, to office, end), one revision each."""
    dated = [(i, r, car, a, out and st.ts(out), b, back and st.ts(back)) for i, (r, car, a, out, b, back) in enumerate(rows)]
    return spark.createDataFrame(dated, AGREEMENTS_SCHEMA)


def test_cleaning_twice_changes_nothing_and_catalogs_match_cars(spark):
    tables = read_parquet_tables(spark, data_dir("odd"))
    once = cleaning.clean_tables(tables)
    twice = cleaning.clean_tables(once)
    repeated = cleaning.clean_tables(st.RentalTables(**{**vars(tables), "rental_cars": tables.rental_cars.union(tables.rental_cars)}))
    assert rows_of_spark(once.rental_cars) == rows_of_spark(twice.rental_cars) == rows_of_spark(repeated.rental_cars)
    for name, key in CATALOGS.items():
        standing, all_entries = getattr(once, name), getattr(tables, name)
        assert standing.exceptAll(all_entries).count() == 0
        merged = all_entries.select(key).exceptAll(standing.select(key))
        assert once.rental_cars.join(merged, key, "left_semi").count() == 0
        assert standing.count() == all_entries.select(cleaning.normal_label(F.col("description_es"))).distinct().count()


def test_clean_catalogs_are_published(spark):
    cleaning.clean_fleet_tables(spark, data_dir("sf0.001"))
    clean = cleaning.clean_tables(read_parquet_tables(spark, data_dir("sf0.001")))
    for name in CATALOGS:
        assert rows_of_spark(spark.table(f"clean_{name}")) == rows_of_spark(getattr(clean, name))
