"""Reading by declared schema, publishing, and refusing to publish nothing."""

import dataclasses
import os

import pytest

import small_tables as st
from data_folders import data_dir
from fleetcube.plans import jobs
from fleetcube.sources import tables as T


def test_reads_declared_columns_by_name(spark):
    tables = T.read_parquet_tables(spark, data_dir("odd"))
    for name, df in tables.items():
        assert df.schema == T.SOURCE_SCHEMAS[name]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "rental_car_id long, office_data_id long")
    with pytest.raises(T.SchemaMismatch):
        T.bind_declared(df, "rental_moment_data")


def test_incompatible_type_fails_and_widening_passes(spark):
    bad = spark.createDataFrame([("x", 1, None)], "rental_car_id string, office_data_id long, date timestamp_ntz")
    with pytest.raises(T.SchemaMismatch):
        T.bind_declared(bad, "rental_moment_data")
    narrow = spark.createDataFrame([(1, 2, None, "extra")], "rental_car_id int, office_data_id int, date timestamp_ntz, x string")
    assert T.bind_declared(narrow, "rental_moment_data").schema == T.SOURCE_SCHEMAS["rental_moment_data"]


def test_positional_binding_names_columns(spark):
    df = spark.createDataFrame([(1, 2, None)], "a long, b long, c timestamp_ntz")
    assert T.bind_positional(df, "rental_moment_data").columns == ["rental_car_id", "office_data_id", "date"]


def test_stage_counts_flag_empty_stages(spark):
    rows = {r["stage"]: (r["row_count"], r["is_empty"]) for r in jobs.stage_row_counts_of(st.build(spark, returns=[])).collect()}
    assert len(rows) == 14
    assert rows["delivery_moment_data"] == (0, True)
    assert rows["pairs"] == (0, True)
    assert rows["rental_cars"] == (8, False)
