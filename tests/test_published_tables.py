"""Registered jobs leave the tables they are there to publish."""

import collections

import pytest
from pyspark.sql import functions as F

import small_tables as st
from compare import duck, rows_of_duck, rows_of_spark
from data_folders import data_dir
from fleetcube.operators import audits
from fleetcube.plans import jobs, reports
from fleetcube.schemas import SOURCE_SCHEMAS, level_keys


@pytest.mark.parametrize("job", [jobs.rental_days_all_joins, jobs.rental_days_needed_joins])
def test_job_replaces_the_six_level_tables(spark, job):
    job(spark, data_dir("odd"))
    levels = job(spark, data_dir("sf0.001"))
    for n in range(1, 7):
        table = spark.table(f"acc_table_{n}")
        assert table.columns == [*level_keys(n), "rental_days"]
        assert rows_of_spark(table) == rows_of_spark(levels.where(F.col("level") == n).select(*table.columns))


def test_single_level_is_published(spark):
    got = reports.acc_table_3(spark, data_dir("sf0.001"))
    assert rows_of_spark(spark.table("acc_table_3")) == rows_of_spark(got)


def test_quality_report_and_quarantine_are_published(spark):
    path = data_dir("odd")
    report = audits.data_quality_report(spark, path)
    assert rows_of_spark(spark.table("data_quality_report")) == rows_of_spark(report)
    counts = audits.quarantine_bad_rows(spark, path)
    per_table = {r["table_name"]: r["n"] for r in counts.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for name, schema in SOURCE_SCHEMAS.items():
        valid, bad = spark.table(f"valid_{name}"), spark.table(f"quarantined_{name}")
        assert valid.columns == schema.fieldNames() and bad.columns == [*schema.fieldNames(), "reason"]
        both = rows_of_spark(valid.unionByName(bad.drop("reason")))
        assert both == rows_of_duck(duck(path), f"SELECT {', '.join(valid.columns)} FROM {name}")
        assert per_table[name] == sum(both.values())
