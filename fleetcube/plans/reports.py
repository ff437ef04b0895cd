"""Published level tables and their stacked forms, as queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcube.operators import levels as L
from fleetcube.sources.sinks import version_sink
from fleetcube.sources.tables import read_parquet_tables


def published_level(spark: SparkSession, path: str, level: int) -> DataFrame:
    """Total whole rental days by the level's keys (all joins), published as table ``acc_table_<level>``."""
    version_sink(spark)(f"acc_table_{level}", L.level_totals(read_parquet_tables(spark, path), level, "all"))
    return spark.table(f"acc_table_{level}")


def acc_table_1(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days by trade_mark, model."""
    return published_level(spark, path, 1)


def acc_table_2(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days by trade_mark, model, year."""
    return published_level(spark, path, 2)


def acc_table_3(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days by trade_mark, model, year, car_type."""
    return published_level(spark, path, 3)


def acc_table_4(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days by trade_mark, model, year, car_type, motor_type."""
    return published_level(spark, path, 4)


def acc_table_5(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days down to the pickup office."""
    return published_level(spark, path, 5)


def acc_table_6(spark: SparkSession, path: str) -> DataFrame:
    """Total whole rental days down to the return office (all seven keys)."""
    return published_level(spark, path, 6)


def rollup_all_levels(spark: SparkSession, path: str) -> DataFrame:
    """Levels 1-6 from one joined input, stacked with a level column, nothing written."""
    return L.rollup_all_levels(read_parquet_tables(spark, path))


def sum_by_level(spark: SparkSession, path: str) -> DataFrame:
    """Levels 0 (brand alone) to 6 stacked, all dimensions joined."""
    return L.sum_by_level_of(read_parquet_tables(spark, path))


def sorted_level_totals(spark: SparkSession, path: str) -> DataFrame:
    """The seven-key level in key order with 1-based positions."""
    return L.sorted_level_totals_of(read_parquet_tables(spark, path))
