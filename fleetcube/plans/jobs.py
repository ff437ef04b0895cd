"""End-to-end rental-day jobs: read, pair, sum at six levels, publish.

``all_joins`` counts a pair only when every dimension exists; ``needed_joins``
lets each level join only the dimensions it shows (see
:mod:`fleetcube.operators.levels`).  Both compute the totals by all seven keys
once and derive all six levels from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.operators.levels import (
    flagged_base,
    level6_base,
    matched_levels,
    needed_levels,
    rollup_all_levels,
    rollup_levels,
    without_return_offices,
)
from fleetcube.schemas import MAX_LEVEL, PUBLISHED_LEVELS, level_keys
from fleetcube.scratch import saved
from fleetcube.sources.sinks import Sink, version_sink
from fleetcube.sources.tables import RentalTables, read_parquet_tables, table_row_counts


class NothingToPublish(RuntimeError):
    """The job found no pickup-return pairs, so the published tables are kept."""


def all_joins_levels(tables: RentalTables) -> DataFrame:
    """Levels 1-6 of the all-joins job, stacked with a level column."""
    return rollup_all_levels(tables, PUBLISHED_LEVELS)


def needed_joins_levels(tables: RentalTables) -> DataFrame:
    """Levels 1-6 of the needed-joins job, stacked with a level column."""
    return needed_levels(flagged_base(tables), PUBLISHED_LEVELS)


def counted_pairs(base: DataFrame) -> DataFrame:
    """One-row frame with the number of pairs in a table of totals."""
    return base.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("pairs"))


def publish_levels(levels: DataFrame, sink: Sink, pairs: int, allow_empty: bool = False) -> DataFrame:
    """Write level n of a stacked table as ``acc_table_n`` (its keys, then rental_days), and return the stacked table.

    All six tables come from one computation: the last level is read from the
    stored totals that ``levels`` starts from, the others are stored here first.
    A rerun after a stop rewrites all six.
    """
    if pairs == 0 and not allow_empty:
        raise NothingToPublish("no pickup-return pairs: refusing to replace the published tables")
    is_last = F.col("level") == MAX_LEVEL
    snapshot = saved(levels.where(~is_last), "levels").unionByName(levels.where(is_last))
    for n in PUBLISHED_LEVELS:
        keys = level_keys(n)
        sink(f"acc_table_{n}", snapshot.where(F.col("level") == n).select(*keys, "rental_days"))
    return snapshot


def run_all_joins(tables: RentalTables, sink: Sink, allow_empty: bool = False) -> DataFrame:
    """The main job: all dimensions joined, six levels, published through ``sink``."""
    base = level6_base(tables)
    # Every total stands for a pair at least, so one tells whether there are any.
    return publish_levels(rollup_levels(base, PUBLISHED_LEVELS), sink, counted_pairs(base.limit(1)).first()["pairs"], allow_empty)


def run_needed_joins(tables: RentalTables, sink: Sink, allow_empty: bool = False) -> DataFrame:
    """The alternative job: per level only the dimensions it needs, published through ``sink``."""
    base = flagged_base(tables)
    # A pair counts once its car has a known brand, which is all that level 1 needs.
    return publish_levels(needed_levels(base, PUBLISHED_LEVELS), sink, counted_pairs(base.limit(1)).first()["pairs"], allow_empty)


def join_mode_reconciliation_of(tables: RentalTables) -> DataFrame:
    """Per level: total days and group counts in both modes, and days_needed - days_all."""
    base = flagged_base(tables)
    by_pickup_office = without_return_offices(base)
    spark = tables.rental_cars.sparkSession

    def per_level(stacked: DataFrame, suffix: str) -> DataFrame:
        return stacked.groupBy("level").agg(
            F.sum("rental_days").cast("long").alias(f"days_{suffix}"),
            F.count(F.lit(1)).cast("long").alias(f"groups_{suffix}"))

    levels = spark.range(1, 7).select(F.col("id").cast("int").alias("level"))
    a = per_level(matched_levels(base, by_pickup_office), "all")
    n = per_level(needed_levels(base, PUBLISHED_LEVELS, by_pickup_office), "needed")
    out = levels.join(a, "level", "left").join(n, "level", "left").fillna(0)
    return out.select(
        "level", "days_all", "days_needed",
        (F.col("days_needed") - F.col("days_all")).cast("long").alias("difference"),
        "groups_all", "groups_needed")


def stage_row_counts_of(tables: RentalTables) -> DataFrame:
    """Row count and emptiness of each stage of the all-joins job (fourteen stages)."""
    base = level6_base(tables)
    reads = table_row_counts(tables).select(F.col("table_name").alias("stage"), "row_count")
    pairs = counted_pairs(base).select(F.lit("pairs").alias("stage"), F.col("pairs").alias("row_count"))
    groups = (rollup_levels(base, PUBLISHED_LEVELS).groupBy("level").agg(F.count(F.lit(1)).alias("n")))
    spark = tables.rental_cars.sparkSession
    levels = (spark.range(1, 7).select(F.col("id").cast("int").alias("level"))
              .join(groups, "level", "left")
              .select(F.concat(F.lit("level_"), F.col("level")).alias("stage"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count")))
    out = reduce(lambda x, y: x.unionByName(y), [reads, pairs, levels])
    return out.withColumn("is_empty", F.col("row_count") == 0)


# Query entry points taking (spark, path to the folder of source tables).

def rental_days_all_joins(spark: SparkSession, path: str) -> DataFrame:
    """Six levels of total whole rental days, every dimension required, published as acc_table_1 to 6."""
    return run_all_joins(read_parquet_tables(spark, path), version_sink(spark))


def rental_days_needed_joins(spark: SparkSession, path: str) -> DataFrame:
    """Six levels of total whole rental days, each level joining only what it shows, published as acc_table_1 to 6."""
    return run_needed_joins(read_parquet_tables(spark, path), version_sink(spark))


def join_mode_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """How many days and groups each join mode keeps, per level."""
    return join_mode_reconciliation_of(read_parquet_tables(spark, path))


def stage_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Row counts of the all-joins job's inputs, pairs and six levels."""
    return stage_row_counts_of(read_parquet_tables(spark, path))
