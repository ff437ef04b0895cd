"""Clean cars and catalogs, so that published groups no longer split by repeated ids, labels or spellings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.operators.dimensions import CAR
from fleetcube.operators.profiling import normal_label
from fleetcube.schemas import CATALOGS
from fleetcube.session import require_checkpoint_dir
from fleetcube.sources.sinks import Sink, version_sink
from fleetcube.sources.tables import RentalTables, read_parquet_tables

#: Of a car's rows the greatest in these columns, in turn, is kept.
NEWEST_BY = ("year", "model", "trade_mark_type_id", "car_type_id", "motor_type_id", "niv", "expedition", "capacity")


def one_row_per_car(cars: DataFrame) -> DataFrame:
    """The newest row of every car id; nulls count as oldest."""
    return (cars.groupBy(CAR).agg(F.max(F.struct(*NEWEST_BY)).alias("newest")).select(CAR, "newest.*").select(*cars.columns))


def standing_entries(catalog: DataFrame, key: str, cars: DataFrame) -> DataFrame:
    """Each catalog id with the ``standing`` id: of entries with alike labels, the one on most cars, then the smallest."""
    used = cars.groupBy(key).agg(F.count(F.lit(1)).alias("cars"))
    alike = Window.partitionBy("form").orderBy(F.desc("cars"), key)
    return (catalog.select(key, normal_label("description_es").alias("form")).join(used, key, "left")
            .withColumn("cars", F.coalesce("cars", F.lit(0))).select(key, F.first(key).over(alike).alias("standing")))


def respelled_models(cars: DataFrame) -> DataFrame:
    """Each ``model`` that gives way to a ``spelling`` on more cars, or first in order where cars are equal."""
    spellings = cars.where(F.col("model").isNotNull()).groupBy("model").agg(F.count(F.lit(1)).alias("cars")).withColumn("form", normal_label("model"))
    best = spellings.groupBy("form").agg(F.min(F.struct((-F.col("cars")).alias("minus_cars"), "model")).alias("best"))
    return (spellings.join(best, "form").select("model", F.col("best.model").alias("spelling")).where(F.col("model") != F.col("spelling")))


def clean_tables(tables: RentalTables) -> RentalTables:
    """``tables`` with one row per car, one entry per catalog label and one spelling per model.

    Cars of a merged entry get the id of the entry that stands for it; ids that
    no catalog holds stay.  Cleaning the result again changes nothing.
    """
    require_checkpoint_dir(tables.rental_cars.sparkSession)
    # Read five times below.
    kept = one_row_per_car(tables.rental_cars).checkpoint()
    cars, catalogs = kept, {}
    for name, key in CATALOGS.items():
        catalog = getattr(tables, name)
        standing = standing_entries(catalog, key, kept)
        catalogs[name] = catalog.join(standing.where(F.col(key) == F.col("standing")).select(key), key, "left_semi")
        cars = cars.join(standing, key, "left").withColumn(key, F.coalesce("standing", key)).drop("standing")
    cars = cars.join(respelled_models(kept), "model", "left").withColumn("model", F.coalesce("spelling", "model"))
    return replace(tables, rental_cars=cars.select(*kept.columns), **catalogs)


def publish_clean_tables(tables: RentalTables, sink: Sink) -> None:
    """Write the clean cars and catalogs as ``clean_<table>``."""
    clean = clean_tables(tables)
    for name in ("rental_cars", *CATALOGS):
        sink(f"clean_{name}", getattr(clean, name))


def clean_fleet_tables(spark: SparkSession, path: str) -> DataFrame:
    """The clean cars, published with the clean catalogs as tables ``clean_...``; the source tables stay as they are."""
    publish_clean_tables(read_parquet_tables(spark, path), version_sink(spark))
    return spark.table("clean_rental_cars")
