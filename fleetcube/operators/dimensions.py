"""Lookups from ids to the labels the reports show.

Catalogs and offices are small, fixed-size tables; Spark broadcasts them
when their measured size is under the broadcast threshold and falls back to
a shuffled join otherwise, so no hint is forced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcube.sources.tables import RentalTables

CAR = "rental_car_id"

# Catalog table -> (id column, label column in the reports).
CATALOG_LABELS: dict[str, tuple[str, str]] = {
    "trade_mark_type": ("trade_mark_type_id", "trade_mark"),
    "car_type": ("car_type_id", "car_type"),
    "motor_type": ("motor_type_id", "motor_type"),
}


def catalog_labels(tables: RentalTables, catalog: str) -> DataFrame:
    """(id, Spanish label) of one catalog; inactive entries included."""
    id_col, label = CATALOG_LABELS[catalog]
    return tables.table(catalog).select(id_col, F.col("description_es").alias(label))


def office_names(tables: RentalTables, id_col: str, name_col: str) -> DataFrame:
    """(office id, office name) renamed for one role (pickup or return office)."""
    return tables.office_data.select(F.col("office_data_id").alias(id_col), F.col("name").alias(name_col))


def car_dimension(
    tables: RentalTables,
    brand: bool = True,
    car_type: bool = True,
    motor_type: bool = True,
    keep_ids: bool = False,
) -> DataFrame:
    """Car rows with the labels of the catalogs asked for.

    Each requested catalog is an inner lookup, so a car whose id has no
    catalog row is left out.  Columns: rental_car_id, trade_mark, model,
    year (bigint), car_type, motor_type; a catalog not asked for gives a null
    label.  Repeated car rows stay repeated.
    """
    cars = tables.rental_cars.select(
        CAR, "trade_mark_type_id", "car_type_id", "motor_type_id", "model",
        F.col("year").cast("long").alias("year"))
    wanted = {"trade_mark_type": brand, "car_type": car_type, "motor_type": motor_type}
    for catalog, on in wanted.items():
        id_col, label = CATALOG_LABELS[catalog]
        if on:
            cars = cars.join(catalog_labels(tables, catalog), id_col)
        else:
            cars = cars.withColumn(label, F.lit(None).cast("string"))
    cols = [CAR, "trade_mark", "model", "year", "car_type", "motor_type"]
    if keep_ids:
        cols += ["trade_mark_type_id", "car_type_id", "motor_type_id"]
    return cars.select(*cols)


def car_dimension_view(spark, path: str) -> DataFrame:
    """Each car with its brand, car type and motor type labels, as reports name them."""
    from fleetcube.sources.tables import read_parquet_tables
    return car_dimension(read_parquet_tables(spark, path))
