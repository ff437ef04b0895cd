"""Reading the seven rental source tables with their declared schemas.

Columns are bound by name, never by position, and each one is checked
against its declared type: a missing column or a type that cannot be
widened without loss fails the read.  Values are never trimmed, re-cased or
deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcube.schemas import AGREEMENTS, AGREEMENTS_SCHEMA, SOURCE_SCHEMAS, TABLE_NAMES

# Source type -> declared types it may be widened to without loss.
_SAFE_WIDENING: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType),
    T.ShortType: (T.IntegerType, T.LongType),
    T.IntegerType: (T.LongType,),
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds an incompatible type."""


def bind_declared(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns by name, in declared order, at declared types."""
    declared = AGREEMENTS_SCHEMA if table == AGREEMENTS else SOURCE_SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{table}: declared column {field.name!r} is missing")
        have, want = actual[field.name], field.dataType
        if have == want:
            cols.append(F.col(field.name))
        elif type(want) in _SAFE_WIDENING.get(type(have), ()):
            cols.append(F.col(field.name).cast(want).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{table}.{field.name}: declared {want.simpleString()}, found {have.simpleString()}"
            )
    return df.select(*cols)


def bind_positional(df: DataFrame, table: str) -> DataFrame:
    """Name a table's columns by position, for sources that do not carry names."""
    names = SOURCE_SCHEMAS[table].fieldNames()
    if len(df.columns) != len(names):
        raise SchemaMismatch(f"{table}: expected {len(names)} columns, found {len(df.columns)}")
    return bind_declared(df.toDF(*names), table)


@dataclass(frozen=True)
class RentalTables:
    """The seven source tables as lazily evaluated DataFrames."""

    rental_cars: DataFrame
    rental_moment_data: DataFrame
    delivery_moment_data: DataFrame
    office_data: DataFrame
    trade_mark_type: DataFrame
    car_type: DataFrame
    motor_type: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in TABLE_NAMES]

    def replace(self, **tables: DataFrame) -> "RentalTables":
        values = {name: self.table(name) for name in TABLE_NAMES}
        values.update(tables)
        return RentalTables(**values)


def read_tables(reader: Callable[[str], DataFrame]) -> RentalTables:
    """Build the table bundle from a function that loads one table by name."""
    return RentalTables(**{name: bind_declared(reader(name), name) for name in TABLE_NAMES})


def read_parquet_tables(spark: SparkSession, path: str) -> RentalTables:
    """Read ``<path>/<table>.parquet`` for each of the seven tables."""
    root = path.rstrip("/")
    return read_tables(lambda name: spark.read.parquet(f"{root}/{name}.parquet"))


def read_agreements(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<path>/rental_agreements.parquet``: every saved revision of every rental."""
    return bind_declared(spark.read.parquet(f"{path.rstrip('/')}/{AGREEMENTS}.parquet"), AGREEMENTS)


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
) -> RentalTables:
    """Read the seven tables from a database over JDBC.

    ``partitioning`` maps a table name to ``(column, lower, upper, partitions)``
    so the large event tables are read by many tasks in parallel instead of
    one connection.  Timestamps are read without a time zone.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    partitioning = partitioning or {}

    def load(name: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
        for key, value in props.items():
            reader = reader.option(key, value)
        if name in partitioning:
            column, lower, upper, parts = partitioning[name]
            reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                      .option("upperBound", upper).option("numPartitions", parts))
        return reader.load()

    return read_tables(load)


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    sql: str,
    properties: dict[str, str] | None = None,
    partition: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Run a SELECT in the source database and load its result.

    With ``partition`` the query is wrapped as a derived table and read in
    parallel slices of ``column``; otherwise it is one read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition is None:
        return reader.option("query", sql).load()
    column, lower, upper, parts = partition
    return (reader.option("dbtable", f"({sql}) q").option("partitionColumn", column)
            .option("lowerBound", lower).option("upperBound", upper)
            .option("numPartitions", parts).load())


def table_row_counts(tables: RentalTables) -> DataFrame:
    """One row per source table with the number of rows read (repeats and nulls included)."""
    spark = tables.rental_cars.sparkSession
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out if out is not None else spark.createDataFrame([], "table_name string, row_count bigint")


def load_rental_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven tables by declared name and type and report their row counts."""
    return table_row_counts(read_parquet_tables(spark, path))
