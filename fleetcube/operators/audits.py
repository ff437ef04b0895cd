"""Audits of the constraints the source schema declares but files do not enforce.

Each audit is a Spark job returning counts of violations; zero counts are
reported too, so a clean input gives a full table of zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.schemas import INT_RANGES, PRIMARY_KEYS, REFERENCES, SOURCE_SCHEMAS, TABLE_NAMES, TEXT_LIMITS
from fleetcube.sources.sinks import Sink, version_sink
from fleetcube.sources.tables import RentalTables, read_parquet_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null_violations(tables: RentalTables) -> DataFrame:
    """(table_name, column_name, violations): nulls in each declared NOT NULL column."""
    parts = []
    for name in TABLE_NAMES:
        cols = SOURCE_SCHEMAS[name].fieldNames()
        counts = tables.table(name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations")) for c in cols
        ])).alias("v"))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "v.column_name", "v.violations"))
    return _union(parts)


def primary_key_violations(tables: RentalTables) -> DataFrame:
    """(table_name, key_column, repeated_keys, extra_rows) for the five keyed tables."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        per_key = (tables.table(name).where(F.col(key).isNotNull())
                   .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
        parts.append(per_key.agg(
            F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                    "repeated_keys", "extra_rows"))
    return _union(parts)


def orphan_rows(tables: RentalTables, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent key."""
    keys = tables.table(parent).select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return tables.table(child).where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def foreign_key_violations(tables: RentalTables) -> DataFrame:
    """(child_table, child_column, parent_table, violations), one row per link."""
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        parts.append(orphan_rows(tables, child, column, parent, parent_column)
                     .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                     .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                             F.lit(parent).alias("parent_table"), "violations"))
    return _union(parts)


def type_bound_violations(tables: RentalTables) -> DataFrame:
    """(table_name, column_name, limit_kind, violations) for text lengths and integer ranges.

    Length counts Unicode characters, spaces included.
    """
    parts = []
    by_table: dict[str, list] = {}
    for table, column, limit in TEXT_LIMITS:
        by_table.setdefault(table, []).append((column, "length", F.count_if(F.char_length(column) > limit)))
    for table, column, low, high in INT_RANGES:
        by_table.setdefault(table, []).append(
            (column, "range", F.count_if(F.col(column).isNotNull() & ~F.col(column).cast("long").between(low, high))))
    for table, checks in by_table.items():
        counts = tables.table(table).agg(*[expr.alias(f"{column}__{kind}") for column, kind, expr in checks])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("limit_kind"),
                     F.col(f"{column}__{kind}").cast("long").alias("violations"))
            for column, kind, _ in checks])).alias("v"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "v.column_name", "v.limit_kind", "v.violations"))
    return _union(parts)


def quality_report(tables: RentalTables) -> DataFrame:
    """All declared-constraint violations in one (table_name, column_name, rule, violations) table."""
    nn = not_null_violations(tables).select("table_name", "column_name", F.lit("not_null").alias("rule"), "violations")
    pk = primary_key_violations(tables).select(
        "table_name", F.col("key_column").alias("column_name"), F.lit("primary_key").alias("rule"),
        F.col("extra_rows").alias("violations"))
    fk = foreign_key_violations(tables).select(
        F.col("child_table").alias("table_name"), F.col("child_column").alias("column_name"),
        F.lit("foreign_key").alias("rule"), "violations")
    tb = type_bound_violations(tables).select(
        "table_name", "column_name", F.col("limit_kind").alias("rule"), "violations")
    return _union([nn, pk, fk, tb])


QUARANTINE_RULES = ("not_null", "primary_key", "foreign_key", "length")


def tag_rows(tables: RentalTables, name: str) -> DataFrame:
    """A table's rows with ``reason``: the first rule each breaks, or 'clean'.

    Rules in order: not_null (any null column), primary_key (key held by more
    than one row: all those rows), foreign_key (a non-null reference with no
    parent row), length (text past its declared limit).
    """
    df = tables.table(name)
    cols = SOURCE_SCHEMAS[name].fieldNames()
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    if name in PRIMARY_KEYS:
        key = PRIMARY_KEYS[name]
        repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup_key")))
        df = df.join(repeated, key, "left")
    else:
        df = df.withColumn("_dup_key", F.lit(None).cast("boolean"))
    orphan_flags = []
    for i, (child, column, parent, parent_column) in enumerate(REFERENCES):
        if child != name:
            continue
        flag = f"_has_parent_{i}"
        parents = (tables.table(parent).select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
                   .distinct().withColumn(flag, F.lit(True)))
        df = df.join(parents, column, "left")
        orphan_flags.append(F.col(column).isNotNull() & F.col(flag).isNull())
    orphan = reduce(lambda a, b: a | b, orphan_flags) if orphan_flags else F.lit(False)
    too_long = [F.char_length(column) > limit for table, column, limit in TEXT_LIMITS if table == name]
    long_text = reduce(lambda a, b: a | b, too_long) if too_long else F.lit(False)
    reason = (F.when(any_null, "not_null")
              .when(F.coalesce(F.col("_dup_key"), F.lit(False)), "primary_key")
              .when(orphan, "foreign_key")
              .when(F.coalesce(long_text, F.lit(False)), "length")
              .otherwise("clean"))
    return df.select(*cols, reason.alias("reason"))


def write_quarantine(tables: RentalTables, sink: Sink) -> None:
    """Write each table's clean rows as ``valid_<table>``, schema unchanged, and the others with their reason as ``quarantined_<table>``."""
    for name in TABLE_NAMES:
        tagged = tag_rows(tables, name).persist()
        try:
            sink(f"valid_{name}", tagged.where(F.col("reason") == "clean").drop("reason"))
            sink(f"quarantined_{name}", tagged.where(F.col("reason") != "clean"))
        finally:
            tagged.unpersist()


def audit_not_null(spark: SparkSession, path: str) -> DataFrame:
    """Nulls in every column the source declares NOT NULL."""
    return not_null_violations(read_parquet_tables(spark, path))


def audit_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    """Repeated primary-key values of the five keyed tables."""
    return primary_key_violations(read_parquet_tables(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    """References to missing cars, offices and catalog entries."""
    return foreign_key_violations(read_parquet_tables(spark, path))


def audit_type_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Values past the declared text lengths and integer ranges."""
    return type_bound_violations(read_parquet_tables(spark, path))


def data_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """All declared-constraint violations, published as table ``data_quality_report``."""
    version_sink(spark)("data_quality_report", quality_report(read_parquet_tables(spark, path)))
    return spark.table("data_quality_report")


def quarantine_bad_rows(spark: SparkSession, path: str) -> DataFrame:
    """Publish clean and quarantined rows of every table; return their numbers by the first rule broken."""
    write_quarantine(read_parquet_tables(spark, path), version_sink(spark))
    clean = [spark.table(f"valid_{name}").agg(F.count(F.lit(1)).alias("rows")).where("rows > 0")
             .select(F.lit(name).alias("table_name"), F.lit("clean").alias("reason"), "rows") for name in TABLE_NAMES]
    broken = [spark.table(f"quarantined_{name}").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "reason", "rows") for name in TABLE_NAMES]
    return _union(clean + broken)
