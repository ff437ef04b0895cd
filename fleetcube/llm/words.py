"""Shared text helpers: table reads and word arrays as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of corpus tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_array(text: str | Column) -> Column:
    """Lower-case words (runs of letters and digits); an empty array for null or wordless text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def word_hashes(text: str | Column) -> Column:
    """A 64-bit hash of each word of :func:`word_array`."""
    return F.transform(word_array(text), lambda w: F.xxhash64(w))
