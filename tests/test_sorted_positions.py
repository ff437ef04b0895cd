"""Positions of sorted rows, kept with the rows in compressed files."""

from fleetcube.operators.levels import sorted_positions


def test_sorted_rows_are_stored_as_parquet(spark):
    placed = sorted_positions(spark.range(1000).selectExpr("999 - id as a", "id as b"), ["a"])
    files = placed.inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
    assert placed.where("position = a + 1 and a + b = 999").count() == 1000
