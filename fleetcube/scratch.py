"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fleetcube.session import require_checkpoint_dir


def shared_path(df: DataFrame, name: str) -> str:
    """A new path for this run in the folder of ``spark.checkpoint.dir``, which all executors share."""
    return f"{require_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder once and read it from there.

    Later steps then start from the files, also after the loss of an executor.
    The files stay until the folder is cleaned, as the result may be read late.
    """
    path = shared_path(df, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
