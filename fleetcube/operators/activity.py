"""Office activity models: a daily pickup forecast and clusters of similar offices.

Both start from daily per-office counts, which Spark aggregates from the
event tables; the models then work on those small per-office series.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.sources.tables import RentalTables, read_parquet_tables


def daily_pickups(tables: RentalTables, until: datetime.date | None = None) -> DataFrame:
    """(office_data_id, day, pickups) for known offices, days without pickups omitted."""
    p = tables.rental_moment_data.where(F.col("date").isNotNull() & F.col("office_data_id").isNotNull())
    if until is not None:
        p = p.where(F.to_date("date") <= F.lit(until))
    offices = tables.office_data.select("office_data_id").where(F.col("office_data_id").isNotNull()).distinct()
    return (p.join(offices, "office_data_id")
            .groupBy("office_data_id", F.to_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def forecast_pickups(tables: RentalTables, horizon: int = 28, half_life: int = 7, share_half_life: int = 180,
                     until: datetime.date | None = None) -> DataFrame:
    """Daily pickups per office for ``horizon`` days after the data ends.

    A forecast is the network's daily level, times the office's share of all
    pickups, times the weight of the weekday.  Each comes from the whole
    history, with older days counting less: the level halves a day's weight
    every ``half_life`` days and so follows the trend; shares and weekdays
    change slowly and use ``share_half_life``, which keeps the forecast of a
    quiet office from resting on its few latest pickups.  ``until`` cuts the
    history, which lets the forecast be scored on held-out days.
    """
    daily = daily_pickups(tables, until)
    first, latest = daily.agg(F.min("day"), F.max("day")).first()
    offices = tables.office_data.select("office_data_id").where(F.col("office_data_id").isNotNull()).distinct()
    if first is None:
        return offices.select("office_data_id", F.lit(None).cast("date").alias("day"),
                              F.lit(0.0).alias("forecast_pickups")).limit(0)
    last = until or latest
    n_days = (last - first).days + 1

    def faded(days: int) -> Column:
        return F.col("pickups") * F.pow(F.lit(0.5), F.datediff(F.lit(last), "day") / F.lit(days))

    history = daily.select("office_data_id", F.dayofweek("day").alias("dow"),
                           faded(half_life).alias("recent"), faded(share_half_life).alias("lasting"))
    recent, lasting = history.agg(F.sum("recent"), F.sum("lasting")).first()
    level = recent / sum(0.5 ** (age / half_life) for age in range(n_days))
    shares = history.groupBy("office_data_id").agg((F.sum("lasting") / F.lit(lasting)).alias("_share"))
    weekdays = history.groupBy("dow").agg((F.sum("lasting") * 7 / F.lit(lasting)).alias("_weekday"))
    days = (offices.select("office_data_id",
                           F.explode(F.sequence(F.lit(last + datetime.timedelta(days=1)),
                                                F.lit(last + datetime.timedelta(days=horizon)))).alias("day"))
            .withColumn("dow", F.dayofweek("day")))
    return (days.join(shares, "office_data_id", "left").join(weekdays, "dow", "left")
            .fillna({"_share": 0.0, "_weekday": 0.0 if n_days >= 7 else 1.0})
            .select("office_data_id", "day", (F.lit(level) * F.col("_share") * F.col("_weekday")).alias("forecast_pickups")))


def forecast_error(tables: RentalTables, cut: datetime.date, horizon: int = 28, flat_days: int = 56) -> DataFrame:
    """Forecast the ``horizon`` days after ``cut`` and compare each office's total with the actual one.

    Columns: mae (mean absolute error of the model) and mae_flat (that of the
    office's own mean over the last ``flat_days`` days).
    """
    daily = daily_pickups(tables)
    day, end = F.col("day"), cut + datetime.timedelta(days=horizon)
    known = daily.groupBy("office_data_id").agg(
        F.sum(F.when((day > F.lit(cut)) & (day <= F.lit(end)), F.col("pickups"))).alias("_actual"),
        (F.sum(F.when((day > F.lit(cut - datetime.timedelta(days=flat_days))) & (day <= F.lit(cut)), F.col("pickups")))
         * horizon / flat_days).alias("_flat"))
    scored = (forecast_pickups(tables, horizon, until=cut).groupBy("office_data_id").agg(F.sum("forecast_pickups").alias("_model"))
              .join(known, "office_data_id", "left").fillna(0, ["_actual", "_flat"]))
    return scored.agg(F.avg(F.abs(F.col("_model") - F.col("_actual"))).alias("mae"),
                      F.avg(F.abs(F.col("_flat") - F.col("_actual"))).alias("mae_flat"))


def activity_profiles(tables: RentalTables) -> DataFrame:
    """Per known office: shares of its pickups and returns by weekday (7) and by month (12)."""
    offices = tables.office_data.select("office_data_id").where(F.col("office_data_id").isNotNull()).distinct()
    parts = []
    for df, kind in ((tables.rental_moment_data, "p"), (tables.delivery_moment_data, "r")):
        ev = df.where(F.col("date").isNotNull() & F.col("office_data_id").isNotNull())
        for unit, fn, n in (("dow", F.dayofweek, 7), ("month", F.month, 12)):
            counts = ev.groupBy("office_data_id", fn("date").alias("slot")).agg(F.count(F.lit(1)).alias("_n"))
            totals = counts.groupBy("office_data_id").agg(F.sum("_n").alias("_t"))
            share = (counts.join(totals, "office_data_id")
                     .select("office_data_id", F.concat(F.lit(f"{kind}_{unit}_"), F.col("slot").cast("string")).alias("feature"),
                             (F.col("_n") / F.col("_t")).alias("share")))
            parts.append(share)
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    names = [f"{k}_{u}_{i}" for k in ("p", "r") for u, n in (("dow", 7), ("month", 12)) for i in range(1, n + 1)]
    wide = long.groupBy("office_data_id").pivot("feature", names).agg(F.first("share"))
    return offices.join(wide, "office_data_id", "left").fillna(0.0, names)


def activity_clusters(tables: RentalTables, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster offices by weekly and seasonal pickup and return profiles (k-means)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = activity_profiles(tables)
    features = [c for c in profiles.columns if c != "office_data_id"]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("office_data_id", F.col("cluster").cast("int"))


def pickup_demand_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Forecast of daily pickups per office for the 28 days after the data ends."""
    return forecast_pickups(read_parquet_tables(spark, path))


def office_activity_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Offices grouped by similar weekly and seasonal activity."""
    return activity_clusters(read_parquet_tables(spark, path))
