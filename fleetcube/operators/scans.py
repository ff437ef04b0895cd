"""What really happened to each car, read from its pickup and return scans in order.

Scans carry no rental id, but a car can only be out once at a time: a pickup
followed by a return is one rental, a return followed by a pickup is a stand.
A car's scans are therefore put in order once, and each is looked at with the
one before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.functions.durations import DAY_US, elapsed_micros, epoch_micros
from fleetcube.operators.dimensions import CAR
from fleetcube.sources.sinks import version_sink
from fleetcube.sources.tables import read_parquet_tables


def dated_scans(pickups: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct dated rows of both event tables: ``rental_car_id``, ``scan``.

    ``scan`` is a struct that orders a car's scans: by time, returns before
    pickups at one time, then by office, null last.
    """
    def side(df: DataFrame, is_pickup: bool) -> DataFrame:
        return df.where(F.col("date").isNotNull()).select(CAR, F.struct(
            F.col("date").alias("ts"), F.lit(is_pickup).alias("is_pickup"),
            F.col("office_data_id").isNull().alias("no_office"), F.col("office_data_id").alias("office")).alias("scan")).distinct()

    return side(pickups, True).unionByName(side(returns, False))


def with_neighbours(scans: DataFrame, scans_per_task: int = 500_000) -> DataFrame:
    """Add to each scan the car's scan ``before`` and ``after`` it.

    A car with more than ``scans_per_task`` scans is cut into slices of time
    that are ordered in separate tasks; only the first and last scan of each
    slice are then looked at together.
    """
    def in_order(df: DataFrame, *group: str) -> DataFrame:
        by_time = Window.partitionBy(*group).orderBy("scan")
        return df.withColumn("before", F.lag("scan").over(by_time)).withColumn("after", F.lead("scan").over(by_time))

    # Scans without a car id match no busy car.  They are split off first: the joins below would filter them
    # from some of their inputs only, and Spark would read and sort out the scans again for each.
    no_car, scans = scans.where(F.col(CAR).isNull()), scans.where(F.col(CAR).isNotNull())
    time = epoch_micros("scan.ts")
    busy = (scans.groupBy(CAR).agg(F.count(F.lit(1)).alias("n"), F.min(time).alias("from"), F.max(time).alias("to"))
            .where(F.col("n") > scans_per_task)
            .select(CAR, "from", F.ceil((F.col("to") - F.col("from") + 1) / F.ceil(F.col("n") / scans_per_task)).alias("width")))
    # One row for every scans_per_task scans at most, so these stay small.
    sliced = (scans.join(F.broadcast(busy), CAR, "left")
              .withColumn("slice", F.coalesce(F.floor((time - F.col("from")) / F.col("width")), F.lit(0))))
    edges = (sliced.where(F.col("width").isNotNull()).groupBy(CAR, "slice")
             .agg(F.min("scan").alias("first"), F.max("scan").alias("last")))
    by_slice = Window.partitionBy(CAR).orderBy("slice")
    edges = edges.select(CAR, "slice", F.lag("last").over(by_slice).alias("earlier"), F.lead("first").over(by_slice).alias("later"))
    return (in_order(sliced, CAR, "slice").join(F.broadcast(edges), [CAR, "slice"], "left")
            .select(CAR, "scan", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
            .unionByName(in_order(no_car, CAR)))


def rentals_from_scans(pickups: DataFrame, returns: DataFrame, scans_per_task: int = 500_000) -> DataFrame:
    """Each pickup with its own return, and the pickups and returns whose other half was never scanned.

    ``status`` is 'closed' if the car's very next scan is a return, 'open' if
    there is none, 'no_return' if it was picked up again first, and
    'no_pickup' for a return that follows no pickup.  Exact repeats count once.
    ``rental_days`` are whole days of closed rentals.
    """
    scans = with_neighbours(dated_scans(pickups, returns), scans_per_task)
    is_pickup = F.col("scan.is_pickup")
    closed = F.coalesce(is_pickup & ~F.col("after.is_pickup"), F.lit(False))

    def returned(field: str) -> Column:
        return F.when(closed, F.col(f"after.{field}")).when(~is_pickup, F.col(f"scan.{field}"))

    return (scans.where(is_pickup | ~F.coalesce("before.is_pickup", F.lit(False)))
            .select(CAR, F.when(is_pickup, F.col("scan.ts")).alias("pickup_ts"), F.when(is_pickup, F.col("scan.office")).alias("pickup_office_id"),
                    returned("ts").alias("return_ts"), returned("office").alias("return_office_id"),
                    F.when(closed, "closed").when(~is_pickup, "no_pickup").when(F.col("after").isNull(), "open").otherwise("no_return").alias("status"))
            .withColumn("rental_days", F.when(F.col("status") == "closed", F.timestamp_diff("DAY", F.col("pickup_ts"), F.col("return_ts")))))


def stands_by_office(pickups: DataFrame, returns: DataFrame, scans_per_task: int = 500_000) -> DataFrame:
    """Stands between two rentals by the office a car came back to, the office it left from next, and month.

    Different offices mean that the car was moved without a rental.
    """
    scans = with_neighbours(dated_scans(pickups, returns), scans_per_task)
    stands = scans.where(~F.col("scan.is_pickup") & F.col("after.is_pickup") & F.col("scan.office").isNotNull() & F.col("after.office").isNotNull())
    return (stands.groupBy(F.col("scan.office").alias("from_office_id"), F.col("after.office").alias("to_office_id"),
                           F.trunc(F.col("after.ts").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("stands"), (F.sum(elapsed_micros("scan.ts", "after.ts")) / F.lit(float(DAY_US))).alias("idle_days")))


def cars_on_hand(pickups: DataFrame, returns: DataFrame, offices: DataFrame) -> DataFrame:
    """Cars standing at each office at the end of each day, from the first day with a scan to the last.

    A car stands where it was last returned and nowhere while it is out.  At
    one time a return counts rather than a pickup, and the smallest known
    office of several.
    """
    latest = F.max(F.struct(F.col("date").alias("ts"), "is_return", (-F.col("office_data_id")).alias("minus_office")))
    scans = (pickups.withColumn("is_return", F.lit(False)).unionByName(returns.withColumn("is_return", F.lit(True)))
             .where(F.col("date").isNotNull()))
    # One row per car and day: from here on a busy car has no more rows than there are days.
    by_day = (scans.groupBy(CAR, F.col("date").cast("date").alias("day")).agg(latest.alias("last"))
              .select(CAR, "day", F.when(F.col("last.is_return"), -F.col("last.minus_office")).alias("office_data_id")))
    before = F.lag("office_data_id").over(Window.partitionBy(CAR).orderBy("day"))
    moves = by_day.withColumn("left", before).where(~F.col("left").eqNullSafe(F.col("office_data_id")))
    changes = (moves.select("day", F.explode(F.array(F.struct("office_data_id", F.lit(1).alias("change")),
                                                     F.struct(F.col("left").alias("office_data_id"), F.lit(-1).alias("change")))).alias("at"))
               .select("day", "at.*").groupBy("office_data_id", "day").agg(F.sum("change").alias("change")))
    span = scans.agg(F.min("date").cast("date").alias("first"), F.max("date").cast("date").alias("last")).first()
    days = F.explode(F.sequence(F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")))
    calendar = offices.select("office_data_id").where(F.col("office_data_id").isNotNull()).distinct().select("office_data_id", days.alias("day"))
    so_far = Window.partitionBy("office_data_id").orderBy("day")
    return (calendar.join(changes, ["office_data_id", "day"], "left")
            .select("office_data_id", "day", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("cars")))


# Queries over a folder of source tables.

def matched_rentals(spark: SparkSession, path: str) -> DataFrame:
    """Rental history rebuilt from raw scans, published as table ``matched_rentals``."""
    tables = read_parquet_tables(spark, path)
    version_sink(spark)("matched_rentals", rentals_from_scans(tables.rental_moment_data, tables.delivery_moment_data))
    return spark.table("matched_rentals")


def car_moves_between_rentals(spark: SparkSession, path: str) -> DataFrame:
    """Where cars stand between two rentals, for how long, and where they leave from next."""
    tables = read_parquet_tables(spark, path)
    return stands_by_office(tables.rental_moment_data, tables.delivery_moment_data)


def office_cars_on_hand(spark: SparkSession, path: str) -> DataFrame:
    """Cars standing at each office at the end of each day."""
    tables = read_parquet_tables(spark, path)
    return cars_on_hand(tables.rental_moment_data, tables.delivery_moment_data, tables.office_data)
