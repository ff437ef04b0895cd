"""Profiles of the rental data: who drives the pair explosion, what drops out
of the totals, and where labels or repeated rows distort the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.operators.dimensions import CAR, CATALOG_LABELS, car_dimension
from fleetcube.operators.levels import at_offices, pickups_of, returns_of, with_office_names
from fleetcube.operators.pairs import label_pair_totals, negative_pair_totals, pair_totals, pairs_within_days
from fleetcube.scratch import saved
from fleetcube.session import require_checkpoint_dir
from fleetcube.sources.tables import RentalTables, read_parquet_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _event_counts(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).alias(name))


def car_fanout(tables: RentalTables) -> DataFrame:
    """Per distinct car id of rental_cars: car_rows, pickups, returns, pairs, rental_days.

    pairs = car_rows * pickups * returns; rental_days sums whole days over
    those pairs (null times skipped), computed without listing them.
    """
    cars = tables.rental_cars.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).alias("car_rows"))
    days = pair_totals(pickups_of(tables), returns_of(tables)).select(CAR, F.col("rental_days").alias("_days"))
    out = (cars.join(_event_counts(tables.rental_moment_data, "pickups"), CAR, "left")
           .join(_event_counts(tables.delivery_moment_data, "returns"), CAR, "left")
           .join(days, CAR, "left")
           .fillna(0, ["pickups", "returns", "_days"]))
    return out.select(
        CAR, F.col("car_rows").cast("long"), F.col("pickups").cast("long"), F.col("returns").cast("long"),
        (F.col("car_rows") * F.col("pickups") * F.col("returns")).cast("long").alias("pairs"),
        (F.col("car_rows") * F.col("_days")).cast("long").alias("rental_days"))


def top_cars(tables: RentalTables, k: int = 20) -> DataFrame:
    """The ``k`` cars with most pairs (ties by id), ranked from 1."""
    cars = tables.rental_cars.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).alias("car_rows"))
    fan = (cars.join(_event_counts(tables.rental_moment_data, "pickups"), CAR, "left")
           .join(_event_counts(tables.delivery_moment_data, "returns"), CAR, "left")
           .fillna(0, ["pickups", "returns"])
           .withColumn("pairs", (F.col("car_rows") * F.col("pickups") * F.col("returns")).cast("long")))
    # A top-k report: the limit is the feature, and Spark keeps only k rows per task.
    top = fan.orderBy(F.col("pairs").desc(), F.col(CAR).asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("pairs").desc(), F.col(CAR).asc())))
    return ranked.select(F.col("rank").cast("int"), CAR, F.col("pickups").cast("long"),
                         F.col("returns").cast("long"), "pairs")


def never_rented(tables: RentalTables) -> DataFrame:
    """Car ids of rental_cars with no pickup at all, and their row counts."""
    cars = tables.rental_cars.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).cast("long").alias("car_rows"))
    picked = tables.rental_moment_data.select(CAR).where(F.col(CAR).isNotNull()).distinct()
    return cars.join(picked, CAR, "left_anti")


def never_returned(tables: RentalTables) -> DataFrame:
    """Cars with pickups but no return, their pickup count, last pickup time and office."""
    cars = tables.rental_cars.select(CAR).where(F.col(CAR).isNotNull()).distinct()
    returned = tables.delivery_moment_data.select(CAR).where(F.col(CAR).isNotNull()).distinct()
    # Among rows at the latest time, the smallest office: the largest (time, -office)
    # pair, nulls sorting lowest so a known office wins.
    latest = F.max(F.struct(F.col("date"), (-F.col("office_data_id")).alias("neg_office")))
    out = (tables.rental_moment_data.join(cars, CAR).join(returned, CAR, "left_anti")
           .groupBy(CAR).agg(F.count(F.lit(1)).cast("long").alias("pickups"),
                             F.max("date").alias("last_pickup_ts"), latest.alias("_latest")))
    return out.select(CAR, "pickups", "last_pickup_ts",
                      F.when(F.col("last_pickup_ts").isNotNull(), -F.col("_latest.neg_office"))
                      .cast("long").alias("last_office_id"))


def repeated_events(tables: RentalTables) -> DataFrame:
    """Per event table: exact repeated rows, and the pairs and days they add to the totals.

    Extra pairs and days are the totals over the input minus the totals with
    one copy kept of each distinct row of that table (car rows unchanged), so
    they are the totals of the other copies.
    """
    events = {"rental_moment_data": pickups_of(tables), "delivery_moment_data": returns_of(tables)}
    repeated, extra = [], []
    for name in events:
        table = tables.table(name)
        rows = saved(table.groupBy(*table.columns).agg((F.count(F.lit(1)) - 1).alias("_more")).where("_more > 0"), "repeated")
        repeated.append(rows.agg(F.coalesce(F.sum("_more"), F.lit(0)).cast("long").alias("repeated_rows"))
                        .select(F.lit(name).alias("table_name"), "repeated_rows"))
        copies = rows.select(CAR, F.col("date").alias("ts"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("_more"))))
        p, r = (events | {name: copies}).values()
        extra.append(label_pair_totals(p, r, tables.rental_cars.select(CAR)).select(
            F.lit(name).alias("table_name"), F.col("pairs").cast("long").alias("extra_pairs"),
            F.col("rental_days").cast("long").alias("extra_days")))
    repeated, extra = _union(repeated), _union(extra)
    return (repeated.join(extra, "table_name", "left").fillna(0, ["extra_pairs", "extra_days"])
            .select("table_name", "repeated_rows", "extra_pairs", "extra_days"))


def inactive_catalog_usage(tables: RentalTables) -> DataFrame:
    """Pairs and days the all-joins totals attribute to retired catalog entries."""
    ids = [id_col for id_col, _label in CATALOG_LABELS.values()]
    counted = saved(label_pair_totals(at_offices(tables, pickups_of(tables), "pickup_office_id", "departure_office"),
                                      at_offices(tables, returns_of(tables), "return_office_id", "entrance_office"),
                                      car_dimension(tables, keep_ids=True).select(CAR, *ids)), "catalog-totals")
    parts = []
    for catalog, (id_col, _label) in CATALOG_LABELS.items():
        inactive = (tables.table(catalog).where(~F.col("is_active"))
                    .select(id_col, F.col("description_es").alias("label")))
        parts.append(counted.join(inactive, id_col)
                     .groupBy(id_col, "label")
                     .agg(F.sum("pairs").cast("long").alias("pairs"),
                          F.coalesce(F.sum("rental_days"), F.lit(0)).cast("long").alias("rental_days"))
                     .select(F.lit(catalog).alias("catalog"), F.col(id_col).alias("id"), "label", "pairs", "rental_days"))
    return _union(parts)


def fleet_counts(tables: RentalTables) -> DataFrame:
    """Distinct cars and car rows per (brand, car type, motor type) label."""
    return (car_dimension(tables).groupBy("trade_mark", "car_type", "motor_type")
            .agg(F.countDistinct(CAR).cast("long").alias("cars"), F.count(F.lit(1)).cast("long").alias("car_rows")))


def office_pair_days(tables: RentalTables) -> DataFrame:
    """Pairs and whole days by (pickup office name, return office name), all joins."""
    offices = ["departure_office", "entrance_office"]
    totals = label_pair_totals(at_offices(tables, pickups_of(tables), "pickup_office_id", offices[0]),
                               at_offices(tables, returns_of(tables), "return_office_id", offices[1]),
                               car_dimension(tables).select(CAR), offices[:1], offices[1:])
    return (with_office_names(tables, totals, *offices)
            .select(*offices, F.col("pairs").cast("long"), F.col("rental_days").cast("long")))


def office_daily_activity(tables: RentalTables) -> DataFrame:
    """Pickups, returns and net flow per office and calendar day."""
    def daily(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("office_data_id").isNotNull() & F.col("date").isNotNull())
                .groupBy("office_data_id", F.to_date("date").alias("day"))
                .agg(F.count(F.lit(1)).alias(name)))
    out = (daily(tables.rental_moment_data, "pickups")
           .join(daily(tables.delivery_moment_data, "returns"), ["office_data_id", "day"], "full")
           .fillna(0, ["pickups", "returns"]))
    return out.select("office_data_id", "day", F.col("pickups").cast("long"), F.col("returns").cast("long"),
                      (F.col("returns") - F.col("pickups")).cast("long").alias("net"))


def office_weekly_flow(tables: RentalTables) -> DataFrame:
    """Per office and week (from Monday): pickups, returns, net inflow and running balance.

    net = returns - pickups; balance sums net over the office's weeks up to
    and including this one, so a falling balance shows an office that keeps
    losing cars and needs transfers.  Events without an office or a time are
    left out.  The running sum is partitioned by office, and an office has
    one row per active week, so no partition grows with the event count.
    """
    def weekly(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("office_data_id").isNotNull() & F.col("date").isNotNull())
                .groupBy("office_data_id", F.to_date(F.date_trunc("week", "date")).alias("week"))
                .agg(F.count(F.lit(1)).alias(name)))
    flows = (weekly(tables.rental_moment_data, "pickups")
             .join(weekly(tables.delivery_moment_data, "returns"), ["office_data_id", "week"], "full")
             .fillna(0, ["pickups", "returns"])
             .withColumn("net", (F.col("returns") - F.col("pickups")).cast("long")))
    upto = Window.partitionBy("office_data_id").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return flows.select("office_data_id", "week", F.col("pickups").cast("long"), F.col("returns").cast("long"),
                        "net", F.sum("net").over(upto).cast("long").alias("balance"))


def brand_month_days(tables: RentalTables) -> DataFrame:
    """Pairs and whole days by brand and pickup month (all joins); undated pickups left out."""
    p = (at_offices(tables, pickups_of(tables).where(F.col("ts").isNotNull()), "pickup_office_id", "departure_office")
         .withColumn("month", F.trunc(F.to_date("ts"), "month")))
    r = at_offices(tables, returns_of(tables), "return_office_id", "entrance_office")
    return (label_pair_totals(p, r, car_dimension(tables).select(CAR, "trade_mark"), ["month"])
            .select("trade_mark", "month", F.col("pairs").cast("long"), F.col("rental_days").cast("long")))


def negative_pairs(tables: RentalTables) -> DataFrame:
    """Per car with a pair of negative whole days: those pairs, their days, and all its dated pairs.

    A car id with K rows in rental_cars counts every pair K times; pairs
    with a null time are left out.  Built on
    :func:`fleetcube.operators.pairs.negative_pair_totals`, which never lists
    a hot car's pairs.
    """
    cars = tables.rental_cars.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).alias("_k"))
    totals = negative_pair_totals(pickups_of(tables), returns_of(tables))
    return (totals.join(cars, CAR).where(F.col("negative_pairs") > 0)
            .select(CAR, (F.col("negative_pairs") * F.col("_k")).cast("long").alias("negative_pairs"),
                    (F.col("negative_days") * F.col("_k")).cast("long").alias("negative_days"),
                    (F.col("dated_pairs") * F.col("_k")).cast("long").alias("all_pairs")))


def pair_days_quantiles(tables: RentalTables, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per car type: pair count and the whole days at rank ceil(q * pairs) for each percent q.

    All joins; pairs with a null time are left out.  The ranks are exact.
    Events are counted per car and day first, so that even a car with very
    many events has few days to pair.  Whole days differ from the calendar days
    between two events by one at most, which leaves two candidates for each
    quantile; one count of the pairs up to the lower one decides.
    """
    require_checkpoint_dir(tables.rental_cars.sparkSession)
    offices = (tables.office_data.where(F.col("office_data_id").isNotNull())
               .groupBy("office_data_id").agg(F.count(F.lit(1)).alias("_o")))
    cars = car_dimension(tables).groupBy(CAR, "car_type").agg(F.count(F.lit(1)).alias("_k"))

    def weighted(df: DataFrame) -> DataFrame:
        return (df.where(F.col("date").isNotNull()).join(offices, "office_data_id")
                .groupBy(CAR, F.col("date").alias("ts")).agg(F.sum("_o").alias("weight")))

    p = weighted(tables.rental_moment_data).join(cars.select(CAR).distinct(), CAR).checkpoint(eager=True)
    r = (weighted(tables.delivery_moment_data).join(cars, CAR)
         .select(CAR, "ts", "car_type", (F.col("weight") * F.col("_k")).alias("weight"))).checkpoint(eager=True)

    def daily(df: DataFrame, side: str, *keys: str) -> DataFrame:
        return df.groupBy(CAR, *keys, F.to_date("ts").alias(f"{side}_day")).agg(F.sum("weight").alias(f"{side}_n"))

    by_days = (daily(p, "p").join(daily(r, "r", "car_type"), CAR)
               .groupBy("car_type", F.date_diff("r_day", "p_day").cast("long").alias("apart"))
               .agg(F.sum(F.col("p_n") * F.col("r_n")).alias("n")))
    group = Window.partitionBy("car_type")
    reached = (by_days.withColumn("pairs", F.sum("n").over(group)).withColumn("upto", F.sum("n").over(group.orderBy("apart")))
               .withColumn("percent", F.explode(F.array(*[F.lit(q) for q in percents])))
               # ceil(percent * pairs / 100) in whole numbers
               .withColumn("rank", F.expr("(pairs * percent + 99) div 100"))
               .where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank"))))
    apart = F.col("apart")
    bounds = reached.select("car_type", "pairs", "percent", "rank", F.when(apart > 0, apart - 1).otherwise(apart).alias("days"),
                            F.when(apart < 0, apart + 1).otherwise(apart).alias("else_days")).checkpoint(eager=True)
    counts = pairs_within_days(p, r, bounds.select("car_type", "days").distinct(), "car_type").withColumnRenamed("pairs", "within")
    value = F.when(F.col("within") >= F.col("rank"), F.col("days")).otherwise(F.col("else_days"))
    return (bounds.join(counts, ["car_type", "days"], "left").groupBy("car_type", "pairs")
            .agg(*[F.max(F.when(F.col("percent") == q, value)).alias(f"p{q}") for q in percents]))


def shared_catalog_labels(tables: RentalTables) -> DataFrame:
    """Catalog labels held by two or more ids (exact comparison)."""
    parts = []
    for catalog, (id_col, _label) in CATALOG_LABELS.items():
        parts.append(tables.table(catalog).where(F.col("description_es").isNotNull())
                     .groupBy(F.col("description_es").alias("label"))
                     .agg(F.sort_array(F.collect_list(F.col(id_col))).alias("ids"),
                          F.count(F.lit(1)).cast("long").alias("id_count"),
                          F.count_if(F.col("is_active")).cast("long").alias("active_count"))
                     .where(F.col("id_count") >= 2)
                     .select(F.lit(catalog).alias("catalog"), "label", "ids", "id_count", "active_count"))
    return _union(parts)


def normal_label(col) -> "F.Column":
    """Trim, collapse inner white space to one space, lower-case; accents stay."""
    return F.lower(F.trim(F.regexp_replace(col, r"(?U)\s+", " ")))


def label_variants(tables: RentalTables) -> DataFrame:
    """Model and catalog labels that differ only in case or white space."""
    sources = [("model", tables.rental_cars.select(F.col("model").alias("label")))]
    sources += [(catalog, tables.table(catalog).select(F.col("description_es").alias("label")))
                for catalog in CATALOG_LABELS]
    parts = []
    for source, df in sources:
        per_label = (df.where(F.col("label").isNotNull()).groupBy("label")
                     .agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("normal_form", normal_label(F.col("label"))))
        parts.append(per_label.groupBy("normal_form")
                     .agg(F.sort_array(F.collect_list("label")).alias("variants"),
                          F.sum("_n").cast("long").alias("rows"))
                     .where(F.size("variants") >= 2)
                     .select(F.lit(source).alias("source"), "normal_form", "variants", "rows"))
    return _union(parts)


def pair_fanout_by_car(spark: SparkSession, path: str) -> DataFrame:
    """Per car: rows, pickups, returns, pairs and whole days, exposing the pair explosion."""
    return car_fanout(read_parquet_tables(spark, path))


def top_cars_by_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The 20 cars with the most pickup-return pairs."""
    return top_cars(read_parquet_tables(spark, path))


def never_rented_cars(spark: SparkSession, path: str) -> DataFrame:
    """Cars that never appear in a pickup."""
    return never_rented(read_parquet_tables(spark, path))


def cars_never_returned(spark: SparkSession, path: str) -> DataFrame:
    """Cars picked up but never returned, with their latest pickup."""
    return never_returned(read_parquet_tables(spark, path))


def repeated_event_impact(spark: SparkSession, path: str) -> DataFrame:
    """Exact repeated event rows and the pairs and days they add."""
    return repeated_events(read_parquet_tables(spark, path))


def inactive_catalog_days(spark: SparkSession, path: str) -> DataFrame:
    """Rental days attributed to retired brands, car types and motor types."""
    return inactive_catalog_usage(read_parquet_tables(spark, path))


def fleet_by_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Fleet size by brand, car type and motor type labels."""
    return fleet_counts(read_parquet_tables(spark, path))


def days_by_office_pair(spark: SparkSession, path: str) -> DataFrame:
    """Whole rental days and pairs by pickup and return office."""
    return office_pair_days(read_parquet_tables(spark, path))


def pickups_per_office_day(spark: SparkSession, path: str) -> DataFrame:
    """Daily pickups, returns and net flow per office."""
    return office_daily_activity(read_parquet_tables(spark, path))


def days_by_pickup_month(spark: SparkSession, path: str) -> DataFrame:
    """Whole rental days and pairs by brand and pickup month."""
    return brand_month_days(read_parquet_tables(spark, path))


def duplicate_catalog_labels(spark: SparkSession, path: str) -> DataFrame:
    """Catalog labels shared by several ids."""
    return shared_catalog_labels(read_parquet_tables(spark, path))


def model_label_variants(spark: SparkSession, path: str) -> DataFrame:
    """Labels that differ only in case or white space."""
    return label_variants(read_parquet_tables(spark, path))


def negative_pairs_by_car(spark: SparkSession, path: str) -> DataFrame:
    """Per car, the pairs returned at least a day before pickup and the days they subtract."""
    return negative_pairs(read_parquet_tables(spark, path))


def approx_pair_days_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Median, 90th and 99th percentile of whole days per pair, by car type (all joins)."""
    return pair_days_quantiles(read_parquet_tables(spark, path))


def office_weekly_net_flow(spark: SparkSession, path: str) -> DataFrame:
    """Weekly pickups, returns, net inflow and running balance per office, to size car transfers."""
    return office_weekly_flow(read_parquet_tables(spark, path))
