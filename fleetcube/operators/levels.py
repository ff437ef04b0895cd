"""Whole rental days summed at the nested levels of the reporting hierarchy.

The hierarchy is trade_mark, model, year, car_type, motor_type,
departure_office, entrance_office; level n groups by its first n + 1 keys.

Two join modes decide which pairs count:

* ``"all"``: a pair counts only if the car's brand, car type and motor type
  and both offices exist.
* ``"needed"``: a pair needs only the dimensions its level shows: brand
  always, car type from level 3, motor type from 4, pickup office from 5,
  return office at 6.

Days are summed by :func:`fleetcube.operators.pairs.label_pair_totals`, which
never moves pairs.  At the last level it brings cars with the same labels
together before it pairs their events, so that totals of single cars are not
moved either.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcube.operators.dimensions import CAR, CATALOG_LABELS, car_dimension, catalog_labels
from fleetcube.operators.pairs import label_pair_totals
from fleetcube.schemas import LEVEL_KEY_TYPES, LEVEL_KEYS, MAX_LEVEL, level_keys
from fleetcube.scratch import saved
from fleetcube.sources.tables import RentalTables

JOIN_MODES = ("all", "needed")


def _check_mode(joins: str) -> None:
    if joins not in JOIN_MODES:
        raise ValueError(f"joins must be one of {JOIN_MODES}, got {joins!r}")


def pickups_of(tables: RentalTables) -> DataFrame:
    return tables.rental_moment_data.select(
        CAR, F.col("office_data_id").alias("pickup_office_id"), F.col("date").alias("ts"))


def returns_of(tables: RentalTables) -> DataFrame:
    return tables.delivery_moment_data.select(
        CAR, F.col("office_data_id").alias("return_office_id"), F.col("date").alias("ts"))


def _needs(level: int, joins: str) -> dict[str, bool]:
    everything = joins == "all"
    return {
        "car_type": everything or level >= 3,
        "motor_type": everything or level >= 4,
        "pickup_office": everything or level >= 5,
        "return_office": everything or level >= 6,
    }


def _numbered_offices(tables: RentalTables) -> DataFrame:
    """Known offices with a number per distinct name, which events carry in place of the name."""
    # One task numbers them: offices are few, however many events there are.
    return (tables.office_data.where(F.col("office_data_id").isNotNull())
            .select("office_data_id", "name", F.dense_rank().over(Window.orderBy("name")).alias("number")))


def at_offices(tables: RentalTables, events: DataFrame, office: str, name: str, how: str = "inner") -> DataFrame:
    """Events with the number of their office as ``name``, once per row of that office id."""
    offices = _numbered_offices(tables).select(F.col("office_data_id").alias(office), F.col("number").alias(name))
    return events.join(offices, office, how).drop(office)


def with_office_names(tables: RentalTables, totals: DataFrame, *names: str) -> DataFrame:
    """Totals with office numbers turned into names; a null number gives a null name."""
    for name in names:
        offices = _numbered_offices(tables).select(F.col("number").alias("_number"), F.col("name").alias("_name")).distinct()
        totals = (totals.join(offices, F.col(name) == F.col("_number"), "left")
                  .withColumn(name, F.col("_name")).drop("_number", "_name"))
    return totals


def keyed_totals(tables: RentalTables, level: int, joins: str = "all") -> DataFrame:
    """Pairs and days per distinct keys of the level, null keys kept."""
    _check_mode(joins)
    keys, need = level_keys(level), _needs(level, joins)

    def side(events: DataFrame, office: str, name: str) -> tuple[DataFrame, list[str]]:
        events = at_offices(tables, events, f"{office}_id", name) if need[office] else events
        return events, [name] if name in keys else []

    p, pk = side(pickups_of(tables), "pickup_office", "departure_office")
    r, rk = side(returns_of(tables), "return_office", "entrance_office")
    cars = car_dimension(tables, brand=True, car_type=need["car_type"], motor_type=need["motor_type"])
    labels = [k for k in keys if k not in pk + rk]
    totals = label_pair_totals(p, r, cars.select(CAR, *labels), pk, rk)
    return with_office_names(tables, totals, *pk, *rk).select(*keys, "pairs", "rental_days")


def level_totals(tables: RentalTables, level: int, joins: str = "all") -> DataFrame:
    """Published table for one level: its keys, then rental_days; null-key groups dropped."""
    keys = level_keys(level)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return keyed_totals(tables, level, joins).where(not_null).select(*keys, F.col("rental_days").cast("long"))


def level6_base(tables: RentalTables) -> DataFrame:
    """Pairs and days by the seven keys (all joins), null keys kept; stored, as all levels start from it."""
    return saved(keyed_totals(tables, MAX_LEVEL, "all"), "level-base")


def rollup_base(base: DataFrame, levels=(1, 2, 3, 4, 5, 6), sums=("rental_days",)) -> DataFrame:
    """Stack the requested levels from a seven-key table with one GROUPING SETS pass.

    A key rolled up is told apart from a null in the data by
    ``grouping_id``; groups with a null key at their level are dropped.
    """
    levels = sorted(set(levels))
    for level in levels:
        level_keys(level)
    # grouping_id() sets one bit per rolled-up key, most significant first.
    gid_to_level = F.lit(None).cast("int")
    for n in levels:
        gid_to_level = F.when(F.grouping_id() == F.lit((1 << (MAX_LEVEL - n)) - 1), F.lit(n)).otherwise(gid_to_level)
    grouped = (base.groupingSets([[F.col(k) for k in level_keys(n)] for n in levels], *LEVEL_KEYS)
               .agg(gid_to_level.cast("int").alias("level"),
                    *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums])
               .select("level", *LEVEL_KEYS, *sums))
    keep = reduce(lambda a, b: a | b, [
        (F.col("level") == n) & reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in level_keys(n)])
        for n in levels])
    return grouped.where(keep)


def rollup_levels(base: DataFrame, levels=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """All requested levels of the all-joins mode from :func:`level6_base`.

    The base is the finest level already; the grouping sets sum only the others.
    """
    coarser = [n for n in levels if n != MAX_LEVEL]
    if MAX_LEVEL not in levels:
        return rollup_base(base, levels)
    finest = (base.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in LEVEL_KEYS]))
              .select(F.lit(MAX_LEVEL).alias("level"), *LEVEL_KEYS, F.col("rental_days").cast("long")))
    return rollup_base(base, coarser).unionByName(finest) if coarser else finest


def rollup_all_levels(tables: RentalTables, levels=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Levels 1-6 (all joins) as one table with a level column."""
    return rollup_levels(level6_base(tables), levels)


def flagged_base(tables: RentalTables) -> DataFrame:
    """Pairs and days by the seven keys plus one match flag per optional lookup; stored.

    Brand is always required, so it is an inner lookup; car type, motor type
    and both offices are left lookups whose flag says whether a row matched
    (repeated lookup rows still multiply, as an inner join would).
    """
    cars = car_dimension(tables, brand=True, car_type=False, motor_type=False, keep_ids=True).drop("car_type", "motor_type")
    for catalog, flag in (("car_type", "_ct"), ("motor_type", "_mt")):
        id_col, _label = CATALOG_LABELS[catalog]
        cars = cars.join(catalog_labels(tables, catalog).withColumn(flag, F.lit(True)), id_col, "left").fillna(False, [flag])
    offices = ["departure_office", "entrance_office"]
    totals = label_pair_totals(at_offices(tables, pickups_of(tables), "pickup_office_id", offices[0], "left"),
                               at_offices(tables, returns_of(tables), "return_office_id", offices[1], "left"),
                               cars.select(CAR, "trade_mark", "model", "year", "car_type", "motor_type", "_ct", "_mt"),
                               offices[:1], offices[1:])
    totals = totals.withColumn("_po", F.col(offices[0]).isNotNull()).withColumn("_ro", F.col(offices[1]).isNotNull())
    return saved(with_office_names(tables, totals, *offices), "flagged-level-base")


def all_matched(base: DataFrame) -> DataFrame:
    """The rows of :func:`flagged_base` that the all-joins mode counts, as :func:`level6_base` has them."""
    return base.where("_ct and _mt and _po and _ro").select(*LEVEL_KEYS, "pairs", "rental_days")


def without_return_offices(base: DataFrame) -> DataFrame:
    """The totals of :func:`flagged_base` summed over return offices, which only the last level shows.

    Stored: all other levels start from these totals, which are far fewer.
    ``returned_days`` leaves out unknown return offices; it is null if there are no others.
    """
    return saved(base.groupBy(*level_keys(MAX_LEVEL - 1), "_ct", "_mt", "_po")
                 .agg(F.sum("rental_days").alias("rental_days"),
                      F.sum(F.when(F.col("_ro"), F.col("rental_days"))).alias("returned_days")), "pickup-office-base")


def matched_levels(base: DataFrame, by_pickup_office: DataFrame) -> DataFrame:
    """Levels 1-6 of the all-joins mode from :func:`flagged_base` and its :func:`without_return_offices`."""
    keys = level_keys(MAX_LEVEL - 1)
    matched = (by_pickup_office.where("_ct and _mt and _po and returned_days is not null")
               .select(F.lit(MAX_LEVEL - 1).alias("level"), *keys, F.lit(None).cast("string").alias(LEVEL_KEYS[-1]),
                       F.col("returned_days").alias("rental_days")))
    # These are the groups of level 5 already; only the levels below are summed.
    return (rollup_base(matched, range(1, MAX_LEVEL - 1)).unionByName(matched.dropna(subset=keys))
            .unionByName(rollup_levels(all_matched(base), [MAX_LEVEL])))


def needed_levels(base: DataFrame, levels=(1, 2, 3, 4, 5, 6), by_pickup_office: DataFrame | None = None) -> DataFrame:
    """Levels of the needed-joins mode from :func:`flagged_base`, and its :func:`without_return_offices` if at hand.

    A row counts at level n only if the lookups that level shows all matched.
    """
    if by_pickup_office is None and min(levels) < MAX_LEVEL:
        by_pickup_office = without_return_offices(base)
    flag_of = {"car_type": "_ct", "motor_type": "_mt", "pickup_office": "_po", "return_office": "_ro"}
    parts = []
    for n in sorted(set(levels)):
        keys = level_keys(n)
        counted = [F.col(flag_of[k]) for k, on in _needs(n, "needed").items() if on] + [F.col(k).isNotNull() for k in keys]
        rows = (base if n == MAX_LEVEL else by_pickup_office).where(reduce(lambda a, b: a & b, counted))
        if n < MAX_LEVEL - 1:  # the last two levels have one row per group there
            rows = rows.groupBy(*keys).agg(F.sum("rental_days").alias("rental_days"))
        parts.append(rows.select(F.lit(n).alias("level"), *[
            F.col(k) if k in keys else F.lit(None).cast(LEVEL_KEY_TYPES[k]).alias(k) for k in LEVEL_KEYS],
            F.col("rental_days").cast("long")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def sorted_positions(df: DataFrame, keys: list[str], position: str = "position") -> DataFrame:
    """Number rows from 1 in ascending order of ``keys``, without a single-task sort.

    Rows are range-partitioned, sorted within partitions and stored with their
    partition and index; a row's position is its index plus the sizes of all
    earlier partitions.
    Strings order by code point, numbers numerically, nulls first.
    """
    order = [F.col(k).asc_nulls_first() for k in keys]
    # Stored first, since finding the ranges reads the rows once more.
    ranged = saved(df, "unsorted").repartitionByRange(*order).sortWithinPartitions(*order)
    with_id = saved(ranged.withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_mid", 33))
                    .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))).drop("_mid"), "sorted")
    sizes = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    # One row per partition: the partition count bounds its size.
    out = with_id.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_off") + F.col("_idx") + 1).cast("long").alias(position), *df.columns)


def sorted_level_totals_of(tables: RentalTables) -> DataFrame:
    """The seven-key level in key order, with each row's 1-based position."""
    return sorted_positions(level_totals(tables, MAX_LEVEL, "all"), list(LEVEL_KEYS))


def sum_by_level_of(tables: RentalTables, levels=tuple(range(0, MAX_LEVEL + 1))) -> DataFrame:
    """Levels 0-6 of the all-joins mode stacked, level 0 being brand alone."""
    return rollup_levels(level6_base(tables), levels)
