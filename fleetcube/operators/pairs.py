"""Pickup-return pairs and their whole-day totals.

Events carry no rental id, so every pickup of a car pairs with every return
of that car: M pickups and N returns give M*N pairs.  A car with many events
makes the pair set explode quadratically, so this module offers two forms:

* :func:`pair_rows` lists the pairs themselves.  Cars whose pair count is
  large are salted on both sides: blocks of pickups meet blocks of returns in
  separate join tasks, so no single task builds one car's pairs.
* :func:`pair_totals` sums whole days over the pairs of each
  (car, pickup facets, return facets) group without storing pairs.  For a
  pickup ``p`` and return ``r`` with epoch day ``d`` and time of day ``t``::

      trunc((r - p) / 1 day) = d(r) - d(p) + [r < p] - [(t(r), d(r)) < (t(p), d(p))]

  so a group's sum is a per-side linear term plus two counts of ordered pairs
  (by timestamp, and by time of day, then day).  Busy cars are summed so, in
  runs of events that separate tasks compare.  For other cars, pairs are summed
  as they are joined, and never written.
* :func:`label_pair_totals` sums the same over all cars with equal labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcube.functions.durations import (
    DAY_US,
    MINUTE_US,
    epoch_day,
    epoch_micros,
    time_of_day_micros,
)
from fleetcube.session import require_checkpoint_dir

CAR = "rental_car_id"
_LONG_MAX = 9_223_372_036_854_775_807
# Epoch day of 2020-01-01; day numbers are taken relative to it so that the
# linear term stays of the same magnitude as the answer.
_DAY_ORIGIN = 18262
# Whole days of a pair whose times are epoch microseconds; ``div`` truncates toward zero.
_DAYS_APART = f"(_rts - _ts) div {DAY_US}L"


def _floor_div(col: Column, width: int) -> Column:
    return ((col - F.pmod(col, F.lit(width))) / F.lit(width)).cast("long")


# ---------------------------------------------------------------------------
# Listing pairs
# ---------------------------------------------------------------------------

def pair_rows(
    pickups: DataFrame,
    returns: DataFrame,
    key: str = CAR,
    max_pairs_per_task: int = 2_000_000,
) -> DataFrame:
    """Equi-join ``pickups`` and ``returns`` on ``key``, every row with every row.

    Both inputs keep all their columns (they must not share names other than
    ``key``).  Rows with a null key match nothing.  A key whose pair count
    exceeds ``max_pairs_per_task`` is laid out as a grid: its pickups are dealt
    into blocks of about the square root of that limit (larger ones if it has
    few returns), its returns likewise, and every pickup block meets every
    return block in a task of its own.  A row's block follows from a hash of
    its content, so a recomputed task makes the same choice, and a row is
    copied once per block of the other side only.
    """
    p = pickups.where(F.col(key).isNotNull())
    r = returns.where(F.col(key).isNotNull())
    side = F.lit(max_pairs_per_task ** 0.5)

    def blocks(own: str, other: str) -> Column:
        return F.ceil(F.col(own) / F.greatest(side, F.lit(max_pairs_per_task) / F.col(other))).cast("long")

    hot = (p.groupBy(key).agg(F.count(F.lit(1)).alias("_np"))
           .join(r.groupBy(key).agg(F.count(F.lit(1)).alias("_nr")), key)
           .where(F.col("_np") * F.col("_nr") > max_pairs_per_task)
           .select(key, blocks("_np", "_nr").alias("_p_block"), blocks("_nr", "_np").alias("_r_block")))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        one = F.lit(1).cast("long")
        return (df.join(hot, key, "left")
                .withColumn(own, F.pmod(F.xxhash64(*df.columns), F.coalesce(own, one)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, one) - 1))))

    return (dealt(p, "_p_block", "_r_block").join(dealt(r, "_r_block", "_p_block"), [key, "_p_block", "_r_block"])
            .drop("_p_block", "_r_block"))


def event_pairs(cars: DataFrame, pickups: DataFrame, returns: DataFrame) -> DataFrame:
    """Every pickup with every return of the same car, once per car row of that id.

    Columns: rental_car_id, pickup_office_id, pickup_ts, return_office_id,
    return_ts.  A car id with K rows in ``cars`` gives K copies of each pair;
    an id absent from ``cars`` gives none.
    """
    car_rows = cars.where(F.col(CAR).isNotNull()).groupBy(CAR).agg(F.count(F.lit(1)).alias("_k"))
    p = (pickups.select(CAR, F.col("office_data_id").alias("pickup_office_id"),
                        F.col("date").alias("pickup_ts"))
         .join(car_rows, CAR)
         .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_k"))))
         .drop("_k"))
    r = returns.select(CAR, F.col("office_data_id").alias("return_office_id"),
                       F.col("date").alias("return_ts"))
    return pair_rows(p, r).select(CAR, "pickup_office_id", "pickup_ts", "return_office_id", "return_ts")


# ---------------------------------------------------------------------------
# Running counts
# ---------------------------------------------------------------------------

def _count_greater(
    items: DataFrame,
    group: list[str],
    order: list[str],
    bucket: Column,
    out: str,
    weights: dict[str, str] | None = None,
) -> DataFrame:
    """For each query row, count anchor rows of its group with a strictly greater key.

    ``items`` holds anchors (``_w`` = 1) and queries (``_w`` = 0, ``_q`` true).
    The key is the tuple ``order`` compared lexicographically; ``bucket`` is a
    non-decreasing function of it.  Each (group, bucket) is sorted on its own,
    and one pseudo-anchor per (group, bucket), carrying the anchors of all
    higher buckets, sorts ahead of it, so a running sum gives the count.
    ``weights`` maps further weight columns (0 on queries) to output columns
    that receive the same running sum of that weight.
    """
    sums = {"_w": out, **(weights or {})}
    # Rows already lie by group after the joins that made them, which would satisfy
    # the windows below and leave a hot group in one task; deal them out by bucket.
    items = items.withColumn("_b", bucket).repartition(*group, "_b")
    above = Window.partitionBy(*group).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    pseudo = (items.groupBy(*group, "_b").agg(*[F.sum(w).alias(f"_n{w}") for w in sums])
              .select(*group, "_b",
                      *[F.coalesce(F.sum(f"_n{w}").over(above), F.lit(0)).cast("long").alias(w) for w in sums],
                      *[F.lit(_LONG_MAX).alias(o) for o in order],
                      F.lit(False).alias("_q"), F.lit(True).alias("_pseudo")))
    u = items.withColumn("_pseudo", F.lit(False)).unionByName(pseudo, allowMissingColumns=True)
    running = (Window.partitionBy(*group, "_b")
               .orderBy(*[F.col(o).desc() for o in order], F.col("_q").desc())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for w, o in sums.items():
        u = u.withColumn(o, F.sum(w).over(running))
    return u.where(~F.col("_pseudo")).drop("_b", "_pseudo")


# ---------------------------------------------------------------------------
# Summing whole days over pairs
# ---------------------------------------------------------------------------

# Events of a busy car that are compared at a time.
_RUN_EVENTS = 4096
_ORDERED_SCHEMA = "_i long, _j long, _n long"


def _ordered_pairs(rows):
    """Pairs whose return key ``_k`` is below the pickup key, per pickup group and return group.

    ``rows`` is a pandas frame of one car with ``_k``, ``_g`` (group number),
    ``_w`` (events the row stands for) and ``_ret`` (a return).
    """
    import numpy as np
    import pandas as pd

    back = rows["_ret"].to_numpy(dtype=bool)
    k, g, w = (rows[c].to_numpy() for c in ("_k", "_g", "_w"))
    edges, at = np.unique(k[back], return_inverse=True)
    p_groups, p_of = np.unique(g[~back], return_inverse=True)
    r_groups, r_of = np.unique(g[back], return_inverse=True)
    # A pickup lies above the first ``above`` return keys.
    above = np.searchsorted(edges, k[~back], "left")
    found = np.zeros((len(r_groups), len(p_groups)))
    later = np.zeros(len(p_groups))
    for end in range(len(edges), 0, -_RUN_EVENTS):
        start = max(0, end - _RUN_EVENTS)
        size = end - start

        def table(place, groups, weights, width):
            return np.bincount(place * width + groups, weights, size * width).reshape(size, width)

        p_in, r_in = (above > start) & (above <= end), (at >= start) & (at < end)
        upto = table(above[p_in] - start - 1, p_of[p_in], w[~back][p_in], len(p_groups))
        upto = upto[::-1].cumsum(axis=0)[::-1] + later
        found += table(at[r_in] - start, r_of[r_in], w[back][r_in], len(r_groups)).T @ upto
        later = upto[0]
    j, i = found.nonzero()
    return pd.DataFrame({"_i": p_groups[i], "_j": r_groups[j], "_n": found[j, i].astype("int64")})


def _count_ordered(events: DataFrame, key: str, order: Column, bucket: Column) -> DataFrame:
    """Per (key, pickup group, return group): pairs whose return comes first by ``order``.

    ``bucket`` is a non-decreasing function of ``order``.  Pairs within a bucket
    are compared event by event, a bucket at a time; pairs of different buckets
    need only the number of events per bucket and group.
    """
    schema = f"`{key}` {events.schema[key].dataType.simpleString()}, {_ORDERED_SCHEMA}"

    def count(group, rows):
        return _ordered_pairs(rows).assign(**{key: group[0]})[[key, "_i", "_j", "_n"]]

    items = events.select(key, "_g", "_w", "_ret", order.alias("_k"), bucket.alias("_b"))
    within = items.repartition(key, "_b").groupBy(key, "_b").applyInPandas(count, schema)
    across = (items.groupBy(key, F.col("_b").alias("_k"), "_g", "_ret").agg(F.sum("_w").alias("_w"))
              .groupBy(key).applyInPandas(count, schema))
    return within.unionByName(across)


def _busy_totals(p: DataFrame, r: DataFrame, pk: list[str], rk: list[str], key: str) -> DataFrame:
    """Pair totals of cars with too many pairs to list; see the module's formula."""
    us = epoch_micros("_ts")
    day = epoch_day(us) - F.lit(_DAY_ORIGIN)
    dated_w = F.when(F.col("_ts").isNotNull(), F.col("_w"))
    # Equal events are one row with a weight, so that many at one time cost no more than one.
    p = p.groupBy(key, *pk, "_ts").agg(F.count(F.lit(1)).alias("_w")).checkpoint()
    r = r.groupBy(key, *rk, "_ts").agg(F.count(F.lit(1)).alias("_w")).checkpoint()

    def groups(df: DataFrame, keys: list[str], number: str, tag: str) -> DataFrame:
        return (df.groupBy(key, *keys)
                .agg(F.sum("_w").alias(f"_n{tag}"), F.coalesce(F.sum(dated_w), F.lit(0)).alias(f"_nd{tag}"),
                     F.coalesce(F.sum(day * F.col("_w")), F.lit(0)).cast("long").alias(f"_sd{tag}"),
                     F.min(day).alias(f"_lo{tag}"), F.max(day).alias(f"_hi{tag}"))
                .withColumn(number, F.row_number().over(Window.partitionBy(key).orderBy(*keys)).cast("long")))

    gp, gr = groups(p, pk, "_i", "p"), groups(r, rk, "_j", "r")
    linear = (gp.join(gr, key)
              .select(key, "_i", "_j", *pk, *rk, (F.col("_np") * F.col("_nr")).alias("pairs"),
                      (F.col("_ndp") * F.col("_sdr") - F.col("_ndr") * F.col("_sdp")).alias("_linear")))
    # So many runs as give each about _RUN_EVENTS events, of whole days or whole minutes of the day.
    runs = (gp.select(key, F.col("_ndp").alias("_n"), F.col("_lop").alias("_lo"), F.col("_hip").alias("_hi"))
            .unionByName(gr.select(key, F.col("_ndr").alias("_n"), F.col("_lor").alias("_lo"), F.col("_hir").alias("_hi")))
            .groupBy(key).agg(F.ceil(F.sum("_n") / F.lit(_RUN_EVENTS)).alias("_runs"),
                              (F.max("_hi") - F.min("_lo") + 1).alias("_span"))
            .select(key, F.ceil(F.col("_span") / F.col("_runs")).alias("_days"),
                    F.ceil(F.lit(1440) / F.col("_runs")).alias("_minutes")))

    def events(df: DataFrame, numbered: DataFrame, keys: list[str], number: str, is_return: bool) -> DataFrame:
        g = numbered.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_g{c}") for c in keys], F.col(number).alias("_g"))
        same = F.col(key) == F.col("_key")
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"_g{c}"))
        return df.where(F.col("_ts").isNotNull()).join(g, same).select(key, "_g", "_w", F.lit(is_return).alias("_ret"), us.alias("_us"))

    dated = (events(p, gp, pk, "_i", False).unionByName(events(r, gr, rk, "_j", True)).join(runs, key)
             .withColumn("_day", epoch_day("_us") - F.lit(_DAY_ORIGIN)).withColumn("_tod", time_of_day_micros("_us")))
    by_time = _count_ordered(dated, key, F.col("_us"), F.floor(F.col("_day") / F.col("_days")))
    # (time of day, day) as one number: a day number takes less than 23 bits.
    by_clock = _count_ordered(dated, key, F.col("_tod") * F.lit(1 << 23) + F.col("_day"),
                              F.floor(_floor_div(F.col("_tod"), MINUTE_US) / F.col("_minutes")))
    turned = (by_time.unionByName(by_clock.withColumn("_n", -F.col("_n")))
              .groupBy(key, "_i", "_j").agg(F.sum("_n").alias("_turned")))
    return (linear.join(turned, [key, "_i", "_j"], "left")
            .select(key, *pk, *rk, F.col("pairs").cast("long"),
                    (F.col("_linear") + F.coalesce("_turned", F.lit(0))).cast("long").alias("rental_days")))


def _pair_counts(p: DataFrame, r: DataFrame, key: str, direct_cost_ratio: int, max_direct_pairs: int) -> DataFrame:
    """``_pairs`` and ``_events`` of each car with too many pairs to list, and, with a null ``key``, of all other cars together."""
    require_checkpoint_dir(p.sparkSession)
    n_pairs = F.col("_np") * F.col("_nr")
    many = (n_pairs > F.lit(max_direct_pairs)) | (n_pairs > F.lit(direct_cost_ratio) * (F.col("_np") + F.col("_nr")))
    return (p.select(key, F.lit(1).alias("_p"), F.lit(0).alias("_r"))
            .unionByName(r.select(key, F.lit(0).alias("_p"), F.lit(1).alias("_r")))
            .groupBy(key).agg(F.sum("_p").alias("_np"), F.sum("_r").alias("_nr"))
            .groupBy(F.when(many, F.col(key)).alias(key))
            .agg(F.sum(n_pairs).alias("_pairs"), F.sum(F.col("_np") + F.col("_nr")).alias("_events")).checkpoint())


# Events that one task sorts by car, few enough to stay in memory.
_TASK_EVENTS = 1_000_000


def _tasks(df: DataFrame, rows: int, rows_per_task: int) -> int:
    # A join would deal rows out again if there were fewer partitions than the session's setting.
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_task)


def _by_car(df: DataFrame, key: str, others: Row | None) -> DataFrame:
    """Rows dealt out by car, to as many tasks as the listed cars' events (``others`` of :func:`_pair_counts`) need."""
    return df.repartition(_tasks(df, others["_events"] if others else 0, _TASK_EVENTS), key)


def _listed_totals(p: DataFrame, r: DataFrame, keys: list[str], key: str, others: Row | None) -> DataFrame:
    """Pair totals by car and ``keys``, from events with a time ``_ts``."""
    # The join leaves a car's pairs in one task, so they are summed there and never written.
    p = _by_car(p.withColumn("_ts", epoch_micros("_ts")), key, others)
    r = _by_car(r.withColumn("_ts", epoch_micros("_ts")).withColumnRenamed("_ts", "_rts"), key, others)
    return (p.join(r, key).groupBy(key, *keys)
            .agg(F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum(F.expr(_DAYS_APART)), F.lit(0)).alias("rental_days")))


def pair_totals(
    pickups: DataFrame,
    returns: DataFrame,
    pickup_keys: list[str] | tuple[str, ...] = (),
    return_keys: list[str] | tuple[str, ...] = (),
    key: str = CAR,
    ts: str = "ts",
    direct_cost_ratio: int = 1000,
    max_direct_pairs: int = 1_000_000,
) -> DataFrame:
    """Pair count and whole-day sum per (key, pickup keys, return keys).

    ``pickups`` has columns ``key``, ``ts`` and ``pickup_keys``; ``returns``
    has ``key``, ``ts`` and ``return_keys`` (names distinct from the pickup
    keys).  A pair is one pickup row and one return row with the same
    non-null ``key``.  Result columns: ``key``, the pickup keys, the return
    keys, ``pairs`` (all pairs, null times included) and ``rental_days`` (sum
    over pairs with both times of whole 24-hour periods truncated toward
    zero; 0 when there are none).  Null facet values form their own groups.

    A car's pairs are summed as they are joined, unless there are more than
    ``max_direct_pairs``, or ``direct_cost_ratio`` times its events.
    """
    pk = list(pickup_keys) or ["_pk_none"]
    rk = list(return_keys) or ["_rk_none"]
    if set(pk) & set(rk):
        raise ValueError("pickup and return keys must have distinct names")
    p = pickups.where(F.col(key).isNotNull())
    r = returns.where(F.col(key).isNotNull())
    if not pickup_keys:
        p = p.withColumn("_pk_none", F.lit(0))
    if not return_keys:
        r = r.withColumn("_rk_none", F.lit(0))
    p = p.select(key, *pk, F.col(ts).alias("_ts"))
    r = r.select(key, *rk, F.col(ts).alias("_ts"))

    counts = _pair_counts(p, r, key, direct_cost_ratio, max_direct_pairs)
    others = counts.where(F.col(key).isNull()).first()
    busy = counts.where(F.col(key).isNotNull()).select(key)
    if busy.isEmpty():
        return _listed_totals(p, r, pk + rk, key, others).drop("_pk_none", "_rk_none")
    # By default each has a thousand events or more, so they are few.
    busy = F.broadcast(busy)
    out = _listed_totals(p.join(busy, key, "left_anti"), r.join(busy, key, "left_anti"), pk + rk, key, others).unionByName(
        _busy_totals(p.join(busy, key, "left_semi"), r.join(busy, key, "left_semi"), pk, rk, key))
    return out.drop("_pk_none", "_rk_none")


# Pairs that one task sums when totals are grouped by labels and offices.
_TASK_PAIRS = 4_000_000


def label_pair_totals(
    pickups: DataFrame,
    returns: DataFrame,
    cars: DataFrame,
    pickup_keys: list[str] | tuple[str, ...] = (),
    return_keys: list[str] | tuple[str, ...] = (),
    key: str = CAR,
    direct_cost_ratio: int = 1000,
    max_direct_pairs: int = 1_000_000,
) -> DataFrame:
    """Pair count and whole-day sum per (labels, pickup keys, return keys), over all cars with those labels.

    ``cars`` has ``key`` and any number of label columns; a pair counts once
    for each of its car's rows.  Otherwise as :func:`pair_totals`.

    Without return keys a car has no more totals than pickups, so each car is
    summed first.  With them, the sums of single cars may be nearly as many as
    pairs and are never moved: each car's events travel as one row to the task
    that holds all cars with its labels, and are paired and summed there.
    """
    pk, rk = list(pickup_keys), list(return_keys)
    labels = [c for c in cars.columns if c != key]
    p = pickups.where(F.col(key).isNotNull()).select(key, *pk, F.col("ts").alias("_ts"))
    r = returns.where(F.col(key).isNotNull()).select(key, *rk, F.col("ts").alias("_ts"))
    counts = _pair_counts(p, r, key, direct_cost_ratio, max_direct_pairs)
    others = counts.where(F.col(key).isNull()).first()
    any_busy = not counts.where(F.col(key).isNotNull()).isEmpty()
    busy = F.broadcast(counts.where(F.col(key).isNotNull()).select(key))
    cars = _by_car(cars.where(F.col(key).isNotNull()), key, others).groupBy(key, *labels).agg(F.count(F.lit(1)).alias("_k"))
    few_p, few_r = (df.join(busy, key, "left_anti") if any_busy else df for df in (p, r))
    if any_busy:
        busy_totals = (_busy_totals(p.join(busy, key, "left_semi").withColumn("_pk_none", F.lit(0)),
                                    r.join(busy, key, "left_semi").withColumn("_rk_none", F.lit(0)),
                                    [*pk, "_pk_none"], [*rk, "_rk_none"], key)
                       .join(cars.join(busy, key, "left_semi"), key))
    n_pairs, n_days = (F.col("pairs") * F.col("_k")).alias("_n"), (F.col("rental_days") * F.col("_k")).alias("_days")

    if not rk:
        totals = _listed_totals(few_p, few_r, pk, key, others).join(cars, key).select(*labels, *pk, n_pairs, n_days)
        if any_busy:
            totals = totals.unionByName(busy_totals.select(*labels, *pk, n_pairs, n_days))
        return (totals.groupBy(*labels, *pk)
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("pairs"), F.coalesce(F.sum("_days"), F.lit(0)).alias("rental_days")))

    def listed(is_return: bool, columns: list[str]) -> Column:
        return F.collect_list(F.when(F.col("_ret") == is_return, F.struct(*columns)))

    p_events = few_p.withColumn("_ts", epoch_micros("_ts")).withColumn("_ret", F.lit(False))
    r_events = few_r.select(key, *rk, epoch_micros("_ts").alias("_rts"), F.lit(True).alias("_ret"))
    rows = (_by_car(p_events.unionByName(r_events, allowMissingColumns=True), key, others).groupBy(key)
            .agg(listed(False, [*pk, "_ts"]).alias("_ps"), listed(True, [*rk, "_rts"]).alias("_rs"))
            .where((F.size("_ps") > 0) & (F.size("_rs") > 0)).join(cars, key)
            .select(*labels, F.col("_k").alias("_n"), F.lit(None).cast("long").alias("_days"), "_ps", "_rs"))
    if any_busy:
        # A total of a busy car joins in as one pair that stands for many.
        undated = F.lit(None).cast("long")
        rows = rows.unionByName(busy_totals.select(
            *labels, n_pairs, n_days, F.array(F.struct(*pk, undated.alias("_ts"))).alias("_ps"),
            F.array(F.struct(*rk, undated.alias("_rts"))).alias("_rs")))
    if labels:
        rows = rows.repartition(_tasks(rows, others["_pairs"] if others else 0, _TASK_PAIRS), *labels)
    return (rows.select(*labels, "_n", "_days", "_rs", F.inline("_ps"))
            .select(*labels, "_n", "_days", *pk, "_ts", F.inline("_rs"))
            .groupBy(*labels, *pk, *rk)
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("pairs"),
                 F.coalesce(F.sum(F.coalesce("_days", F.col("_n") * F.expr(_DAYS_APART))), F.lit(0)).alias("rental_days")))


# ---------------------------------------------------------------------------
# Pairs up to a number of whole days
# ---------------------------------------------------------------------------

def pairs_within_days(pickups: DataFrame, returns: DataFrame, limits: DataFrame, group: str, key: str = CAR) -> DataFrame:
    """Pairs of at most ``days`` whole days, for every (``group``, ``days``) row of ``limits``.

    ``pickups`` has ``key``, a non-null ``ts`` and a ``weight`` (how many rows
    it stands for); ``returns`` has these and ``group``.  Result columns:
    ``group``, ``days`` and ``pairs``; a limit whose group has no return is
    left out.  Whole days truncate toward zero, so they are at most ``x`` when
    the pickup lies after ``return - (x + 1) days``, or, for a negative ``x``,
    no earlier than ``return - x days``.  Either is one running count over the
    car's pickups, so no pair is listed.
    """
    us, day = epoch_micros("ts"), F.lit(DAY_US)
    anchors = pickups.select(key, us.alias("_k"), F.col("weight").cast("long").alias("_w"), F.lit(False).alias("_q"))
    after = F.when(F.col("days") >= 0, us - (F.col("days") + 1) * day).otherwise(us - F.col("days") * day - 1)
    queries = (returns.join(limits, group)
               .select(key, after.alias("_k"), F.lit(0).cast("long").alias("_w"), F.lit(True).alias("_q"), group, "days", "weight"))
    counted = _count_greater(anchors.unionByName(queries, allowMissingColumns=True), [key], ["_k"],
                             _floor_div(F.col("_k"), DAY_US), "_later")
    return (counted.where("_q").groupBy(group, "days")
            .agg(F.sum(F.col("_later") * F.col("weight")).cast("long").alias("pairs")))


# ---------------------------------------------------------------------------
# Pairs whose return precedes the pickup
# ---------------------------------------------------------------------------

def _bit_length(col: Column) -> Column:
    """Bits needed for a non-negative long (0 for 0)."""
    return F.when(col <= 0, F.lit(0)).otherwise(F.length(F.bin(col))).cast("int")


def negative_pair_totals(
    pickups: DataFrame,
    returns: DataFrame,
    key: str = CAR,
    ts: str = "ts",
    direct_cost_ratio: int = 4,
    max_direct_pairs: int = 1_000_000,
) -> DataFrame:
    """Per key: dated pairs, pairs with negative whole days, and the sum of those days.

    ``pickups`` and ``returns`` have columns ``key`` and ``ts``; rows with a
    null key or time are left out.  Result columns: ``key``,
    ``dated_pairs``, ``negative_pairs`` (whole days < 0, i.e. the return at
    least 24 hours before the pickup) and ``negative_days`` (their sum, <= 0),
    one row per key with at least one dated pair.

    With day numbers ``d`` and times of day ``t``, a pair with ``r < p`` has
    whole days ``d(r) - d(p) + [t(r) > t(p)]``, which is 0 unless the pair is
    negative, so::

        negative_days = sum over r < p of (d(r) - d(p))  +  #{d(r) < d(p), t(r) > t(p)}

    The first term and ``negative_pairs`` are running sums over one sort of
    each car's events.  The second is a two-dimensional count: the day
    numbers (from the car's first day) are split bit by bit, and at bit ``b``
    returns whose day has a 0 there meet pickups with a 1 and the same higher
    bits, so each pair with ``d(r) < d(p)`` is counted once, at its highest
    differing bit, by a count over times of day.  Events are copied once per
    bit of the car's day span, never once per partner.  Cars with few pairs
    list them instead.
    """
    def dated(df: DataFrame) -> DataFrame:
        us = epoch_micros("_ts")
        return (df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
                .select(key, F.col(ts).alias("_ts"))
                .withColumn("_us", us)
                .withColumn("_day", epoch_day("_us") - F.lit(_DAY_ORIGIN))
                .withColumn("_tod", time_of_day_micros("_us")))

    p, r = dated(pickups), dated(returns)

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n{tag}"), F.min("_day").alias(f"_lo{tag}"),
                                   F.max("_day").alias(f"_hi{tag}"))

    span = F.greatest("_hip", "_hir") - F.least("_lop", "_lor")
    n_pairs = F.col("_np") * F.col("_nr")
    plan = (side(p, "p").join(side(r, "r"), key)
            .select(key, n_pairs.alias("dated_pairs"), F.least("_lop", "_lor").alias("_lo"),
                    _bit_length(span).alias("_bits"),
                    ((n_pairs <= F.lit(direct_cost_ratio) * (F.col("_np") + F.col("_nr"))
                      * (_bit_length(span) + F.lit(2)))
                     & (n_pairs <= F.lit(max_direct_pairs))).alias("_direct")))
    pj = p.join(plan.select(key, "_direct", "_lo", "_bits"), key)
    rj = r.join(plan.select(key, "_direct", "_lo", "_bits"), key)

    # Cars with few pairs: list them.
    wd = F.col("_wd")
    direct = (pj.where(F.col("_direct")).select(key, F.col("_us").alias("_ts"))
              .join(rj.where(F.col("_direct")).select(key, F.col("_us").alias("_rts")), key)
              .withColumn("_wd", F.expr(_DAYS_APART))
              .groupBy(key).agg(F.count(F.when(wd < 0, True)).alias("negative_pairs"),
                                F.coalesce(F.sum(F.when(wd < 0, wd)), F.lit(0)).alias("negative_days")))

    pj = pj.where(~F.col("_direct"))
    rj = rj.where(~F.col("_direct"))

    # Running sums over time: per pickup, the returns before it (count and
    # summed day numbers) and the returns at least one day before it.
    anchors = rj.select(key, (-F.col("_us")).alias("_k"), F.lit(1).cast("long").alias("_w"),
                        F.col("_day").cast("long").alias("_wday"), F.lit(False).alias("_q"),
                        F.lit(None).cast("long").alias("_pday"), F.lit(0).alias("_kind"))
    before = pj.select(key, (-F.col("_us")).alias("_k"), F.lit(0).cast("long").alias("_w"),
                       F.lit(0).cast("long").alias("_wday"), F.lit(True).alias("_q"),
                       F.col("_day").cast("long").alias("_pday"), F.lit(1).alias("_kind"))
    day_before = pj.select(key, (F.lit(DAY_US - 1) - F.col("_us")).alias("_k"), F.lit(0).cast("long").alias("_w"),
                           F.lit(0).cast("long").alias("_wday"), F.lit(True).alias("_q"),
                           F.lit(None).cast("long").alias("_pday"), F.lit(2).alias("_kind"))
    counted = _count_greater(anchors.unionByName(before).unionByName(day_before), [key], ["_k"],
                             _floor_div(F.col("_k"), DAY_US), "_c", {"_wday": "_cday"})
    linear = (counted.where(F.col("_q"))
              .groupBy(key).agg(
                  F.sum(F.when(F.col("_kind") == 2, F.col("_c"))).alias("negative_pairs"),
                  F.sum(F.when(F.col("_kind") == 1, F.col("_cday") - F.col("_pday") * F.col("_c"))).alias("_lin")))

    # #{d(r) < d(p), t(r) > t(p)}, bit by bit over the day offset.
    def by_bit(df: DataFrame, bit_value: int, anchor: bool) -> DataFrame:
        return (df.where(F.col("_bits") > 0)
                .withColumn("_e", (F.col("_day") - F.col("_lo")).cast("long"))
                .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.col("_bits") - 1)))
                .where(F.expr("shiftright(_e, _bit) & 1") == F.lit(bit_value))
                .select(key, "_bit", F.expr("shiftright(_e, _bit + 1)").alias("_block"),
                        F.col("_tod").alias("_k"), F.lit(1 if anchor else 0).cast("long").alias("_w"),
                        F.lit(not anchor).alias("_q")))

    crossed = _count_greater(by_bit(rj, 0, True).unionByName(by_bit(pj, 1, False)),
                             [key, "_bit", "_block"], ["_k"], _floor_div(F.col("_k"), MINUTE_US), "_c")
    late_tod = crossed.where(F.col("_q")).groupBy(key).agg(F.sum("_c").alias("_cross"))

    dominated = (linear.join(late_tod, key, "left")
                 .select(key, F.coalesce("negative_pairs", F.lit(0)).alias("negative_pairs"),
                         (F.coalesce("_lin", F.lit(0)) + F.coalesce("_cross", F.lit(0))).alias("negative_days")))

    per_key = direct.unionByName(dominated)
    return (plan.select(key, "dated_pairs").join(per_key, key, "left")
            .select(key, F.col("dated_pairs").cast("long"),
                    F.coalesce("negative_pairs", F.lit(0)).cast("long").alias("negative_pairs"),
                    F.coalesce("negative_days", F.lit(0)).cast("long").alias("negative_days")))
