"""The office network: offices are nodes, pickup-to-return flows are edges.

The edge weight w(a, b) is the number of pairs (a pickup and a return of one
car, repeats multiplying) picked up at office a and returned at office b.
Weights come from per-(car, office) counts joined on the car, so no pair is
listed.  Offices form a small catalog, so the node set is small; the
iterative parts still run as Spark joins, cutting lineage with checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.operators.dimensions import CAR
from fleetcube.session import require_checkpoint_dir
from fleetcube.sources.tables import RentalTables, read_parquet_tables


def office_flows(tables: RentalTables) -> DataFrame:
    """(src, dst, weight): pair counts between known offices, no car table involved."""
    offices = tables.office_data.select(F.col("office_data_id")).where(F.col("office_data_id").isNotNull()).distinct()

    def counts(df: DataFrame, office: str) -> DataFrame:
        return (df.where(F.col(CAR).isNotNull())
                .join(offices.withColumnRenamed("office_data_id", office),
                      F.col("office_data_id") == F.col(office))
                .groupBy(CAR, office).agg(F.count(F.lit(1)).alias(f"_n_{office}")))

    p = counts(tables.rental_moment_data, "src")
    r = counts(tables.delivery_moment_data, "dst")
    return (p.join(r, CAR).groupBy("src", "dst")
            .agg(F.sum(F.col("_n_src") * F.col("_n_dst")).cast("long").alias("weight")))


def _matmul(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sparse matrix product of (i, j, v) tables."""
    return (a.alias("a").join(b.alias("b"), F.col("a.j") == F.col("b.i"))
            .groupBy(F.col("a.i").alias("i"), F.col("b.j").alias("j"))
            .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v")))


def _matvec(a: DataFrame, x: DataFrame) -> DataFrame:
    return (a.join(x.select(F.col("i").alias("j"), F.col("v").alias("_x")), "j")
            .groupBy("i").agg(F.sum(F.col("v") * F.col("_x")).alias("v")))


def flow_rank(tables: RentalTables, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Fixed point of the damped random walk over the office flows.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b)/W(a) + sum_{a: W(a)=0} r(a)/N).
    What offices without outflow pass on reaches all offices alike, so it only
    scales the result: r is proportional to the fixed point of y -> 1/N + d M y
    and is normalised at the end.  That step is composed with itself, which
    doubles the iterations it stands for, until no office changes by more than
    ``tolerance``.
    """
    spark = tables.office_data.sparkSession
    require_checkpoint_dir(spark)
    nodes = tables.office_data.select(F.col("office_data_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "office_data_id bigint, rank double")
    flows = office_flows(tables)
    out_w = flows.groupBy("src").agg(F.sum("weight").alias("_w"))
    m = (flows.join(out_w, "src")
         .select(F.col("dst").alias("i"), F.col("src").alias("j"),
                 (F.lit(damping) * F.col("weight") / F.col("_w")).alias("v"))).checkpoint(eager=True)
    y = nodes.select(F.col("id").alias("i"), F.lit(1.0 / n).alias("v")).checkpoint(eager=True)
    change = 1.0
    while change > tolerance:
        step = _matvec(m, y).checkpoint(eager=True)
        change = step.agg(F.coalesce(F.max("v"), F.lit(0.0))).first()[0]
        y = y.unionByName(step).groupBy("i").agg(F.sum("v").alias("v")).checkpoint(eager=True)
        m = _matmul(m, m).checkpoint(eager=True)
    total = y.agg(F.sum("v")).first()[0]
    return y.select(F.col("i").alias("office_data_id"), (F.col("v") / F.lit(total)).alias("rank"))


def flow_components(tables: RentalTables) -> DataFrame:
    """Connected components of offices linked by any pickup-return flow.

    Each office takes the smallest label among itself and its neighbours
    until nothing changes; a component's label is its smallest office id.
    """
    spark = tables.office_data.sparkSession
    require_checkpoint_dir(spark)
    nodes = tables.office_data.select(F.col("office_data_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    flows = office_flows(tables).where((F.col("weight") > 0) & (F.col("src") != F.col("dst")))
    edges = (flows.select(F.col("src").alias("a"), F.col("dst").alias("b"))
             .unionByName(flows.select(F.col("dst").alias("a"), F.col("src").alias("b")))
             .distinct().checkpoint(eager=True))
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    changed = 1
    while changed:
        offered = (edges.join(labels.select(F.col("id").alias("b"), F.col("label").alias("_l")), "b")
                   .groupBy(F.col("a").alias("id")).agg(F.min("_l").alias("_l")))
        nxt = (labels.join(offered, "id", "left")
               .select("id", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label"))
               .checkpoint(eager=True))
        changed = nxt.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("office_data_id"), F.col("label").alias("component"), "size")


def distinct_cars_by_office(tables: RentalTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cars (HyperLogLog++) and exact pickups per pickup office."""
    return (tables.rental_moment_data.where(F.col("office_data_id").isNotNull())
            .groupBy("office_data_id")
            .agg(F.approx_count_distinct(CAR, rsd).cast("long").alias("cars"),
                 F.count(F.lit(1)).cast("long").alias("pickups")))


def office_flow_rank(spark: SparkSession, path: str) -> DataFrame:
    """Offices ranked by where cars end up (damped random walk over flows)."""
    return flow_rank(read_parquet_tables(spark, path))


def office_flow_components(spark: SparkSession, path: str) -> DataFrame:
    """Offices grouped into components that exchange cars."""
    return flow_components(read_parquet_tables(spark, path))


def approx_distinct_cars_by_office(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct cars picked up per office, with exact pickup counts."""
    return distinct_cars_by_office(read_parquet_tables(spark, path))
