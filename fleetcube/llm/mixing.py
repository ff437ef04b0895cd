"""Mixing sources to target weights by Poisson replication.

To give each source its share of a corpus, every document is repeated as often
as a Poisson draw with its source's mean rate says: below 1 most documents
are left out, above 1 most come several times.  The draw inverts the Poisson
distribution at a number hashed from the document, so it needs no coordination
between tasks and is the same whenever a task runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table

# Mean of one draw at most; a Poisson variable of a higher mean is a sum of draws with equal means.
MEAN_PER_DRAW = 64


def repetition_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0) -> DataFrame:
    """Mean repetitions per source that reach the target weights.

    ``weights`` gives each source's share of the result (normalised; sources
    left out get none); without it all sources weigh the same.  The result is
    meant to hold ``size`` times as many documents as the input.  Returns
    ``source``, ``rate``, ``draws`` (how many to add up) and ``cumulative``, the
    Poisson distribution function of one draw from 0 up to where nothing is left.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        counts = counts.join(given, F.col("source").eqNullSafe(F.col("name"))).where(F.col("weight") > 0)
    totals = counts.agg(F.sum("weight").alias("all_weight"))
    wanted = documents.agg((F.count(F.lit(1)) * F.lit(float(size))).alias("wanted"))
    rates = counts.join(F.broadcast(totals)).join(F.broadcast(wanted)).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("wanted") / F.col("n")).alias("rate"))
    rates = rates.withColumn("draws", F.ceil(F.col("rate") / MEAN_PER_DRAW)).withColumn("mean", F.col("rate") / F.col("draws"))
    return rates.withColumn("cumulative", F.expr("""
        aggregate(sequence(1, int(ceil(mean + 12 * sqrt(mean) + 20))),
            named_struct('log_p', -mean, 'sum', exp(-mean), 'all', array(exp(-mean))),
            (s, k) -> named_struct(
                'log_p', s.log_p + ln(mean) - ln(k),
                'sum', s.sum + exp(s.log_p + ln(mean) - ln(k)),
                'all', array_append(s.all, s.sum + exp(s.log_p + ln(mean) - ln(k)))),
            s -> s.all)""")).drop("mean")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, size: float = 1.0, seed: int = 0,
                broadcast_sources: int = 20_000) -> DataFrame:
    """The documents repeated to the target weights and shuffled globally.

    ``documents`` has ``doc_id``, ``text`` and ``source``; all columns are kept
    and ``copy`` (from 1) is added last, in place of any column of that name.
    A null source is a source of its own.  Repeated rows are drawn alike.  An
    empty table stays empty.  Rows go to a hashed partition and place within
    it, so copies and sources are spread over the whole result.  The rates of up
    to ``broadcast_sources`` sources go to the documents by broadcast, so that no
    text is shuffled by source; those of more are joined by a shuffle.
    """
    rates = saved(repetition_rates(documents, weights, size).select(F.col("source").alias("_source"), "draws", "cumulative"), "rates")
    if rates.count() <= broadcast_sources:
        rates = F.broadcast(rates)
    rows = documents.select(F.struct(*[c for c in documents.columns if c != "copy"]).alias("document"))

    def drawn(total: Column, i: Column) -> Column:
        hashed = F.when(i == 0, F.col("_hash")).otherwise(F.xxhash64("_hash", i))
        return total + F.size(F.filter("cumulative", lambda c: c <= F.shiftrightunsigned(hashed, 11) / F.lit(float(2 ** 53))))

    copies = (rows.join(rates, F.col("document.source").eqNullSafe(F.col("_source")))
              .withColumn("_hash", F.xxhash64(F.lit(seed), "document.doc_id", "document.text"))
              .withColumn("_copies", F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1), F.lit(0), drawn))
              .where(F.col("_copies") > 0).select("document", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
              .withColumn("_place", F.xxhash64(F.lit(seed + 1), "document.doc_id", "document.text", "copy")))
    return copies.repartition("_place").sortWithinPartitions("_place").select("document.*", "copy")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with every source at the same weight."""
    return mix_sources(read_table(spark, folder, "documents"))
