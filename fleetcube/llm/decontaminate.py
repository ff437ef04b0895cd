"""Benchmark decontamination by spaced seeds.

A spaced seed is a mask over consecutive words: the words under its 1s are
hashed, the others ignored, so a benchmark passage is still found when single
words of it were replaced.  Every position of every document is hashed under
each mask and looked up among the seeds of the benchmark.  Around each hit the
two texts are laid side by side and compared word by word; the overlap is the
best stretch of them that is long enough and of which enough words agree, so the
unrelated words around a quote don't count against it.

The benchmark side is cut into blocks of bounded size and each block is
broadcast, so the corpus is scanned in place and never shuffled; only verified
hits are grouped.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.words import read_table, word_hashes

#: Words under a 1 are hashed; together the masks find any 13-word overlap with up to two replaced words.
MASKS = ("1110111", "111001011", "1101000111")


def _seeds(words: Column, start: Column, masks: tuple[str, ...]) -> Column:
    """One hash per mask of the words from ``start``; null where the mask reaches past the end."""
    def one(number: int, mask: str) -> Column:
        picked = [F.get(words, start + F.lit(i)) for i, bit in enumerate(mask) if bit == "1"]
        return F.when(start + F.lit(len(mask)) <= F.size(words), F.xxhash64(F.lit(number), *picked))
    return F.array(*[one(n, m) for n, m in enumerate(masks)])


def _around_hit(max_gap: int) -> Column:
    """The places in ``same`` that reach the hit at ``before`` without a gap of more than ``max_gap`` words."""
    return F.expr(f"""
        filter(same, x -> x >= coalesce(array_max(filter(same, (y, i) -> y <= before and i > 0 and y - same[i - 1] > {max_gap + 1})), 0)
                      and x <= coalesce(array_min(filter(same, (y, i) -> y >= before and get(same, i + 1) - y > {max_gap + 1})), reach))""")


def _best_stretch(min_agreement: float) -> Column:
    """The best stretch of a window as (equal_words, shorter, earlier); null if none agrees enough.

    ``same`` lists the places of the window's equal words, ``reach`` is its
    length and ``least`` that of the shortest stretch.  One more equal word at an
    end never lowers the agreement, so the best stretch reaches from the start
    of a run of equal words to the end of one, or is as short as allowed.
    """
    return F.expr(f"""
        array_max(flatten(transform(
            filter(transform(same, (x, i) -> struct(x, i)), (s, i) -> i = 0 or same[i - 1] < s.x - 1),
            s -> transform(
                filter(transform(same, (x, i) -> struct(x, i)), (e, i) -> i >= s.i and (i = size(same) - 1 or get(same, i + 1) > e.x + 1)),
                e -> if(e.i - s.i + 1 >= greatest(e.x - s.x + 1, least) * {min_agreement!r}D,
                        struct(e.i - s.i + 1 as equal_words, -greatest(e.x - s.x + 1, least) as shorter, -least(s.x, reach - least) as earlier),
                        null)))))""")


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    masks: tuple[str, ...] = MASKS,
    min_words: int = 13,
    min_agreement: float = 0.8,
    max_gap: int = 13,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Overlaps between documents and benchmark items that tolerate replaced words.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored.  Around a seed hit the aligned texts
    are compared as far as both reach, or up to ``max_gap`` different words in a
    row.  An overlap is a stretch of them that holds at least
    ``min_words`` words (or the whole item, if that is shorter but at least as
    long as the shortest mask) with a share of equal words of at least
    ``min_agreement``.

    Returns one row per (doc_id, item_id) with ``doc_position`` and
    ``item_position`` (word offsets), ``overlap_words`` and ``equal_words`` of
    the best overlap: most equal words, then shortest, then first in the
    document.  Null or short texts on either side match nothing; a repeated id
    gives one row; empty tables give no rows.  ``block_words`` bounds the
    benchmark words broadcast at once; a larger benchmark is searched in
    several passes over the documents.
    """
    spans = [len(m) for m in masks]
    items = (benchmark.select("item_id", word_hashes("text").alias("item_words")).distinct()
             .where(F.size("item_words") >= min(spans))
             .withColumn("item_key", F.xxhash64("item_id", "item_words")))
    size = items.agg(F.coalesce(F.sum(F.size("item_words")), F.lit(0))).first()[0]
    blocks = max(1, ceil(size / block_words))

    positions = (documents.select("doc_id", word_hashes("text").alias("words"))
                 .select("doc_id", "words", F.posexplode_outer("words").alias("at", "_word"))
                 .select("doc_id", "words", "at", F.explode(_seeds(F.col("words"), F.col("at"), masks)).alias("seed")))

    def search(block: int) -> DataFrame:
        part = items.where(F.pmod("item_key", F.lit(blocks)) == block)
        seeds = (part.select("item_key", "item_words", F.posexplode_outer("item_words").alias("item_at", "_word"))
                 .select("item_key", "item_at", F.explode(_seeds(F.col("item_words"), F.col("item_at"), masks)).alias("seed"))
                 .where(F.col("seed").isNotNull()).distinct())
        # Equal words from one place earlier on mean that the same alignment was hit there too; its first hit will do.
        seen_before = ((F.col("at") > 0) & (F.col("item_at") > 0)
                       & (F.slice("words", F.greatest("at", F.lit(1)), max(spans) + 1) == F.slice("item_words", F.greatest("item_at", F.lit(1)), max(spans) + 1)))
        hits = positions.join(F.broadcast(seeds), "seed").join(F.broadcast(part), "item_key").where(~seen_before)
        before = F.least(F.col("at"), F.col("item_at"))
        after = F.least(F.size("words") - F.col("at"), F.size("item_words") - F.col("item_at"))
        return (hits.withColumn("before", before).withColumn("reach", before + after)
                .withColumn("least", F.least(F.lit(min_words), F.size("item_words"))).where(F.col("reach") >= F.col("least"))
                .select("doc_id", "item_id", "before", "reach", "least",
                        (F.col("at") - F.col("before")).alias("doc_position"), (F.col("item_at") - F.col("before")).alias("item_position"),
                        F.slice("words", F.col("at") - F.col("before") + 1, F.col("reach")).alias("doc_part"),
                        F.slice("item_words", F.col("item_at") - F.col("before") + 1, F.col("reach")).alias("item_part")))

    # Agreement is judged while grouping: as a filter it would move into the join and make it compare every window there.
    overlaps = (reduce(DataFrame.unionByName, [search(b) for b in range(blocks)])
                .withColumn("same", F.expr("filter(transform(doc_part, (w, i) -> if(w = get(item_part, i), i, -1)), i -> i >= 0)"))
                .withColumn("same", _around_hit(max_gap))
                .withColumn("stretch", F.when(F.size("same") >= F.col("least") * F.lit(min_agreement), _best_stretch(min_agreement)))
                .withColumn("overlap", F.struct("stretch.equal_words", "stretch.shorter",
                                                (F.col("stretch.earlier") - F.col("doc_position")).alias("earlier"),
                                                (F.col("stretch.earlier") - F.col("item_position")).alias("item_earlier"))))
    return (overlaps.groupBy("doc_id", "item_id").agg(F.max(F.when(F.col("stretch").isNotNull(), F.col("overlap"))).alias("best"))
            .where(F.col("best").isNotNull())
            .select("doc_id", "item_id", (-F.col("best.earlier")).alias("doc_position"), (-F.col("best.item_earlier")).alias("item_position"),
                    (-F.col("best.shorter")).alias("overlap_words"), "best.equal_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark overlap, all columns kept.

    A row with a null ``doc_id`` is compared like any other; since overlaps are
    joined back by id, either all rows with a null id stay or, if one of them
    overlaps, all go.
    """
    found = find_overlaps(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_found"]), "left_anti")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the best overlap per item."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
