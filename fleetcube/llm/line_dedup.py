"""Line dedup: remove lines that repeat, or nearly repeat, an earlier line.

Two lines are near-identical when at most ``max_edits`` single-character edits
turn one into the other.  Cut into ``max_edits + 1`` segments, at least one
segment of a line then stands unchanged in the other, shifted by no more than
``max_edits`` characters.  So every distinct line is indexed by its segments
and looked up with the substrings, near the same places, that a line of its
length could share.  Pairs that meet in such a key are checked by a banded edit
distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table


def _segment(i: int | str, parts: int, gap: int | str, shift: int | str) -> str:
    """SQL for segment ``i`` of ``parts`` of a line ``gap`` characters shorter than ``line``, looked for ``shift`` characters further on."""
    start, end = (f"int({k} * (n - {gap}) div {parts})" for k in (i, f"({i} + 1)"))
    return f"substring(line, {start} + 1 + {shift}, {end} - {start})"


def _line_keys(max_edits: int) -> tuple[Column, int]:
    """All keys of ``line``, which has ``n`` characters, and how many of them, the first, index it; it only looks up the rest.

    A key hashes a segment's number, the length of the line it belongs to and
    its text.  A line up to ``max_edits`` characters shorter is looked up too:
    with ``gap`` the difference in length, its segment ``i`` stands in this
    line at most ``i`` characters off counted from the left end and at most
    ``max_edits - i`` counted from the right end, so only shifts allowed by
    both are looked up.
    """
    parts = max_edits + 1

    def key(i: int, gap: int, shift: int) -> Column:
        return F.expr(f"xxhash64({i}, n - {gap}, {_segment(i, parts, gap, shift)})")

    own = [key(i, 0, 0) for i in range(parts)]
    looked_up = [key(i, gap, shift) for gap in range(parts) for i in range(parts)
                 for shift in range(max(-i, gap - max_edits + i), min(i, gap + max_edits - i) + 1) if gap or shift]
    return F.array(*own, *looked_up), len(own)


def _double_keys(max_edits: int) -> tuple[Column, int]:
    """Like :func:`_line_keys`, with two segments to a key.

    Of ``max_edits + 2`` segments two stand unchanged in a near line.  Between
    the ends of the line and both segments, the shift changes by no more than
    ``max_edits`` characters in all.
    """
    parts, steps = max_edits + 2, range(-max_edits, max_edits + 1)
    shifts = [(gap, first, second) for gap in range(max_edits + 1) for first in steps for second in steps
              if abs(first) + abs(second - first) + abs(gap - second) <= max_edits]
    both = list(combinations(range(parts), 2))
    # Those without shifts come first: they index the line.
    kinds = [(i, j, *shift) for shift in sorted(shifts, key=any) for i, j in both]
    listed = ", ".join("struct({} AS i, {} AS j, {} AS gap, {} AS a, {} AS b)".format(*kind) for kind in kinds)
    first, second = _segment("k.i", parts, "k.gap", "k.a"), _segment("k.j", parts, "k.gap", "k.b")
    return F.expr(f"transform(array({listed}), k -> xxhash64(k.i, k.j, n - k.gap, {first}, {second}))"), len(both)


def text_lines(documents: DataFrame) -> DataFrame:
    """Every line with text, trimmed, with its place.

    ``place`` is (doc_id, text_id, line_no), which also tells apart documents
    that share an id; ``line_id`` is a 64-bit hash of the line.
    """
    return (documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode_outer(F.split("text", "\n")).alias("line_no", "raw"))
            .where(F.btrim("raw", F.lit(" \t\v\f\r")) != "").withColumn("line", F.trim("raw"))
            .select(F.struct("doc_id", "text_id", "line_no").alias("place"), F.xxhash64("line").alias("line_id"), "line"))


def _sharing_keys(lines: DataFrame, keys: tuple[Column, int], broadcast_keys: int) -> DataFrame:
    """The lines under every key that different lines share: ``key``, ``uses`` of the key, ``line_id``, ``line``, ``indexed``.

    First only hashes are grouped, to find the shared keys.  Then the lines are
    keyed again, and only those with a shared key are kept with their text.
    The shared keys are broadcast up to ``broadcast_keys`` of them and shuffled
    beyond.
    """
    every, own = keys
    keyed = (lines.withColumn("n", F.length("line")).select("line_id", "line", F.posexplode_outer(every).alias("i", "key"))
             .withColumn("indexed", F.col("i") < own).drop("i"))
    shared = saved(keyed.groupBy("key").agg(F.min("line_id").alias("least"), F.max("line_id").alias("most"), F.max("indexed").alias("indexed"),
                                            F.count(F.lit(1)).alias("uses"))
                   .where(F.col("indexed") & (F.col("least") != F.col("most"))).select("key", "uses"), "line-keys")
    if shared.count() <= broadcast_keys:
        shared = F.broadcast(shared)
    # Stored, since several steps read it and keying every line is the dearest step.
    return saved(keyed.join(shared, "key").distinct(), "keyed-lines")


def _close_pairs(matched: DataFrame, max_edits: int) -> DataFrame:
    """Compare the lines under each key inside the join, which puts out nothing but true pairs."""
    a = matched.select("key", F.col("line_id").alias("a"), F.col("line").alias("a_line"))
    b = matched.where("indexed").select("key", F.col("line_id").alias("b"), F.col("line").alias("b_line"))
    close = F.levenshtein("a_line", "b_line", max_edits) >= 0
    return a.join(b, (a["key"] == b["key"]) & (F.col("a") != F.col("b")) & close).select("a", "b")


def near_pairs(lines: DataFrame, max_edits: int, broadcast_keys: int, crowd: int = 300) -> DataFrame:
    """``line_id`` pairs (a, b) of the given lines, all different, within ``max_edits`` edits, each pair in one or both orders.

    Many lines may share one segment, such as a common opening.  Lines under a
    key with more than ``crowd`` uses are not compared there but keyed once
    more, by two segments at a time, which finds all near pairs among them.
    """
    matched = _sharing_keys(lines, _line_keys(max_edits), broadcast_keys)
    pairs = _close_pairs(matched.where(F.col("uses") <= crowd), max_edits)
    crowded = matched.where(F.col("uses") > crowd)
    if not crowded.isEmpty():
        again = _sharing_keys(crowded.select("line_id", "line").dropDuplicates(["line_id"]), _double_keys(max_edits), broadcast_keys)
        pairs = pairs.union(_close_pairs(again, max_edits))
    return pairs.distinct()


def repeated_lines(documents: DataFrame, max_edits: int = 2, min_chars: int = 25, broadcast_keys: int = 4_000_000) -> DataFrame:
    """Every line that equals, or nearly equals, a line at an earlier place.

    ``documents`` has ``doc_id`` and ``text``; places are ordered by doc_id
    (null first), text and line number.  Lines are compared without leading and
    trailing spaces.  Equal lines of any length are reported; lines under
    ``min_chars`` characters have no near ones, since a few edits turn one short
    line into an unrelated other.  Returns ``place`` of the repeated line
    and ``original``, the place of the earliest line equal or near to it.  That
    line may itself nearly equal a still earlier one, so a chain of near lines
    keeps its first only.  Repeated rows of one document count as one place.
    Null and blank texts have no lines.
    """
    lines = text_lines(documents)
    # Stored, so that texts are split once for this and each different line is keyed once.
    groups = saved(lines.groupBy("line_id").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                                F.first(F.when(F.length("line") >= min_chars, F.col("line"))).alias("line")), "different-lines")
    pairs = near_pairs(groups.where(F.col("line").isNotNull()).select("line_id", "line"), max_edits, broadcast_keys)
    pairs = pairs.union(pairs.select("b", "a"))
    near = (pairs.join(groups.select(F.col("line_id").alias("a"), F.col("first").alias("a_first")), "a")
            .join(groups.select(F.col("line_id").alias("b"), F.col("first").alias("b_first")), "b")
            .where(F.col("b_first") < F.col("a_first"))
            .groupBy(F.col("a").alias("line_id")).agg(F.min("b_first").alias("near")))
    known = (groups.join(near, "line_id", "left").where((F.col("first") != F.col("last")) | F.col("near").isNotNull())
             .select("line_id", F.least("first", F.coalesce("near", "first")).alias("original")))
    return lines.select("place", "line_id").join(known, "line_id").where(F.col("place") != F.col("original")).select("place", "original").distinct()


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines, all other columns unchanged.

    The first occurrence of each line stays.  A document that loses every line
    with text is dropped; one that had none to begin with stays as it is.
    """
    own = documents.columns
    repeated = (repeated_lines(documents).groupBy("place.doc_id", "place.text_id").agg(F.collect_set("place.line_no").alias("_gone")))
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(repeated, rows["document.doc_id"].eqNullSafe(repeated["doc_id"])
                       & (F.xxhash64("document.text") == repeated["text_id"]), "left")
    left = F.array_join(F.filter(F.split("document.text", "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("document.text")).otherwise(left)
    return (joined.withColumn("_text", text).where(F.col("_gone").isNull() | F.col("_text").rlike(r"\S"))
            .select(*[F.col("_text").alias(c) if c == "text" else F.col(f"document.`{c}`") for c in own]))


def corpus_line_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeated line of the documents with the place of its original."""
    found = repeated_lines(read_table(spark, folder, "documents"))
    return found.select("place.doc_id", "place.line_no", F.col("original.doc_id").alias("original_doc_id"),
                        F.col("original.line_no").alias("original_line_no"))
