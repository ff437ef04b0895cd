"""Merkle manifest of a document set: one root digest, and a proof for every document.

The documents of each source, in order of doc_id, are the leaves of a tree in
which every 16 neighbours share a parent; the roots of the sources are the
leaves of a last such tree.  The leaves are dealt into aligned blocks of 4096.
Every block hashes its own subtree, and then the blocks exchange roots in
butterfly fashion: in each round a block swaps the digest of the ancestor it
has reached with one block under each sibling of that ancestor, and hashes
their parent itself.  So each block ends up with all siblings on its way to the
root, and nothing has to be sent back down the tree.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table

FANOUT = 16
_STEP = "struct<left string, right string>"


def _field(value: str | Column) -> Column:
    """A value with its length in bytes before it, so that neighbouring fields can't run into each other."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a document's doc_id, source, lang, n_chars and text."""
    return F.sha2(F.concat(*[_field(c) for c in ("doc_id", "source", "lang", "n_chars", text)]), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _subtree(leaves: list[str], size: int) -> list[list[str]]:
    """Levels of a tree of ``size`` leaves, or of one block of it; the last block may hold fewer leaves."""
    levels, span = [leaves], 1
    while span < size:
        levels.append(_parents(levels[-1]))
        span *= FANOUT
    return levels


def _block_root(rows):
    levels = _subtree(rows.sort_values("place")["leaf"].tolist(), int(rows["tree_size"].iloc[0]))
    return type(rows)({"tree": rows["tree"].iloc[:1], "block": rows["block"].iloc[:1], "node": levels[-1]})


def _prove(rows, blocks):
    """Add to each leaf of a block its whole path: the siblings in the block, then those the block learnt."""
    rows, block = rows.sort_values("place"), blocks.iloc[0]
    levels = _subtree(rows["leaf"].tolist(), int(rows["tree_size"].iloc[0]))[:-1]
    upper = list(block["path"])
    paths = []
    for i in range(len(rows)):
        path = []
        for nodes in levels:
            start = i - i % FANOUT
            path.append({"left": "".join(nodes[start:i]), "right": "".join(nodes[i + 1:start + FANOUT])})
            i //= FANOUT
        paths.append(path + upper)
    return rows.assign(subroot=block["subroot"], root=block["node"], proof=paths)


def _placed(leaves: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """Number the sources, and the leaves of each source, in order, without sorting any source in one task.

    Returns the leaves with ``tree`` (number of the source), ``block``,
    ``place`` and ``tree_size`` (leaves of the source, or of a block if it has
    several), and one row per source with its number of ``blocks``.
    """
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")]
    parts = saved(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    parts = parts.withColumn("_part", F.shiftright("_row", 33))
    pieces = parts.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))

    starts = pieces.groupBy("source").agg(F.min("first").alias("_start"), F.sum("n").alias("source_size"))
    starts = starts.withColumn("_begins", F.shiftright("_start", 33))
    # One row per partition of the sort, however many documents there are.
    counts = starts.groupBy("_begins").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("_begins", (F.sum("n").over(Window.orderBy("_begins")) - F.col("n")).alias("offset"))
    trees = (starts.join(offsets, "_begins")
             .withColumn("tree", F.col("offset") + F.row_number().over(Window.partitionBy("_begins").orderBy("_start")) - 1)
             .select(F.col("source").alias("_source"), "tree", "source_size"))
    pieces = (pieces.join(trees, F.col("source").eqNullSafe(F.col("_source")))
              .select(F.col("_part").alias("_of"), "_source", "tree", "source_size", "first", "earlier"))
    placed = (parts.join(pieces, (F.col("_part") == F.col("_of")) & F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("place", F.col("earlier") + F.col("_row") - F.col("first"))
              .withColumn("block", F.floor(F.col("place") / block))
              .select(*leaves.columns, "tree", "block", "place", F.least("source_size", F.lit(block)).alias("tree_size")))
    return placed, trees.select("tree", F.ceil(F.col("source_size") / block).alias("blocks"))


def _swap(blocks: DataFrame, sizes: DataFrame, span: int, of: str) -> DataFrame:
    """One butterfly round: every block learns its ancestor's siblings and hashes their parent.

    ``of`` is what the tree is built over: the ``block`` numbers of a source,
    or the sources (``tree``) themselves, with ``total`` of them.  An ancestor
    spans ``span`` of these.  Partners hold the same place under their own
    ancestor; where the last one is smaller, places wrap around in it.
    """
    own = F.floor(F.col(of) / span)
    run = own - own % FANOUT
    last = F.least(run + FANOUT - 1, F.floor((F.col("total") - 1) / span))
    partner = F.col("sibling") * span + F.col(of) % span % F.least(F.lit(span), F.col("total") - F.col("sibling") * span)
    asked = (blocks.where(F.col("total") > span)
             .select("tree", "block", "total", own.alias("own"), F.explode(F.sequence(run, last)).alias("sibling")))
    if of == "block":
        asked = asked.withColumn("p_tree", F.col("tree")).withColumn("p_block", partner)
    else:
        asked = (asked.withColumn("p_tree", partner).join(sizes.select(F.col("tree").alias("p_tree"), "blocks"), "p_tree")
                 .withColumn("p_block", F.col("block") % F.col("blocks")))
    answers = blocks.select(F.col("tree").alias("p_tree"), F.col("block").alias("p_block"), F.col("node").alias("answer"))
    learnt = (asked.join(answers, ["p_tree", "p_block"]).groupBy("tree", "block", "own")
              .agg(F.array_sort(F.collect_list(F.struct("sibling", "answer"))).alias("run")))

    def digests(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda s: s["answer"]), "")

    step = F.struct(digests(lambda s: s["sibling"] < F.col("own")).alias("left"), digests(lambda s: s["sibling"] > F.col("own")).alias("right"))
    learnt = learnt.select("tree", "block", F.sha2(digests(lambda s: F.lit(True)), 256).alias("parent"), F.array(step).alias("step"))
    return (blocks.join(learnt, ["tree", "block"], "left")
            .withColumn("node", F.coalesce("parent", "node"))
            .withColumn("path", F.concat("path", F.coalesce("step", F.expr(f"cast(array() as array<{_STEP}>)"))))
            .drop("parent", "step"))


def _exchange(blocks: DataFrame, sizes: DataFrame, of: str) -> DataFrame:
    """Butterfly rounds until every block holds the root of the tree over ``of``."""
    largest, span = blocks.agg(F.max("total")).first()[0] or 0, 1
    while span < largest:
        blocks = saved(_swap(blocks, sizes, span, of), "merkle-round")
        span *= FANOUT
    return blocks


def merkle_proofs(leaves: DataFrame, block_levels: int = 3) -> DataFrame:
    """Root and proof of every leaf.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (a hex digest); other
    columns are carried along.  Adds ``subroot`` (root of the source),
    ``root`` and ``proof``: for each level the siblings to the ``left`` and
    ``right`` as joined hex digests.  Sources are ordered by their bytes and
    leaves by doc_id, null first; leaves of one doc_id go by digest.  A lone
    leaf is its own root.  An empty table gives no rows.  One task hashes
    ``16 ** block_levels`` leaves at a time.
    """
    placed, sizes = _placed(leaves, FANOUT ** block_levels)
    placed, sizes = saved(placed, "placed-leaves"), saved(sizes, "merkle-sources")
    key = ["tree", "block"]
    roots = placed.select(*key, "place", "leaf", "tree_size").groupBy(*key).applyInPandas(_block_root, "tree long, block long, node string")
    blocks = (roots.join(sizes, "tree").withColumn("total", F.col("blocks")).drop("blocks")
              .withColumn("path", F.expr(f"cast(array() as array<{_STEP}>)")))
    blocks = _exchange(saved(blocks, "merkle-blocks"), sizes, "block")
    sources = sizes.count()
    blocks = _exchange(blocks.withColumn("subroot", F.col("node")).withColumn("total", F.lit(sources)), sizes, "tree")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    proven = placed.groupBy(*key).cogroup(blocks.select(*key, "path", "subroot", "node").groupBy(*key)).applyInPandas(
        _prove, f"{fields}, subroot string, root string, proof array<{_STEP}>")
    return proven.select(*leaves.columns, "subroot", "root", "proof")


def folded_root(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf leads to by its proof; it differs from the manifest's root if the document was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which every fifth text was lower-cased.

    ``folded_root`` is the root that the copy's document leads to, and
    ``verified`` says whether it is the manifest's.  Which texts are changed
    follows from a checksum of doc_id; documents without one stay unchanged.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "source", leaf_digest().alias("leaf"),
        F.when(changed, leaf_digest(F.translate("text", upper, lower))).alias("copy"))
    proven = merkle_proofs(saved(leaves, "leaves")).withColumn("folded_root", folded_root(F.coalesce("copy", "leaf")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
