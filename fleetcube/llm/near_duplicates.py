"""N-gram Jaccard join with a MinHash LSH forest.

A document is the set of its five-word shingles.  Every tree of the forest
labels it with a sequence of MinHash values, so the labels of a tree form a
prefix trie in which similar documents share long prefixes.  The matched
prefix is shortened from the full depth until pairs at the wanted similarity
are found with the target recall; documents under one trie node of that depth
are then compared exactly.

Texts with the same shingles form one class and are compared once.  Large
nodes are cut into blocks whose pairings go to different tasks, and a pair that
meets in several trees is counted in the first.  Tasks put out one row per
linked class, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.components import connected_components
from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table, word_hashes

SHINGLE = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def prefix_depth(similarity: float, trees: int, max_depth: int, recall: float) -> int:
    """Longest prefix at which a pair of this similarity shares a node in some tree with probability ``recall``."""
    depth = max_depth
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of all runs of five words; a text of one to four words is a single shingle."""
    if len(words) == 0:
        return words
    n = max(len(words) - SHINGLE + 1, 1)
    total = np.full(n, len(words) if len(words) < SHINGLE else SHINGLE, np.uint64)
    for i in range(min(SHINGLE, len(words))):
        total = _mixed(total + words[i:i + n])
    return np.unique(total)


def _word_lists(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    column = batch.column("words")
    values, ends = column.values.to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(ends, ends[1:]))


def _sign(trees: int, depth: int):
    """Arrow function: words to the identity of their shingle set and the trie node of each tree."""
    factors = np.random.default_rng(7).integers(1, 2 ** 63, trees * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, nodes = [], [], []
            for words in _word_lists(batch):
                shingles = shingle_set(words)
                sizes.append(len(shingles))
                ids.append(_mixed(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles)))
                if len(shingles):
                    label = np.array([(shingles * f).min() for f in factors]).reshape(trees, depth)
                    node = np.arange(trees, dtype=np.uint64)
                    for level in range(depth):
                        node = _mixed(node + label[:, level])
                    nodes.append(node.view(np.int64))
                else:
                    nodes.append(np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.array(ids, np.uint64).view(np.int64)),
                 pa.array(sizes, pa.int32()), pa.array(nodes, pa.list_(pa.int64()))],
                ["doc_id", "text_id", "class", "size", "nodes"])
    return sign


def _to_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(words).view(np.int64) for words in _word_lists(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(sets, pa.list_(pa.int64()))], ["class", "shingles"])


def common_counts(sets: list[np.ndarray], block: int = 4096) -> np.ndarray:
    """Matrix of the number of elements that each two of the sorted ``sets`` share."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, block):
        a, b = np.searchsorted(column, [start, start + block])
        held = np.zeros((len(sets), block), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        counts += held @ held.T
    return counts


def _compare(similarity: float):
    """Pandas function: for the classes of each cell, in order, their links and the smallest class they hang together with."""
    def cell_links(rows):
        classes, nodes = rows["class"].to_numpy(), np.stack(rows["nodes"].to_numpy())
        sizes, copies, tree = rows["size"].to_numpy(), rows["copies"].to_numpy(), int(rows["tree"].iloc[0])
        common = common_counts(list(rows["shingles"]))
        linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        for earlier in range(tree):
            linked &= nodes[:, None, earlier] != nodes[None, :, earlier]
        if rows["left"].iloc[0] != rows["right"].iloc[0]:
            side = rows["block"].to_numpy()
            linked &= side[:, None] != side[None, :]
        label, before = classes.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        some = linked.any(axis=1)
        return type(rows)({"class": classes[some], "links": (linked @ copies)[some].astype(np.int64), "root": label[some]})

    def compare(frames):
        import pandas as pd

        cell = ["tree", "node", "left", "right"]
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if frame.empty:
                continue
            number = (frame[cell] != frame[cell].shift()).any(axis=1).cumsum()
            last = number == number.iloc[-1]
            done = [cell_links(rows) for _, rows in frame[~last].groupby(number[~last], sort=False) if len(rows) > 1]
            rest = frame[last]
            if done:
                yield pd.concat(done, ignore_index=True)
        if rest is not None and len(rest) > 1:
            yield cell_links(rest)
    return compare


def group_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.995,
    trees: int = 16,
    max_depth: int = 8,
    block: int = 500,
) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``text_id`` (hash of the text),
    ``group_id`` (smallest doc_id among documents connected by links) and
    ``n_links`` (other documents at that similarity, copies included).  Words
    are compared without case and punctuation.  A text of one to four words
    links to texts with the same words only; null and wordless texts link to
    nothing and form groups of their own, named by their doc_id.  Repeated rows
    count as copies.
    """
    depth = prefix_depth(similarity, trees, max_depth, recall)
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), word_hashes("text").alias("words"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = saved(hashed.mapInArrow(
        _sign(trees, depth), f"doc_id {id_type}, text_id long, class long, size int, nodes array<long>"), "signatures")
    classes = (signed.where(F.col("size") > 0).groupBy("class")
               .agg(F.min(F.struct("doc_id", "text_id")).alias("first"), F.count(F.lit(1)).alias("copies"),
                    F.first("size").alias("size"), F.first("nodes").alias("nodes")))

    placed = classes.select("class", F.posexplode("nodes").alias("tree", "node"))
    # Trie nodes with the same members in several trees are compared in the first of them.
    shared = (placed.groupBy("tree", "node")
              .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("class")).alias("set"), F.min("class").alias("least"))
              .where(F.col("members") > 1)
              .groupBy("members", "set", "least").agg(F.min(F.struct("tree", "node")).alias("at"))
              .select("at.tree", "at.node", F.ceil(F.col("members") / block).cast("int").alias("blocks")))
    members = saved(placed.join(shared, ["tree", "node"]), "trie-members")

    wanted = classes.join(members.select("class").distinct(), "class", "left_semi")
    firsts = wanted.select("class", "first.doc_id", "first.text_id")
    texts = hashed.join(firsts, hashed["doc_id"].eqNullSafe(firsts["doc_id"]) & (hashed["text_id"] == firsts["text_id"]))
    shingles = texts.select("class", "words").mapInArrow(_to_shingles, "class long, shingles array<long>").dropDuplicates(["class"])
    details = saved(wanted.select("class", "copies", "size", "nodes").join(shingles, "class"), "shingles")

    cells = (members.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "tree", "node", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    cell = ["tree", "node", "left", "right"]
    links = saved(cells.join(details, "class").repartition(*cell).sortWithinPartitions(*cell)
                  .mapInPandas(_compare(similarity), "class long, links long, root long"), "links")

    groups = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = (classes.select("class", "first", "copies")
             .join(groups, F.col("class") == F.col("node"), "left")
             .join(links.groupBy(F.col("class").alias("linked")).agg(F.sum("links").alias("links")), F.col("class") == F.col("linked"), "left")
             .select("class", "first", F.coalesce("component", "class").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    leaders = named.groupBy("component").agg(F.min("first").alias("leader"))
    known = named.join(leaders, "component").select("class", "leader", "n_links")
    return (signed.withColumn("class", F.when(F.col("size") > 0, F.col("class"))).join(known, "class", "left")
            .select("doc_id", "text_id", F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    (F.col("leader").isNull() | F.struct("doc_id", "text_id").eqNullSafe(F.col("leader"))).alias("leads")))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, all columns unchanged.

    The smallest doc_id stays (null first).  Rows that repeat it with the same
    text count as copies and go too; wordless documents all stay.
    """
    leaders = group_near_duplicates(documents).where("leads").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct()
    rows = documents.select(F.struct("*").alias("document")).select("document", F.xxhash64("document.text").alias("_own"), F.col("document.doc_id").alias("_doc"))
    kept = rows.join(leaders, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_text")), "left_semi")
    return kept.dropDuplicates(["_doc", "_own"]).select("document.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return group_near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "group_id", "n_links")
