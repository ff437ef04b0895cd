"""Near-duplicate groups by SetSketch registers.

A document is the set of its two-word shingles.  Its sketch holds registers,
each the smallest of the set's exponentially distributed hashes on a
logarithmic scale; the sketch of a union is the larger value of each register.
Sets that are alike agree in many registers, so documents meet where a band of
registers is equal.  There the similarity is estimated from all registers and
both set sizes together, by maximum likelihood, and whatever may reach the
limit is verified on the full sets.

Only what connects a group has to be verified.  A bucket with many members is
cut into blocks that share a few anchor documents, so near copies of one text
are connected in one linear pass.  Members left outside a bucket's main group
are then compared with all its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcube.llm.components import connected_components
from fleetcube.llm.scratch import saved
from fleetcube.llm.words import read_table

BANDS, BAND_WIDTH = 24, 4
REGISTERS = BANDS * BAND_WIDTH
# Registers hold 1 - log_BASE(h) for the smallest hash h at rate RATE, cut to 16 bits.
BASE, RATE, LARGEST = 1.001, 20.0, 65535
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(12).integers(1, 2 ** 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of two words; a text of one word is a single shingle."""
    words = text.lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(_mixed(_mixed(hashes[:-1]) + hashes[1:]) if len(words) > 1 else _mixed(hashes))


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of non-empty sets, one row each."""
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat(flat * factor, starts) for factor in _FACTORS], axis=1)
    hashes = -np.log1p(-np.minimum((least + 1.0) / 2.0 ** 64, 1 - 2.0 ** -53)) / RATE
    return np.clip(np.floor(1 - np.log(hashes) / np.log(BASE)), 0, LARGEST).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def estimated_similarity(higher: np.ndarray, lower: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets whose registers differ ``higher`` and ``lower`` times.

    A register of a is above b's with probability u - vJ and below it with
    probability v - uJ, u and v being the shares of the sizes; setting the
    derivative of the log-likelihood to zero leaves a quadratic equation in J.
    """
    u = size_a / (size_a + size_b)
    v = 1 - u
    equal = REGISTERS - higher - lower
    b = v * v * (equal + higher) + u * u * (equal + lower)
    return (b - np.sqrt(np.maximum(b * b - 4 * REGISTERS * equal * (u * v) ** 2, 0))) / (2 * REGISTERS * u * v)


def _slices(sets: list[np.ndarray], most: int = 2_000_000) -> Iterator[slice]:
    start, held = 0, 0
    for i, s in enumerate(sets):
        if held and held + len(s) > most:
            yield slice(start, i)
            start, held = i, 0
        held += len(s)
    if start < len(sets):
        yield slice(start, len(sets))


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        classes = [np.array([_mixed(s).sum(dtype=np.uint64), _mixed(s ^ _MIX).sum(dtype=np.uint64)]).tobytes() for s in sets]
        filled = [i for i, s in enumerate(sets) if len(s)]
        registers, buckets = [None] * len(sets), [None] * len(sets)
        for part in _slices([sets[i] for i in filled]):
            rows = sketch([sets[i] for i in filled[part]])
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
            for k in range(BAND_WIDTH):
                keys = _mixed(keys + rows[:, k::BAND_WIDTH])
            for i, row, key in zip(filled[part], rows, keys.view(np.int64)):
                registers[i], buckets[i] = row.tobytes(), key
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_id"), pa.array(classes, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(registers, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            ["doc_id", "text_id", "class", "size", "registers", "buckets"])


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with one ``cell``, also across batches."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        if not rows.num_rows:
            continue
        cell = rows["cell"].to_numpy()
        starts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1)]
        for a, b in zip(starts, starts[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(starts[-1])
    if rest is not None:
        yield rest


def _plausible(rows: np.ndarray, size: np.ndarray, side: np.ndarray, similarity: float) -> np.ndarray:
    """Which sketches may be similar enough: estimate within five standard errors of the limit, and sizes that allow it."""
    found = np.zeros((len(rows), len(rows)), bool)
    least = similarity - 5 * np.sqrt(similarity * (1 - similarity) / REGISTERS)
    for i in range(len(rows) - 1):
        rest = slice(i + 1, None)
        higher, lower = (rows[i] > rows[rest]).sum(axis=1), (rows[i] < rows[rest]).sum(axis=1)
        found[i, rest] = estimated_similarity(higher, lower, size[i], size[rest]) >= least
        found[i, rest] &= np.minimum(size[i], size[rest]) >= similarity * np.maximum(size[i], size[rest]) - 1e-9
    # Sides 1 and 2 are compared with each other only; members of side 0 are compared with all.
    return found & ((side[:, None] != side[None, :]) | (side[:, None] == 0))


def _candidates(similarity: float):
    """Arrow function: the members of each cell that may be similar to another one."""
    def keep(batches):
        for cell in _cells(batches):
            if cell.num_rows > 1:
                rows = np.stack([np.frombuffer(r, np.uint16) for r in cell["registers"].to_pylist()])
                found = _plausible(rows, cell["size"].to_numpy(), cell["side"].to_numpy(), similarity)
                yield from cell.filter(pa.array(found.any(axis=0) | found.any(axis=1))).drop_columns(["size", "registers"]).to_batches()
    return keep


def _verified(similarity: float):
    """Arrow function: for each cell, its members linked on full sets, with the first member of their group."""
    def connect(batches):
        for cell in _cells(batches):
            # Repeated rows of the table bring a member's text more than once.
            members = {(c, s): i for i, (c, s) in enumerate(zip(cell["class"].to_pylist(), cell["side"].to_pylist()))}
            if len(members) < 2:
                continue
            cell = cell.take(list(members.values()))
            sets = [shingle_set(t) for t in cell["text"].cast(pa.binary()).to_pylist()]
            rows = np.concatenate([sketch(sets[part]) for part in _slices(sets)])
            found = _plausible(rows, np.array([len(s) for s in sets]), cell["side"].to_numpy(), similarity)
            root = np.arange(len(sets))
            for i, own in enumerate(sets):
                for j in np.flatnonzero(found[i]):
                    if root[i] == root[j]:
                        continue
                    common = len(np.intersect1d(own, sets[j], assume_unique=True))
                    if common >= similarity * (len(own) + len(sets[j]) - common) - 1e-9:
                        root[root == root[j]] = root[i]
            some = np.flatnonzero(root != np.arange(len(sets)))
            names = cell["class"].combine_chunks()
            yield pa.RecordBatch.from_arrays([names.take(pa.array(some)), names.take(pa.array(root[some]))], ["a", "b"])
    return connect


def _links(cells: DataFrame, classes: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that connect what is similar in each cell (columns ``cell``, ``side``, ``class``)."""
    def by_cell(df: DataFrame) -> DataFrame:
        return df.repartition("cell").sortWithinPartitions("cell")

    members = cells.join(classes.select("class", "size", "registers"), "class").select("cell", "side", "class", "size", "registers")
    likely = by_cell(members).mapInArrow(_candidates(similarity), "cell long, side int, class binary")
    # Stored, this table has a known size: while it is small, Spark sends it to the texts and not the texts to it.
    wanted = saved(likely.join(classes.select("class", F.col("first.doc_id").alias("_doc"), F.col("first.text_id").alias("_text")), "class"),
                   "sketch-candidates")
    texts = documents.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")))
    return saved(by_cell(texts.select("cell", "side", "class", "text")).mapInArrow(_verified(similarity), "a binary, b binary"), "sketch-links")


def sketch_groups(documents: DataFrame, similarity: float = 0.8, block: int = 500, block_shingles: int = 2_000_000, anchors: int = 4) -> DataFrame:
    """Group documents whose two-word shingle sets have a Jaccard similarity of ``similarity`` or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    Returns per row ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest doc_id connected by links.  Words are runs of characters other
    than ASCII white space, compared without the case of A-Z.  A text of one
    word is one shingle; null and wordless texts have none and link to nothing.
    Rows without doc_id are linked like others but name a group only if no
    member has an id, which leaves component_id null.  Repeated rows are
    copies of each other.  A pair at 0.8 meets in some band with a
    probability of 0.999997.

    A bucket of more than ``block`` members or ``block_shingles`` shingles is
    split over several tasks, connected by ``anchors`` members.
    """
    read = documents.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    sketched = saved(read.mapInArrow(
        _sketched, f"doc_id {id_type}, text_id long, class binary, size long, registers binary, buckets array<long>"), "sketches")
    classes = saved(sketched.where(F.col("size") > 0).groupBy("class")
                    .agg(F.min(F.struct("doc_id", "text_id")).alias("first"), F.min("doc_id").alias("doc_id"),
                         *[F.first(c).alias(c) for c in ("size", "registers", "buckets")]), "sketch-classes")

    placed = classes.select("class", "size", F.explode("buckets").alias("bucket"))
    # Buckets with the same members in several bands are compared once.
    shared = (placed.groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("class")).alias("set"),
                   F.min("class").alias("least"))
              .where(F.col("n") > 1)
              .groupBy("n", "set", "least").agg(F.min("bucket").alias("bucket"), F.first("shingles").alias("shingles"))
              .select("bucket", F.ceil(F.greatest(F.col("n") / block, F.col("shingles") / block_shingles)).alias("blocks")))
    members = saved(placed.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks"))), "sketch-members")

    # The anchors of a split bucket are the first members of its block 0, added to every other block.
    split = members.where(F.col("blocks") > 1)
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("class"))
    anchored = (split.where(F.col("block") == 0).withColumn("rank", rank).where(F.col("rank") <= anchors)
                .withColumn("block", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1))))
    cell = F.xxhash64("bucket", "block").alias("cell")
    first = _links(members.select(cell, F.lit(0).alias("side"), "class")
                   .union(anchored.select(cell, F.lit(0).alias("side"), "class")), classes, read, similarity)
    groups = connected_components(first)
    if split.isEmpty():
        return _named(sketched, classes, groups)

    # Whoever is not in the largest group of a split bucket meets all its members.
    known = split.join(groups, F.col("class") == F.col("node"), "left").withColumn("group", F.coalesce("component", "class"))
    main = (known.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("of")).where(F.col("main.n") < F.col("of"))
            .select("bucket", F.col("main.group").alias("main"), F.ceil((F.col("of") - F.col("main.n")) / block).alias("outers")))
    unsettled = saved(known.join(main, "bucket").select("bucket", "blocks", "block", "outers", "class", (F.col("group") != F.col("main")).alias("outside")),
                      "sketch-outsiders")
    pair = F.xxhash64("bucket", "outer", "block").alias("cell")
    asking = (unsettled.where("outside").withColumn("outer", F.pmod(F.xxhash64("class"), F.col("outers")))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    asked = unsettled.withColumn("outer", F.explode(F.sequence(F.lit(0), F.col("outers") - 1)))
    second = _links(asking.select(pair, F.lit(1).alias("side"), "class").union(asked.select(pair, F.lit(2).alias("side"), "class")),
                    classes, read, similarity)
    return _named(sketched, classes, connected_components(first.union(second)))


def _named(sketched: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    """Every document with the smallest doc_id of its group."""
    grouped = (classes.select("class", "doc_id").join(groups, F.col("class") == F.col("node"), "left")
               .select("class", "doc_id", F.coalesce("component", "class").alias("component")))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("class", "component_id")
    empty = F.col("size") == 0
    return (sketched.select("doc_id", "class", "size").join(named, "class", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def sketched_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep of its group."""
    groups = sketch_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
