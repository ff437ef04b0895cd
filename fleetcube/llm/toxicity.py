"""Toxicity by compression distance.

Two zstandard dictionaries are made: one is trained on ordinary text, the other
lists the single words that toxic documents use far more often than ordinary
ones, so toxic phrases made of ordinary words are not found.
Text that resembles a dictionary compresses better with it.  So every window of
a document is compressed with both, and the bytes that the toxic dictionary
saves beyond chance add up to the document's distance.  A threshold fitted to
labelled documents turns the distance into a score.

A window is one word followed by a fixed trailer.  The compressor starts no
match in the last bytes of its input; the trailer, which both dictionaries
hold, keeps the word clear of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.words import read_table

_TRAILER = b" 0123456789abcdefghijklmnopqrstuvwxyz "
_WORD = re.compile(r"[^\W\d_]+")
_WORD_BREAK = r"[^\p{L}]+"
PREDICT_AT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the distance at which a document counts as toxic."""

    ordinary: bytes
    toxic: bytes
    threshold: float = 0.0
    spread: float = 1.0

    def score(self, distance: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 that passes :data:`PREDICT_AT` at the threshold."""
        shift = np.log(PREDICT_AT / (1 - PREDICT_AT))
        return 1 / (1 + np.exp(-np.clip((distance - self.threshold) / self.spread + shift, -500, 500)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary + _TRAILER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=64, dict_size=len(dictionary), min_match=3, write_content_size=0, write_checksum=0,
        write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    held.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=how)


def _distances(model: ToxicityModel, allowance: int = 2, remembered: int = 300_000) -> Callable[[str | None], float]:
    """Function from a text to its distance; it remembers the words it has compressed, up to a number."""
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic)
    saved: dict[str, int] = {}

    def distance(text: str | None) -> float:
        words = _WORD.findall((text or "").lower())
        if not words:
            return 0.0
        if len(saved) > remembered:
            saved.clear()
        new = [w for w in dict.fromkeys(words) if w not in saved]
        if new:
            windows = [f" {w} ".encode("utf-8", "replace") + _TRAILER for w in new]
            a, b = ordinary.multi_compress_to_buffer(windows), toxic.multi_compress_to_buffer(windows)
            saved.update((w, max(len(a[i]) - len(b[i]) - allowance, 0)) for i, w in enumerate(new))
        return sum(map(saved.__getitem__, words)) / len(words) ** 0.5
    return distance


def measure_distance(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by its ``distance``; the other columns stay."""
    others = [f for f in documents.schema.fields if f.name != "text"]

    def measure(frames: Iterator):
        distance = _distances(model)
        for frame in frames:
            yield frame.assign(distance=[distance(t) for t in frame.pop("text")])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in others]
    return documents.select(*[f.name for f in others], "text").mapInPandas(measure, ", ".join([*columns, "distance double"]))


def pick_labels(labels: DataFrame, max_toxic: int = 5_000, max_ordinary: int = 15_000) -> DataFrame:
    """Up to so many labels of each kind to train on, picked by a hash of ``doc_id``; null labels are left out."""
    return reduce(DataFrame.union, [
        labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        for kind, n in ((1, max_toxic), (0, max_ordinary))])


def train(labelled: DataFrame, max_passages: int = 5_000, min_contexts: int = 5, min_ratio: float = 10.0,
          ordinary_bytes: int = 16_384) -> ToxicityModel:
    """Fit a model to a sample of documents with ``text`` and ``toxic`` (1 or 0; null rows are left out).

    The sample, such as the one that :func:`pick_labels` bounds, is held in the
    executors' memory; equal texts count once.  A word enters the toxic
    dictionary if toxic documents use it between ``min_contexts`` different
    pairs of neighbours and ``min_ratio`` times as often, for their length, as
    ordinary ones; the driver receives up to ``max_passages`` of them.
    Neighbours rather than uses are counted so that copied passages don't weigh
    more.  Without toxic documents no document is predicted toxic.
    """
    sample = (labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
              .dropDuplicates(["text"]).select("text", "toxic").persist())

    used = (sample.select("toxic", F.split(F.lower("text"), _WORD_BREAK).alias("words"))
            .select("toxic", "words", F.posexplode_outer("words").alias("i", "word")).where(F.length("word") > 0)
            .select("toxic", "word", F.xxhash64(F.get("words", F.col("i") - 1), F.lit(0), F.get("words", F.col("i") + 1)).alias("around")))
    sizes = {r["toxic"]: r["chars"] for r in sample.groupBy("toxic").agg(F.sum(F.length("text")).alias("chars")).collect()}
    ratio = (F.col("toxic_uses") / F.lit(max(sizes.get(1) or 1, 1))) / ((F.col("uses") - F.col("toxic_uses") + 1) / F.lit(max(sizes.get(0) or 1, 1)))
    passages = (used.distinct().groupBy("word").agg(F.count(F.lit(1)).alias("uses"), F.sum(F.col("toxic").cast("long")).alias("toxic_uses"))
                .where((F.col("toxic_uses") >= min_contexts) & (ratio >= min_ratio))
                .orderBy(F.desc("toxic_uses"), "word").limit(max_passages).collect())
    toxic = " ".join(["", *[r["word"] for r in reversed(passages)], ""]).encode()

    runs = (sample.where(F.col("toxic") == 0).select(F.explode(F.split(F.lower("text"), "\n")).alias("run")).where(F.length("run") > 40)
            .select(F.substring("run", 1, 2_000).alias("run")).distinct().orderBy(F.xxhash64("run")).limit(30_000).collect())
    samples = [r["run"].encode("utf-8", "replace") for r in runs]
    try:
        ordinary = zstandard.train_dictionary(ordinary_bytes, samples, k=64, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it serves
        ordinary = b" ".join(samples)[-ordinary_bytes:]

    model = ToxicityModel(ordinary, toxic)
    if not passages:
        sample.unpersist()
        return ToxicityModel(ordinary, toxic, threshold=1.0)
    measured = measure_distance(sample.select("toxic", "text"), model).toPandas().sort_values("distance", ascending=False)
    sample.unpersist()
    distance, is_toxic = measured["distance"].to_numpy(), measured["toxic"].to_numpy() == 1
    found = np.cumsum(is_toxic)
    f1 = 2 * found / (np.arange(1, len(found) + 1) + is_toxic.sum())
    f1[:-1][distance[:-1] == distance[1:]] = 0  # a threshold can't part equal distances
    best = int(f1.argmax())
    threshold = float((distance[best] + distance[min(best + 1, len(distance) - 1)]) / 2)
    return ToxicityModel(ordinary, toxic, threshold, max(threshold / 4, 1e-3))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside a held-out third."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    picked = pick_labels(read_table(spark, folder, "labels").where(~held_out))
    model = train(documents.join(F.broadcast(picked), "doc_id").select("text", "toxic"))

    def score(frames: Iterator):
        for frame in frames:
            yield frame.assign(score=model.score(frame.pop("distance").to_numpy()))

    scored = measure_distance(documents, model).mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
