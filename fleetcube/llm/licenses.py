"""License scan: find license notices in documents, also reworded or cut ones.

A window of a few words slides over every text.  Its two-word shingles are
reduced to MinHash values, and bands of two values each are looked up among the
bands of the notices' own windows.  Where a band matches, the share of the notice's
shingles that the text around it really holds decides.

A notice offers a window at every word, and equal windows always collide.  A
replaced word breaks two shingles, so a notice of which 80 % is left has a
whole window somewhere between its replaced words: it is found for certain.
Bands also catch most windows that share only part of their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcube.llm.words import read_table, word_hashes

#: Public license notices: license name and a wording in common use.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)

#: Shingles in a window, and the seeds that turn one shingle hash into the values of each band.
WINDOW = 4
BANDS = ((0x1B873593CC9E2D51, 0x38495AB5A1E38B93), (0x52DCE729517CC1B7, 0x27220A951FE5884F))


def _shingles(hashes: Column) -> Column:
    """Hash of every two neighbouring words."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def _banded(texts: DataFrame, hashes: str, at: str) -> DataFrame:
    """Every window of ``hashes`` once per band: adds its position ``at`` and its key ``band``."""
    words = [F.col(f"_w{i}") for i in range(WINDOW + 1)]
    shingles = [F.col(f"_s{i}") for i in range(WINDOW)]
    keys = F.array(*[F.xxhash64(F.lit(n), *[F.least(*[s.bitwiseXOR(F.lit(seed)) for s in shingles]) for seed in band])
                     for n, band in enumerate(BANDS)])
    return (texts.select("*", F.posexplode_outer(hashes).alias(at, "_w0"))
            .select("*", *[F.get(hashes, F.col(at) + i).alias(f"_w{i}") for i in range(1, WINDOW + 1)])
            .where(words[-1].isNotNull())
            .select(*texts.columns, at, *[F.xxhash64(a, b).alias(f"_s{i}") for i, (a, b) in enumerate(zip(words, words[1:]))])
            .select(*texts.columns, at, F.explode(keys).alias("band")))


def find_licenses(documents: DataFrame, notices: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """Licenses named in each document.

    ``documents`` has ``doc_id`` and ``text``, ``notices`` ``license`` and
    ``notice`` (a curated list that fits in memory; it is broadcast).  A notice
    is found where the text from its place on, as long as the notice, holds at
    least ``min_containment`` of its two-word shingles.

    Returns one row per (doc_id, license): ``position`` (word offset) and
    ``containment`` of the best match, the first one on a tie.  Notices under
    five words are too short to be looked up.  Null and short texts hold none;
    documents that share an id are reported together.
    """
    known = _banded(notices.select("license", word_hashes("notice").alias("notice_words")).distinct(), "notice_words", "notice_at")
    placed = _banded(documents.select("doc_id", word_hashes("text").alias("words")), "words", "at")
    # The share is judged after grouping: as a filter it would move into the join and make it compare every window there.
    return (placed.join(F.broadcast(known), "band")
            .withColumn("position", F.greatest(F.col("at") - F.col("notice_at"), F.lit(0)))
            .withColumn("around", F.slice("words", F.col("position") + 1, F.size("notice_words")))
            .withColumn("wanted", F.array_distinct(_shingles(F.col("notice_words"))))
            .withColumn("held", F.array_intersect("wanted", _shingles(F.col("around"))))
            .select("doc_id", "license", "position", (F.size("held") / F.size("wanted")).alias("containment"))
            .groupBy("doc_id", "license").agg(F.max(F.struct("containment", (-F.col("position")).alias("back"))).alias("best"))
            .select("doc_id", "license", (-F.col("best.back")).alias("position"), "best.containment")
            .where(F.col("containment") >= min_containment))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in each document, by the notices in :data:`NOTICES`."""
    notices = spark.createDataFrame(list(NOTICES), "license string, notice string")
    return find_licenses(read_table(spark, folder, "documents"), notices)
