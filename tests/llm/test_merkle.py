"""The manifest against a plain tree built in one process."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from fleetcube.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha(*last[i:i + 16]) for i in range(0, len(last), 16)])
    return levels


def siblings(levels, i):
    out = []
    for nodes in levels[:-1]:
        start = i - i % 16
        out.append((nodes[start:i], nodes[i + 1:start + 16]))
        i //= 16
    return out


def plain_proofs(rows):
    """rows: (doc_id, source, leaf) -> sorted list of (doc_id, leaf, subroot, root, digest of siblings)."""
    by_source = {}
    for doc_id, source, leaf in rows:
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_levels([leaf for *_, leaf in sorted(by_source[s])]) for s in names]
    top = tree_levels([t[-1][0] for t in trees])
    out = []
    for k, name in enumerate(names):
        for i, (known, doc_id, leaf) in enumerate(sorted(by_source[name])):
            path = siblings(trees[k], i) + siblings(top, k)
            out.append((doc_id if known else None, leaf, trees[k][-1][0], top[-1][0], sha(*[d for a, b in path for d in a + b])))
    return sorted(out, key=str)


def digests(df):
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return df.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("p"))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_match_a_plain_tree(spark, block_levels):
    # Small blocks take the exchange between blocks through several rounds with ragged ends.
    sizes = {None: 1, "": 17, "Z": 300, "a": 4500, "é": 16, "one": 1, **{f"s{i}": 2 for i in range(14)}}
    rows = [(i * 7 % 5003, source, sha(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no id")), rows[400]]
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string")
    proven = merkle.merkle_proofs(df, block_levels)
    assert sorted(map(tuple, digests(proven).collect()), key=str) == plain_proofs(rows)
    assert proven.where(merkle.folded_root("leaf") != F.col("root")).count() == 0


def test_empty_and_single_document(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.merkle_proofs(spark.createDataFrame([], schema)).count() == 0
    row = merkle.merkle_proofs(spark.createDataFrame([(1, "a", "ff")], schema)).first()
    assert (row["subroot"], row["root"], row["proof"]) == ("ff", "ff", [])


def test_manifest_finds_changed_documents(spark, documents, scratch_dir):
    texts = ["Upper Case", "lower case", None, "", "É only"] * 40 + ["Long " * 200_000]
    documents(texts).withColumn("n_chars", F.col("n_chars").cast("long")).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r["doc_id"]: r for r in merkle.document_manifest(spark, scratch_dir).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        fields = [str(i), "web", "en", str(len(text or "")), text]
        assert got[i]["leaf"] == sha(*["-" if f is None else f"{len(f.encode())}:{f}" for f in fields])
        changed = zlib.crc32(str(i).encode()) % 5 == 0 and text is not None and text.encode().lower() != text.encode()
        assert got[i]["verified"] == (not changed)
