"""Near-duplicate groups by sketches against comparing all pairs."""

import random

import numpy as np
import pytest

from fleetcube.llm import set_sketches


def plain_groups(rows):
    """(doc_id, text) -> sorted (doc_id, set size, smallest linked doc_id)."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 2]) for i in range(max(len(words) - 1, 1))} if words else set()
    sets = [shingles(t) for _, t in rows]
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and a and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), c) for (i, _), s, c in zip(rows, sets, label))


def near_copies(seed, families, copies, n_words, changes):
    """Made-up texts in families: every copy has some words of its family's text replaced."""
    pick = random.Random(seed)
    texts = []
    for _ in range(families):
        base = [f"w{pick.randrange(5000)}" for _ in range(n_words)]
        for _ in range(copies):
            words = list(base)
            for _ in range(pick.randrange(changes)):
                words[pick.randrange(n_words)] = f"x{pick.randrange(5000)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [500, 7])
def test_groups_match_all_pairs(spark, documents, block):
    odd = [None, "", " \t\n", "one", "ONE", "one one", "Éa b", "éa b", "a b c", "a b c d e f g h i j k", "A B C D E F G H I J x"]
    texts = odd + near_copies(3, 12, 20, 60, 12) + near_copies(4, 1, 60, 40, 6) + ["w1 w2 " * 100_000]
    rows = list(enumerate(texts))
    got = set_sketches.sketch_groups(documents(texts), block=block)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c"), (None, "a b c"), (7, "x y z"), (7, "x y z"), (None, "x y z"), (7, "other words here"), (3, None), (None, None)]
    got = set_sketches.sketch_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 2, None)] * 2 + [(7, 2, 7)] * 2 + [(None, 2, 7), (7, 2, 7), (3, 0, 3), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert set_sketches.sketch_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_registers_merge_and_estimate():
    random_set = np.random.default_rng(5).integers(0, 2 ** 63, 4000, dtype=np.uint64)
    a, b = np.unique(random_set[:3000]), np.unique(random_set[400:])
    ra, rb, union = set_sketches.sketch([a, b, np.union1d(a, b)])
    assert (set_sketches.merged(ra, rb) == union).all()
    estimate = set_sketches.estimated_similarity((ra > rb).sum(), (ra < rb).sum(), len(a), len(b))
    assert abs(estimate - 2600 / 4000) < 0.15
