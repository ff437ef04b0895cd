"""Operators on documents against small made-up texts, odd rows included, and brute-force versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetcube.llm import decontaminate, licenses, line_dedup, mixing, near_duplicates, quality


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


ODD = [None, "", " \n\t ", "one", "Ünï çödé — 東京"]


def test_overlaps_tolerate_replaced_words(spark, documents, words):
    item = words(1, 40).split()
    changed = list(item)
    changed[5] = changed[15] = changed[30] = "other"
    docs = documents([*ODD, words(2, 30) + " " + " ".join(item) + " " + words(3, 30), " ".join(changed), words(4, 300),
                      words(5, 20) + " " + " ".join(item[10:30]), " ".join(item[:8])])
    bench = spark.createDataFrame([(0, " ".join(item)), (0, " ".join(item)), (1, None), (None, "too short")], "item_id int, text string")
    found = {r["doc_id"]: r for r in decontaminate.find_overlaps(docs, bench).collect()}
    assert set(found) == {5, 6, 8}
    assert found[5]["doc_position"] == 30 and found[5]["item_position"] == 0
    assert rows(decontaminate.find_overlaps(docs, bench)) == rows(decontaminate.find_overlaps(docs, bench, block_words=10))
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and {r[0] for r in clean.collect()} == {0, 1, 2, 3, 4, 7, 9}
    assert decontaminate.find_overlaps(docs.limit(0), bench).count() == decontaminate.find_overlaps(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("start, length", [(20, 13), (17, 25), (0, 13), (46, 13)])
def test_quotes_from_a_long_item_are_found(spark, documents, words, start, length):
    item = words(1, 59).split()
    quote = item[start:start + length]
    docs = documents([words(2, 50) + " " + " ".join(quote) + " " + words(3, 50), words(2, 50) + " " + " ".join(quote[:9]) + " " + words(3, 50)])
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id int, text string")
    assert rows(decontaminate.find_overlaps(docs, bench)) == [(0, 0, 50, start, length, length)]


def test_an_item_of_any_length_is_measured_in_full(spark, documents, words):
    item = words(1, 400).split()
    changed = [w if i % 20 != 7 else "other" for i, w in enumerate(item)]
    docs = documents([words(2, 50) + " " + " ".join(changed) + " " + words(3, 50)])
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id int, text string")
    assert rows(decontaminate.find_overlaps(docs, bench)) == [(0, 0, 50, 0, 400, 380)]


def test_counts_match_a_plain_version(documents):
    random.seed(3)
    texts = ODD + ["".join(random.choice(["a ", "b ", "c\n", "a b c ", "#* ", "\n", "\x0b", "é ", "\xa0"]) for _ in range(random.randint(1, 200)))
                   for _ in range(60)]
    for r in quality.measure(documents(texts)).select("document.text", *quality.COUNTS).collect():
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(found, found[1:], found[2:]))
        covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
        assert tuple(r)[1:] == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), text


def test_quality_keeps_prose_and_drops_odd_make_up(documents, words):
    random.seed(1)
    common = quality.COMMON_WORDS["en"]
    good = [" ".join(random.choice(common) if random.random() < 0.5 else w for w in words(i, 120).replace("w", "house").split()) for i in range(30)]
    good = [re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], text) for text in good]
    bad = " ".join(f"{w.upper()}###" for w in words(9, 120).split())
    docs = documents([*good, bad, *ODD])
    kept = quality.keep_good(docs)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and 30 not in ids and not ids & set(range(31, 36)) and len(ids) >= 25
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_languages_without_a_reference_are_left_to_the_counts(documents, words):
    def text(i, common):
        plain = re.sub(r"\d", lambda d: "abcdefghij"[int(d[0])], words(i, 120)).split()
        return " ".join(random.choice(quality.COMMON_WORDS["en"]) if common and k % 2 else w for k, w in enumerate(plain))
    random.seed(6)
    english = documents([*[text(i, True) for i in range(20)], text(30, False)])
    other = documents([text(30, False), "too short"], start=50).withColumn("lang", F.lit("it"))
    ids = {r["doc_id"] for r in quality.keep_good(english.union(other)).collect()}
    assert 50 in ids and not ids & {20, 51}


def edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def test_near_lines_match_all_pairs(documents):
    random.seed(5)
    lines = []
    for _ in range(12):
        base = "".join(random.choice("abcdé ") for _ in range(random.randint(27, 40))).strip().ljust(27, "x")
        for _ in range(6):
            line = list(base)
            for _ in range(random.randint(0, 3)):
                at = random.randrange(len(line))
                line[at:at + random.randint(0, 1)] = random.choice(["", "z", "q"])
            lines.append("".join(line).strip())
    docs = documents(lines)
    found = {r["place"]["doc_id"]: r["original"]["doc_id"] for r in line_dedup.repeated_lines(docs).collect()}
    first = {}
    for i, x in enumerate(lines):
        first.setdefault(x, i)
    wanted = {}
    for i, x in enumerate(lines):
        near = [first[y] for y in first if len(x) >= 25 and len(y) >= 25 and edits(x, y) <= 2 and first[y] <= first[x]]
        if near and min(near) != i:
            wanted[i] = min(near)
    assert found == wanted


@pytest.mark.parametrize("crowd", [1, 300])
def test_lines_with_a_common_opening_match_all_pairs(spark, crowd):
    random.seed(6)
    lines = set()
    for _ in range(40):
        base = "The common opening of all " + "".join(random.choice("abcdefgh") for _ in range(random.randint(20, 30)))
        for _ in range(4):
            line = list(base)
            for _ in range(random.randint(0, 3)):
                at = random.randrange(len(line))
                line[at:at + random.randint(0, 1)] = random.choice(["", "z", "q"])
            lines.add("".join(line))
    lines = sorted(lines)
    found = line_dedup.near_pairs(spark.createDataFrame(list(enumerate(lines)), "line_id long, line string"), 2, 1000, crowd)
    assert {tuple(sorted(r)) for r in found.collect()} == {
        (i, j) for i, x in enumerate(lines) for j in range(i + 1, len(lines)) if edits(x, lines[j]) <= 2}


def test_repeated_lines_go_and_the_first_stays(documents):
    notice = "All rights to this page are reserved by its owner."
    docs = documents([f"{notice}\nfirst", f"second\n{notice}\n\nend", notice, *ODD, "short\nshort"])
    left = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert left == {0: f"{notice}\nfirst", 1: "second\n\nend", **{3 + i: t for i, t in enumerate(ODD)}, 8: "short"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_repeat_only_exactly(documents):
    docs = documents(["All rights reserved.\n\n\t\n\r", "text\n All rights reserved. \n\n\t\n\r", "All rights reserved!"])
    found = [(r["place"]["doc_id"], r["place"]["line_no"], r["original"]["doc_id"]) for r in line_dedup.repeated_lines(docs).collect()]
    assert found == [(1, 1, 0)]


def shingles(text):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


@pytest.mark.parametrize("block", [500, 3])
def test_links_match_all_pairs(documents, words, block):
    random.seed(2)
    texts = [*ODD, "one", "ONE!"]
    for seed in range(6):
        base = words(seed, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(random.choice([0, 0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = f"new{random.random()}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    links = [[j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    docs = documents(texts)
    found = near_duplicates.group_near_duplicates(docs, block=block).select("doc_id", "group_id", "n_links")
    assert rows(found) == sorted(((i, group[i], len(links[i])) for i in range(len(texts))), key=repr)
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_licenses_are_found_where_they_stand(spark, documents, words):
    mit = next(n for name, n in licenses.NOTICES if n.startswith("Permission"))
    docs = documents([*ODD, words(1, 9) + " Released under the MIT License. " + words(2, 9), words(3, 60),
                      mit.replace("charge", "cost"), "under the terms of the agreement"])
    notices = spark.createDataFrame(list(licenses.NOTICES), "license string, notice string")
    found = {(r["doc_id"], r["license"]): r["position"] for r in licenses.find_licenses(docs, notices).collect()}
    assert found == {(5, "MIT"): 9, (7, "MIT"): 0}


def test_mix_reaches_the_weights(documents, words):
    docs = documents([words(i, 5) for i in range(3000)], "large").union(documents([words(i, 5) for i in range(600)], None, 10_000))
    mixed = mixing.mix_sources(docs, {"large": 1, None: 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["large"] - 1800) < 200 and abs(counts[None] - 1800) < 200
    assert rows(mixed) == rows(mixing.mix_sources(docs.repartition(7), {"large": 1, None: 1}))
    assert mixed.columns == [*docs.columns, "copy"] and mixing.mix_sources(docs.limit(0)).count() == 0


def test_high_rates_are_drawn_without_a_large_table(documents):
    docs = documents(["rare text"], source="rare").union(documents(["common"] * 40, source="common", start=1))
    mixed = mixing.mix_sources(docs, {"rare": 1}, size=5000)
    assert abs(mixed.count() - 41 * 5000) < 6 * (41 * 5000) ** 0.5
    shuffled = mixing.mix_sources(docs, size=3, broadcast_sources=0)
    assert sorted(shuffled.collect()) == sorted(mixing.mix_sources(docs, size=3).collect())
