"""Duplicate removal against brute force, on texts made up for the test."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstats.llm import exact, near, repeats
from tickstats.llm.graph import components


def frame(spark, texts):
    """Texts by id, with extra columns named like the operators' own."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string, spans int")


def made_up(count, seed=3):
    pick = random.Random(seed)
    shared = ["P" + "xyzw " * 9 + "Q" + "0123456789" * 8, "The quick brown fox jumps over the lazy dog and runs away. "]
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(pick.randint(0, 6)):
            kind = pick.random()
            if kind < 0.15:
                parts.append("ab" * pick.randint(1, 200))
            elif kind < 0.6:
                parts.append("".join(pick.choice("abé ") for _ in range(pick.randint(1, 90))))
            else:
                parts.append(pick.choice([*shared, "z" * pick.randint(40, 300)]))
        texts.append("".join(parts))
    return [*texts, *texts[:9], None, ""]


def test_exact_groups_match_normalised_texts(spark):
    texts = ["a  b", "a b", "a\tb", " a b", None, "", "A b", "a b"]
    rows = {r.doc_id: r for r in exact.duplicate_groups(frame(spark, texts), memory=1).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for ids in groups.values():
        assert {(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in ids[1:]} <= {(ids[0], len(ids), False)}
        assert rows[ids[0]].kept
    assert len(rows) == len(texts)


def test_exact_dedup_keeps_whole_rows_once(spark):
    docs = frame(spark, ["same", "same", "other"])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    kept = exact.drop_exact_duplicates(docs, memory=1)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert exact.drop_exact_duplicates(docs.limit(0)).count() == 0


def test_spilling_keeps_every_group():
    records = [(f"text {i % 500}", 1, i, 0) for i in range(3000)]
    found = {r[0]: r[1:3] for r in exact.grace_groups(iter(records), memory=2000)}
    assert found == {f"text {i}": (6, i) for i in range(500)}


def test_differing_parities_never_outnumber_differing_shingles():
    rng = np.random.default_rng(3)
    for common, more, others in ((0, 1, 1), (500, 0, 3_000), (3_000, 100, 40), (0, 4_000, 4_000)):
        one, other, both = (rng.integers(0, 1 << 63, n, np.uint64) for n in (more, others, common))
        bits = [np.frombuffer(near.sharp_bits(np.concatenate((both, part))), np.uint8) for part in (one, other)]
        assert (more + others) // 8 < near.differing_bits(*bits) <= more + others


def near_by_brute_force(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(sets)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 2048), (5, 80, 2048), (3, 90, 2), (5, 80, 3)])
def test_near_groups_lose_no_link(spark, words, percent, block):
    pick, texts = random.Random(5), [None, "", " \n", "one", "One", "two words", "tiny"]
    for size in (4, 9, 10, 11, 30, 60, 150, 400):
        base = [str(pick.randint(0, 10**6)) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            text = list(base)
            for _ in range(edits):
                text[pick.randrange(size)] = "edit" + str(pick.randint(0, 99))
            texts.append(" ".join(text))
    rows = near.near_duplicates(frame(spark, texts), words=words, percent=percent, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == near_by_brute_force(texts, words, percent)


@pytest.mark.parametrize("percent", [30, 60, 80, 90])
def test_sizes_that_can_be_alike_share_a_band(percent):
    for size in range(1, 200):
        assert set(near.bands_of(size, percent)) & set(near.bands_of(size * 100 // percent, percent))


def test_no_task_compares_all_texts_that_share_a_part(spark):
    # 3,000 sets share one key: 1,000 have the root 0, all others have none but themselves.
    rows = spark.range(3000).selectExpr("7L key", "3000L together", "xxhash64(id) rank", "id node", "9L size", "if(id < 1000, 0, id) root", "X'00' bits")
    for dealt in (near.dealt_to_pivots(rows, 100), near.dealt_across_roots(rows, 100)):
        assert dealt.groupBy("group").count().agg(F.max("count")).first()[0] < 400
    groups = defaultdict(list)
    for row in dealt.select("group", "node", "root").collect():
        groups[row.group].append((row.node, row.root))
    met = {(a, b) for group in groups.values() for a, of in group for b, other in group if a < b and of != other}
    assert len(met) == 3000 * 2999 // 2 - 1000 * 999 // 2


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (5, 5)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 99)}


def repeats_by_brute_force(texts, length, keep_first):
    data = [(t or "").encode() for t in texts]
    places, covered = defaultdict(list), [bytearray(len(d)) for d in data]
    for i, d in enumerate(data):
        for at in range(len(d) - length + 1):
            places[d[at : at + length]].append((i, at))
    for found in places.values():
        for i, at in found[1 if keep_first else 0 :] if len(found) > 1 else []:
            covered[i][at : at + length] = b"\1" * length
    return {i: bytes(x for x, c in zip(d, covered[i]) if not c) for i, d in enumerate(data)}


@pytest.mark.parametrize(("length", "keep_first", "crowded"), [(40, False, 5000), (45, True, 5000), (64, False, 1), (40, True, 1)])
def test_repeats_match_brute_force(spark, length, keep_first, crowded):
    texts = made_up(60)
    rows = repeats.remove_repeats(frame(spark, texts), length=length, keep_first=keep_first, crowded=crowded, block=1000)
    assert {r.doc_id: bytes(r.kept) for r in rows.collect()} == repeats_by_brute_force(texts, length, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeats_inside_one_text_at_any_distance(spark, keep_first):
    pick, length = random.Random(7), 64
    # Among the periods is the number of pieces in a passage, length - PIECE + 1.
    periods = range(length - repeats.PIECE - 2, length - repeats.PIECE + 5)
    texts = ["".join(pick.choices("abcdefgh", k=period)) * 4 for period in periods]
    rows = repeats.remove_repeats(frame(spark, texts), length=length, keep_first=keep_first)
    assert {r.doc_id: bytes(r.kept) for r in rows.collect()} == repeats_by_brute_force(texts, length, keep_first)


def test_empty_tables_stay_empty(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert near.near_duplicates(docs).count() == 0
    assert repeats.drop_later_copies(docs).count() == 0


def test_stages_keep_columns_of_any_name(spark):
    passage = "a passage that stands in two of the texts made up for this test, word for word " * 4
    other = " ".join(map(str, range(90)))
    rows = [(1, passage + "one", 5, None, "x"), (2, other + passage, 6, 1.5, None), (3, None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, kept double, n_removed string")
    for table in (docs, docs.limit(0)):
        for stage in (repeats.drop_later_copies, near.drop_near_duplicates, exact.drop_exact_duplicates):
            left = stage(table)
            assert left.schema.simpleString() == docs.schema.simpleString()
            assert [(r.n_bytes, r.kept, r.n_removed) for r in sorted(left.collect())] == [row[2:] for row in rows if table is docs]
